"""Readers: stored tables, hand-edited list files and landed API responses."""
