"""Per-row building blocks and table operators (DataFrame in, DataFrame out)."""
