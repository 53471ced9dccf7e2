"""Reproducible global shuffle into equal shards, with shard and slot computable from the row number.

Rows are numbered in ``doc_id`` order.  A keyed Feistel network permutes the
numbers; a result outside the table is fed through the network again until it
falls inside (cycle walking), which keeps the map one-to-one.  Position ``p``
goes to shard ``p mod shards``, slot ``p div shards``, so shard sizes differ by
at most one and no data moves except for the numbering.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.shared import numbered

ROUNDS = 4


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def permute(numbers: np.ndarray, size: int, seed: int, inverse: bool = False) -> np.ndarray:
    """Map numbers in ``[0, size)`` one-to-one onto ``[0, size)``; ``inverse`` undoes it."""
    out = np.asarray(numbers, dtype=np.uint64).copy()
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    bits, mask = np.uint64(half), np.uint64((1 << half) - 1)
    keys = _mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed % (1 << 32)) * np.uint64(ROUNDS))
    walking = np.arange(len(out))
    while walking.size:
        left, right = out[walking] >> bits, out[walking] & mask
        for key in keys[::-1] if inverse else keys:
            if inverse:
                left, right = right ^ (_mixed(left ^ key) & mask), left
            else:
                left, right = right, left ^ (_mixed(right ^ key) & mask)
        out[walking] = (left << bits) | right
        walking = walking[out[walking] >= np.uint64(size)]
    return out.astype(np.int64)


def row_at(shard: int, slot: int, size: int, shards: int, seed: int) -> int:
    """The row number that lies in ``slot`` of ``shard``, without reading any data."""
    return int(permute(np.array([slot * shards + shard]), size, seed, inverse=True)[0])


def shard_documents(docs: DataFrame, shards: int = 24, seed: int = 17) -> DataFrame:
    """``doc_id, size, text_crc32, row_number, position, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus an 8-byte length field.  A null
    text counts as empty, null ids come first, and repeated rows each get a
    place of their own.  Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    rows, total = numbered(slim, ["doc_id", "text_crc32", "size"], "row_number")

    @F.pandas_udf("long")
    def position(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), total, seed))

    placed = rows.withColumn("position", position("row_number"))
    return placed.withColumn("shard", (F.col("position") % shards).cast("int")).withColumn(
        "slot", F.expr(f"position div {shards}")
    )
