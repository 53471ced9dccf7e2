"""Helpers of the corpus operators: word pattern, durable intermediate tables, global row numbers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextvars import ContextVar
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.session import new_run_dir, remove_dir

#: Words are runs of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

#: Most bits of the map with which :func:`sifted` parts rows: 2 MB.
SIEVE_BITS = 1 << 24

#: Folders written by :func:`settled` since the innermost :func:`tidied` operator started.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that lost executors cost no recomputation.

    It is written as Parquet, which is much smaller than Spark's own checkpoint files.
    """
    path = new_run_dir(df.sparkSession, "settled")
    written = _written.get()
    if written is not None:
        written.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tidied(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``operator`` with its result settled, after which the tables that it settled on the way are deleted.

    For operators with a small result and large tables behind it.
    """

    @wraps(operator)
    def run(*args, **options) -> DataFrame:
        written: list[str] = []
        outer = _written.set(written)
        try:
            result = operator(*args, **options)
        finally:
            _written.reset(outer)
        result = settled(result)
        for path in written:
            remove_dir(result.sparkSession, path)
        return result

    return run


def sifted(rows: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``key`` may be in the only column of ``keys``, and those whose key is not.

    A join then has to move the first part only.  The parts are told by a
    bitmap of bounded size over hashed keys, so a few rows of the first part
    have no partner, and none of the second has one.  ``key`` needs the type of the column of ``keys``.
    """
    bits = min(SIEVE_BITS, 1 << max(10, (64 * keys.count()).bit_length()))

    def slot(of: Column) -> Column:
        return F.xxhash64(of).bitwiseAND(bits - 1)

    mark = F.expr("shiftleft(1L, cast(slot & 63 as int))").alias("bits")
    marked = keys.select(slot(F.col(keys.columns[0])).alias("slot")).select(F.shiftright("slot", 6).alias("word"), mark)
    blank = rows.sparkSession.range(0, bits // 64, 1, 1).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    words = marked.union(blank).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    sieve = words.agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words")).select(F.col("words.bits").alias("sieve"))
    word, place = F.shiftright(slot(key), 6).cast("int"), slot(key).bitwiseAND(63).cast("int")
    is_marked = F.getbit(F.get("sieve", word), place) == 1
    return rows.join(F.broadcast(sieve), is_marked, "left_semi"), rows.join(F.broadcast(sieve), is_marked, "left_anti")


def chunks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """``batches`` in parts of ``rows`` rows at most, so that a worker needs little memory besides the batch itself."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def mixed(x: np.ndarray) -> np.ndarray:
    """A hash of each unsigned 64-bit number; different numbers have different hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def long_array(values: list[int]) -> Column:
    """A constant array<bigint> sent to Spark as one string instead of one expression per value."""
    if not values:
        return F.expr("cast(array() as array<bigint>)")
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def numbered(df: DataFrame, order: list[str], name: str) -> tuple[DataFrame, int]:
    """Add ``name``: the row's global position from 0 in ascending ``order`` (nulls first); also return the row count.

    Rows are range-partitioned and sorted, written once, and numbered from the
    row counts of the partitions.  Only those counts, one per partition, reach
    the driver.  Rows that tie on ``order`` get neighbouring numbers in any order.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    rows = settled(
        df.repartitionByRange(shuffle_partitions(df), *keys)
        .sortWithinPartitions(*keys)
        .withColumn(name, F.monotonically_increasing_id())
    )
    # The id holds the partition above bit 33 and the position in it below.
    part, position = F.shiftright(F.col(name), 33), F.col(name).bitwiseAND(F.lit((1 << 33) - 1))
    counts = {r[0]: r[1] for r in rows.groupBy(part.alias("part")).count().collect()}
    starts, total = [], 0
    for p in range(max(counts, default=-1) + 1):
        starts.append(total)
        total += counts.get(p, 0)
    return rows.withColumn(name, F.get(long_array(starts), part.cast("int")) + position), total
