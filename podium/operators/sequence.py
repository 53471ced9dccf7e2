"""Exact 1..n numbering that stays parallel when one group holds most rows.

``row_number()`` over ``Window.partitionBy(g)`` sends each group to a single
task, and with no partition key the whole table goes to one task.  A board
ranks every user in one group and one contest problem can hold a large share
of all solves, so numbering here works as follows:

1. range-partition on (group, order) — sampled boundaries split a hot group
   across many tasks — and sort within each partition;
2. tag every row with ``monotonically_increasing_id`` (partition index in the
   high bits, position in the low bits) and materialise with ``checkpoint()``,
   so the ids are fixed even if an executor is lost and work is retried;
3. count rows per (partition, group) — at most partitions + groups rows — and
   turn the counts into running offsets per group;
4. number = offset of (partition, group) + position within it + 1.

``order`` must break every tie (end it with a unique key) for the numbers to be
reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.session import checkpoint_root


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def sequence_number(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "rn",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1-based position of each row within its ``partition_by`` group."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = [F.col(c).asc_nulls_first() for c in partition_by] + list(order)
    staged = (
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_seq_part", F.spark_partition_id())
        .withColumn("_seq_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    stats = staged.groupBy("_seq_part", *partition_by).agg(
        F.count(F.lit(1)).alias("_seq_n"), F.min("_seq_id").alias("_seq_first")
    )
    running = Window.partitionBy(*partition_by).orderBy("_seq_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    stats = stats.withColumn("_seq_offset", F.coalesce(F.sum("_seq_n").over(running), F.lit(0)))
    stats = stats.select(
        F.col("_seq_part").alias("_s_part"),
        *[F.col(c).alias(f"_s_{c}") for c in partition_by],
        "_seq_offset",
        "_seq_first",
    )
    cond = staged["_seq_part"] == stats["_s_part"]
    for c in partition_by:
        cond = cond & staged[c].eqNullSafe(stats[f"_s_{c}"])
    joined = staged.join(stats, cond, "inner")
    number = (F.col("_seq_offset") + F.col("_seq_id") - F.col("_seq_first") + 1).cast("int")
    drop = ["_seq_part", "_seq_id", "_s_part", "_seq_offset", "_seq_first"] + [
        f"_s_{c}" for c in partition_by
    ]
    return joined.withColumn(name, number).drop(*drop)
