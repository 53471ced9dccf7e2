"""Append-only histories: board snapshots, the run log, and engagement rows.

Snapshots and the run log are written one ``poll_id`` partition per run with
dynamic partition overwrite, so rerunning a poll replaces its partition
instead of adding rows twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium import schemas
from podium.functions.text import blank_to_null
from podium.operators.sequence import sequence_number
from podium.sources.tables import conform_schema


def write_poll_partition(df: DataFrame, path: str, schema_names: list[str]) -> None:
    """Write ``df`` under ``path`` partitioned by ``poll_id``, replacing only its polls."""
    (
        df.select(*schema_names)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("poll_id")
        .parquet(path)
    )


def read_poll_partitions(spark, path: str, schema) -> DataFrame:
    """Read a poll-partitioned history written by :func:`write_poll_partition`."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def snapshot_rows(ranked_board: DataFrame, poll_id: int, as_of: datetime) -> DataFrame:
    """This run's snapshot rows: every ranked user, changed or not."""
    return ranked_board.select(
        F.lit(poll_id).cast("bigint").alias("poll_id"),
        "handle",
        F.lit(as_of).cast("timestamp").alias("taken_at"),
        F.col("rank").cast("int").alias("rank"),
        F.col("total_score").cast(schemas.TOTAL).alias("total_score"),
    )


def append_snapshot(history_path: str, ranked_board: DataFrame, poll_id: int, as_of: datetime) -> None:
    """Write this run's board as partition ``poll_id`` of the snapshot history."""
    write_poll_partition(
        snapshot_rows(ranked_board, poll_id, as_of), history_path, schemas.LEADERBOARD_SNAPSHOTS.fieldNames()
    )


def normalise_log(log: DataFrame) -> DataFrame:
    """Run-log rows in the current schema with empty error or source as NULL."""
    conformed = conform_schema(log, "fetch_log")
    return conformed.withColumn("error", blank_to_null("error")).withColumn("source", blank_to_null("source"))


def log_rows(spark, poll_id: int, as_of: datetime, entries: list[tuple[str, str, int, str | None]]) -> DataFrame:
    """Build run-log rows from ``(source, status, contests_processed, error)`` entries.

    The counts are single numbers already computed by Spark jobs; this only
    shapes them into rows.
    """
    data = [(poll_id, as_of, status, int(count), error, source) for source, status, count, error in entries]
    df = spark.createDataFrame(data, schemas.FETCH_LOG)
    return normalise_log(df)


def append_run_log(log_path: str, rows: DataFrame) -> None:
    """Write this run's log rows as their ``poll_id`` partition."""
    write_poll_partition(normalise_log(rows), log_path, schemas.FETCH_LOG.fieldNames())


def append_engagement(table: DataFrame, new: DataFrame, name: str, as_of: datetime) -> DataFrame:
    """Announcements or predictions with new rows appended under column defaults."""
    return conform_schema(table, name, as_of).unionByName(conform_schema(new, name, as_of))


def replace_prediction_options(predictions: DataFrame, edits: DataFrame) -> DataFrame:
    """Vote edits: ``options`` of edited questions are replaced wholesale."""
    e = edits.select("question", F.col("options").alias("_new_options")).dropDuplicates(["question"])
    joined = predictions.join(e, "question", "left")
    return joined.select(
        "question",
        F.coalesce("_new_options", "options").alias("options"),
        "closed",
        "sort_order",
    )


def rank_history(snapshots: DataFrame, users: DataFrame) -> DataFrame:
    """Each stored user's snapshots with the change since the previous one.

    ``rank_change`` is previous rank minus this rank (positive = moved up);
    ``score_change`` is this total minus the previous.  The window is per
    handle, so its size is bounded by the number of polls.
    """
    joined = snapshots.join(users.select("handle", "display_name"), "handle")
    w = Window.partitionBy("handle").orderBy("taken_at", "poll_id")
    prev_rank = F.lag("rank").over(w)
    prev_total = F.lag("total_score").over(w)
    return joined.select(
        "poll_id",
        "handle",
        "display_name",
        "taken_at",
        "rank",
        "total_score",
        (prev_rank - F.col("rank")).cast("int").alias("rank_change"),
        (F.col("total_score") - prev_total).alias("score_change"),
    )


def rank_movers(snapshots: DataFrame) -> DataFrame:
    """Rank and total change per handle between the two latest polls.

    The two poll ids are found with a top-2 over distinct polls; the snapshot
    rows of those polls are then pivoted per handle with one aggregation.
    """
    latest = snapshots.select("poll_id").distinct().orderBy(F.col("poll_id").desc()).limit(2)
    # Two rows at most: the newer poll is B, the older A.
    marked = latest.withColumn("_is_b", F.col("poll_id") == F.max("poll_id").over(Window.partitionBy()))
    two = snapshots.join(F.broadcast(marked), "poll_id")
    is_a = ~F.col("_is_b")
    per = two.groupBy("handle").agg(
        F.max(F.when(is_a, F.col("rank"))).alias("rank_a"),
        F.max(F.when(~is_a, F.col("rank"))).alias("rank_b"),
        F.max(F.when(is_a, F.col("total_score"))).alias("total_a"),
        F.max(F.when(~is_a, F.col("total_score"))).alias("total_b"),
        F.max(is_a.cast("int")).alias("_in_a"),
        F.max((~is_a).cast("int")).alias("_in_b"),
    )
    return per.where((F.col("_in_a") == 1) & (F.col("_in_b") == 1)).select(
        "handle",
        "rank_a",
        "rank_b",
        (F.col("rank_a") - F.col("rank_b")).cast("int").alias("moved"),
        "total_a",
        "total_b",
    )


def numbered_polls(snapshots: DataFrame) -> DataFrame:
    """``poll_id, taken_at, position`` of every poll in the history, positions ascending from 1."""
    polls = snapshots.groupBy("poll_id").agg(F.min("taken_at").alias("taken_at"))
    return sequence_number(polls, [F.col("poll_id").asc()], name="position")


def compact_snapshots(snapshots: DataFrame, polls: DataFrame) -> DataFrame:
    """One row per handle and longest run of successive ``polls`` with the same rank and total.

    A window holds the snapshots of one handle with one rank and total, so at most one per poll.
    """
    value = ["handle", "rank", "total_score"]
    placed = snapshots.join(polls.select("poll_id", "position"), "poll_id")
    # Positions and row numbers grow alike within a run.
    run = F.col("position") - F.row_number().over(Window.partitionBy(*value).orderBy("position"))
    stretches = placed.withColumn("run", run).groupBy(*value, "run").agg(
        F.min("poll_id").alias("first_poll_id"),
        F.max("poll_id").alias("last_poll_id"),
        F.count(F.lit(1)).alias("n_polls"),
        F.min_by("taken_at", "poll_id").alias("first_taken_at"),
    )
    return stretches.select("handle", "first_poll_id", "last_poll_id", "n_polls", "first_taken_at", "rank", "total_score")


def restore_snapshots(stretches: DataFrame, polls: DataFrame) -> DataFrame:
    """The snapshots that :func:`compact_snapshots` made ``stretches`` of; ``taken_at`` is that of the poll."""
    first = polls.select(F.col("poll_id").alias("first_poll_id"), F.col("position").alias("begin"))
    last = polls.select(F.col("poll_id").alias("last_poll_id"), F.col("position").alias("end"))
    bounded = stretches.join(first, "first_poll_id").join(last, "last_poll_id")
    each = bounded.select("handle", "rank", "total_score", F.explode(F.sequence("begin", "end")).alias("position"))
    return each.join(polls, "position").select("poll_id", "handle", "taken_at", "rank", "total_score")


def same_boards(a: DataFrame, b: DataFrame) -> bool:
    """Whether two histories hold the same handles, ranks and totals in each poll."""
    columns = ["poll_id", "handle", "rank", "total_score"]
    both = a.select(*columns, F.lit(1).alias("side")).union(b.select(*columns, F.lit(-1).alias("side")))
    return both.groupBy(*columns).agg(F.sum("side").alias("surplus")).where("surplus <> 0").isEmpty()
