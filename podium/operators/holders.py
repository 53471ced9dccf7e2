"""Who holds a problem's finishing bonus, and how that changes from poll to poll."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["contest_id", "problem_index"]
VALUES = ["handle", *PAIR, "creation_time_seconds"]

#: The state before the first poll.
STORED = -1


def submission_versions(stored: DataFrame, sightings: DataFrame) -> DataFrame:
    """What is known of each submission, from poll ``since`` until before poll ``until`` (NULL: to the end).

    ``stored`` rows hold until a poll first lists the submission.  From then on
    the earliest sighting by call time counts, of all polls so far.
    """
    landed = sightings.select(F.col("submission_id").alias("id"), F.col("poll_id").alias("since"), "fetched_at", "page_no", "pos", *VALUES)
    so_far = Window.partitionBy("id").orderBy("since").rangeBetween(Window.unboundedPreceding, 0)
    earliest = F.min_by(F.struct(*VALUES), F.struct("fetched_at", "since", "page_no", "pos")).over(so_far)
    landed = landed.select("id", "since", earliest.alias("v")).distinct()
    both = stored.select("id", F.lit(STORED).cast("bigint").alias("since"), F.struct(*VALUES).alias("v")).unionByName(landed)
    order = Window.partitionBy("id").orderBy("since")
    changed = both.withColumn("before", F.lag("v").over(order)).where(F.col("before").isNull() | (F.col("before") != F.col("v")))
    return changed.withColumn("until", F.lead("since").over(order)).select("id", "since", "until", "v.*", "before")


def bonus_changes(stored: DataFrame, sightings: DataFrame, places: int = 3) -> DataFrame:
    """One row per poll, problem and handle whose place among the first ``places`` solvers that poll changed.

    ``old_rank`` and ``new_rank`` are NULL for handles that held or hold no place.
    Problems are looked at only where a poll changed their submissions.
    """
    versions = submission_versions(stored, sightings)
    moments = versions.select("since", *PAIR).unionByName(versions.where("before is not null").select("since", "before.contest_id", "before.problem_index"))
    moments = moments.distinct().withColumnRenamed("since", "poll_id")
    following = F.lead("poll_id").over(Window.partitionBy(*PAIR).orderBy("poll_id"))
    moments = moments.withColumn("next_poll", following)
    known = moments.join(versions.drop("before"), PAIR).where(
        (F.col("since") <= F.col("poll_id")) & (F.col("until").isNull() | (F.col("poll_id") < F.col("until")))
    )
    first = known.groupBy("poll_id", "next_poll", *PAIR, "handle").agg(F.min(F.struct("creation_time_seconds", "id")).alias("first"))
    # A limited row_number: each task passes on only the first few solvers of a problem.
    place = F.row_number().over(Window.partitionBy("poll_id", *PAIR).orderBy("first"))
    holders = first.withColumn("place", place).where(F.col("place") <= places)
    none = F.lit(None).cast("int")
    gained = holders.select("poll_id", *PAIR, "handle", none.alias("old_rank"), F.col("place").alias("new_rank"))
    left = holders.where("next_poll is not null").select(
        F.col("next_poll").alias("poll_id"), *PAIR, "handle", F.col("place").alias("old_rank"), none.alias("new_rank")
    )
    both = gained.unionByName(left).groupBy("poll_id", *PAIR, "handle").agg(F.max("old_rank").alias("old_rank"), F.max("new_rank").alias("new_rank"))
    return both.where((F.col("poll_id") != STORED) & ~F.col("old_rank").eqNullSafe(F.col("new_rank")))
