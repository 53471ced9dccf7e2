"""Users and contests: roster filtering, contest discovery, new keys, key resolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.sequence import sequence_number
from podium.sources.responses import pick_call, rating_entries, usable


def filter_roster(df: DataFrame, roster: DataFrame | None) -> DataFrame:
    """Keep rows whose ``handle`` is tracked; ``None`` keeps everyone, an empty roster no one."""
    if roster is None:
        return df
    return df.join(roster.select("handle"), "handle", "left_semi").select(*df.columns)


def discover_contests(rating_calls: DataFrame, roster: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Distinct contests in the tracked handles' rating histories.

    Each roster handle contributes its earliest usable ``user.rating`` call only;
    the name comes from the first entry in (roster line, entry position) order.
    With ``per``, such as ``["poll_id"]``, each group of calls is treated alone.
    """
    calls = usable(rating_calls).withColumn("_handle", F.lower("request_key"))
    calls = calls.join(roster.select(F.col("handle").alias("_handle")), "_handle", "left_semi")
    first = pick_call(calls, [*per, "_handle"])
    entries = rating_entries(first).join(roster.select("handle", "first_line"), "handle")
    return entries.groupBy(*per, "contest_id").agg(
        F.min_by("contest_name", F.struct("first_line", "entry_pos")).alias("contest_name")
    )


def new_contests(discovered: DataFrame, contests: DataFrame) -> DataFrame:
    """Discovered contests that are not stored yet."""
    return discovered.join(contests.select("contest_id"), "contest_id", "left_anti")


def standings_sightings(credited: DataFrame, roster: DataFrame, listed: DataFrame) -> DataFrame:
    """Handles credited in standings: everyone in listed contests, tracked handles elsewhere."""
    listed_ids = listed.select("contest_id").distinct().withColumn("_listed", F.lit(True))
    marked = credited.join(listed_ids, "contest_id", "left")
    tracked = marked.join(roster.select("handle").withColumn("_tracked", F.lit(True)), "handle", "left")
    return tracked.where(F.coalesce("_listed", F.lit(False)) | F.coalesce("_tracked", F.lit(False))).select(
        "handle",
        "display_name",
        "fetched_at",
        "poll_id",
        F.col("row_pos").cast("bigint").alias("pos1"),
        F.lit(0).cast("bigint").alias("pos2"),
    )


def submission_sightings(sightings: DataFrame) -> DataFrame:
    """Handles seen as lead members of accepted tracked submissions."""
    return sightings.select(
        "handle",
        F.col("lead_handle").alias("display_name"),
        "fetched_at",
        "poll_id",
        F.col("page_no").cast("bigint").alias("pos1"),
        F.col("pos").cast("bigint").alias("pos2"),
    )


def first_spellings(sightings: DataFrame) -> DataFrame:
    """One row per handle with the spelling of its earliest sighting."""
    return sightings.groupBy("handle").agg(
        F.min_by("display_name", F.struct("fetched_at", "poll_id", "pos1", "pos2")).alias("display_name")
    )


def new_users(seen: DataFrame, users: DataFrame) -> DataFrame:
    """Seen handles not stored yet; being on the roster alone creates no user."""
    return seen.join(users.select("handle"), "handle", "left_anti")


def resolve_dimensions(accepted: DataFrame, users: DataFrame, contests: DataFrame) -> DataFrame:
    """Accepted submissions with user and contest attributes; unknown keys dropped."""
    return (
        accepted.join(users.select("handle", "display_name"), "handle")
        .join(contests.select("contest_id", F.col("name").alias("contest_name")), "contest_id")
        .select(
            "id",
            "handle",
            "display_name",
            "contest_id",
            "contest_name",
            "problem_index",
            "creation_time_seconds",
        )
    )


def contest_universe(stored: DataFrame, discovered: DataFrame, listed: DataFrame) -> DataFrame:
    """Distinct union of stored, discovered and listed contest ids, numbered in id order."""
    flags = ["in_stored", "in_discovered", "in_listed"]

    def tagged(df: DataFrame, flag: str) -> DataFrame:
        return df.select("contest_id", *[F.lit(f == flag).alias(f) for f in flags])

    union = (
        tagged(stored, "in_stored")
        .unionByName(tagged(discovered, "in_discovered"))
        .unionByName(tagged(listed, "in_listed"))
        .where(F.col("contest_id").isNotNull())
    )
    merged = union.groupBy("contest_id").agg(*[F.bool_or(f).alias(f) for f in flags])
    numbered = sequence_number(merged, [F.col("contest_id").asc()], name="pos")
    return numbered.select("contest_id", F.col("pos").cast("bigint").alias("pos"), *flags)
