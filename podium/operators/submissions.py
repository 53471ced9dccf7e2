"""Submission pages: the paging stop rule, accepted tracked submissions, touched problems."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.sources.responses import request_contest_id, status_elements

DEFAULT_LOOKBACK_SECONDS = 1200


def page_summaries(status_calls: DataFrame) -> DataFrame:
    """One row per status call with its outcome, row count and oldest creation time."""
    times = F.transform("result", lambda s: F.coalesce(s["creationTimeSeconds"], F.lit(0)))
    return status_calls.select(
        "poll_id",
        request_contest_id().alias("contest_id"),
        "page_no",
        "fetched_at",
        "outcome",
        F.coalesce(F.size("result"), F.lit(0)).cast("int").alias("n_rows"),
        F.array_min(times).cast("bigint").alias("min_creation"),
    )


def walked_pages(status_calls: DataFrame, lookback_seconds: int = DEFAULT_LOOKBACK_SECONDS) -> DataFrame:
    """Pages up to the end of each (poll, contest) run, in page order; ``is_kept`` is false for one that gave nothing.

    ``cutoff`` is the poll's earliest status-call time minus ``lookback_seconds``.
    A failed, malformed or empty page ends the run and is not kept; a kept page
    whose oldest submission is strictly before the cutoff ends the run after
    itself, old rows included.  The run window holds one run's pages, which the
    stop rule keeps short.
    """
    pages = page_summaries(status_calls)
    poll_start = pages.groupBy("poll_id").agg(F.min("fetched_at").alias("_poll_start"))
    pages = pages.join(poll_start, "poll_id")
    cutoff = F.unix_seconds("_poll_start") - F.lit(lookback_seconds)
    good = (F.col("outcome") == "ok") & (F.col("n_rows") > 0)
    ends_run = ~good | (F.col("min_creation") < cutoff)
    run = Window.partitionBy("poll_id", "contest_id").orderBy("page_no", "fetched_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocked = F.coalesce(F.max(ends_run.cast("int")).over(run), F.lit(0)) == 1
    return (
        pages.withColumn("_blocked", blocked)
        .where(~F.col("_blocked"))
        .select("poll_id", "contest_id", "page_no", "fetched_at", "outcome", "n_rows", "min_creation", good.alias("is_kept"))
    )


def recent_pages(status_calls: DataFrame, lookback_seconds: int = DEFAULT_LOOKBACK_SECONDS) -> DataFrame:
    """Pages kept by the paging stop rule; see :func:`walked_pages`."""
    kept = walked_pages(status_calls, lookback_seconds).where("is_kept")
    return kept.select("poll_id", "contest_id", "page_no", "fetched_at", "n_rows", "min_creation")


def accepted_sightings(status_calls: DataFrame, roster: DataFrame) -> DataFrame:
    """Every sighting of an accepted submission by a tracked lead member."""
    elems = status_elements(status_calls)
    return (
        elems.where((F.col("verdict") == "OK") & F.col("lead_handle").isNotNull())
        .withColumn("handle", F.lower("lead_handle"))
        .join(roster.select("handle"), "handle", "left_semi")
    )


def accepted_submissions(sightings: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """One row per accepted submission id (and ``per`` group), taken from its earliest sighting.

    Overlapping polls list the same submission again and again; the
    aggregation combines repeats map-side before the shuffle on ``id``.
    """
    order = F.struct("fetched_at", "poll_id", "page_no", "pos")
    picked = sightings.groupBy(*per, F.col("submission_id").alias("id")).agg(
        F.min_by(
            F.struct("handle", "contest_id", "problem_index", "creation_time_seconds", "fetched_at", "lead_handle"),
            order,
        ).alias("v")
    )
    return picked.select(
        *per,
        "id",
        "v.handle",
        "v.contest_id",
        "v.problem_index",
        "v.creation_time_seconds",
        F.col("v.fetched_at").alias("first_fetched_at"),
        F.col("v.lead_handle").alias("display_name"),
    )


ACCEPTED_COLUMNS = ["id", "handle", "contest_id", "problem_index", "creation_time_seconds", "first_fetched_at"]


def kept_page_calls(status_calls: DataFrame, lookback_seconds: int = DEFAULT_LOOKBACK_SECONDS) -> DataFrame:
    """The status calls whose pages the stop rule keeps."""
    kept = recent_pages(status_calls, lookback_seconds).select("poll_id", "contest_id", "page_no", "fetched_at")
    calls = status_calls.withColumn("contest_id", request_contest_id())
    return calls.join(kept, ["poll_id", "contest_id", "page_no", "fetched_at"], "left_semi").drop("contest_id")


def affected_problems(accepted: DataFrame) -> DataFrame:
    """Distinct (contest, problem) touched by accepted submissions, with their count."""
    return accepted.groupBy("contest_id", "problem_index").agg(F.count_distinct("id").alias("n_accepts"))


def affected_results(results: DataFrame, touched: DataFrame) -> DataFrame:
    """Stored results of the touched (contest, problem) pairs, whatever their handle or age."""
    return results.join(touched.select("contest_id", "problem_index"), ["contest_id", "problem_index"], "left_semi")


def submission_coverage(status_calls: DataFrame) -> DataFrame:
    """Stretches of each contest's submission feed that runs have read without a gap.

    A run covers all ids from the smallest to the largest on its kept pages, and
    also all smaller ones if it walked on to an empty page.  Runs that leave
    no id between them belong to one stretch.  ``gap_after_id`` is the last id of the stretch below:
    submissions between it and ``first_id`` may never have been read.
    """
    run = ["poll_id", "contest_id"]
    to_the_end = (F.col("outcome") == "ok") & (F.col("n_rows") == 0)
    ends = walked_pages(status_calls).groupBy(*run).agg(F.bool_or(to_the_end).alias("has_all_before"))
    listed = status_elements(kept_page_calls(status_calls)).where("submission_id is not null").select(*run, "submission_id")
    runs = listed.groupBy(*run).agg(F.min("submission_id").alias("low"), F.max("submission_id").alias("high")).join(ends, run)
    runs = runs.withColumn("low", F.when(~F.col("has_all_before"), F.col("low")))  # NULL: from the first id on, sorted first
    order = Window.partitionBy("contest_id").orderBy("low", "high", "poll_id")
    read_to = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("is_first", F.coalesce(F.col("low") > read_to + 1, F.lit(False)).cast("int"))
    runs = runs.withColumn("stretch", F.sum("is_first").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    counted = runs.groupBy("contest_id", "stretch").agg(F.count(F.lit(1)).alias("n_runs"))
    ids = listed.join(runs.select(*run, "stretch"), run).select("contest_id", "stretch", "submission_id").distinct()
    stretches = ids.groupBy("contest_id", "stretch").agg(
        F.min("submission_id").alias("first_id"), F.max("submission_id").alias("last_id"), F.count(F.lit(1)).alias("n_submissions")
    )
    below = F.lag("last_id").over(Window.partitionBy("contest_id").orderBy("stretch"))
    return stretches.join(counted, ["contest_id", "stretch"]).select(
        "contest_id", "first_id", "last_id", "n_runs", "n_submissions", below.alias("gap_after_id")
    )
