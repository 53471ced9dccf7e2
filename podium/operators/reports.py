"""Reports over landed batches and stored tables: ingest and scoring statistics,
run summaries, constraint audits, prediction tallies, feeds and phases."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium import schemas
from podium.functions.text import first_line
from podium.operators.sequence import sequence_number
from podium.session import utc_text
from podium.sources.responses import request_contest_id

ROSTER_SOURCE = "handles.txt"
LISTED_SOURCE = "contests.txt"
SUBMISSIONS_SOURCE = "submissions"
RANKS_SOURCE = "ranks"

# Phase names of the live contest's schedule.
PHASES = ["OPEN", "SET_B", "SET_C", "FREEZE", "CLOSE"]
# Values the run log's status column may hold.
LOG_STATUSES = ["success", "error"]

_STAT_COLUMNS = [
    "standings_rows",
    "matched_handles",
    "results_written",
    "pages_scanned",
    "submissions_ingested",
    "failed_responses",
]


def _stat_rows(df: DataFrame, **values: Column) -> DataFrame:
    cols = [values.get(c, F.lit(0)).cast("bigint").alias(c) for c in _STAT_COLUMNS]
    return df.select("contest_id", *cols)


def ingest_stats(
    contest_calls: DataFrame,
    first_standings: DataFrame,
    combined: DataFrame,
    accepted: DataFrame,
) -> DataFrame:
    """True per-contest counts for a landed batch (never running totals).

    ``contest_calls`` are the classified standings and status calls,
    ``first_standings`` each contest's earliest usable standings call,
    ``combined`` the merged standings results and ``accepted`` the accepted
    tracked submissions.  Every input is reduced to per-contest partial counts,
    so the final aggregation shuffles one row per contest and source.
    """
    calls = contest_calls.withColumn("contest_id", request_contest_id()).where(F.col("contest_id").isNotNull())
    call_counts = calls.groupBy("contest_id").agg(
        F.count_if(F.col("endpoint") == "contest.status").alias("pages"),
        F.count_if(F.col("outcome") != "ok").alias("failed"),
    )
    parts = [
        _stat_rows(call_counts, pages_scanned=F.col("pages"), failed_responses=F.col("failed")),
        _stat_rows(
            first_standings,
            standings_rows=F.coalesce(F.size("result.rows"), F.lit(0)),
        ),
        _stat_rows(
            combined.groupBy("contest_id").agg(
                F.count_distinct("handle").alias("h"), F.count(F.lit(1)).alias("r")
            ),
            matched_handles=F.col("h"),
            results_written=F.col("r"),
        ),
        _stat_rows(accepted.groupBy("contest_id").agg(F.count(F.lit(1)).alias("s")), submissions_ingested=F.col("s")),
    ]
    union = reduce(DataFrame.unionByName, parts)
    known = call_counts.select("contest_id")
    totals = union.groupBy("contest_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in _STAT_COLUMNS])
    return totals.join(known, "contest_id", "left_semi")


def scoring_stats(compared: DataFrame) -> DataFrame:
    """One-row comparison of results before and after a scoring pass.

    ``compared`` holds the after-state columns plus ``_old_score``,
    ``_old_rank`` and ``_old_wrong`` carried through the pass, so no self-join
    on the result key is needed.
    """
    backfilled = F.coalesce(F.col("solved"), F.lit(False)) & (F.col("_old_score") == 0) & (F.col("score") != 0)
    return compared.agg(
        F.count_if(backfilled).alias("backfilled"),
        F.coalesce(F.sum(F.when(backfilled, F.col("score"))), F.lit(0)).cast(schemas.TOTAL).alias("backfilled_points"),
        F.count_if(~F.col("_old_rank").eqNullSafe(F.col("solve_rank"))).alias("ranked"),
        F.count_if(~F.col("_old_score").eqNullSafe(F.col("score"))).alias("rescored"),
        F.count_if(~F.col("_old_wrong").eqNullSafe(F.col("wrong_submissions"))).alias("attempts_changed"),
    )


def run_summary(log: DataFrame) -> DataFrame:
    """Totals per run; status ``error`` when any standings path (any source but
    ``submissions``, NULL and empty included) failed."""
    standings = F.col("source").isin(ROSTER_SOURCE, LISTED_SOURCE)
    subs = F.col("source") == SUBMISSIONS_SOURCE
    non_sub = F.coalesce(F.col("source"), F.lit("")) != SUBMISSIONS_SOURCE
    failed_standings = F.bool_or(non_sub & (F.col("status") == "error"))
    return log.groupBy("poll_id").agg(
        F.min("run_at").alias("run_at"),
        F.coalesce(F.sum(F.when(standings, F.col("contests_processed"))), F.lit(0)).cast("bigint").alias(
            "standings_processed"
        ),
        F.coalesce(F.sum(F.when(subs, F.col("contests_processed"))), F.lit(0)).cast("bigint").alias(
            "submissions_processed"
        ),
        F.count(F.lit(1)).alias("paths"),
        F.when(F.coalesce(failed_standings, F.lit(False)), F.lit("error")).otherwise(F.lit("success")).alias("status"),
    )


def _rule(table: str, rule: str, violations: DataFrame) -> DataFrame:
    """A one-row frame: ``violations`` must be a single-row, single-column aggregate."""
    return violations.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.coalesce(F.col(violations.columns[0]), F.lit(0)).cast("bigint").alias("violations"),
    )


def _dup_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.sum(F.when(F.col("_n") > 1, F.col("_n"))).alias("v"))


def _null_rows(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.count_if(F.col(col).isNull()).alias("v"))


def _orphans(df: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    return df.join(parent.select(key), key, "left_anti").agg(F.count(F.lit(1)).alias("v"))


def _outside(df: DataFrame, col: str, allowed: list[str]) -> DataFrame:
    c = F.col(col)
    return df.agg(F.count_if(c.isNull() | ~c.isin(*allowed)).alias("v"))


def audit_constraints(t: dict[str, DataFrame]) -> DataFrame:
    """Violation counts of the stored schema's rules, one row per (table, rule), zeros included."""
    rules = [
        _rule("users", "pk(handle)", _dup_rows(t["users"], ["handle"])),
        _rule("users", "notnull(created_at)", _null_rows(t["users"], "created_at")),
        _rule("contests", "pk(contest_id)", _dup_rows(t["contests"], ["contest_id"])),
        _rule(
            "problem_results",
            "pk(handle,contest_id,problem_index)",
            _dup_rows(t["problem_results"], ["handle", "contest_id", "problem_index"]),
        ),
        _rule("problem_results", "fk_user", _orphans(t["problem_results"], t["users"], "handle")),
        _rule("problem_results", "fk_contest", _orphans(t["problem_results"], t["contests"], "contest_id")),
        _rule("problem_results", "notnull(score)", _null_rows(t["problem_results"], "score")),
        _rule("submissions", "pk(id)", _dup_rows(t["submissions"], ["id"])),
        _rule("submissions", "fk_user", _orphans(t["submissions"], t["users"], "handle")),
        _rule("submissions", "fk_contest", _orphans(t["submissions"], t["contests"], "contest_id")),
        _rule("leaderboard_snapshots", "fk_user", _orphans(t["leaderboard_snapshots"], t["users"], "handle")),
        _rule("fetch_log", "status_enum", _outside(t["fetch_log"], "status", LOG_STATUSES)),
        _rule("contest_schedule", "phase_enum", _outside(t["contest_schedule"], "phase", PHASES)),
    ]
    return reduce(DataFrame.unionByName, rules)


def prediction_tallies(predictions: DataFrame) -> DataFrame:
    """One row per prediction option with its votes, the question total and the share.

    The total is computed inside each row with ``aggregate`` before the
    explode, so no shuffle is needed.
    """
    total = F.aggregate("options", F.lit(0).cast("bigint"), lambda acc, o: acc + F.coalesce(o["votes"], F.lit(0)))
    rows = predictions.select(
        "question", "closed", "sort_order", total.alias("question_total"), F.posexplode("options").alias("option_pos", "o")
    )
    votes = F.col("o.votes")
    share = F.when(votes.isNotNull() & (F.col("question_total") != 0), F.try_divide(votes, F.col("question_total")))
    return rows.select(
        "question",
        F.col("option_pos").cast("int").alias("option_pos"),
        F.col("o.label").alias("label"),
        votes.alias("votes"),
        "question_total",
        share.cast("double").alias("share"),
        "closed",
        "sort_order",
    )


def recent_runs(log: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` log rows formatted for display (a top-k, planned as TakeOrderedAndProject)."""
    spark = log.sparkSession
    order = [F.col("run_at").desc(), F.col("source").asc_nulls_last(), F.col("poll_id").desc()]
    top = log.orderBy(*order).limit(n)
    # At most n rows remain, so a single-partition numbering window is bounded.
    w = Window.partitionBy().orderBy(*order)
    src = F.col("source")
    return top.select(
        F.row_number().over(w).cast("int").alias("pos"),
        utc_text(spark, F.col("run_at"), "yyyy-MM-dd HH:mm:ss").alias("run_at_text"),
        "status",
        F.when(src.isNull() | (src == ""), F.lit("-")).otherwise(src).alias("source"),
        "contests_processed",
        first_line("error", 60).alias("error_head"),
    )


def announcement_feed(announcements: DataFrame) -> DataFrame:
    """Ticker order: pinned first, then newest first, then body (binary order)."""
    order = [
        F.col("pinned").desc_nulls_last(),
        F.col("created_at").desc_nulls_last(),
        F.col("body").asc_nulls_last(),
    ]
    numbered = sequence_number(announcements, order, name="pos")
    return numbered.select(F.col("pos").cast("bigint").alias("pos"), "body", "pinned", "created_at")


def phase_intervals(schedule: DataFrame) -> DataFrame:
    """Half-open phase intervals ``[start, next)`` from the schedule boundaries.

    Boundaries sharing an instant resolve to the larger phase name.  A leading
    interval with NULL start and phase covers times before the first boundary;
    the last interval has a NULL end.
    """
    per_instant = schedule.groupBy("at_time").agg(F.max("phase").alias("phase"))
    w = Window.partitionBy().orderBy("at_time")
    intervals = per_instant.select(
        F.col("at_time").alias("start"), "phase", F.lead("at_time").over(w).alias("next")
    )
    head = per_instant.agg(F.min("at_time").alias("next")).select(
        F.lit(None).cast("timestamp").alias("start"), F.lit(None).cast("string").alias("phase"), "next"
    )
    return intervals.unionByName(head)


def _in_interval(t: Column) -> Column:
    return (F.col("start").isNull() | (t >= F.col("start"))) & (F.col("next").isNull() | (t < F.col("next")))


def _day(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("bigint")


def _bucketed_phase_join(t: DataFrame, intervals: DataFrame) -> DataFrame:
    """Range join without broadcasting the schedule: equi-join on the UTC day.

    Each closed interval is repeated once per day it touches, so a time meets
    only the intervals of its own day.  The two open-ended intervals (before
    the first boundary, from the last one on) are at most two rows and are
    broadcast.
    """
    closed = intervals.where(F.col("start").isNotNull() & F.col("next").isNotNull())
    spans = closed.withColumn("_day", F.explode(F.sequence(_day(F.col("start")), _day(F.col("next")))))
    inner = t.withColumn("_day", _day(F.col("t"))).join(spans, ["_day"]).where(_in_interval(F.col("t")))
    open_ended = intervals.where(F.col("start").isNull() | F.col("next").isNull())
    edges = t.join(F.broadcast(open_ended), _in_interval(F.col("t")))
    cols = ["t", "start", "phase", "next"]
    return inner.select(*cols).unionByName(edges.select(*cols))


def current_phase(times: DataFrame, schedule: DataFrame, max_broadcast: int = 10_000) -> DataFrame:
    """Phase in force and whole seconds to the next boundary for every distinct time ``t``.

    The interval table has one row per schedule instant.  It is broadcast only
    after its size is checked against ``max_broadcast``; a larger schedule is
    range-joined through day buckets instead.
    """
    intervals = phase_intervals(schedule)
    t = times.select(F.col("t")).distinct()
    if intervals.count() <= max_broadcast:
        joined = t.join(F.broadcast(intervals), _in_interval(F.col("t")), "left")
    else:
        joined = _bucketed_phase_join(t, intervals)
    seconds = F.expr("(unix_micros(next) - unix_micros(t)) div 1000000")
    return joined.select("t", "phase", seconds.cast("bigint").alias("seconds_to_next"))


def contest_problem_stats(results: DataFrame, submissions: DataFrame, top_places: int = 3) -> DataFrame:
    """Per contest problem: attempts, solves, bonus holders, points and the first tracked solver.

    Both sides are plain aggregations (partial on the map side, so a problem
    holding a large share of all rows is combined before the shuffle); the
    first solver is the ``min_by`` of (time, id) over stored accepts, the
    same order that gives solve rank 1.
    """
    solved = F.coalesce(F.col("solved"), F.lit(False))
    per_problem = results.groupBy("contest_id", "problem_index").agg(
        F.count_if(solved | (F.col("wrong_submissions") > 0)).alias("attempted"),
        F.count_if(solved).alias("solved"),
        F.count_if(solved & F.col("solve_order").between(1, top_places)).alias("bonus_holders"),
        F.avg(F.when(solved, F.col("wrong_submissions"))).alias("avg_wrong_when_solved"),
        F.coalesce(F.sum("score"), F.lit(0)).cast(schemas.TOTAL).alias("total_points"),
    )
    first = submissions.groupBy("contest_id", "problem_index").agg(
        F.min_by(F.struct("handle", "creation_time_seconds"), F.struct("creation_time_seconds", "id")).alias("_f"),
        F.count_distinct("handle").alias("accepted_handles"),
    )
    joined = per_problem.join(first, ["contest_id", "problem_index"], "left")
    return joined.select(
        "contest_id",
        "problem_index",
        "attempted",
        "solved",
        F.try_divide(F.col("solved").cast("double"), F.col("attempted").cast("double")).alias("solve_rate"),
        "avg_wrong_when_solved",
        "bonus_holders",
        "total_points",
        F.coalesce(F.col("accepted_handles"), F.lit(0)).cast("bigint").alias("accepted_handles"),
        F.col("_f.handle").alias("first_solver"),
        F.col("_f.creation_time_seconds").alias("first_solve_seconds"),
    )
