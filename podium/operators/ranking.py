"""Solve ranks, scoring passes over stored results, and the leaderboard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.scoring import DEFAULT_POLICY, ScoringPolicy, score_expr
from podium.operators.sequence import sequence_number
from podium.schemas import TOTAL

RESULT_KEY = ["handle", "contest_id", "problem_index"]
PROBLEM_RESULT_COLUMNS = [
    "handle",
    "contest_id",
    "problem_index",
    "problem_rating",
    "verdict",
    "wrong_submissions",
    "solved",
    "solve_order",
    "solve_rank",
    "score",
    "computed_at",
]


def solve_ranks(submissions: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Number each tracked user's first accept per contest problem by time, then id.

    The first accept per (handle, contest, problem) is a partial aggregate;
    numbering uses :func:`sequence_number`, so a problem with a huge number of
    solvers is still ranked by many tasks.  Ranks in a problem are exactly 1..n.
    With ``per``, each group of submissions is ranked alone.
    """
    first = submissions.groupBy(*per, "handle", "contest_id", "problem_index").agg(
        F.min(F.struct("creation_time_seconds", "id")).alias("_first")
    )
    first = first.select(
        *per,
        "contest_id",
        "problem_index",
        "handle",
        F.col("_first.id").alias("submission_id"),
        F.col("_first.creation_time_seconds").alias("creation_time_seconds"),
    )
    order = [F.col("creation_time_seconds").asc_nulls_first(), F.col("submission_id").asc_nulls_first()]
    return sequence_number(first, order, partition_by=[*per, "contest_id", "problem_index"], name="solve_rank")


def solve_milestones(submissions: DataFrame) -> DataFrame:
    """When each handle reached its first, second, ... solve, and in which place among all that got as far.

    A solve is a handle's first accept of a contest problem.  Both numberings
    follow accept time, then submission id, and run from 1 without gaps.
    """
    key = ["handle", "contest_id", "problem_index"]
    solves = submissions.groupBy(*key).agg(F.min(F.struct("creation_time_seconds", "id")).alias("first"))
    solves = solves.select("handle", "first.creation_time_seconds", F.col("first.id").alias("submission_id"))
    order = [F.col("creation_time_seconds").asc_nulls_first(), F.col("submission_id").asc_nulls_first()]
    counted = sequence_number(solves, order, partition_by=["handle"], name="n_solves")
    placed = sequence_number(counted, [*order, F.col("handle").asc_nulls_first()], partition_by=["n_solves"], name="place")
    reached_at = F.timestamp_seconds("creation_time_seconds").alias("reached_at")
    return placed.select("handle", "n_solves", "submission_id", reached_at, "place")


def score_results(results: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """The policy score of every stored result (no shuffle)."""
    return results.select(
        *RESULT_KEY,
        score_expr("problem_rating", "solve_order", "wrong_submissions", "solved", policy).alias("new_score"),
    )


def backfill_scores(results: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Score solved rows still at zero; every other row keeps its score."""
    pending = F.coalesce(F.col("solved"), F.lit(False)) & (F.col("score") == 0)
    new = score_expr("problem_rating", "solve_order", "wrong_submissions", "solved", policy)
    return results.withColumn("score", F.when(pending, new).otherwise(F.col("score")))


def rescore_table(results: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every stored result with its score recomputed under ``policy`` (unsolved rows get 0)."""
    new = score_expr("problem_rating", "solve_order", "wrong_submissions", "solved", policy)
    return results.withColumn("score", new)


def rescore_all(results: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Old score, new policy score and their difference for every stored result."""
    new = score_expr("problem_rating", "solve_order", "wrong_submissions", "solved", policy)
    return results.select(
        *RESULT_KEY,
        F.col("score").alias("old_score"),
        new.alias("new_score"),
    ).withColumn("delta", F.col("new_score") - F.col("old_score"))


def apply_solve_ranks(results: DataFrame, ranks: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Write ranks into solved results and rescore them with their stored wrong counts.

    Ranking happens before matching, so a submitter without a solved row still
    uses up a rank.  Other rows keep every column; ``computed_at`` never changes.
    """
    r = ranks.select(*RESULT_KEY, F.col("solve_rank").alias("_rank"))
    joined = results.join(r, RESULT_KEY, "left")
    hit = F.coalesce(F.col("solved"), F.lit(False)) & F.col("_rank").isNotNull()
    rescored = score_expr("problem_rating", F.col("_rank"), "wrong_submissions", "solved", policy)
    return joined.select(
        *[
            F.when(hit, F.col("_rank")).otherwise(F.col(c)).alias(c)
            if c in ("solve_rank", "solve_order")
            else F.when(hit, rescored).otherwise(F.col("score")).alias(c)
            if c == "score"
            else F.col(c)
            for c in PROBLEM_RESULT_COLUMNS
        ],
        *_extra(results),
    )


def _extra(results: DataFrame) -> list[str]:
    """Caller columns carried through a scoring pass (for before/after comparisons)."""
    return [c for c in results.columns if c not in PROBLEM_RESULT_COLUMNS]


def _flag(df: DataFrame, cols: list[str], name: str) -> DataFrame:
    return df.select(*cols).distinct().withColumn(name, F.lit(True))


def refresh_attempts(
    results: DataFrame,
    counts: DataFrame,
    fetched_contests: DataFrame,
    touched: DataFrame,
    policy: ScoringPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Refresh wrong counts of solved results in touched problems and rescore them.

    Only contests with a usable standings response are refreshed; a handle
    absent from those standings gets 0.  The score uses ``solve_rank`` as order;
    solved, rating, verdict, ranks and ``computed_at`` never change here.
    """
    joined = (
        results.join(_flag(touched, ["contest_id", "problem_index"], "_touched"), ["contest_id", "problem_index"], "left")
        .join(_flag(fetched_contests, ["contest_id"], "_fetched"), ["contest_id"], "left")
        .join(
            counts.select(*RESULT_KEY, F.col("wrong_submissions").alias("_fresh_wrong")),
            RESULT_KEY,
            "left",
        )
    )
    target = (
        F.coalesce(F.col("solved"), F.lit(False))
        & F.coalesce(F.col("_touched"), F.lit(False))
        & F.coalesce(F.col("_fetched"), F.lit(False))
    )
    fresh = F.coalesce(F.col("_fresh_wrong"), F.lit(0)).cast("int")
    rescored = score_expr("problem_rating", "solve_rank", fresh, "solved", policy)
    return joined.select(
        *[
            F.when(target, fresh).otherwise(F.col(c)).alias(c)
            if c == "wrong_submissions"
            else F.when(target, rescored).otherwise(F.col(c)).alias(c)
            if c == "score"
            else F.col(c)
            for c in PROBLEM_RESULT_COLUMNS
        ],
        *_extra(results),
    )


def leaderboard(users: DataFrame, results: DataFrame) -> DataFrame:
    """Total score and solved count per stored user; users without results get 0 and 0.

    Results are aggregated per handle before the join (partial aggregation on
    the map side), so only one row per handle reaches the join.  The sum does
    not check ``solved``; result rows of unknown handles are ignored.
    """
    totals = results.groupBy("handle").agg(
        F.sum("score").alias("_total"),
        F.count_if(F.coalesce(F.col("solved"), F.lit(False))).alias("_solved"),
    )
    joined = users.select("handle", "display_name").join(totals, "handle", "left")
    return joined.select(
        "handle",
        "display_name",
        F.coalesce(F.col("_total"), F.lit(0)).cast(TOTAL).alias("total_score"),
        F.coalesce(F.col("_solved"), F.lit(0)).cast("bigint").alias("problems_solved"),
    )


def board_order() -> list[Column]:
    return [F.col("total_score").desc_nulls_last(), F.col("handle").asc_nulls_last()]


def leaderboard_ranks(board: DataFrame) -> DataFrame:
    """Distinct global ranks 1..n by total descending, ties by handle (binary order).

    Numbered with :func:`sequence_number`: range partitions on (total, handle)
    split even a board where most users sit at 0, instead of one global window.
    """
    return sequence_number(board, board_order(), name="rank")
