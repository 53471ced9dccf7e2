"""Corrections of stored solves: accepts outside the official contest, and solves that the site took back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.scoring import DEFAULT_POLICY, ScoringPolicy, score_expr
from podium.operators import ranking as rk
from podium.operators import standings as st
from podium.schemas import SCORE
from podium.sources.responses import pick_call, usable

PROBLEM = ["contest_id", "problem_index"]

#: Why a result changed: judged anew as unsolved, its handle left the standings, or a place became free before it.
REJUDGED, REMOVED, RERANKED = "rejudged", "removed", "reranked"


def official_ranks(submissions: DataFrame, sightings: DataFrame) -> DataFrame:
    """Each first accept's rank among all solvers and among official contestants.

    A submission is unofficial once any of its ``sightings`` says so; without
    one, or without a participant type, it counts as official.
    """
    unofficial = sightings.where("participant_type <> 'CONTESTANT'").select(F.col("submission_id").alias("id")).distinct()
    official = rk.solve_ranks(submissions.join(unofficial, "id", "left_anti"))
    everyone = rk.solve_ranks(submissions).select(*rk.RESULT_KEY, F.col("solve_rank").alias("open_rank"))
    both = everyone.join(official.select(*rk.RESULT_KEY, F.col("solve_rank").alias("official_rank")), rk.RESULT_KEY, "left")
    return both.select(*PROBLEM, "handle", "open_rank", "official_rank")


def apply_official_ranks(results: DataFrame, ranks: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Solved results with their official rank, or with none and no bonus if only unofficial accepts back them."""
    joined = results.join(ranks.select(*rk.RESULT_KEY, "open_rank", "official_rank"), rk.RESULT_KEY, "left")
    ranked = F.coalesce("solved", F.lit(False)) & F.col("open_rank").isNotNull()
    new = {
        "solve_order": F.col("official_rank"),
        "solve_rank": F.col("official_rank"),
        "score": score_expr("problem_rating", F.col("official_rank"), "wrong_submissions", "solved", policy),
    }
    return joined.select(*[_replaced(c, ranked, new) for c in results.columns])


def _replaced(name: str, condition: Column, new: dict[str, Column]) -> Column:
    return F.when(condition, new[name]).otherwise(F.col(name)).alias(name) if name in new else F.col(name)


def latest_filled_standings(standings_calls: DataFrame) -> DataFrame:
    """Each contest's latest usable response with a contest object and at least one row."""
    calls = st.with_contest_id(usable(standings_calls)).where("result.contest is not null and size(result.rows) > 0")
    return pick_call(calls, ["contest_id"], latest=True)


def revoked_solves(results: DataFrame, latest: DataFrame) -> DataFrame:
    """``member, contest_id, problem_index, change`` of stored solves that the ``latest`` standings no longer show.

    ``member`` is the handle in lower case.  Results of contests without standings stay.
    """
    stored = results.where(F.coalesce("solved", F.lit(False)) | (F.col("score") != 0))
    stored = stored.select(F.lower("handle").alias("member"), *PROBLEM).distinct()
    rows = latest.select("contest_id", F.explode("result.rows").alias("row"))
    members = rows.select("contest_id", F.explode("row.party.members.handle").alias("handle"))
    members = members.select("contest_id", F.lower("handle").alias("member")).distinct().withColumn("is_member", F.lit(True))
    judged = st.flatten_standings(st.credited_rows(latest)).groupBy(F.col("handle").alias("member"), *PROBLEM)
    change = F.when(~F.col("still_solved"), REJUDGED).when(F.col("is_member").isNull(), REMOVED)
    return (
        stored.join(latest.select("contest_id"), "contest_id", "left_semi")
        .join(members, ["contest_id", "member"], "left")
        .join(judged.agg(F.bool_or("solved").alias("still_solved")), ["member", *PROBLEM], "left")
        .select("member", *PROBLEM, change.alias("change"))
        .where("change is not null")
    )


def without_withdrawn(submissions: DataFrame, revoked: DataFrame) -> DataFrame:
    """``submissions`` without all those behind revoked solves."""
    marked = submissions.withColumn("member", F.lower("handle"))
    return marked.join(revoked, ["member", *PROBLEM], "left_anti").select(*submissions.columns)


def withdraw_solves(results: DataFrame, revoked: DataFrame, remaining: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """``results`` and ``change``: revoked solves cleared, and the other solvers of their problems ranked anew.

    ``remaining`` are the submissions that were not withdrawn.
    """
    new = {
        "solved": F.lit(False),
        "score": F.lit(0).cast(SCORE),
        "verdict": F.lit(None).cast("string"),
        "solve_order": F.lit(None).cast("int"),
        "solve_rank": F.lit(None).cast("int"),
    }
    marked = results.withColumn("member", F.lower("handle")).join(revoked, ["member", *PROBLEM], "left")
    state = F.struct("solve_order", "solve_rank", "score")
    cleared = marked.select(*[_replaced(c, F.col("change").isNotNull(), new) for c in results.columns], "change", state.alias("before"))
    ranks = rk.solve_ranks(remaining.join(revoked, PROBLEM, "left_semi"))
    after = rk.apply_solve_ranks(cleared, ranks, policy)
    reranked = F.when(~F.col("before").eqNullSafe(state), RERANKED)
    return after.select(*results.columns, F.coalesce("change", reranked).alias("change"))
