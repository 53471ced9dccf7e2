"""Results that tracked handles lack in contests loaded before they were tracked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators import standings as st
from podium.sources.responses import pick_call, usable

PAIR = ["handle", "contest_id"]

#: What a handle's rated contest can be: results are stored, were found now, need a new response, or belong to another member.
STORED, LOADED, TO_FETCH, NOT_CREDITED = "already_stored", "loaded", "to_fetch", "not_credited"


def latest_standings(standings_calls: DataFrame) -> DataFrame:
    """Each contest's latest usable response that has a contest object."""
    calls = st.with_contest_id(usable(standings_calls)).where("result.contest is not null")
    return pick_call(calls, ["contest_id"], latest=True)


def landed_results(latest: DataFrame, roster: DataFrame) -> DataFrame:
    """Results of tracked handles in the ``latest`` standings; of several rows or positions the last counts."""
    credited = st.credited_rows(latest).join(roster.select("handle"), "handle", "left_semi")
    pairs = st.pair_results(credited, [*PAIR, "row_pos", "display_name"])
    values = ["problem_rating", "verdict", "wrong_submissions", "solved", "display_name"]
    picked = pairs.groupBy(*PAIR, "problem_index").agg(F.max_by(F.struct(*values), F.struct("row_pos", "pos")).alias("v"))
    return picked.select(*PAIR, "problem_index", "v.*")


def rated_contests(entries: DataFrame, results: DataFrame, latest: DataFrame, landed: DataFrame, roster: DataFrame) -> DataFrame:
    """``handle, contest_id, outcome`` of every contest in the tracked handles' rating histories."""

    def flag(df: DataFrame, name: str, *keys: str) -> DataFrame:
        return df.select(*keys).distinct().withColumn(name, F.lit(True))

    stored = results.select(F.lower("handle").alias("handle"), "contest_id")
    rated = entries.select(*PAIR).distinct().join(roster.select("handle"), "handle", "left_semi")
    marked = (
        rated.join(flag(stored, "is_stored", *PAIR), PAIR, "left")
        .join(flag(latest, "has_landed", "contest_id"), "contest_id", "left")
        .join(flag(landed, "is_credited", *PAIR), PAIR, "left")
    )
    outcome = F.when(F.col("is_stored"), STORED).when(F.col("has_landed").isNull(), TO_FETCH).when(F.col("is_credited"), LOADED)
    return marked.select(*PAIR, outcome.otherwise(NOT_CREDITED).alias("outcome"))


def catch_up_report(rated: DataFrame, roster: DataFrame) -> DataFrame:
    """How many rated contests each tracked handle has, by outcome; zeros for handles without any."""
    counts = rated.groupBy("handle").agg(
        F.count(F.lit(1)).alias("rated_contests"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in (STORED, LOADED, TO_FETCH, NOT_CREDITED)],
    )
    columns = ["rated_contests", STORED, LOADED, TO_FETCH, NOT_CREDITED]
    return roster.select("handle").join(counts, "handle", "left").select("handle", *[F.coalesce(c, F.lit(0)).alias(c) for c in columns])
