"""Contest standings: crediting rows, pairing results with problems, attempt counts.

A standings response is one large nested document: ``problems[]`` and
``rows[].problemResults[]`` aligned by position.  Rows are exploded once;
the short ``problems`` array rides along with each row so results pair with
their problem inside the same task (no join, no shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.sources.responses import pick_call, request_contest_id, usable

ROSTER_PATH = "roster"
LISTED_PATH = "listed"


def with_contest_id(calls: DataFrame) -> DataFrame:
    return calls.withColumn("contest_id", request_contest_id())


def credited_rows(standings_calls: DataFrame, require_contest: bool = True) -> DataFrame:
    """Standings rows of usable calls credited to their first member.

    Keeps rows whose ``party.members`` is non-empty and whose first member has a
    non-empty handle; ``handle`` is lowercased, ``display_name`` keeps the
    spelling.  ``problems`` and ``results`` are carried for pairing.
    """
    calls = usable(standings_calls)
    if require_contest:
        calls = calls.where(F.col("result.contest").isNotNull())
    rows = calls.select(
        "poll_id",
        "fetched_at",
        request_contest_id().alias("contest_id"),
        F.col("result.problems").alias("problems"),
        F.posexplode("result.rows").alias("row_pos", "row"),
    )
    members = F.col("row.party.members")
    lead = F.get(members, 0)["handle"]
    return rows.where(lead.isNotNull() & (lead != "")).select(
        "poll_id",
        "fetched_at",
        "contest_id",
        F.col("row_pos").cast("int").alias("row_pos"),
        F.lower(lead).alias("handle"),
        lead.alias("display_name"),
        F.size(members).cast("int").alias("n_members"),
        "problems",
        F.col("row.problemResults").alias("results"),
    )


LEAD_MEMBER_COLUMNS = ["poll_id", "fetched_at", "contest_id", "row_pos", "handle", "display_name", "n_members"]


def lead_members(standings_calls: DataFrame) -> DataFrame:
    """One row per credited standings row of every usable call with a contest object."""
    return credited_rows(standings_calls).select(*LEAD_MEMBER_COLUMNS)


def _pairs(problems: Column, results: Column) -> Column:
    """Results zipped with their problems, cut to the shorter array."""
    n = F.least(F.coalesce(F.size(problems), F.lit(0)), F.coalesce(F.size(results), F.lit(0)))
    zipped = F.zip_with(
        problems,
        results,
        lambda p, r: F.struct(
            p["index"].alias("problem_index"),
            p["rating"].alias("problem_rating"),
            r["points"].alias("points"),
            r["rejectedAttemptCount"].alias("rejected"),
        ),
    )
    return F.slice(zipped, 1, n)


def pair_results(credited: DataFrame, keep: list[str]) -> DataFrame:
    """Explode credited rows into one row per (row, position) pairing."""
    exploded = credited.select(*keep, F.posexplode(_pairs(F.col("problems"), F.col("results"))).alias("pos", "pr"))
    points = F.coalesce(F.col("pr.points"), F.lit(0.0))
    solved = points > 0
    return exploded.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        F.col("pr.problem_index").alias("problem_index"),
        F.col("pr.problem_rating").alias("problem_rating"),
        points.alias("points"),
        solved.alias("solved"),
        F.when(solved, F.lit("OK")).alias("verdict"),
        F.coalesce(F.col("pr.rejected"), F.lit(0)).cast("int").alias("wrong_submissions"),
    )


FLAT_COLUMNS = [
    "poll_id",
    "fetched_at",
    "contest_id",
    "row_pos",
    "handle",
    "problem_index",
    "problem_rating",
    "points",
    "solved",
    "verdict",
    "wrong_submissions",
]


def flatten_standings(credited: DataFrame) -> DataFrame:
    """Per-problem result rows of credited standings rows, paired by position.

    Surplus results beyond the problems are dropped; missing results add no
    rows.  Absent or null points count as 0, so ``solved = points > 0``.
    """
    keep = ["poll_id", "fetched_at", "contest_id", "row_pos", "handle"]
    return pair_results(credited, keep).select(*FLAT_COLUMNS)


def earliest_usable(standings_calls: DataFrame, contest_ids: DataFrame | None = None, per: Sequence[str] = ()) -> DataFrame:
    """Each contest's earliest usable standings call (``fetched_at``, then ``poll_id``), for each ``per`` group of calls."""
    calls = with_contest_id(usable(standings_calls))
    if contest_ids is not None:
        calls = calls.join(contest_ids.select(*per, "contest_id").distinct(), [*per, "contest_id"], "left_semi")
    return pick_call(calls, [*per, "contest_id"])


def latest_usable(standings_calls: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Each contest's latest usable standings call (``fetched_at``, then ``poll_id``), for each ``per`` group of calls."""
    return pick_call(with_contest_id(usable(standings_calls)), [*per, "contest_id"], latest=True)


def contest_dimension(standings_calls: DataFrame, fallback_names: DataFrame | None, per: Sequence[str] = ()) -> DataFrame:
    """Contest rows from each contest's earliest standings header.

    ``name`` is the header's non-empty name, else the fallback (discovered) name,
    else ``''``; absent start and duration become 0 (start 1970-01-01).
    With ``per``, each group of calls gives contest rows of its own.
    """
    calls = with_contest_id(usable(standings_calls)).where(F.col("result.contest").isNotNull())
    first = pick_call(calls, [*per, "contest_id"]).select(
        *per,
        "contest_id",
        F.col("result.contest.name").alias("header_name"),
        F.coalesce(F.col("result.contest.startTimeSeconds"), F.lit(0)).alias("start_seconds"),
        F.coalesce(F.col("result.contest.durationSeconds"), F.lit(0)).cast("int").alias("duration_seconds"),
    )
    if fallback_names is not None:
        first = first.join(
            fallback_names.select(*per, "contest_id", F.col("contest_name").alias("fallback_name")),
            [*per, "contest_id"],
            "left",
        )
    else:
        first = first.withColumn("fallback_name", F.lit(None).cast("string"))
    name = F.coalesce(F.when(F.col("header_name") != "", F.col("header_name")), F.col("fallback_name"), F.lit(""))
    return first.select(
        *per,
        "contest_id",
        name.alias("name"),
        F.timestamp_seconds("start_seconds").alias("start_time"),
        "duration_seconds",
    )


def attempt_counts(standings_calls: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Wrong-attempt count per (contest, handle, problem) from each contest's latest standings.

    For a problem index repeated in ``problems`` only its last position counts
    (a row too short to reach it contributes nothing for that index); for a
    handle on several rows the last row holding the position wins.  With
    ``per``, each group of calls is counted alone.
    """
    latest = latest_usable(standings_calls, per)
    credited = credited_rows(latest, require_contest=False)
    keep = [*per, "contest_id", "handle", "row_pos"]
    # Mark positions whose index does not occur again later in ``problems``.
    last_marked = credited.withColumn(
        "problems",
        F.transform(
            "problems",
            lambda p, i: F.struct(
                p["index"].alias("index"),
                p["rating"].alias("rating"),
                (
                    F.size(
                        F.filter(
                            F.slice(F.col("problems"), i + 2, F.greatest(F.size(F.col("problems")), F.lit(1))),
                            lambda q: q["index"].eqNullSafe(p["index"]),
                        )
                    )
                    == 0
                ).alias("is_last"),
            ),
        ),
    )
    exploded = last_marked.select(
        *keep,
        F.posexplode(
            F.slice(
                F.zip_with(
                    "problems",
                    "results",
                    lambda p, r: F.struct(
                        p["index"].alias("problem_index"),
                        p["is_last"].alias("is_last"),
                        r["rejectedAttemptCount"].alias("rejected"),
                    ),
                ),
                1,
                F.least(F.coalesce(F.size("problems"), F.lit(0)), F.coalesce(F.size("results"), F.lit(0))),
            )
        ).alias("pos", "pr"),
    ).where(F.col("pr.is_last"))
    return exploded.groupBy(*per, "contest_id", "handle", F.col("pr.problem_index").alias("problem_index")).agg(
        F.max_by(F.coalesce(F.col("pr.rejected"), F.lit(0)), F.col("row_pos")).cast("int").alias("wrong_submissions")
    )


def combine_standings(standings_calls: DataFrame, new: DataFrame, listed: DataFrame, roster: DataFrame) -> DataFrame:
    """One result per (handle, contest, problem) of the contests that a batch loads.

    ``listed`` contests are loaded for everyone and ``new`` ones for tracked
    handles, each from its earliest usable response; for a contest that is both, the
    listed path wins.  Of several rows or positions the last counts.
    """
    is_listed = listed.select("contest_id").distinct().withColumn("path", F.lit(LISTED_PATH))
    chosen = is_listed.unionByName(
        new.select("contest_id").distinct().join(is_listed, "contest_id", "left_anti").withColumn("path", F.lit(ROSTER_PATH))
    )
    credited = credited_rows(earliest_usable(standings_calls)).join(chosen, "contest_id")
    tracked = roster.select("handle").withColumn("is_tracked", F.lit(True))
    credited = credited.join(tracked, "handle", "left").where((F.col("path") == LISTED_PATH) | F.col("is_tracked"))
    picked = pair_results(credited, ["contest_id", "row_pos", "handle", "path"]).groupBy("handle", "contest_id", "problem_index").agg(
        F.max_by(F.struct("problem_rating", "verdict", "wrong_submissions", "solved", "path"), F.struct("row_pos", "pos")).alias("v")
    )
    return picked.select("handle", "contest_id", "problem_index", "v.*")
