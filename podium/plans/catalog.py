"""Named jobs and reports over a folder of stored tables.

Each function takes ``(spark, root)``, where ``root`` holds the tables as
``<name>.parquet`` (``api_responses``, ``list_files``, ``users``, ...), and
returns a DataFrame.  Functions that produce a next table state write it to a
fresh folder under the session's checkpoint root and return the read-back, so
what they return is what was written.

Batch jobs stamp new rows with ``as_of`` (default :data:`RUN_AS_OF`) and
number their run ``1 + the largest stored poll id`` unless told otherwise.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import schemas
from podium.functions.scoring import DEFAULT_POLICY, ScoringPolicy
from podium.operators import catch_up as cu
from podium.operators import corrections as fix
from podium.operators import dimensions as dim
from podium.operators import history as hist
from podium.operators import merge
from podium.operators import ranking as rk
from podium.operators import reports as rep
from podium.operators import standings as st
from podium.operators import submissions as subs
from podium.plans import jobs
from podium.session import checkpoint_root, join_path, new_run_dir
from podium.sources import lists, responses as rsp
from podium.sources.contest_table import ContestTable
from podium.sources.tables import conform_schema as conform, load_table, read_table as scan_table

# The run time batch jobs stamp on the rows they create.
RUN_AS_OF = datetime(2026, 11, 19, tzinfo=timezone.utc)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return load_table(spark, root, name)


def _landing(spark: SparkSession, root: str) -> jobs.Landing:
    return jobs.Landing(_t(spark, root, "api_responses"))


def _roster(spark: SparkSession, root: str) -> DataFrame:
    return lists.read_roster(_t(spark, root, "list_files"))


def _listed(spark: SparkSession, root: str) -> DataFrame:
    return lists.read_contest_list(_t(spark, root, "list_files"))


def _write(spark: SparkSession, name: str, df: DataFrame, table: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder and return the read-back."""
    path = new_run_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    if table:
        schema = schemas.TABLES[table]
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    back = spark.read.parquet(path)
    return back.select(*df.columns)


def _rewrite(spark: SparkSession, root: str, name: str, contests: DataFrame, change) -> DataFrame:
    """The stored results after ``change`` of those of ``contests``; only these contests are written."""
    results = ContestTable(spark, "problem_results", _t(spark, root, "problem_results"), new_run_dir(spark, name))
    return results.rewrite(contests, change)


def _settled(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """``df`` written once for the several branches of a plan that read it."""
    return _write(spark, name, df)


def _next_poll(*tables: DataFrame) -> int:
    """1 + the largest stored poll id over the given tables (a one-row aggregate)."""
    best = None
    for df in tables:
        value = df.agg(F.max("poll_id")).first()[0]
        if value is not None and (best is None or value > best):
            best = value
    return 1 if best is None else int(best) + 1


# ------------------------------------------------------------------ readers


def read_roster(spark: SparkSession, root: str) -> DataFrame:
    """Tracked handles from the handle list: distinct, lowercased, with the first line giving each."""
    return _roster(spark, root)


def read_contest_list(spark: SparkSession, root: str) -> DataFrame:
    """Listed contest ids from the contest list, one per integer line, repeats kept."""
    return _listed(spark, root)


def unwrap_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every landed call classified as ok, failed or malformed, with the failure reason."""
    return rsp.unwrap_responses(_t(spark, root, "api_responses"))


def scan_rating_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per rating-history entry of every usable rating call."""
    return rsp.scan_rating_history(_t(spark, root, "api_responses"))


def scan_standings(spark: SparkSession, root: str) -> DataFrame:
    """One header row per usable standings call: contest fields and array sizes."""
    return rsp.scan_standings(_t(spark, root, "api_responses"))


def scan_submission_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed submission of every usable status page, repeats across polls kept."""
    return rsp.scan_submission_pages(_t(spark, root, "api_responses"))


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """Solved results of the live contest 2041: handle, contest, problem and score."""
    return scan_table(
        _t(spark, root, "problem_results"),
        ["handle", "contest_id", "problem_index", "score"],
        {"contest_id": 2041, "solved": True},
    )


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """The stored run log in the current log schema, absent counts at their default."""
    return conform(_t(spark, root, "fetch_log"), "fetch_log")


# ------------------------------------------------------------------ standings


def lead_members(spark: SparkSession, root: str) -> DataFrame:
    """Standings rows credited to their first listed member (lowercased handle, original spelling)."""
    return st.lead_members(_landing(spark, root).standings)


def flatten_standings(spark: SparkSession, root: str) -> DataFrame:
    """Per-problem result rows of credited standings rows, results paired with problems by position."""
    return st.flatten_standings(st.credited_rows(_landing(spark, root).standings))


def filter_roster(spark: SparkSession, root: str) -> DataFrame:
    """Credited standings rows of tracked handles only; none when no handle is tracked."""
    return dim.filter_roster(lead_members(spark, root), lists.roster_handles(_t(spark, root, "list_files")))


def discover_contests(spark: SparkSession, root: str) -> DataFrame:
    """Distinct contests of the tracked handles' rating histories, the first-seen name winning."""
    return dim.discover_contests(_landing(spark, root).rating, _roster(spark, root))


def new_contests(spark: SparkSession, root: str) -> DataFrame:
    """Discovered contests that are not stored yet (stored contests are never reloaded this way)."""
    return dim.new_contests(discover_contests(spark, root), _t(spark, root, "contests"))


def contest_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Contest rows from each contest's earliest standings header, names falling back to discovery."""
    return st.contest_dimension(_landing(spark, root).standings, discover_contests(spark, root))


def attempt_counts(spark: SparkSession, root: str) -> DataFrame:
    """Wrong-attempt count per contest, handle and problem from each contest's latest usable standings."""
    return st.attempt_counts(_landing(spark, root).standings)


def _combined(spark: SparkSession, root: str) -> DataFrame:
    return st.combine_standings(
        _landing(spark, root).standings, new_contests(spark, root), _listed(spark, root), _roster(spark, root)
    )


def combine_standings(spark: SparkSession, root: str) -> DataFrame:
    """Both standings paths merged into one result per key, the all-participants path winning."""
    return _combined(spark, root)


def contest_universe(spark: SparkSession, root: str) -> DataFrame:
    """Every stored, discovered or listed contest id with its position and which sets hold it."""
    return dim.contest_universe(
        _t(spark, root, "contests"), discover_contests(spark, root), _listed(spark, root)
    )


# ------------------------------------------------------------------ submissions


def submission_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of each contest's submission feed read without a gap, and where submissions may be missing."""
    return subs.submission_coverage(_settled(spark, "status_calls", _landing(spark, root).status))


def recent_pages(spark: SparkSession, root: str) -> DataFrame:
    """Status pages kept by the paging stop rule, per poll and contest."""
    return subs.recent_pages(_landing(spark, root).status).select(
        "poll_id", "contest_id", "page_no", "n_rows", "min_creation"
    )


def _sightings(spark: SparkSession, root: str) -> DataFrame:
    return subs.accepted_sightings(_landing(spark, root).status, _roster(spark, root))


def accepted_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct accepted submissions by tracked lead members, taken from their earliest sighting."""
    return subs.accepted_submissions(_sightings(spark, root)).select(*subs.ACCEPTED_COLUMNS)


def affected_problems(spark: SparkSession, root: str) -> DataFrame:
    """Contest problems touched by accepted tracked submissions, with their accept count."""
    return subs.affected_problems(accepted_submissions(spark, root))


def affected_results(spark: SparkSession, root: str) -> DataFrame:
    """Stored results of the touched contest problems, whatever their handle or age."""
    return subs.affected_results(_t(spark, root, "problem_results"), affected_problems(spark, root)).select(
        *rk.PROBLEM_RESULT_COLUMNS
    )


def _seen_handles(spark: SparkSession, root: str) -> DataFrame:
    landing = _landing(spark, root)
    roster = _roster(spark, root)
    credited = st.credited_rows(landing.standings)
    seen = dim.standings_sightings(credited, roster, _listed(spark, root)).unionByName(
        dim.submission_sightings(subs.accepted_sightings(landing.status, roster))
    )
    return dim.first_spellings(seen)


def new_users(spark: SparkSession, root: str) -> DataFrame:
    """Handles seen in this batch that are not stored users, with their first-seen spelling."""
    return dim.new_users(_seen_handles(spark, root), _t(spark, root, "users"))


def resolve_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Accepted tracked submissions with stored user and contest attributes; unknown keys dropped."""
    return dim.resolve_dimensions(
        accepted_submissions(spark, root), _t(spark, root, "users"), _t(spark, root, "contests")
    )


# ------------------------------------------------------------------ scoring and ranks


def score_results(spark: SparkSession, root: str) -> DataFrame:
    """The default policy's score for every stored result."""
    return rk.score_results(_t(spark, root, "problem_results"), DEFAULT_POLICY)


def backfill_scores(spark: SparkSession, root: str) -> DataFrame:
    """Stored results with solved rows still at zero scored; written as the next state."""
    pending = _t(spark, root, "problem_results").where(F.coalesce("solved", F.lit(False)) & (F.col("score") == 0))
    return _rewrite(spark, root, "backfill_scores", pending, lambda rows: rk.backfill_scores(rows, DEFAULT_POLICY))


def rescore_all(spark: SparkSession, root: str, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Old score and score under ``policy`` per result; the rescored table is written as the next state."""
    results = _t(spark, root, "problem_results")
    compared = rk.rescore_all(results, policy)
    _rewrite(spark, root, "rescore_all", compared.where("delta != 0"), lambda rows: rk.rescore_table(rows, policy))
    return compared


def solve_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Finishing position of each tracked user's first accept per contest problem."""
    return rk.solve_ranks(_t(spark, root, "submissions"))


def solve_milestones(spark: SparkSession, root: str) -> DataFrame:
    """Who reached each number of solves, when and in which place."""
    return rk.solve_milestones(_t(spark, root, "submissions"))


def apply_solve_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Stored results with solve ranks from all stored accepts written in and rescored (next state)."""
    submissions = _t(spark, root, "submissions")
    ranks = rk.solve_ranks(submissions)
    return _rewrite(spark, root, "apply_solve_ranks", submissions, lambda rows: rk.apply_solve_ranks(rows, ranks, DEFAULT_POLICY))


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Total score and solved count per stored user across all contests."""
    return rk.leaderboard(_t(spark, root, "users"), _t(spark, root, "problem_results"))


def leaderboard_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Distinct global rank per stored user by total score, highest first, ties by handle."""
    return rk.leaderboard_ranks(leaderboard(spark, root)).select("handle", "rank", "total_score", "problems_solved")


def leaderboard_from_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Who leads once stored accepts are ranked and results rescored (the flagship report)."""
    ranks = rk.solve_ranks(_t(spark, root, "submissions"))
    rescored = rk.apply_solve_ranks(_t(spark, root, "problem_results"), ranks, DEFAULT_POLICY)
    board = rk.leaderboard(_t(spark, root, "users"), rescored)
    return rk.leaderboard_ranks(board).select("handle", "display_name", "rank", "total_score", "problems_solved")


def refresh_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Solved results of touched problems with wrong counts refreshed from the latest standings (next state)."""
    latest = _settled(spark, "latest_standings", st.latest_usable(_landing(spark, root).standings))
    touched = _settled(spark, "touched_problems", affected_problems(spark, root))
    counts, fetched = st.attempt_counts(latest), latest.select("contest_id")
    return _rewrite(
        spark,
        root,
        "refresh_attempts",
        touched.join(fetched, "contest_id", "left_semi"),
        lambda rows: rk.refresh_attempts(rows, counts, fetched, touched, DEFAULT_POLICY),
    )


def scoring_stats(spark: SparkSession, root: str) -> DataFrame:
    """One-row comparison of results before and after backfill and rank application."""
    before = _t(spark, root, "problem_results").select(
        *rk.PROBLEM_RESULT_COLUMNS,
        F.col("score").alias("_old_score"),
        F.col("solve_rank").alias("_old_rank"),
        F.col("wrong_submissions").alias("_old_wrong"),
    )
    ranks = rk.solve_ranks(_t(spark, root, "submissions"))
    after = rk.apply_solve_ranks(rk.backfill_scores(before, DEFAULT_POLICY), ranks, DEFAULT_POLICY)
    return rep.scoring_stats(after)


# ------------------------------------------------------------------ upserts and appends


def upsert_users(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Stored users after merging every handle seen in the batch; creation times survive (next state)."""
    seen = _settled(spark, "seen_handles", _seen_handles(spark, root))
    out = merge.upsert_users(_t(spark, root, "users"), seen, as_of)
    return _write(spark, "upsert_users", out, "users")


def upsert_contests(spark: SparkSession, root: str) -> DataFrame:
    """Stored contests after merging contest rows built from standings (written as the next state)."""
    out = merge.upsert_contests(_t(spark, root, "contests"), contest_dimension(spark, root))
    return _write(spark, "upsert_contests", out, "contests")


def upsert_results(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Stored results after merging both standings paths, touching only the supplied columns (next state)."""
    updates = _settled(spark, "standings_results", _combined(spark, root))
    return _rewrite(spark, root, "upsert_results", updates, lambda rows: merge.upsert_results(rows, updates, as_of, scope=()))


def upsert_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Stored submissions after merging accepted tracked submissions once per id (next state)."""
    out = merge.upsert_submissions(_t(spark, root, "submissions"), accepted_submissions(spark, root))
    return _write(spark, "upsert_submissions", out, "submissions")


def upsert_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Moves every known phase 30 minutes later and adds an extra-time phase after the last."""
    schedule = _t(spark, root, "contest_schedule")
    moved = schedule.where(F.col("phase").isin(*rep.PHASES)).select(
        "phase",
        F.concat(F.lit("Moved: "), F.col("label")).alias("label"),
        (F.col("at_time") + F.expr("INTERVAL 30 MINUTES")).alias("at_time"),
    )
    extra = schedule.agg(F.max("at_time").alias("last")).select(
        F.lit("EXTRA").alias("phase"),
        F.lit("Extra time").alias("label"),
        (F.col("last") + F.expr("INTERVAL 1 HOUR")).alias("at_time"),
    ).where(F.col("at_time").isNotNull())
    out = merge.upsert_schedule(schedule, moved.unionByName(extra))
    return _write(spark, "upsert_schedule", out, "contest_schedule")


def append_snapshot(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF, poll_id: int | None = None) -> DataFrame:
    """Stored snapshots plus this run's full ranked board under the next poll id."""
    stored = _t(spark, root, "leaderboard_snapshots")
    poll = poll_id if poll_id is not None else _next_poll(stored)
    board = rk.leaderboard_ranks(leaderboard(spark, root))
    path = new_run_dir(spark, "append_snapshot")
    hist.append_snapshot(path, board, poll, as_of)
    appended = hist.read_poll_partitions(spark, path, schemas.LEADERBOARD_SNAPSHOTS)
    return stored.join(appended.select("poll_id").distinct(), "poll_id", "left_anti").unionByName(appended)


def _path_failures(standings_calls: DataFrame, contest_ids: DataFrame) -> DataFrame:
    scoped = st.with_contest_id(standings_calls).join(contest_ids.select("contest_id").distinct(), "contest_id", "left_semi")
    return scoped.agg(F.count_if(F.col("outcome") != "ok").alias("failed"))


def append_run_log(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """This run's log rows (one per ingest path) appended as a new poll partition."""
    stored = _t(spark, root, "fetch_log")
    poll = _next_poll(stored)
    landing = _landing(spark, root)
    new = new_contests(spark, root)
    listed = _listed(spark, root)
    counts = [
        (rep.ROSTER_SOURCE, new.count(), _path_failures(landing.standings, new).first()[0]),
        (rep.LISTED_SOURCE, listed.count(), _path_failures(landing.standings, listed).first()[0]),
        (rep.SUBMISSIONS_SOURCE, accepted_submissions(spark, root).count(), 0),
    ]
    entries = [
        (src, "error" if failed else "success", n, f"failed: {failed}" if failed else None)
        for src, n, failed in counts
    ]
    rows = hist.log_rows(spark, poll, as_of, entries)
    path = new_run_dir(spark, "append_run_log")
    hist.append_run_log(path, rows)
    appended = hist.read_poll_partitions(spark, path, schemas.FETCH_LOG)
    return hist.normalise_log(stored).unionByName(appended)


def append_engagement(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Re-posts every announcement, asks every question again and records edited votes.

    New announcements omit ``pinned`` and ``created_at``, new questions ``closed``
    and ``sort_order`` (the defaults apply); vote edits give every option of the
    old questions one more vote.  Both tables are written; the announcements
    are returned.
    """
    ann = _t(spark, root, "announcements")
    new_ann = ann.select(F.concat(F.lit("Reminder: "), F.col("body")).alias("body"))
    announcements = _write(spark, "announcements", hist.append_engagement(ann, new_ann, "announcements", as_of), "announcements")
    preds = _t(spark, root, "predictions")
    edits = preds.select(
        "question",
        F.transform("options", lambda o: F.struct(o["label"].alias("label"), (F.coalesce(o["votes"], F.lit(0)) + 1).alias("votes"))).alias("options"),
    )
    asked = preds.select(
        F.concat(F.lit("Again: "), F.col("question")).alias("question"),
        F.transform("options", lambda o: F.struct(o["label"].alias("label"), F.lit(0).alias("votes"))).alias("options"),
    )
    edited = hist.replace_prediction_options(preds, edits)
    _write(spark, "predictions", hist.append_engagement(edited, asked, "predictions", as_of), "predictions")
    return announcements


def purge_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Removes users without a display name and contests with an unknown start, with their dependants."""
    names = ["users", "contests", "problem_results", "submissions", "leaderboard_snapshots"]
    tables = {n: _t(spark, root, n) for n in names}
    gone_users = tables["users"].where(F.col("display_name").isNull() | (F.col("display_name") == ""))
    gone_contests = tables["contests"].where(F.col("start_time") == F.lit(datetime(1970, 1, 1, tzinfo=timezone.utc)))
    purged = merge.purge_cascade(tables, gone_users, gone_contests)
    run = new_run_dir(spark, "purge_cascade")
    counts = []
    for n in names:
        path = join_path(run, n)
        purged[n].write.mode("overwrite").parquet(path)
        counts.append(
            spark.read.schema(schemas.TABLES[n]).parquet(path).agg(F.count(F.lit(1)).alias("rows_left")).select(
                F.lit(n).alias("table_name"), "rows_left"
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ------------------------------------------------------------------ reports


def ingest_stats(spark: SparkSession, root: str) -> DataFrame:
    """True per-contest counts for the landed batch: standings rows, matches, results, pages, ingests, failures.

    Five branches of this report read the standings and status calls, so each
    endpoint's bodies are parsed once and checkpointed to the session's shared
    checkpoint folder; every branch then reads the parsed rows.
    """
    checkpoint_root(spark)
    raw = _t(spark, root, "api_responses")
    standings = rsp.parse_calls(raw, rsp.STANDINGS).checkpoint(eager=True)
    status = rsp.parse_calls(raw, rsp.STATUS).checkpoint(eager=True)
    rating = rsp.parse_calls(raw, rsp.RATING)
    roster = _roster(spark, root)
    discovered = dim.discover_contests(rating, roster)
    new = dim.new_contests(discovered, _t(spark, root, "contests"))
    combined = st.combine_standings(standings, new, _listed(spark, root), roster)
    accepted = subs.accepted_submissions(subs.accepted_sightings(status, roster))
    call_cols = [*rsp.CALL_COLUMNS, "outcome"]
    calls = standings.select(*call_cols).unionByName(status.select(*call_cols))
    return rep.ingest_stats(calls, st.earliest_usable(standings), combined, accepted)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Totals and overall status per stored run; only standings failures make a run an error."""
    return rep.run_summary(_t(spark, root, "fetch_log"))


def audit_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of the stored schema's key, not-null, reference and enumeration rules."""
    names = ["users", "contests", "problem_results", "submissions", "fetch_log", "leaderboard_snapshots", "contest_schedule"]
    return rep.audit_constraints({n: _t(spark, root, n) for n in names})


def prediction_tallies(spark: SparkSession, root: str) -> DataFrame:
    """One row per prediction option with its votes, the question total and its share."""
    return rep.prediction_tallies(_t(spark, root, "predictions"))


def rank_history(spark: SparkSession, root: str) -> DataFrame:
    """Each stored user's rank and total over snapshots, with the change since the previous one."""
    return hist.rank_history(_t(spark, root, "leaderboard_snapshots"), _t(spark, root, "users"))


def rank_movers(spark: SparkSession, root: str) -> DataFrame:
    """Users present in the two latest snapshot polls with their rank and total in each."""
    return hist.rank_movers(_t(spark, root, "leaderboard_snapshots"))


def contest_problem_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per stored contest problem: attempts, solves, solve rate, bonus holders, points and first tracked solver."""
    return rep.contest_problem_stats(_t(spark, root, "problem_results"), _t(spark, root, "submissions"))


def recent_runs(spark: SparkSession, root: str) -> DataFrame:
    """The newest ten run-log rows formatted for display."""
    return rep.recent_runs(_t(spark, root, "fetch_log"), 10)


def announcement_feed(spark: SparkSession, root: str) -> DataFrame:
    """Announcements in ticker order: pinned first, then newest first."""
    return rep.announcement_feed(_t(spark, root, "announcements"))


def current_phase(spark: SparkSession, root: str) -> DataFrame:
    """Phase in force and seconds to the next boundary at every distinct landed call time."""
    times = _t(spark, root, "api_responses").select(F.col("fetched_at").alias("t"))
    return rep.current_phase(times, _t(spark, root, "contest_schedule"))


# ------------------------------------------------------------------ jobs


def _cycle(spark: SparkSession, root: str, name: str, as_of: datetime, poll_id: int | None = None) -> tuple[jobs.Cycle, jobs.State]:
    state = jobs.State.load(spark, root)
    poll = poll_id if poll_id is not None else _next_poll(state.fetch_log, state.leaderboard_snapshots)
    cycle = jobs.Cycle(
        spark=spark,
        landing=jobs.Landing(_t(spark, root, "api_responses"), persist=True),
        list_files=_t(spark, root, "list_files"),
        poll_id=poll,
        as_of=as_of,
        writer=jobs.StateWriter(spark, new_run_dir(spark, name)),
    )
    return cycle, state


def _finish(cycle: jobs.Cycle, state: jobs.State) -> jobs.State:
    state = jobs.write_run_log(cycle, state)
    cycle.landing.release()
    return state


def roster_standings_job(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Cycle step: load new contests' standings for tracked handles; returns the next results."""
    cycle, state = _cycle(spark, root, "roster_standings_job", as_of)
    jobs.quarantine(cycle, (rsp.RATING, rsp.STANDINGS))
    state = jobs.roster_standings_job(cycle, state)
    return _finish(cycle, state).problem_results


def listed_standings_job(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Cycle steps: both standings paths, the listed one winning; returns the next results."""
    cycle, state = _cycle(spark, root, "listed_standings_job", as_of)
    state = jobs.roster_standings_job(cycle, state)
    state = jobs.listed_standings_job(cycle, state)
    return _finish(cycle, state).problem_results


def ingest_submissions_job(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Cycle step: land accepted tracked submissions once per id; returns the next submissions."""
    cycle, state = _cycle(spark, root, "ingest_submissions_job", as_of)
    jobs.quarantine(cycle, (rsp.STATUS,))
    state = jobs.ingest_submissions_job(cycle, state)
    return _finish(cycle, state).submissions


def rerank_job(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Cycle steps: ingest, then re-rank touched problems and rescore; returns the next results."""
    cycle, state = _cycle(spark, root, "rerank_job", as_of)
    state = jobs.ingest_submissions_job(cycle, state)
    state = jobs.rerank_job(cycle, state)
    return _finish(cycle, state).problem_results


def finalize_job(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Cycle steps: ingest, rerank, then refresh wrong counts from the latest standings; returns the next results."""
    cycle, state = _cycle(spark, root, "finalize_job", as_of)
    state = jobs.ingest_submissions_job(cycle, state)
    state = jobs.rerank_job(cycle, state)
    state = jobs.finalize_job(cycle, state)
    return _finish(cycle, state).problem_results


def publish_leaderboard_job(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Cycle step: rank the board and append it as this run's snapshot; returns the board."""
    cycle, state = _cycle(spark, root, "publish_leaderboard_job", as_of)
    state, board = jobs.publish_leaderboard_job(cycle, state)
    _finish(cycle, state)
    return board


def catch_up_job(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Load results that newly tracked handles lack in contests loaded before; returns counts per handle.

    Everything comes from responses that have landed already.  Pairs of handle and
    contest without one are written as a list of what to fetch.
    """
    return catch_up(spark, jobs.State.load(spark, root), _landing(spark, root), _roster(spark, root), as_of)[1]


def catch_up(
    spark: SparkSession, state: jobs.State, landing: jobs.Landing, roster: DataFrame, as_of: datetime
) -> tuple[jobs.State, DataFrame]:
    """The state after :func:`catch_up_job` and its report; a second run on that state loads nothing."""
    latest = _settled(spark, "latest_standings", cu.latest_standings(landing.standings))
    landed = _settled(spark, "landed_results", cu.landed_results(latest, roster))
    entries = rsp.rating_entries(landing.rating)
    rated = _settled(spark, "rated_contests", cu.rated_contests(entries, state.problem_results, latest, landed, roster))
    _write(spark, "contests_to_fetch", rated.where(F.col("outcome") == cu.TO_FETCH).drop("outcome"))
    new = _settled(spark, "new_results", landed.join(rated.where(F.col("outcome") == cu.LOADED), cu.PAIR, "left_semi"))
    results = ContestTable(spark, "problem_results", state.problem_results, new_run_dir(spark, "catch_up_job"))

    def add(rows: DataFrame) -> DataFrame:
        added = merge.upsert_results(rows.limit(0), new, as_of, scope=())
        return rows.unionByName(rk.backfill_scores(added, DEFAULT_POLICY))

    names = new.groupBy("handle").agg(F.min("display_name").alias("display_name"))
    contests = st.contest_dimension(landing.standings, None).join(new.select("contest_id").distinct(), "contest_id", "left_semi")
    after = replace(
        state,
        users=_write(spark, "users", merge.upsert_users(state.users, dim.new_users(names, state.users), as_of), "users"),
        contests=_write(spark, "contests", merge.upsert_contests(state.contests, dim.new_contests(contests, state.contests)), "contests"),
        problem_results=results.rewrite(new, add),
    )
    return after, cu.catch_up_report(rated, roster)


def reveal_board_job(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """The board as frozen at the FREEZE boundary beside the final one, for the reveal after the contest.

    Polls whose last call was made before the boundary go through one cycle, all
    others through a second on the state that the first left.  Without a boundary nothing is late.
    """
    calls = _t(spark, root, "api_responses")
    freeze = _t(spark, root, "contest_schedule").where("phase = 'FREEZE'").agg(F.min("at_time")).first()[0]
    last_call = calls.groupBy("poll_id").agg(F.max("fetched_at").alias("last_call"))
    late = last_call.where(F.col("last_call") >= F.lit(freeze)).select("poll_id")
    boards = []
    cycle, state = _cycle(spark, root, "reveal_board_job", as_of)
    for poll, own in enumerate((calls.join(late, "poll_id", "left_anti"), calls.join(late, "poll_id", "left_semi")), cycle.poll_id):
        landing = jobs.Landing(own.select(*calls.columns), persist=True)
        writer = jobs.StateWriter(spark, new_run_dir(spark, "reveal_board_job"))
        try:
            state, board = jobs.run_cycle(replace(cycle, landing=landing, poll_id=poll, writer=writer, log_entries=[], stats={}, failed_steps=[]), state)
        finally:
            landing.release()
        boards.append(board)
    frozen = boards[0].select(
        "handle", F.col("rank").alias("frozen_rank"), F.col("total_score").alias("frozen_total"), F.col("problems_solved").alias("before")
    )
    return boards[1].join(frozen, "handle", "left").select(
        "handle",
        "display_name",
        "frozen_rank",
        "frozen_total",
        F.col("rank").alias("final_rank"),
        F.col("total_score").alias("final_total"),
        (F.col("problems_solved") - F.coalesce("before", F.lit(0))).alias("new_solves"),
    )


def official_bonus_job(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Give ranks and bonuses to official contestants only; returns each solver's open and official rank.

    Practice and out-of-competition accepts keep their points but take no place.
    """
    submissions = ingest_submissions_job(spark, root, as_of)
    ranks = _settled(spark, "official_ranks", fix.official_ranks(submissions, scan_submission_pages(spark, root)))
    _rewrite(spark, root, "official_bonus_job", ranks, lambda rows: fix.apply_official_ranks(rows, ranks))
    return ranks


def revoke_solves_job(spark: SparkSession, root: str) -> DataFrame:
    """Withdraw stored solves that the latest standings no longer show; returns all results and what changed."""
    tables = _t(spark, root, "problem_results"), _t(spark, root, "submissions")
    return revoke_solves(spark, *tables, _landing(spark, root))[2]


def revoke_solves(
    spark: SparkSession, results: DataFrame, submissions: DataFrame, landing: jobs.Landing
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The next results, the next submissions, and the report of :func:`revoke_solves_job`."""
    latest = _settled(spark, "filled_standings", fix.latest_filled_standings(landing.standings))
    revoked = _settled(spark, "revoked_solves", fix.revoked_solves(results, latest))
    remaining = _write(spark, "submissions", fix.without_withdrawn(submissions, revoked), "submissions")
    touched = results.join(revoked, "contest_id", "left_semi").select(*results.columns)
    changed = _settled(spark, "withdrawn_results", fix.withdraw_solves(touched, revoked, remaining))
    table = ContestTable(spark, "problem_results", results, new_run_dir(spark, "revoke_solves_job"))
    after = table.rewrite(revoked, lambda rows: changed.select(*rows.columns))
    others = results.join(revoked, "contest_id", "left_anti").withColumn("change", F.lit(None).cast("string"))
    return after, remaining, others.select(*changed.columns).unionByName(changed)


def compact_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the snapshot history as stretches of unchanged rank and total, once they are known to restore it."""
    snapshots = _t(spark, root, "leaderboard_snapshots")
    polls = _write(spark, "snapshot_polls", hist.numbered_polls(snapshots))
    stretches = _write(spark, "snapshot_stretches", hist.compact_snapshots(snapshots, polls))
    if not hist.same_boards(hist.restore_snapshots(stretches, polls), snapshots):
        raise ValueError("the stretches do not restore the snapshot history")
    return stretches


def apply_policy_job(
    spark: SparkSession,
    root: str,
    policy: ScoringPolicy = ScoringPolicy(
        base_score=200.0, top_multiplier=2.0, penalty_floor=0.5, penalty_per_wrong=0.05, default_difficulty=1.2
    ),
) -> DataFrame:
    """Score all stored results under changed constants and show how the board moves."""
    policy.validate()
    users, results = _t(spark, root, "users"), _t(spark, root, "problem_results")
    changed = rk.rescore_all(results, policy).where("delta != 0")
    rescored = _rewrite(spark, root, "apply_policy_job", changed, lambda rows: rk.rescore_table(rows, policy))

    def board(scored: DataFrame, prefix: str) -> DataFrame:
        ranked = rk.leaderboard_ranks(rk.leaderboard(users, scored))
        return ranked.select("handle", F.col("rank").alias(f"{prefix}_rank"), F.col("total_score").alias(f"{prefix}_total"))

    both = users.select("handle", "display_name").join(board(results, "old"), "handle").join(board(rescored, "new"), "handle")
    return both.withColumn("rank_change", F.col("old_rank") - F.col("new_rank"))


def run_cycle(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """One full fetch-and-score cycle over the landed batch; returns the published board."""
    cycle, state = _cycle(spark, root, "run_cycle", as_of)
    try:
        _, board = jobs.run_cycle(cycle, state)
    finally:
        cycle.landing.release()
    return board


