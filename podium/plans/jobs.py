"""The fetch-and-score cycle as Spark jobs over landed responses and stored state.

One cycle, in order:

1. roster path   — discover contests from tracked handles' rating histories,
                   load the standings of new ones for tracked handles only;
2. listed path   — load the standings of listed contests for everyone (wins);
3. backfill      — score solved results still at zero;
4. submissions   — land accepted tracked submissions once per id, honouring
                   the paging stop rule;
5. rerank        — re-rank touched problems over their whole history, rescore;
6. finalize      — refresh wrong counts of touched solved results, rescore;
7. publish       — rank the board, append it as this poll's snapshot.

Every step writes the next state of the tables it changes and returns it read
back, which cuts lineage between steps (a lost executor recomputes one step, not
the cycle).  Of the results, only the contests that a step touches are written.
A failing step is logged and the cycle continues on the state it had; each
standings path stores its own rows, so one can fail without the other.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import schemas
from podium.functions.scoring import DEFAULT_POLICY, ScoringPolicy
from podium.operators import dimensions as dim
from podium.operators import standings as st
from podium.operators import submissions as subs
from podium.operators import merge
from podium.operators.history import normalise_log, snapshot_rows, write_poll_partition
from podium.operators.merge import upsert_contests, upsert_results, upsert_submissions, upsert_users
from podium.operators.ranking import (
    RESULT_KEY,
    apply_solve_ranks,
    backfill_scores,
    leaderboard,
    leaderboard_ranks,
    refresh_attempts,
    solve_ranks,
)
from podium.operators.reports import LISTED_SOURCE, RANKS_SOURCE, ROSTER_SOURCE, SUBMISSIONS_SOURCE
from podium.session import join_path, remove_dir, work_root
from podium.sources import responses as rsp
from podium.sources.contest_table import ContestTable
from podium.sources.lists import read_contest_list, roster_handles
from podium.sources.tables import load_table

log = logging.getLogger(__name__)

STATE_TABLES = ["users", "contests", "problem_results", "submissions", "fetch_log", "leaderboard_snapshots"]


@dataclass(frozen=True)
class State:
    """One consistent version of the stored tables."""

    users: DataFrame
    contests: DataFrame
    problem_results: DataFrame
    submissions: DataFrame
    fetch_log: DataFrame
    leaderboard_snapshots: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "State":
        return cls(**{name: load_table(spark, root, name) for name in STATE_TABLES})

class Landing:
    """Parsed views of a batch of landed API calls, each body parsed once."""

    def __init__(self, raw: DataFrame, persist: bool = False):
        self.raw = raw
        self._persist = persist
        self._held: list[DataFrame] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        if self._persist:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._held.append(df)
        return df

    @cached_property
    def rating(self) -> DataFrame:
        return self._keep(rsp.parse_calls(self.raw, rsp.RATING))

    @cached_property
    def standings(self) -> DataFrame:
        return self._keep(rsp.parse_calls(self.raw, rsp.STANDINGS))

    @cached_property
    def status(self) -> DataFrame:
        return self._keep(rsp.parse_calls(self.raw, rsp.STATUS))

    def hold(self, df: DataFrame) -> DataFrame:
        """Persist a derived set for as long as the landing is held."""
        return self._keep(df)

    def release(self) -> None:
        for df in self._held:
            df.unpersist()
        self._held.clear()


class StateWriter:
    """Writes next table states to fresh numbered folders under ``root`` and reads them back."""

    def __init__(self, spark: SparkSession, root: str, history_root: str | None = None):
        self.spark = spark
        self.root = root
        self.history_root = history_root or root
        self.step = 0
        self.by_contest: dict[str, ContestTable] = {}

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write the next state of table ``name``."""
        schema = schemas.TABLES[name]
        self.step += 1
        path = join_path(self.root, f"{self.step:03d}-{name}")
        df.select(*schema.fieldNames()).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

    def rewrite(self, name: str, current: DataFrame, contests: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Write the rows that ``change`` makes of those of ``contests``; all other contests stay where they are.

        ``current`` is the table as the last rewrite left it, or as it was stored.
        """
        if name not in self.by_contest:
            self.by_contest[name] = ContestTable(self.spark, name, current, join_path(self.root, name))
        return self.by_contest[name].rewrite(contests, change)

    def discard(self) -> None:
        """Delete everything this writer wrote under its root; for results that were copied elsewhere."""
        if self.step:
            remove_dir(self.spark, self.root)

    def save_any(self, name: str, df: DataFrame) -> DataFrame:
        """Write a side output (quarantine, statistics) without a declared schema."""
        self.step += 1
        path = join_path(self.root, f"{self.step:03d}-{name}")
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def append_partition(self, table: str, rows: DataFrame, base: DataFrame) -> DataFrame:
        """Write ``rows`` as their poll partition of ``table`` and return base plus all appended polls."""
        schema = schemas.TABLES[table]
        path = join_path(self.history_root, table)
        (
            rows.select(*schema.fieldNames())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("poll_id")
            .parquet(path)
        )
        appended = self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
        polls = appended.select("poll_id").distinct()
        return base.join(polls, "poll_id", "left_anti").unionByName(appended)


@dataclass
class Cycle:
    """Inputs and bookkeeping of one run of the cycle."""

    spark: SparkSession
    landing: Landing
    list_files: DataFrame
    poll_id: int
    as_of: datetime
    writer: StateWriter
    policy: ScoringPolicy = DEFAULT_POLICY
    log_entries: list[tuple[str, str, int, str | None]] = field(default_factory=list)
    stats: dict[str, int] = field(default_factory=dict)
    failed_steps: list[str] = field(default_factory=list)

    @cached_property
    def roster(self) -> DataFrame:
        return self.landing.hold(roster_handles(self.list_files))

    @cached_property
    def listed(self) -> DataFrame:
        return self.landing.hold(read_contest_list(self.list_files))

    @cached_property
    def roster_present(self) -> bool:
        return not self.roster.isEmpty()

    @cached_property
    def sightings(self) -> DataFrame:
        """Accepted tracked submissions in every usable page of the batch."""
        return subs.accepted_sightings(self.landing.status, self.roster)

    @cached_property
    def touched(self) -> DataFrame:
        """(contest, problem) pairs touched by accepted tracked submissions."""
        return subs.affected_problems(subs.accepted_submissions(self.sightings))


def _failed_calls(calls: DataFrame, contest_ids: DataFrame) -> int:
    """Standings calls of the given contests that were not usable."""
    scoped = st.with_contest_id(calls).join(contest_ids.select("contest_id").distinct(), "contest_id", "left_semi")
    return scoped.where(F.col("outcome") != "ok").count()


def quarantine(cycle: Cycle, endpoints: tuple[str, ...] = (rsp.RATING, rsp.STANDINGS, rsp.STATUS)) -> DataFrame:
    """Write every unusable call of the batch to the given endpoints, with its outcome and reason."""
    landing = cycle.landing
    views = {rsp.RATING: landing.rating, rsp.STANDINGS: landing.standings, rsp.STATUS: landing.status}
    cols = [*rsp.CALL_COLUMNS, "outcome", "reason"]
    calls = None
    for endpoint in endpoints:
        part = views[endpoint].select(*cols)
        calls = part if calls is None else calls.unionByName(part)
    return cycle.writer.save_any("quarantine", calls.where(F.col("outcome") != "ok"))


def _log(cycle: Cycle, source: str, processed: int, failed: int = 0, is_fatal: bool = True) -> None:
    status = "error" if failed and is_fatal else "success"
    error = f"failed: {failed}" if failed else None
    cycle.log_entries.append((source, status, processed, error))


def _seen_handles(rows: DataFrame) -> DataFrame:
    """First-seen spelling per handle among credited standings rows."""
    return dim.first_spellings(
        rows.select(
            "handle",
            "display_name",
            "fetched_at",
            "poll_id",
            F.col("row_pos").cast("bigint").alias("pos1"),
            F.lit(0).cast("bigint").alias("pos2"),
        )
    )


@dataclass(frozen=True)
class StandingsUpdates:
    """What one standings path supplies: seen spellings, contest rows and result rows."""

    seen: DataFrame
    dims: DataFrame
    results: DataFrame


def _standings_updates(cycle: Cycle, contest_ids: DataFrame, roster, fallback) -> StandingsUpdates:
    """Plan one standings path over each chosen contest's earliest usable response."""
    calls = cycle.landing.standings
    first = st.earliest_usable(calls, contest_ids)
    credited = st.credited_rows(first)
    if roster is not None:
        credited = credited.join(roster.select("handle"), "handle", "left_semi")
    credited = _hold(cycle, credited)
    flat = st.pair_results(credited, ["contest_id", "row_pos", "handle", "display_name", "poll_id", "fetched_at"])
    chosen = (
        st.with_contest_id(calls)
        .join(contest_ids.select("contest_id").distinct(), "contest_id", "left_semi")
        .drop("contest_id")
    )
    return StandingsUpdates(
        seen=_seen_handles(credited),
        dims=st.contest_dimension(chosen, fallback),
        results=flat,
    )


def _load(cycle: Cycle, state: State, new: StandingsUpdates) -> State:
    """Store what one standings path supplies.  The results come last, so a failed write leaves the state as it was."""
    writer = cycle.writer
    updates = writer.save_any("standings-results", merge.latest_per_key(new.results, RESULT_KEY, ["row_pos", "pos"]))
    users = writer.save("users", upsert_users(state.users, _hold(cycle, new.seen), cycle.as_of))
    contests = writer.save("contests", upsert_contests(state.contests, _hold(cycle, new.dims)))
    results = writer.rewrite(
        "problem_results", state.problem_results, updates, lambda rows: upsert_results(rows, updates, cycle.as_of, scope=())
    )
    return replace(state, users=users, contests=contests, problem_results=results)


def _hold(cycle: Cycle, df: DataFrame) -> DataFrame:
    """Keep a small derived set for the rest of the cycle (released with the landing)."""
    return cycle.landing.hold(df)


def roster_standings_job(cycle: Cycle, state: State) -> State:
    """Discover contests from tracked histories and load new ones for tracked handles."""
    discovered = dim.discover_contests(cycle.landing.rating, cycle.roster)
    new = _hold(cycle, dim.new_contests(discovered, state.contests))
    attempted = new.count()
    failed = _failed_calls(cycle.landing.standings, new)
    state = _load(cycle, state, _standings_updates(cycle, new, cycle.roster, discovered))
    _log(cycle, ROSTER_SOURCE, attempted, failed)
    return state


def listed_standings_job(cycle: Cycle, state: State) -> State:
    """Load the listed contests' standings for every participant; these rows win over earlier ones."""
    listed_rows = cycle.listed.count()
    ids = cycle.listed.select("contest_id").distinct()
    failed = _failed_calls(cycle.landing.standings, ids)
    state = _load(cycle, state, _standings_updates(cycle, ids, None, None))
    _log(cycle, LISTED_SOURCE, listed_rows, failed)
    return state


def backfill_job(cycle: Cycle, state: State) -> State:
    """Score solved results still at zero."""
    results = state.problem_results
    pending = results.where(F.coalesce("solved", F.lit(False)) & (F.col("score") == 0))
    results = cycle.writer.rewrite("problem_results", results, pending, lambda rows: backfill_scores(rows, cycle.policy))
    return replace(state, problem_results=results)


def ingest_submissions_job(cycle: Cycle, state: State) -> State:
    """Land accepted tracked submissions from the pages the stop rule keeps, once per id."""
    status = cycle.landing.status
    kept = subs.kept_page_calls(status)
    sightings = subs.accepted_sightings(kept, cycle.roster)
    accepted = _hold(cycle, subs.accepted_submissions(sightings))
    newcomers = _hold(cycle, dim.new_users(dim.first_spellings(dim.submission_sightings(sightings)), state.users))
    users = cycle.writer.save("users", upsert_users(state.users, newcomers, cycle.as_of))
    submissions = cycle.writer.save("submissions", upsert_submissions(state.submissions, accepted))
    count = accepted.count()
    cycle.stats["submissions_ingested"] = count
    # An unusable page only ends its own run, so the path counts as a success.
    _log(cycle, SUBMISSIONS_SOURCE, count, status.where(F.col("outcome") != "ok").count(), is_fatal=False)
    return replace(state, users=users, submissions=submissions)


def rerank_job(cycle: Cycle, state: State) -> State:
    """Re-rank touched problems over their whole stored history and rescore."""
    touched = _hold(cycle, cycle.touched)
    scoped = state.submissions.join(touched.select("contest_id", "problem_index"), ["contest_id", "problem_index"], "left_semi")
    ranks = _hold(cycle, solve_ranks(scoped))
    results = cycle.writer.rewrite(
        "problem_results", state.problem_results, touched, lambda rows: apply_solve_ranks(rows, ranks, cycle.policy)
    )
    ranked = results.where("solved").join(ranks.select(*RESULT_KEY), RESULT_KEY, "left_semi").count()
    cycle.stats["ranked_rows"] = ranked
    _log(cycle, RANKS_SOURCE, ranked)
    return replace(state, problem_results=results)


def finalize_job(cycle: Cycle, state: State) -> State:
    """Refresh wrong counts of touched solved results from each contest's latest standings."""
    touched = _hold(cycle, cycle.touched)
    counts = st.attempt_counts(cycle.landing.standings)
    fetched = st.with_contest_id(rsp.usable(cycle.landing.standings)).select("contest_id").distinct()
    results = cycle.writer.rewrite(
        "problem_results",
        state.problem_results,
        touched.join(fetched, "contest_id", "left_semi"),
        lambda rows: refresh_attempts(rows, counts, fetched, touched, cycle.policy),
    )
    return replace(state, problem_results=results)


def ranked_board(state: State) -> DataFrame:
    """Board with display names, ranks, totals and solved counts."""
    return leaderboard_ranks(leaderboard(state.users, state.problem_results)).select(
        "handle", "display_name", "rank", "total_score", "problems_solved"
    )


def publish_leaderboard_job(cycle: Cycle, state: State) -> tuple[State, DataFrame]:
    """Rank the board, append it as this poll's snapshot, and return it."""
    board = cycle.writer.save_any("board", ranked_board(state))
    snaps = cycle.writer.append_partition(
        "leaderboard_snapshots", snapshot_rows(board, cycle.poll_id, cycle.as_of), state.leaderboard_snapshots
    )
    cycle.stats["snapshot_rows"] = board.count()
    return replace(state, leaderboard_snapshots=snaps), board


def write_run_log(cycle: Cycle, state: State) -> State:
    """Append this poll's log rows, and its summary to the table ``run_summaries`` that all runs share."""
    rows = [
        (cycle.poll_id, cycle.as_of, status, int(count), error, source)
        for source, status, count, error in cycle.log_entries
    ]
    new = normalise_log(cycle.spark.createDataFrame(rows, schemas.FETCH_LOG))
    logs = cycle.writer.append_partition("fetch_log", new, normalise_log(state.fetch_log))
    standings_failed = any(s == "error" for src, s, _, _ in cycle.log_entries if src in (ROSTER_SOURCE, LISTED_SOURCE))
    status = "error" if standings_failed or cycle.failed_steps else "success"
    counts = [cycle.stats.get(name) for name in schemas.RUN_SUMMARIES.fieldNames()[4:]]
    summary = [(cycle.poll_id, cycle.as_of, status, ",".join(cycle.failed_steps), *counts)]
    write_poll_partition(
        cycle.spark.createDataFrame(summary, schemas.RUN_SUMMARIES),
        join_path(work_root(cycle.spark), "run_summaries"),
        schemas.RUN_SUMMARIES.fieldNames(),
    )
    return replace(state, fetch_log=logs)


def _guarded(cycle: Cycle, name: str, step, state: State) -> State:
    try:
        return step(cycle, state)
    except Exception as exc:  # a failed step costs only itself
        log.exception("step %s failed", name)
        cycle.failed_steps.append(name)
        source = {"roster": ROSTER_SOURCE, "listed": LISTED_SOURCE, "submissions": SUBMISSIONS_SOURCE}.get(name)
        if source:
            cycle.log_entries.append((source, "error", 0, f"{exc.__class__.__name__}: {exc}"))
        return state


def run_cycle(cycle: Cycle, state: State) -> tuple[State, DataFrame]:
    """All steps in order, each on the state the previous one left."""
    if not cycle.roster_present:
        raise ValueError("the tracked-handle file yields no handle")
    quarantine(cycle)
    steps = [
        ("roster", roster_standings_job),
        ("listed", listed_standings_job),
        ("backfill", backfill_job),
        ("submissions", ingest_submissions_job),
        ("rerank", rerank_job),
        ("finalize", finalize_job),
    ]
    for name, step in steps:
        state = _guarded(cycle, name, step, state)
    boards = []

    def publish(cycle: Cycle, state: State) -> State:
        state, board = publish_leaderboard_job(cycle, state)
        boards.append(board)
        return state

    state = _guarded(cycle, "publish", publish, state)
    state = write_run_log(cycle, state)
    return state, boards[0] if boards else ranked_board(state)
