"""Catching up on missed results, gaps in the submission feed, and boards before and after a boundary."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from podium import schemas
from podium.operators.submissions import submission_coverage
from podium.plans import catalog, jobs
from podium.sources.lists import read_roster
from podium.sources.responses import RATING, STANDINGS, STATUS, parse_calls, unwrap_responses
from podium.sources.tables import load_table, table_path

from .compare import spark_rows
from .rows import T0, calls, list_lines, ok, results


def page(poll, contest, number, ids, is_old=False):
    """A made-up submission page; an old submission ends its run."""
    time = int(T0.timestamp()) - 10_000 * is_old
    return (poll, STATUS, str(contest), number, poll * 10, ok([{"id": i, "creationTimeSeconds": time} for i in ids]))


def test_coverage_joins_runs_and_shows_gaps(spark):
    raw = calls(spark, [
        page(1, 7, 0, [100, 95, None]), page(1, 7, 1, [94, 90], is_old=True), page(1, 7, 2, [50]),
        page(2, 7, 0, [110, 101], is_old=True),
        page(3, 7, 0, [130, 125], is_old=True), page(4, 7, 0, [140, 124], is_old=True), page(4, 7, 0, [140, 124], is_old=True),
        page(5, 8, 0, [6, 5]), page(5, 8, 1, []), page(6, 8, 0, [2, 1], is_old=True), page(7, 8, 0, [9], is_old=True),
        page(8, 9, 0, []), (8, STATUS, "10", 0, 0, None),
    ])
    found = submission_coverage(parse_calls(raw, STATUS))
    assert found.columns == ["contest_id", "first_id", "last_id", "n_runs", "n_submissions", "gap_after_id"]
    assert sorted(map(tuple, found.collect())) == [
        (7, 90, 110, 2, 6, None),
        (7, 124, 140, 2, 4, 110),
        (8, 1, 6, 2, 4, None),
        (8, 9, 9, 1, 1, 6),
    ]


def standings(contest, teams):
    """Made-up standings with one problem, solved by every team."""
    rows = [{"party": {"members": [{"handle": h} for h in team]}, "problemResults": [{"points": 1.0}]} for team in teams]
    return ok({"contest": {"id": contest, "name": f"Round {contest}"}, "problems": [{"index": "A", "rating": 1000}], "rows": rows})


def test_catching_up_loads_what_has_landed_once(spark):
    history = ok([{"contestId": i, "contestName": f"Round {i}"} for i in (1, 2, 3, 4, 2)])
    landing = jobs.Landing(calls(spark, [
        (1, RATING, "ANN", 0, 0, history),
        (1, STANDINGS, "1", 0, 1, standings(1, [["Ann"]])),
        (1, STANDINGS, "2", 0, 1, standings(2, [["bob"]])),
        (2, STANDINGS, "2", 0, 9, standings(2, [["bob"], ["Ann", "carl"]])),
        (1, STANDINGS, "3", 0, 1, standings(3, [["bob", "Ann"]])),
        (1, STANDINGS, "4", 0, 1, {"status": "FAILED", "comment": "not found"}),
    ]))
    tables = {name: spark.createDataFrame([], schemas.TABLES[name]) for name in jobs.STATE_TABLES}
    state = jobs.State(**tables | {"problem_results": results(spark, [{"handle": "ann", "contest_id": 1, "score": 5}])})
    roster = read_roster(list_lines(spark, "handles.txt", ["Ann", "dora"]))
    after, report = catalog.catch_up(spark, state, landing, roster, T0)
    assert sorted(map(tuple, report.collect())) == [("ann", 4, 1, 1, 1, 1), ("dora", 0, 0, 0, 0, 0)]
    stored = {(r.handle, r.contest_id): float(r.score) for r in after.problem_results.collect()}
    assert stored == {("ann", 1): 5.0, ("ann", 2): 100.0}
    assert [tuple(r)[:2] for r in after.users.collect()] == [("ann", "Ann")]
    assert [r.contest_id for r in after.contests.collect()] == [2]
    again, report = catalog.catch_up(spark, after, landing, roster, T0)
    assert sorted(map(tuple, report.collect())) == [("ann", 4, 2, 0, 1, 1), ("dora", 0, 0, 0, 0, 0)]
    assert sorted(spark_rows(again.problem_results)) == sorted(spark_rows(after.problem_results))


def test_late_polls_leave_the_frozen_board_alone(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    raw = load_table(spark, source, "api_responses")
    polls = [r.poll_id for r in raw.select("poll_id").distinct().orderBy("poll_id").collect()][::13][:2]
    boundary = raw.where(F.col("poll_id") == polls[1]).agg(F.max("fetched_at")).first()[0]
    folders = [tempfile.mkdtemp(prefix="podium-reveal-") for _ in range(2)]
    for folder, own in zip(folders, (polls, polls[:1]), strict=True):
        for name in [*jobs.STATE_TABLES, "list_files"]:
            load_table(spark, source, name).write.parquet(table_path(folder, name))
        raw.where(F.col("poll_id").isin(own)).write.parquet(table_path(folder, "api_responses"))
    spark.createDataFrame([("FREEZE", "made up", boundary)], schemas.CONTEST_SCHEDULE).write.parquet(table_path(folders[0], "contest_schedule"))
    revealed = catalog.reveal_board_job(spark, folders[0]).collect()
    early = {(r.handle, r.rank, r.total_score) for r in catalog.run_cycle(spark, folders[1]).collect()}
    assert {(r.handle, r.frozen_rank, r.frozen_total) for r in revealed if r.frozen_rank} == early
    assert sorted(r.final_rank for r in revealed) == list(range(1, len(revealed) + 1))


@pytest.mark.parametrize(
    "body", ['{"status":"OK"}]', "{'status':'OK'}", '{"status":"OK"} x', '{"status":"OK"},{}', "[]", '{"status":"OK"', "<html>", ""]
)
def test_anything_but_one_json_object_is_malformed(spark, body):
    assert unwrap_responses(calls(spark, [(1, STATUS, "1", 0, 0, body)])).first().outcome == "malformed"


@pytest.mark.parametrize(
    ("query", "endpoints"),
    [("scan_submission_pages", 1), ("accepted_submissions", 1), ("flatten_standings", 1), ("unwrap_responses", 1), ("combine_standings", 2)],
)
def test_plans_parse_each_endpoint_once(spark, data_dir, query, endpoints):
    plan = getattr(catalog, query)(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == endpoints


def test_default_policy_moves_nobody_on_rescored_results(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    board = catalog.apply_policy_job(spark, tables).collect()
    assert sum(r.rank_change for r in board) == 0
    assert any(r.old_total != r.new_total for r in board)
    for column in ("old_rank", "new_rank"):
        assert sorted(r[column] for r in board) == list(range(1, len(board) + 1))
