"""Standings pairing, ranks with gaps, the paging stop rule, skew-safe numbering, upserts, phases."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from podium import schemas
from podium.operators import merge
from podium.operators import ranking as rk
from podium.operators import reports as rep
from podium.operators import standings as st
from podium.operators import submissions as subs
from podium.operators.sequence import sequence_number
from podium.sources import responses as rsp

from .rows import at, calls, ok, results, submissions

D = Decimal


def _standings(spark, rows_json, problems, poll=1, key="10", seconds=0):
    body = ok({"contest": {"name": "C"}, "problems": problems, "rows": rows_json})
    return rsp.parse_calls(calls(spark, [(poll, "contest.standings", key, 0, seconds, body)]), rsp.STANDINGS)


def test_lead_member_credit(spark):
    rows_json = [
        {"party": {"members": []}, "problemResults": []},
        {"party": {"members": [{"handle": "Ann"}, {"handle": "bob"}]}, "problemResults": []},
        {"party": {"members": [{"handle": ""}]}, "problemResults": []},
    ]
    got = [(r.row_pos, r.handle, r.display_name, r.n_members) for r in st.lead_members(_standings(spark, rows_json, [])).collect()]
    assert got == [(1, "ann", "Ann", 2)]


def test_pairing_by_position_drops_surplus_results(spark):
    problems = [{"index": "A", "rating": 1200}, {"index": "B"}]
    rows_json = [
        {"party": {"members": [{"handle": "Ann"}]},
         "problemResults": [{"points": 0.5, "rejectedAttemptCount": 2}, {"points": None}, {"points": 1}]},
        {"party": {"members": [{"handle": "bob"}]}, "problemResults": [{"points": 0}]},
    ]
    flat = st.flatten_standings(st.credited_rows(_standings(spark, rows_json, problems)))
    got = sorted((r.handle, r.problem_index, r.problem_rating, r.solved, r.verdict, r.wrong_submissions) for r in flat.collect())
    assert got == [("ann", "A", 1200, True, "OK", 2), ("ann", "B", None, False, None, 0), ("bob", "A", 1200, False, None, 0)]


def test_attempt_counts_last_position_and_last_row_win(spark):
    problems = [{"index": "A"}, {"index": "B"}, {"index": "A"}]
    rows_json = [
        {"party": {"members": [{"handle": "ann"}]},
         "problemResults": [{"rejectedAttemptCount": 1}, {"rejectedAttemptCount": 2}, {"rejectedAttemptCount": 3}]},
        {"party": {"members": [{"handle": "ANN"}]}, "problemResults": [{"rejectedAttemptCount": 7}, {}]},
    ]
    got = sorted((r.handle, r.problem_index, r.wrong_submissions) for r in st.attempt_counts(_standings(spark, rows_json, problems)).collect())
    # Index A's last position is 2, which the second row does not reach; B comes from the second row.
    assert got == [("ann", "A", 3), ("ann", "B", 0)]


def test_first_accept_ranks_and_id_tie_break(spark):
    subs_df = submissions(spark, [(1, "ann", 10), (2, "ann", 15), (3, "bob", 20), (9, "cat", 30), (8, "dan", 30)])
    got = sorted((r.handle, r.submission_id, r.solve_rank) for r in rk.solve_ranks(subs_df).collect())
    assert got == [("ann", 1, 1), ("bob", 3, 2), ("cat", 9, 4), ("dan", 8, 3)]


def test_rank_gaps_are_kept_and_bonus_follows_rank(spark):
    subs_df = submissions(spark, [(1, "ann", 10), (2, "bob", 20), (3, "cat", 30), (4, "dan", 40)])
    stored = results(spark, [{"handle": h} for h in ["ann", "cat", "dan"]] + [{"handle": "bob", "solved": False}])
    out = rk.apply_solve_ranks(stored, rk.solve_ranks(subs_df))
    got = sorted((r.handle, r.solve_rank, r.solve_order, r.score) for r in out.collect())
    assert got == [
        ("ann", 1, 1, D("150.0000")),
        ("bob", None, None, D("0.0000")),
        ("cat", 3, 3, D("150.0000")),
        ("dan", 4, 4, D("100.0000")),
    ]


def test_leaderboard_zero_users_and_handle_ties(spark):
    users = spark.createDataFrame([("bob", "Bob", at(0)), ("ann", None, at(0)), ("cy", "Cy", at(0))], schemas.USERS)
    stored = results(spark, [{"handle": "bob", "score": 100}, {"handle": "ann", "score": 100}, {"handle": "zed", "score": 5}])
    board = rk.leaderboard_ranks(rk.leaderboard(users, stored))
    got = sorted((r.rank, r.handle, r.total_score, r.problems_solved) for r in board.collect())
    assert got == [(1, "ann", D("100.0000"), 1), (2, "bob", D("100.0000"), 1), (3, "cy", D("0.0000"), 0)]


def _page(poll, contest, page, seconds, times, status="OK"):
    body = {"status": status, "result": [{"id": i, "creationTimeSeconds": t} for i, t in enumerate(times)]}
    return (poll, "contest.status", contest, page, seconds, body)


def test_paging_stop_rule_keeps_the_page_that_crosses_the_cutoff(spark):
    cutoff = int(at(0).timestamp()) - 1200
    raw = calls(
        spark,
        [
            _page(1, "10", 0, 0, [cutoff + 50]),
            _page(1, "10", 1, 1, [cutoff + 10, cutoff]),
            _page(1, "10", 2, 2, [cutoff - 1]),
            _page(1, "10", 3, 3, [cutoff - 50]),
            _page(1, "11", 0, 4, [cutoff + 5]),
            _page(1, "11", 1, 5, [], status="FAILED"),
            _page(1, "11", 2, 6, [cutoff + 1]),
        ],
    )
    kept = subs.recent_pages(rsp.parse_calls(raw, rsp.STATUS))
    assert sorted((r.contest_id, r.page_no) for r in kept.collect()) == [(10, 0), (10, 1), (10, 2), (11, 0)]


def test_sequence_number_splits_a_hot_group(spark):
    # One group holds nearly all rows; numbers must still be exactly 1..n per group.
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 50 == 0, F.lit("cold")).otherwise(F.lit("hot")).alias("g"),
        (F.col("id") * 7919 % 20000).alias("k"),
    )
    numbered = sequence_number(df, [F.col("k").asc()], partition_by=["g"], name="n", num_partitions=16)
    check = numbered.groupBy("g").agg(
        F.count(F.lit(1)).alias("c"), F.min("n").alias("lo"), F.max("n").alias("hi"), F.count_distinct("n").alias("d")
    )
    for r in check.collect():
        assert (r.lo, r.hi, r.d) == (1, r.c, r.c)
    ordered = numbered.where(F.col("g") == "hot").orderBy("n").select("k").collect()
    keys = [r.k for r in ordered]
    assert keys == sorted(keys)


def test_upsert_results_touches_only_supplied_columns_and_is_idempotent(spark):
    as_of = datetime(2026, 11, 19, tzinfo=timezone.utc)
    stored = results(spark, [{"handle": "ann", "score": 150, "solve_rank": 1, "solve_order": 1}])
    updates = spark.createDataFrame(
        [("ann", 1, "A", 1000, None, 0, False, "listed"), ("bob", 1, "A", None, "OK", 1, True, "listed")],
        "handle string, contest_id bigint, problem_index string, problem_rating int, verdict string, "
        "wrong_submissions int, solved boolean, path string",
    )
    once = merge.upsert_results(stored, updates, as_of)
    twice = merge.upsert_results(once, updates, as_of)
    got = sorted(tuple(r) for r in once.collect())
    assert got == sorted(tuple(r) for r in twice.collect())
    ann = [r for r in once.collect() if r.handle == "ann"][0]
    assert (ann.solved, ann.verdict, ann.score, ann.solve_rank) == (False, None, D("150.0000"), 1)
    bob = [r for r in once.collect() if r.handle == "bob"][0]
    assert (bob.score, bob.solve_rank, bob.computed_at.replace(tzinfo=timezone.utc)) == (D("0.0000"), None, as_of)


def test_phase_boundaries_and_open_ends(spark):
    schedule = spark.createDataFrame(
        [("OPEN", "o", at(100)), ("SET_B", "b", at(200)), ("CLOSE", "c", at(300)), ("ALT", "a", at(200))],
        schemas.CONTEST_SCHEDULE,
    )
    times = spark.createDataFrame([(at(s),) for s in [50, 100, 199, 200, 250, 300, 400]], "t timestamp")
    for bound in (10_000, 0):
        got = sorted((r.t, r.phase, r.seconds_to_next) for r in rep.current_phase(times, schedule, bound).collect())
        assert [(p, s) for _, p, s in got] == [
            (None, 50), ("OPEN", 100), ("OPEN", 1), ("SET_B", 100), ("SET_B", 50), ("CLOSE", None), ("CLOSE", None)
        ]


def test_problem_stats_count_only_those_who_tried(spark):
    rows = [("ann", True, 0), ("bob", False, 2), ("cat", False, 0), ("dan", False, 0)]
    stored = results(
        spark,
        [{"handle": h, "contest_id": 1, "problem_index": "A", "solved": s, "wrong_submissions": w} for h, s, w in rows],
    )
    (row,) = rep.contest_problem_stats(stored, submissions(spark, [])).collect()
    assert (row.attempted, row.solved, row.solve_rate) == (2, 1, 0.5)
