"""Official ranks, withdrawn solves, solve milestones and the compact snapshot history, on made-up rows."""

from collections import defaultdict
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from podium import schemas
from podium.operators import corrections, history
from podium.operators import ranking as rk
from podium.plans import catalog, jobs
from podium.sources.responses import STANDINGS

from .rows import T0, at, calls, ok, results, submissions


def test_official_ranks_skip_unofficial_accepts(spark):
    accepts = submissions(spark, [(1, "guest", 10), (2, "ann", 20), (3, "bob", 30), (4, "guest", 40), (5, "visitor", 50)])
    seen = [(1, "PRACTICE"), (1, "CONTESTANT"), (2, None), (4, "CONTESTANT"), (5, "VIRTUAL"), (9, "PRACTICE")]
    ranks = corrections.official_ranks(accepts, spark.createDataFrame(seen, "submission_id long, participant_type string"))
    assert {r.handle: (r.open_rank, r.official_rank) for r in ranks.collect()} == {
        "guest": (1, 3), "ann": (2, 1), "bob": (3, 2), "visitor": (4, None),
    }
    stored = results(spark, [
        {"handle": "visitor", "solve_rank": 3, "solve_order": 3, "score": 200},
        {"handle": "ann"}, {"handle": "bob", "solved": False}, {"handle": "carl", "solve_rank": 9, "score": 7},
    ])
    after = {r.handle: (r.solve_order, r.solve_rank, int(r.score)) for r in corrections.apply_official_ranks(stored, ranks).collect()}
    plain, bonus = (int(rk.score_results(results(spark, [{"handle": "x", "solve_order": o}])).first().new_score) for o in (None, 1))
    assert after == {"visitor": (None, None, plain), "ann": (1, 1, bonus), "bob": (None, None, 0), "carl": (None, 9, 7)}


def standings(contest, rows):
    """Made-up standings with one problem; ``rows`` are members and points."""
    found = [{"party": {"members": [{"handle": h} for h in team]}, "problemResults": [{"points": p}]} for team, p in rows]
    return ok({"contest": {"id": contest}, "problems": [{"index": "A", "rating": 1000}], "rows": found})


def test_revoked_solves_pass_their_places_on(spark):
    landing = jobs.Landing(calls(spark, [
        (1, STANDINGS, "1", 0, 1, standings(1, [(["Ann"], 1.0), (["gone"], 1.0)])),
        (2, STANDINGS, "1", 0, 5, standings(1, [(["Ann"], 0.0), (["bob", "Mate"], 1.0), (["carl"], 1.0)])),
        (3, STANDINGS, "1", 0, 9, standings(1, [])),
        (3, STANDINGS, "2", 0, 9, {"status": "FAILED", "comment": "not found"}),
    ]))
    order = ["ann", "gone", "mate", "bob", "carl"]
    ranked = [{"handle": h, "solve_rank": i, "solve_order": i, "score": 5} for i, h in enumerate(order, 1)]
    stored = results(spark, [*ranked, {"handle": "idle", "solved": False}, {"handle": "ann", "contest_id": 2, "score": 5}])
    accepts = submissions(spark, [(i, h, i) for i, h in enumerate(["ANN", *order], 1)])
    after, remaining, report = catalog.revoke_solves(spark, stored, accepts, landing)
    found = {(r.handle, r.contest_id): (r.solved, r.verdict, r.solve_rank, r.change) for r in report.collect()}
    assert found == {
        ("ann", 1): (False, None, None, "rejudged"), ("gone", 1): (False, None, None, "removed"),
        ("mate", 1): (True, "OK", 1, "reranked"), ("bob", 1): (True, "OK", 2, "reranked"), ("carl", 1): (True, "OK", 3, "reranked"),
        ("idle", 1): (False, None, None, None), ("ann", 2): (True, "OK", None, None),
    }
    assert sorted(r.handle for r in remaining.collect()) == ["bob", "carl", "mate"]
    assert sorted(after.collect()) == sorted(report.drop("change").select(*after.columns).collect())
    again, _, report = catalog.revoke_solves(spark, after, remaining, landing)
    assert report.where("change is not null").isEmpty() and again.exceptAll(after).isEmpty()


def test_milestones_equal_a_plain_count(spark):
    rng = np.random.default_rng(2)
    rows = [
        (i, f"h{min(rng.integers(12), 5)}", int(rng.integers(4)), "ABC"[rng.integers(3)], "OK", int(rng.integers(50)), T0) for i in range(300)
    ]
    solved, count, reached, wanted = set(), defaultdict(int), defaultdict(int), set()
    for i, handle, contest, problem, _, seconds, _ in sorted(rows, key=lambda r: (r[5], r[0])):
        if (handle, contest, problem) not in solved:
            solved.add((handle, contest, problem))
            count[handle] += 1
            reached[count[handle]] += 1
            wanted.add((handle, count[handle], i, seconds, reached[count[handle]]))
    found = rk.solve_milestones(spark.createDataFrame(rows, schemas.SUBMISSIONS))
    assert found.columns == ["handle", "n_solves", "submission_id", "reached_at", "place"]
    found = found.withColumn("reached_at", F.unix_timestamp("reached_at")).collect()
    assert len(found) == len(wanted) and set(map(tuple, found)) == wanted


def test_compact_history_restores_every_snapshot(spark):
    boards = {
        "steady": {p: (1, 10) for p in (2, 3, 5, 8)},
        "returning": {2: (2, 5), 3: (3, 5), 5: (2, 5), 8: (2, 5)},
        "absent": {2: (4, 1), 5: (4, 1), 8: (4, 1)},
    }
    rows = [(p, h, at(p), rank, Decimal(total)) for h, own in boards.items() for p, (rank, total) in own.items()]
    snapshots = spark.createDataFrame(rows, "poll_id long, handle string, taken_at timestamp, rank int, total_score decimal(28,4)")
    polls = history.numbered_polls(snapshots)
    stretches = history.compact_snapshots(snapshots, polls)
    assert sorted((r.handle, r.first_poll_id, r.last_poll_id, r.n_polls, r["rank"]) for r in stretches.collect()) == [
        ("absent", 2, 2, 1, 4), ("absent", 5, 8, 2, 4),
        ("returning", 2, 2, 1, 2), ("returning", 3, 3, 1, 3), ("returning", 5, 8, 2, 2),
        ("steady", 2, 8, 4, 1),
    ]
    restored = history.restore_snapshots(stretches, polls)
    assert sorted(restored.collect()) == sorted(snapshots.select(*restored.columns).collect())
    assert history.same_boards(restored, snapshots)
    assert not history.same_boards(restored.where("poll_id <> 5"), snapshots)
