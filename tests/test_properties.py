"""Properties over the stored tables: exact ranks, conserved totals, partition-count
independence and idempotent merges."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from podium.functions.scoring import DEFAULT_POLICY
from podium.operators import merge
from podium.operators import ranking as rk
from podium.operators import submissions as subs
from podium.plans import catalog
from podium.sources.tables import load_table

from .compare import spark_rows


def _tables(data_dir: str) -> str:
    return os.path.join(data_dir, "sf0.01")


def test_board_ranks_are_exactly_one_to_n_and_totals_are_conserved(spark, data_dir):
    root = _tables(data_dir)
    board = catalog.leaderboard_ranks(spark, root)
    stats = board.agg(
        F.count(F.lit(1)).alias("n"), F.min("rank").alias("lo"), F.max("rank").alias("hi"),
        F.count_distinct("rank").alias("d"), F.sum("total_score").alias("total"),
    ).first()
    assert (stats.lo, stats.hi, stats.d) == (1, stats.n, stats.n)
    users = load_table(spark, root, "users").select("handle")
    results = load_table(spark, root, "problem_results").join(users, "handle", "left_semi")
    assert stats.total == results.agg(F.sum("score")).first()[0]


def test_solve_ranks_do_not_depend_on_partitioning(spark, data_dir):
    stored = load_table(spark, _tables(data_dir), "submissions")
    expected = sorted(spark_rows(rk.solve_ranks(stored)))
    for parts in (1, 13):
        shuffled = stored.repartition(parts, F.rand(seed=parts))
        assert sorted(spark_rows(rk.solve_ranks(shuffled))) == expected


def test_merges_are_idempotent(spark, data_dir):
    root = _tables(data_dir)
    accepted = catalog.accepted_submissions(spark, root)
    once = merge.upsert_submissions(load_table(spark, root, "submissions"), accepted)
    twice = merge.upsert_submissions(once, accepted)
    assert sorted(spark_rows(once)) == sorted(spark_rows(twice))
    ranks = rk.solve_ranks(load_table(spark, root, "submissions"))
    applied = rk.apply_solve_ranks(load_table(spark, root, "problem_results"), ranks, DEFAULT_POLICY)
    again = rk.apply_solve_ranks(applied, ranks, DEFAULT_POLICY)
    assert sorted(spark_rows(applied)) == sorted(spark_rows(again))


def test_affected_pairs_cover_every_accepted_submission(spark, data_dir):
    root = _tables(data_dir)
    accepted = catalog.accepted_submissions(spark, root)
    touched = subs.affected_problems(accepted)
    assert accepted.join(touched, ["contest_id", "problem_index"], "left_anti").count() == 0
    assert touched.agg(F.sum("n_accepts")).first()[0] == accepted.count()
