"""Steps of a cycle fail alone, and only the contests that a step touches are written."""

import os

import pytest
from pyspark.sql import functions as F

from podium import schemas
from podium.plans import catalog, jobs
from podium.session import new_run_dir
from podium.sources.contest_table import ContestTable

from .compare import spark_rows
from .rows import results


@pytest.fixture
def cycle_of(spark, data_dir):
    """A function that runs a whole cycle; returns it, the state before and the state after."""
    cycles = []

    def run():
        cycle, state = catalog._cycle(spark, f"{data_dir}/sf0.001", "cycle_test", catalog.RUN_AS_OF)
        cycles.append(cycle)
        after, _ = jobs.run_cycle(cycle, state)
        return cycle, state, after

    yield run
    for cycle in cycles:
        cycle.landing.release()


def files_of(spark, folder: str) -> dict[int, set[str]]:
    """The files that hold rows of each contest in a version of a table."""
    rows = spark.read.parquet(folder).select("contest_id", F.input_file_name().alias("file"))
    return {r.contest_id: set(r.files) for r in rows.groupBy("contest_id").agg(F.collect_set("file").alias("files")).collect()}


def failing_once(method, at: int):
    """``method``, but its call number ``at`` raises."""
    calls = iter(range(1, 1000))

    def run(*args, **kwargs):
        if next(calls) == at:
            raise OSError("made up for this test")
        return method(*args, **kwargs)

    return run


@pytest.mark.parametrize(("at", "failed", "source"), [(1, "roster", jobs.ROSTER_SOURCE), (2, "listed", jobs.LISTED_SOURCE)])
def test_one_standings_path_can_fail_without_the_other(spark, data_dir, cycle_of, monkeypatch, at, failed, source):
    monkeypatch.setattr(jobs.StateWriter, "rewrite", failing_once(jobs.StateWriter.rewrite, at))
    cycle, _, after = cycle_of()
    assert cycle.failed_steps == [failed]
    log = after.fetch_log.where((F.col("poll_id") == cycle.poll_id) & F.col("error").contains("made up for this test"))
    assert [r.source for r in log.collect()] == [source]
    # The first version of the results holds the contests of the path that was stored.
    stored = set(files_of(spark, f"{cycle.writer.root}/problem_results/version=1"))
    of_other = cycle.listed if failed == "roster" else catalog.new_contests(spark, f"{data_dir}/sf0.001")
    assert stored or failed == "listed"  # the smallest tables may have no new contest to load
    assert stored <= {r.contest_id for r in of_other.collect()}


def test_cycle_logs_ranks_and_appends_its_summary(spark, cycle_of):
    cycle, _, after = cycle_of()
    log = {r.source: r for r in after.fetch_log.where(F.col("poll_id") == cycle.poll_id).collect()}
    assert log[jobs.RANKS_SOURCE].contests_processed == cycle.stats["ranked_rows"] > 0
    assert log[jobs.SUBMISSIONS_SOURCE].status == "success"
    summaries = spark.read.schema(schemas.RUN_SUMMARIES).parquet(os.path.join(jobs.work_root(spark), "run_summaries"))
    assert summaries.where(F.col("poll_id") == cycle.poll_id).first().snapshot_rows == after.users.count()


def test_untouched_contests_are_not_rewritten(spark):
    stored = results(spark, [{"handle": f"h{i}", "contest_id": i % 5} for i in range(50)])
    root = new_run_dir(spark, "contest_table")
    table = ContestTable(spark, "problem_results", stored, root)
    chosen = stored.where("contest_id < 2").select("contest_id")
    for score in (7, 9):
        table.rewrite(chosen, lambda rows, score=score: rows.withColumn("score", F.lit(score)))
        chosen = chosen.where("contest_id = 1")
    scores = {(r.contest_id, int(r.score)) for r in table.rows().collect()}
    assert scores == {(0, 7), (1, 9), (2, 0), (3, 0), (4, 0)}
    assert table.rows().count() == 50
    assert set(files_of(spark, f"{root}/version=2")) == {1}
    again = ContestTable(spark, "problem_results", stored, root, table.versions)
    assert sorted(spark_rows(again.rows())) == sorted(spark_rows(table.rows()))


def test_a_large_contest_is_written_by_several_tasks(spark):
    stored = results(spark, [{"handle": "h", "contest_id": 2041}]).drop("handle")
    stored = spark.range(0, 200_000, 1, 8).select(F.col("id").cast("string").alias("handle")).join(F.broadcast(stored), F.lit(True))
    small = results(spark, [{"handle": "h", "contest_id": i} for i in range(20)])
    root = new_run_dir(spark, "large_contest")
    name, size = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        both = stored.unionByName(small)
        ContestTable(spark, "problem_results", both, root).rewrite(both, lambda rows: rows)
    finally:
        spark.conf.set(name, before)
    files = files_of(spark, f"{root}/version=1")
    assert len(files[2041]) > 1
    assert len(files[1]) == 1


def test_files_do_not_grow_with_the_number_of_contests(spark):
    stored = results(spark, [{"handle": "h", "contest_id": i} for i in range(300)])
    root = new_run_dir(spark, "many_contests")
    table = ContestTable(spark, "problem_results", stored, root)
    table.rewrite(stored, lambda rows: rows)
    assert len(table.rows().inputFiles()) < 20
    assert table.rows().count() == 300
