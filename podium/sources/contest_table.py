"""Stored tables of which single contests are rewritten.

A poll touches a few contests.  Their rows are written as a new version, and
the rows of all other contests stay where they are.  Nothing is overwritten, so
readers of an earlier version keep a whole table.

A version is one folder of few files, however many contests it holds: with a
folder per contest, every read would first list them all.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from podium import schemas
from podium.session import join_path


class ContestTable:
    """Table ``name``: the rows of ``stored``, of which the ``versions`` under ``root`` replace whole contests.

    The newest version of each contest counts.
    """

    def __init__(self, spark: SparkSession, name: str, stored: DataFrame, root: str, versions: Sequence[int] = ()):
        self.spark = spark
        self.schema = schemas.TABLES[name]
        self.stored = stored
        self.root = root
        self.versions = list(versions)

    def rows(self) -> DataFrame:
        """The whole table in its newest state."""
        columns = self.schema.fieldNames()
        if not self.versions:
            return self.stored.select(*columns)
        paths = [join_path(self.root, f"version={v}") for v in self.versions]
        schema = StructType([*self.schema.fields, StructField("version", IntegerType())])
        rewritten = self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)
        # The version is a folder name, so this reads one column.
        newest = rewritten.groupBy("contest_id").agg(F.max("version").alias("version"))
        kept = self.stored.join(newest, "contest_id", "left_anti")
        if len(paths) > 1:
            rewritten = rewritten.join(newest, ["contest_id", "version"], "left_semi")
        return kept.select(*columns).unionByName(rewritten.select(*columns))

    def rewrite(self, contests: DataFrame, change: Callable[[DataFrame], DataFrame], version: int | None = None) -> DataFrame:
        """Write ``change`` of the rows of ``contests`` (``contest_id``) as the next version; return the whole table.

        ``change`` may add rows of these contests.  Writing a version again replaces it.
        """
        if version is None:
            version = max(self.versions, default=0) + 1
        self.versions = [v for v in self.versions if v < version]
        before = self.rows().join(contests.select("contest_id").distinct(), "contest_id", "left_semi")
        write_by_contest(change(before.select(*self.schema.fieldNames())), join_path(self.root, f"version={version}"))
        self.versions.append(version)
        return self.rows()


def write_by_contest(rows: DataFrame, path: str) -> None:
    """Write ``rows`` with each contest in few files.

    Small contests share a task and its file; a contest beyond the advisory
    partition size is written by several tasks.
    """
    rows.hint("rebalance", "contest_id").write.mode("overwrite").parquet(path)
