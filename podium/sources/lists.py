"""The two hand-edited list files: tracked handles and listed contest ids.

Both arrive as one row per line (``file_name, line_no, line``), the form
``spark.read.text`` gives with a line number attached, so a roster of any
size is read in parallel and file order is carried as data, never as
partition order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.text import parse_ascii_long, strip_unicode

ROSTER_FILE = "handles.txt"
CONTEST_LIST_FILE = "contests.txt"


class EmptyRosterError(ValueError):
    """The tracked-handle file yields no handle."""


def _content_lines(list_files: DataFrame, file_name: str) -> DataFrame:
    return (
        list_files.where(F.col("file_name") == file_name)
        .select("line_no", strip_unicode("line").alias("text"))
        .where((F.col("text") != "") & ~F.col("text").startswith("#"))
    )


def roster_handles(list_files: DataFrame) -> DataFrame:
    """Distinct lowercased handles with the first line giving each (no emptiness check)."""
    return (
        _content_lines(list_files, ROSTER_FILE)
        .select(F.lower("text").alias("handle"), "line_no")
        .groupBy("handle")
        .agg(F.min("line_no").alias("first_line"))
    )


def read_roster(list_files: DataFrame) -> DataFrame:
    """Tracked handles: ``handle, first_line``; raises when the file yields none.

    Lines are stripped of Unicode white space; blank lines and lines starting
    with ``#`` are skipped; a later ``#`` is part of the handle.
    """
    roster = roster_handles(list_files)
    if roster.isEmpty():
        raise EmptyRosterError(f"{ROSTER_FILE} yields no tracked handle")
    return roster


def read_contest_list(list_files: DataFrame) -> DataFrame:
    """Listed contests: ``line_no, contest_id``, one row per integer line, repeats kept."""
    return (
        _content_lines(list_files, CONTEST_LIST_FILE)
        .select("line_no", parse_ascii_long("text").alias("contest_id"))
        .where(F.col("contest_id").isNotNull())
    )


def list_file_lines(spark, path: str, file_name: str) -> DataFrame:
    """Read a list file from storage into ``file_name, line_no, line`` rows.

    ``line_no`` is the 0-based line position: each file is read whole
    (``wholetext``), split on newlines and numbered with ``posexplode``.
    """
    text = spark.read.text(path, wholetext=True)
    return text.select(
        F.lit(file_name).alias("file_name"),
        F.posexplode(F.split(F.col("value"), "\n")).alias("line_no", "line"),
    ).select("file_name", F.col("line_no").cast("bigint"), "line")
