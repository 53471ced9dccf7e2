"""Scans of stored tables with declared schemas, projections and equality filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import schemas
from podium.session import join_path


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` tables."""
    return join_path(root, f"{name}.parquet")


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table under its declared schema.

    The declared schema avoids an inference pass and makes a file written by an
    older writer read with the current column types.
    """
    declared = schemas.TABLES.get(name)
    path = table_path(root, name)
    if declared is None:
        return spark.read.parquet(path)
    return spark.read.schema(declared).parquet(path)


def read_table(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    equals: Mapping[str, object] | None = None,
) -> DataFrame:
    """Project ``columns`` and keep rows where every ``column = value`` holds.

    Filters are plain equality predicates, so Catalyst pushes them into the
    Parquet scan (row-group statistics and, for partitioned tables, partition
    pruning).  NULL never equals a filter value.
    """
    out = df
    for col, value in (equals or {}).items():
        out = out.where(F.col(col) == F.lit(value))
    if columns:
        out = out.select(*columns)
    return out


def _default_column(value: object, dtype, as_of: datetime | None) -> Column:
    if value is schemas.AS_OF:
        if as_of is None:
            return F.lit(None).cast(dtype)
        return F.lit(as_of).cast(dtype)
    return F.lit(value).cast(dtype)


def conform_schema(df: DataFrame, name: str, as_of: datetime | None = None) -> DataFrame:
    """Bring rows written under an older or partial schema to table ``name``'s schema.

    Columns missing from ``df`` are added; a column with a declared default takes
    it where the value is absent or NULL, except time stamps defaulting to the run
    time, which only fill columns the input lacks entirely.  Extra columns are
    dropped and the declared column order is applied.
    """
    declared = schemas.TABLES[name]
    defaults = schemas.DEFAULTS.get(name, {})
    present = set(df.columns)
    cols = []
    for field in declared.fields:
        default = defaults.get(field.name)
        if field.name in present:
            value = F.col(field.name).cast(field.dataType)
            if default is not None and default is not schemas.AS_OF:
                value = F.coalesce(value, _default_column(default, field.dataType, as_of))
        elif default is not None:
            value = _default_column(default, field.dataType, as_of)
        else:
            value = F.lit(None).cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)
