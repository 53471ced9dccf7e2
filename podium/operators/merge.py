"""Upserts and cascading removal over Parquet table states.

Parquet tables take no ``MERGE``: each operator returns the *next state* of a
table and the caller writes it to a new folder.  ``upsert`` is a full outer
join on the key; each supplied column takes the update's value wherever an
update exists — a supplied NULL overwrites, so no ``coalesce`` — while the
others keep the stored value or take their insert default.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from podium import schemas


def latest_per_key(updates: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the last update per key by ``order`` (a map-side combined ``max_by``)."""
    values = [c for c in updates.columns if c not in keys]
    picked = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("_v")
    )
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    supplied: Sequence[str],
    schema: StructType,
    insert_values: Mapping[str, Column] | None = None,
    insert_only: Sequence[str] = (),
    scope: Sequence[str] | None = None,
) -> DataFrame:
    """Next state of ``target`` after applying ``updates`` (one row per key in each).

    ``supplied`` columns come from the update wherever one exists;
    ``insert_only`` columns come from the update for new rows only; other
    columns keep the stored value, and new rows take ``insert_values`` (or NULL).

    Only stored rows whose ``scope`` columns (the key by default) occur in the
    updates go through the merge join.  The rest are split off by an anti join
    against the distinct update keys — broadcast by the planner when that set
    is small, as it is for one poll — so the stored table is not shuffled.
    An empty ``scope`` means that ``target`` holds nothing else.
    """
    insert_values = dict(insert_values or {})
    scope = list(keys if scope is None else scope)
    columns = schema.fieldNames()
    passthrough = None
    if scope:
        touched = updates.select(*scope).distinct()
        passthrough = target.join(touched, scope, "left_anti").select(*columns)
        target = target.join(touched, scope, "left_semi")
    t = target.select(*[F.col(c) for c in columns]).withColumn("_in_t", F.lit(True))
    u_cols = list(keys) + [c for c in [*supplied, *insert_only] if c not in keys]
    u = updates.select(*[F.col(c).alias(c if c in keys else f"_u_{c}") for c in u_cols]).withColumn(
        "_in_u", F.lit(True)
    )
    joined = t.join(u, list(keys), "full_outer")
    in_u = F.coalesce(F.col("_in_u"), F.lit(False))
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    out = []
    for field in schema.fields:
        c = field.name
        if c in keys:
            value = F.col(c)
        elif c in supplied:
            value = F.when(in_u, F.col(f"_u_{c}")).otherwise(F.col(c))
        elif c in insert_only:
            value = F.when(in_t, F.col(c)).otherwise(F.col(f"_u_{c}"))
        else:
            default = insert_values.get(c, F.lit(None))
            value = F.when(in_t, F.col(c)).otherwise(default)
        out.append(value.cast(field.dataType).alias(c))
    merged = joined.select(*out)
    return merged.unionByName(passthrough) if passthrough else merged


def upsert_users(users: DataFrame, seen: DataFrame, as_of: datetime) -> DataFrame:
    """Merge seen handles (``handle, display_name``) into users; ``created_at`` survives.

    The display name is the seen spelling, or the handle when that is NULL or empty.
    """
    updates = seen.select(
        "handle",
        F.coalesce(F.when(F.col("display_name") != "", F.col("display_name")), F.col("handle")).alias("display_name"),
    )
    return upsert(
        users,
        updates,
        ["handle"],
        ["display_name"],
        schemas.USERS,
        {"created_at": F.lit(as_of)},
    )


def upsert_contests(contests: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge contest rows, overwriting name, start and duration (even with '' or epoch 0)."""
    return upsert(
        contests,
        updates,
        ["contest_id"],
        ["name", "start_time", "duration_seconds"],
        schemas.CONTESTS,
    )


STANDINGS_COLUMNS = ["problem_rating", "verdict", "wrong_submissions", "solved"]


def upsert_results(
    results: DataFrame,
    updates: DataFrame,
    as_of: datetime,
    supplied: Sequence[str] = tuple(STANDINGS_COLUMNS),
    scope: Sequence[str] = ("contest_id",),
) -> DataFrame:
    """Merge result updates, touching only the ``supplied`` columns.

    Only stored rows of contests present in the updates go through the merge
    join; all other contests pass through without a shuffle.  New rows get
    score 0, NULL ranks and ``computed_at = as_of``.
    """
    return upsert(
        results,
        updates,
        ["handle", "contest_id", "problem_index"],
        list(supplied),
        schemas.PROBLEM_RESULTS,
        {
            "wrong_submissions": F.lit(0),
            "solved": F.lit(False),
            "score": F.lit(0),
            "computed_at": F.lit(as_of),
        },
        scope=scope,
    )


def upsert_submissions(submissions: DataFrame, accepted: DataFrame, scope: Sequence[str] | None = None) -> DataFrame:
    """Merge accepted submissions once per id; stored ids keep their first ``fetched_at``."""
    updates = accepted.select(
        "id",
        "handle",
        "contest_id",
        "problem_index",
        F.lit("OK").alias("verdict"),
        "creation_time_seconds",
        F.col("first_fetched_at").alias("fetched_at"),
    )
    return upsert(
        submissions,
        updates,
        ["id"],
        ["handle", "contest_id", "problem_index", "verdict", "creation_time_seconds"],
        schemas.SUBMISSIONS,
        insert_only=["fetched_at"],
        scope=scope,
    )


def upsert_schedule(schedule: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert phase boundaries on the phase name, overwriting label and time."""
    return upsert(schedule, updates, ["phase"], ["label", "at_time"], schemas.CONTEST_SCHEDULE)


def purge_cascade(
    tables: Mapping[str, DataFrame],
    removed_users: DataFrame,
    removed_contests: DataFrame,
) -> dict[str, DataFrame]:
    """Remove users and contests with every dependent result, submission and snapshot.

    Each child table loses its rows by one anti join per removed key set.
    """
    gone_u = removed_users.select("handle").distinct()
    gone_c = removed_contests.select("contest_id").distinct()
    out = dict(tables)
    out["users"] = tables["users"].join(gone_u, "handle", "left_anti")
    out["contests"] = tables["contests"].join(gone_c, "contest_id", "left_anti")
    for name in ("problem_results", "submissions"):
        out[name] = tables[name].join(gone_u, "handle", "left_anti").join(gone_c, "contest_id", "left_anti")
    out["leaderboard_snapshots"] = tables["leaderboard_snapshots"].join(gone_u, "handle", "left_anti")
    return out
