"""Builders for small hand-made inputs (all values are made up for the tests)."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from podium import schemas

T0 = datetime(2026, 11, 18, 12, 0, tzinfo=timezone.utc)


def at(seconds: int) -> datetime:
    return T0 + timedelta(seconds=seconds)


def calls(spark, rows):
    """api_responses rows from (poll_id, endpoint, request_key, page_no, seconds, body) tuples.

    ``body`` may be a dict (dumped to JSON), a string (kept as is) or None.
    """
    data = [
        (p, e, k, n, at(s), json.dumps(b) if isinstance(b, (dict, list)) else b) for p, e, k, n, s, b in rows
    ]
    return spark.createDataFrame(data, schemas.API_RESPONSES)


def ok(result) -> dict:
    return {"status": "OK", "result": result}


def list_lines(spark, file_name: str, lines: list[str]):
    return spark.createDataFrame(
        [(file_name, i, line) for i, line in enumerate(lines)], schemas.LIST_FILES
    )


def results(spark, rows):
    """problem_results rows from dicts; missing columns take table defaults."""
    full = []
    for r in rows:
        full.append(
            (
                r["handle"],
                r.get("contest_id", 1),
                r.get("problem_index", "A"),
                r.get("problem_rating", 1000),
                r.get("verdict", "OK" if r.get("solved", True) else None),
                r.get("wrong_submissions", 0),
                r.get("solved", True),
                r.get("solve_order"),
                r.get("solve_rank"),
                r.get("score", 0),
                r.get("computed_at", T0),
            )
        )
    from decimal import Decimal

    full = [(*f[:9], Decimal(f[9]), f[10]) for f in full]
    return spark.createDataFrame(full, schemas.PROBLEM_RESULTS)


def submissions(spark, rows):
    """submissions rows from (id, handle, seconds) tuples in contest 1, problem A."""
    return spark.createDataFrame(
        [(i, h, 1, "A", "OK", s, T0) for i, h, s in rows], schemas.SUBMISSIONS
    )
