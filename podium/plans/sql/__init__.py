"""DuckDB reference SQL, one ``<query>.sql`` file per query whose result SQL can state.

Each file reads the stored tables as views named after them (``users``,
``problem_results``, ``api_responses``, ...) and returns the same columns as
the Spark query of the same name in :mod:`podium.plans.catalog`.  The tests
run both and compare the results as multisets.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
