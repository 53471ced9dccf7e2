"""Declared schemas of the stored tables and of the landed API bodies.

Only the JSON fields the jobs read are declared; Spark's JSON reader skips the
rest, which keeps parsing cheap and makes column pruning explicit.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SCORE = DecimalType(18, 4)
TOTAL = DecimalType(28, 4)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# ---------------------------------------------------------------- stored tables

API_RESPONSES = _struct(
    ("poll_id", LongType()),
    ("endpoint", StringType()),
    ("request_key", StringType()),
    ("page_no", IntegerType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)

LIST_FILES = _struct(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

USERS = _struct(
    ("handle", StringType()),
    ("display_name", StringType()),
    ("created_at", TimestampType()),
)

CONTESTS = _struct(
    ("contest_id", LongType()),
    ("name", StringType()),
    ("start_time", TimestampType()),
    ("duration_seconds", IntegerType()),
)

PROBLEM_RESULTS = _struct(
    ("handle", StringType()),
    ("contest_id", LongType()),
    ("problem_index", StringType()),
    ("problem_rating", IntegerType()),
    ("verdict", StringType()),
    ("wrong_submissions", IntegerType()),
    ("solved", BooleanType()),
    ("solve_order", IntegerType()),
    ("solve_rank", IntegerType()),
    ("score", SCORE),
    ("computed_at", TimestampType()),
)

SUBMISSIONS = _struct(
    ("id", LongType()),
    ("handle", StringType()),
    ("contest_id", LongType()),
    ("problem_index", StringType()),
    ("verdict", StringType()),
    ("creation_time_seconds", LongType()),
    ("fetched_at", TimestampType()),
)

FETCH_LOG = _struct(
    ("poll_id", LongType()),
    ("run_at", TimestampType()),
    ("status", StringType()),
    ("contests_processed", IntegerType()),
    ("error", StringType()),
    ("source", StringType()),
)

RUN_SUMMARIES = _struct(
    ("poll_id", LongType()),
    ("run_at", TimestampType()),
    ("status", StringType()),
    ("failed_steps", StringType()),
    ("submissions_ingested", LongType()),
    ("ranked_rows", LongType()),
    ("snapshot_rows", LongType()),
)

LEADERBOARD_SNAPSHOTS = _struct(
    ("poll_id", LongType()),
    ("handle", StringType()),
    ("taken_at", TimestampType()),
    ("rank", IntegerType()),
    ("total_score", TOTAL),
)

CONTEST_SCHEDULE = _struct(
    ("phase", StringType()),
    ("label", StringType()),
    ("at_time", TimestampType()),
)

ANNOUNCEMENTS = _struct(
    ("body", StringType()),
    ("pinned", BooleanType()),
    ("created_at", TimestampType()),
)

PREDICTION_OPTION = _struct(("label", StringType()), ("votes", IntegerType()))

PREDICTIONS = _struct(
    ("question", StringType()),
    ("options", ArrayType(PREDICTION_OPTION)),
    ("closed", BooleanType()),
    ("sort_order", IntegerType()),
)

TABLES: dict[str, StructType] = {
    "api_responses": API_RESPONSES,
    "list_files": LIST_FILES,
    "users": USERS,
    "contests": CONTESTS,
    "problem_results": PROBLEM_RESULTS,
    "submissions": SUBMISSIONS,
    "fetch_log": FETCH_LOG,
    "leaderboard_snapshots": LEADERBOARD_SNAPSHOTS,
    "contest_schedule": CONTEST_SCHEDULE,
    "announcements": ANNOUNCEMENTS,
    "predictions": PREDICTIONS,
}

# Column defaults applied when older or partial rows are brought to the
# current schema (values the table definitions give; ``None`` means NULL,
# and the marker AS_OF means "the run's own time").
AS_OF = object()
DEFAULTS: dict[str, dict[str, object]] = {
    "users": {"created_at": AS_OF},
    "problem_results": {
        "wrong_submissions": 0,
        "solved": False,
        "score": 0,
        "computed_at": AS_OF,
    },
    "submissions": {"fetched_at": AS_OF},
    "fetch_log": {"run_at": AS_OF, "contests_processed": 0},
    "leaderboard_snapshots": {"taken_at": AS_OF},
    "announcements": {"pinned": False, "created_at": AS_OF},
    "predictions": {"closed": False, "sort_order": 0},
}

# ---------------------------------------------------------------- API bodies

MEMBERS = ArrayType(_struct(("handle", StringType())))

ENVELOPE = _struct(
    ("status", StringType()),
    ("comment", StringType()),
    ("_corrupt_record", StringType()),
)

RATING_ENTRY = _struct(("contestId", LongType()), ("contestName", StringType()))

RATING_BODY = _struct(
    ("status", StringType()),
    ("result", ArrayType(RATING_ENTRY)),
)

STANDINGS_PROBLEM = _struct(("index", StringType()), ("rating", IntegerType()))

STANDINGS_RESULT_CELL = _struct(
    ("points", DoubleType()),
    ("rejectedAttemptCount", IntegerType()),
)

STANDINGS_ROW = _struct(
    ("party", _struct(("members", MEMBERS))),
    ("problemResults", ArrayType(STANDINGS_RESULT_CELL)),
)

STANDINGS_CONTEST = _struct(
    ("name", StringType()),
    ("startTimeSeconds", LongType()),
    ("durationSeconds", IntegerType()),
)

STANDINGS_BODY = _struct(
    ("status", StringType()),
    (
        "result",
        _struct(
            ("contest", STANDINGS_CONTEST),
            ("problems", ArrayType(STANDINGS_PROBLEM)),
            ("rows", ArrayType(STANDINGS_ROW)),
        ),
    ),
)

SUBMISSION_ENTRY = _struct(
    ("id", LongType()),
    ("creationTimeSeconds", LongType()),
    ("verdict", StringType()),
    ("problem", _struct(("index", StringType()))),
    (
        "author",
        _struct(("members", MEMBERS), ("participantType", StringType())),
    ),
)

STATUS_BODY = _struct(
    ("status", StringType()),
    ("result", ArrayType(SUBMISSION_ENTRY)),
)
