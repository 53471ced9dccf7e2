"""Landed API responses: classification and flattening of the JSON bodies.

``api_responses`` holds one row per API call: ``poll_id, endpoint,
request_key, page_no, fetched_at, body``.  A call is *usable* when its body is
one complete JSON object whose ``status`` is ``"OK"``; absent and null fields
then take their defaults.  Each body is parsed once, with ``from_json`` and a
schema declaring only the fields the jobs read.

Malformed bodies (HTML error pages, truncated text) surface through the
corrupt-record column: a syntax error leaves every field NULL, while a wrongly
typed field still keeps ``status`` — so only the former is malformed.

The parsed document comes out of a one-element ``explode``.  Filters on it stay
above that step, so Spark can't copy the parser into each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from podium import schemas

RATING = "user.rating"
STANDINGS = "contest.standings"
STATUS = "contest.status"

_CORRUPT = "_corrupt_record"
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"}

CALL_COLUMNS = ["poll_id", "endpoint", "request_key", "page_no", "fetched_at"]


def _with_envelope(body_schema: StructType) -> StructType:
    fields = list(body_schema.fields)
    names = {f.name for f in fields}
    if "comment" not in names:
        fields.append(StructField("comment", schemas.ENVELOPE["comment"].dataType, True))
    fields.append(StructField(_CORRUPT, schemas.ENVELOPE[_CORRUPT].dataType, True))
    return StructType(fields)


def _with_doc(raw: DataFrame, schema: StructType) -> DataFrame:
    """The calls with their parsed body as ``doc``, parsed in one place of the plan."""
    doc = F.from_json(F.col("body"), schema, _JSON_OPTIONS)
    return raw.select(*CALL_COLUMNS, "body", F.explode(F.array(doc)).alias("doc"))


def _classify(body: Column, doc: Column) -> tuple[Column, Column]:
    """(outcome, reason) of a call given its raw body and parsed document."""
    # The parser stops at the end of the object; with one more item behind it, a list shows whether anything else follows.
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit(",1]"))), F.lit(0)) == 2
    malformed = doc.isNull() | (doc[_CORRUPT].isNotNull() & doc["status"].isNull()) | ~alone
    outcome = (
        F.when(body.isNull(), F.lit("failed"))
        .when(malformed, F.lit("malformed"))
        .when(doc["status"] == "OK", F.lit("ok"))
        .otherwise(F.lit("failed"))
    )
    comment = doc["comment"]
    reason = (
        F.when(body.isNull(), F.lit("no response"))
        .when(malformed | (doc["status"] == "OK"), F.lit(None).cast("string"))
        .otherwise(F.coalesce(F.when(comment != "", comment), F.lit("no comment")))
    )
    return outcome, reason


def unwrap_responses(raw: DataFrame) -> DataFrame:
    """Classify every landed call as ``ok``, ``failed`` or ``malformed`` with a reason.

    One output row per input row (repeats kept); only the envelope is parsed.
    """
    parsed = _with_doc(raw, schemas.ENVELOPE)
    outcome, reason = _classify(F.col("body"), F.col("doc"))
    return parsed.select(*CALL_COLUMNS, outcome.alias("outcome"), reason.alias("reason"))


def parse_calls(raw: DataFrame, endpoint: str) -> DataFrame:
    """Calls to ``endpoint`` with ``outcome``, ``reason`` and the typed ``doc``.

    The endpoint filter is a plain predicate, so it reaches the Parquet scan.
    """
    body_schema = {
        RATING: schemas.RATING_BODY,
        STANDINGS: schemas.STANDINGS_BODY,
        STATUS: schemas.STATUS_BODY,
    }[endpoint]
    parsed = _with_doc(raw.where(F.col("endpoint") == endpoint), _with_envelope(body_schema))
    outcome, reason = _classify(F.col("body"), F.col("doc"))
    return parsed.select(
        *CALL_COLUMNS,
        outcome.alias("outcome"),
        reason.alias("reason"),
        F.col("doc.result").alias("result"),
    )


def usable(calls: DataFrame) -> DataFrame:
    return calls.where(F.col("outcome") == "ok")


def request_contest_id(col: str = "request_key") -> Column:
    """Contest id of a standings or status call (its request key as an integer)."""
    return F.col(col).try_cast("bigint")


def _size0(col: Column) -> Column:
    return F.coalesce(F.size(col), F.lit(0))


def pick_call(calls: DataFrame, key: list[str], latest: bool = False) -> DataFrame:
    """Earliest (or latest) call per ``key`` by ``fetched_at`` then ``poll_id``.

    A per-key ``row_number() = 1`` filter, which Spark plans as a
    ``WindowGroupLimit`` so only one candidate per key leaves each map task.
    """
    from pyspark.sql import Window

    if latest:
        order = [F.col("fetched_at").desc(), F.col("poll_id").desc(), F.col("page_no").desc()]
    else:
        order = [F.col("fetched_at").asc(), F.col("poll_id").asc(), F.col("page_no").asc()]
    w = Window.partitionBy(*key).orderBy(*order)
    return calls.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


# ---------------------------------------------------------------- user.rating


def rating_entries(rating_calls: DataFrame) -> DataFrame:
    """One row per rating-history element of usable calls (elements lacking contestId skipped)."""
    return (
        usable(rating_calls)
        .select(
            "poll_id",
            "fetched_at",
            F.lower("request_key").alias("handle"),
            F.posexplode("result").alias("entry_pos", "entry"),
        )
        .where(F.col("entry.contestId").isNotNull())
        .select(
            "poll_id",
            "fetched_at",
            "handle",
            F.col("entry_pos").cast("int").alias("entry_pos"),
            F.col("entry.contestId").alias("contest_id"),
            F.col("entry.contestName").alias("contest_name"),
        )
    )


def scan_rating_history(raw: DataFrame) -> DataFrame:
    """Flatten usable rating histories: one row per (call, entry)."""
    return rating_entries(parse_calls(raw, RATING))


# ---------------------------------------------------------------- contest.standings


def standings_headers(standings_calls: DataFrame) -> DataFrame:
    """One header row per usable standings call that carries a contest object."""
    contest = F.col("result.contest")
    return (
        usable(standings_calls)
        .where(contest.isNotNull())
        .select(
            "poll_id",
            "fetched_at",
            request_contest_id().alias("contest_id"),
            contest["name"].alias("name"),
            F.coalesce(contest["startTimeSeconds"], F.lit(0)).cast("bigint").alias("start_seconds"),
            F.coalesce(contest["durationSeconds"], F.lit(0)).cast("int").alias("duration_seconds"),
            _size0(F.col("result.problems")).cast("int").alias("n_problems"),
            _size0(F.col("result.rows")).cast("int").alias("n_rows"),
        )
    )


def scan_standings(raw: DataFrame) -> DataFrame:
    """Header of every usable standings response with its array sizes."""
    return standings_headers(parse_calls(raw, STANDINGS))


# ---------------------------------------------------------------- contest.status


def status_elements(status_calls: DataFrame) -> DataFrame:
    """One row per listed submission of every usable status page."""
    members = F.col("sub.author.members")
    return (
        usable(status_calls)
        .select(
            "poll_id",
            request_contest_id().alias("contest_id"),
            "page_no",
            "fetched_at",
            F.posexplode("result").alias("pos", "sub"),
        )
        .select(
            "poll_id",
            "contest_id",
            "page_no",
            "fetched_at",
            F.col("pos").cast("int").alias("pos"),
            F.col("sub.id").alias("submission_id"),
            F.coalesce(F.col("sub.creationTimeSeconds"), F.lit(0)).cast("bigint").alias("creation_time_seconds"),
            F.col("sub.verdict").alias("verdict"),
            F.coalesce(F.col("sub.problem.index"), F.lit("")).alias("problem_index"),
            F.get(members, 0)["handle"].alias("lead_handle"),
            F.col("sub.author.participantType").alias("participant_type"),
        )
    )


def scan_submission_pages(raw: DataFrame) -> DataFrame:
    """Flatten usable submission pages, repeats across polls kept."""
    return status_elements(parse_calls(raw, STATUS))
