"""The scoring policy as a Column: published cases and unclamped inputs."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from podium.functions.scoring import DEFAULT_POLICY, ScoringPolicy, score_expr

CASE_SCHEMA = StructType(
    [
        StructField("rating", IntegerType()),
        StructField("order", IntegerType()),
        StructField("wrong", IntegerType()),
        StructField("solved", BooleanType()),
    ]
)

# (rating, order, wrong, solved) -> expected score
CASES = [
    ((2000, 1, 0, True), "300"),
    ((1000, None, 10, True), "60"),
    ((1000, None, 3, True), "70"),
    ((1000, None, 4, True), "60"),
    ((3000, 1, 0, False), "0"),
    ((1500, None, 1, True), "135"),
    ((1500, 4, 0, True), "150"),
    ((None, None, 0, True), "100"),
    # Unclamped inputs: rating 1100, rating 0, third place, order 0, a negative wrong count.
    ((1100, None, 0, True), "110"),
    ((0, 1, 0, True), "0"),
    ((1000, 3, 0, True), "150"),
    ((1000, 0, 0, True), "100"),
    ((1000, None, -1, True), "110"),
    # A NULL wrong count counts as none, not as the penalty floor.
    ((1000, None, None, True), "100"),
]


def test_published_and_edge_cases(spark):
    df = spark.createDataFrame([c for c, _ in CASES], CASE_SCHEMA)
    got = df.select(score_expr("rating", "order", "wrong", "solved").alias("s")).collect()
    assert [r.s for r in got] == [Decimal(e).quantize(Decimal("0.0001")) for _, e in CASES]


def test_score_is_decimal_18_4(spark):
    df = spark.createDataFrame([(1100, None, 0, True)], CASE_SCHEMA)
    assert df.select(score_expr("rating", "order", "wrong", "solved")).schema[0].dataType.simpleString() == "decimal(18,4)"


def test_default_policy_constants_are_sane():
    p = DEFAULT_POLICY
    assert p.base_score > 0 and p.top_multiplier > 1 and 0 < p.penalty_floor < 1
    assert p.penalty_per_wrong > 0 and p.default_difficulty > 0


def test_invalid_policy_is_rejected():
    with pytest.raises(ValueError):
        ScoringPolicy(penalty_floor=1.5).validate()


def test_custom_policy_changes_the_bonus(spark):
    df = spark.createDataFrame([(1000, 2, 0, True)], CASE_SCHEMA)
    policy = ScoringPolicy(top_multiplier=2.0, top_places=1).validate()
    got = df.select(score_expr("rating", "order", "wrong", "solved", policy).alias("s")).first().s
    assert got == Decimal("100.0000")
    got = df.select(score_expr(F.lit(1000), F.lit(1), F.lit(0), F.lit(True), policy).alias("s")).first().s
    assert got == Decimal("200.0000")
