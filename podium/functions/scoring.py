"""The scoring policy as one JVM-side Column expression.

score = 0 when not solved; otherwise

    base * difficulty * bonus * penalty          (double, left to right)
    difficulty = rating / 1000.0, or ``default_difficulty`` when rating is NULL
    bonus      = ``top_multiplier`` when 1 <= order <= ``top_places``, else 1.0
    penalty    = max(``penalty_floor``, 1.0 - ``penalty_per_wrong`` * wrong)

and the double is cast to decimal(18,4).  Inputs are not clamped: rating 0
scores 0 and a negative wrong count raises the penalty factor above 1.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from podium.schemas import SCORE


@dataclass(frozen=True)
class ScoringPolicy:
    """Tunable scoring constants (the defaults are the published policy)."""

    base_score: float = 100.0
    top_multiplier: float = 1.5
    penalty_floor: float = 0.6
    penalty_per_wrong: float = 0.1
    default_difficulty: float = 1.0
    top_places: int = 3

    def validate(self) -> "ScoringPolicy":
        problems = []
        if not self.base_score > 0:
            problems.append("base_score must be positive")
        if not self.top_multiplier > 1:
            problems.append("top_multiplier must exceed 1")
        if not 0 < self.penalty_floor < 1:
            problems.append("penalty_floor must lie strictly between 0 and 1")
        if not self.penalty_per_wrong > 0:
            problems.append("penalty_per_wrong must be positive")
        if not self.default_difficulty > 0:
            problems.append("default_difficulty must be positive")
        if not self.top_places >= 1:
            problems.append("top_places must be at least 1")
        if problems:
            raise ValueError("; ".join(problems))
        return self


DEFAULT_POLICY = ScoringPolicy().validate()


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def score_expr(
    rating: Column | str,
    order: Column | str,
    wrong: Column | str,
    solved: Column | str,
    policy: ScoringPolicy = DEFAULT_POLICY,
) -> Column:
    """decimal(18,4) score of one result row under ``policy``."""
    rating, order, wrong, solved = _c(rating), _c(order), _c(wrong), _c(solved)
    difficulty = F.coalesce(rating / F.lit(1000.0), F.lit(float(policy.default_difficulty)))
    bonus = F.when(
        order.between(1, policy.top_places), F.lit(float(policy.top_multiplier))
    ).otherwise(F.lit(1.0))
    # A NULL wrong count is treated as 0 before ``greatest``, which would
    # otherwise skip the NULL and return the floor.
    penalty = F.greatest(
        F.lit(float(policy.penalty_floor)),
        F.lit(1.0) - F.lit(float(policy.penalty_per_wrong)) * F.coalesce(wrong, F.lit(0)),
    )
    raw = F.lit(float(policy.base_score)) * difficulty * bonus * penalty
    return (
        F.when(F.coalesce(solved, F.lit(False)), raw)
        .otherwise(F.lit(0.0))
        .cast(SCORE)
    )
