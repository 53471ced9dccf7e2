"""Score text quality with a sparse ensemble of readable rules.

Shallow trees grown on labelled rows suggest rules: each path from a root is a
conjunction of bounds on text statistics.  A lasso logistic regression weighs
the rules and sets most weights to zero.  The rest becomes one Spark column
expression, so scoring needs no model object and no Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.shared import settled, sifted

STATISTICS = (
    "characters",
    "words",
    "word_length",
    "distinct_words",
    "lines",
    "distinct_lines",
    "symbols",
    "capitals",
    "digits",
    "stops",
)

Bound = tuple[str, str, float]  # statistic, "<=" or ">", threshold


def text_statistics(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key`` and the columns :data:`STATISTICS` of each row; null text counts as empty.

    ``characters`` and ``words`` are counts, ``word_length`` is a mean, the
    others are shares of all words, lines or characters.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        key, text.alias("text"), F.split(text, r"\s+").alias("words"), F.split(text, "\n").alias("lines")
    )
    characters = F.greatest(F.length("text"), F.lit(1))
    words, lines = F.size("words"), F.size("lines")

    def share(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern)) / characters

    return split.select(
        key,
        F.length("text").cast("double").alias("characters"),
        words.cast("double").alias("words"),
        (characters / words).alias("word_length"),
        (F.size(F.array_distinct("words")) / words).alias("distinct_words"),
        (lines / words).alias("lines"),
        (F.size(F.array_distinct("lines")) / lines).alias("distinct_lines"),
        share(r"[^\p{L}\p{N}\s.,]").alias("symbols"),
        share(r"\p{Lu}").alias("capitals"),
        share(r"[0-9]").alias("digits"),
        share(r"[.,]").alias("stops"),
    )


def _holds(rule: tuple[Bound, ...]) -> Column:
    bounds = [F.col(name) <= at if sign == "<=" else F.col(name) > at for name, sign, at in rule]
    return reduce(lambda a, b: a & b, bounds).cast("double")


@dataclass(frozen=True)
class QualityRules:
    """Weighted rules; their sum and ``intercept`` are the log odds of good quality."""

    intercept: float
    rules: tuple[tuple[float, tuple[Bound, ...]], ...] = ()

    def score(self) -> Column:
        """Chance of good quality, over the columns of :func:`text_statistics`."""
        log_odds = reduce(lambda a, b: a + b, [_holds(r) * w for w, r in self.rules], F.lit(self.intercept))
        return 1 / (1 + F.exp(-log_odds))


def tree_rules(description: str) -> set[tuple[Bound, ...]]:
    """The conjunction that leads to each node of a tree, from Spark's description of the tree."""
    rules, path = set(), []
    for indent, index, sign, at in re.findall(r"(?m)^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", description):
        depth = len(indent) - 2
        path = [*path[:depth], (STATISTICS[int(index)], sign, float(at))]
        rules.add(tuple(sorted(path)))
    return rules


def fit_quality_rules(
    statistics: DataFrame,
    labels: DataFrame,
    most_labelled: int = 50_000,
    trees: int = 20,
    depth: int = 3,
    penalty: float = 0.002,
    seed: int = 5,
) -> QualityRules:
    """Fit rules to ``labels`` (``doc_id, quality`` 0 or 1).

    Of more than ``most_labelled`` labelled rows, a random choice of about that
    many is used, which bounds the fit at any corpus size.  Labels that are null
    or lack a document are left out.  With a single class the score is constant.
    """
    known = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("label"))
    count = known.count()
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000))
    # Its size is bounded, so the labels go to the documents and no text moves.
    chosen = F.broadcast(known.filter(chance < 1e6 * most_labelled / max(count, 1)))
    rows = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(statistics.join(chosen, "doc_id"))
    rows = settled(rows.select("label", *STATISTICS, "features"))
    good, n = rows.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    if good in (0, n):
        return QualityRules(intercept=0.0 if n == 0 else 10.0 if good else -10.0)
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird", minInstancesPerNode=5
    ).fit(rows)
    found = sorted(set().union(*[tree_rules(t.toDebugString) for t in forest.trees]))
    if not found:
        return QualityRules(intercept=0.0)
    names = [f"rule_{i}" for i in range(len(found))]
    table = rows.select("label", *[_holds(r).alias(name) for name, r in zip(names, found, strict=True)])
    fitted = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60).fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(table).select("label", "features")
    )
    weighted = zip(fitted.coefficients.toArray().tolist(), found, strict=True)
    return QualityRules(float(fitted.intercept), tuple((w, r) for w, r in weighted if w))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """Rows of ``docs`` that rules fitted to ``labels`` score at ``least`` or better, unchanged."""
    ids = labels.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id")).distinct()
    # Texts without a label stay where they are.
    labelled = sifted(docs.select("doc_id", "text"), F.col("doc_id"), ids)[0]
    rules = fit_quality_rules(text_statistics(labelled), labels)
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    # Spark moves no filter below a row id, so the statistics are computed once and not anew for each rule.
    scored = text_statistics(rows, "row").withColumn("position", F.monotonically_increasing_id())
    return scored.filter((rules.score() >= least) & (F.col("position") >= 0)).select("row.*")
