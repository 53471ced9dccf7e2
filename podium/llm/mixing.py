"""Mix sources to target shares of the corpus by hash thresholds, without sorting documents.

Each source's target is met by whole passes over it plus a random part of it.
The part is every document whose hash lies under a threshold.  The threshold
comes from nested histograms: sizes are summed by source and hash bucket, the
bucket in which the budget runs out is split into finer buckets, and only its
documents are summed again, until one document is left there.  That document
does not fit; the search goes on behind it with documents that still do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.shared import WORD_PATTERN, numbered, settled, tidied

HASH_BITS = 60
BUCKETS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], ceiling: float) -> DataFrame:
    """Add ``weight`` and ``target`` to ``source, source_size``.

    Sources in code point order (null last) take ``weights`` in turn and share
    the sum of all sizes by weight.  No target passes ``ceiling`` times its
    source's size; what is cut off is shared again among the others.
    """
    last = sizes.withColumn("is_null", F.col("source").isNull())
    rows, _ = numbered(last, ["is_null", "source"], "rank")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights)).cast("int"))
    rows = settled(rows.withColumn("weight", weight).drop("rank", "is_null"))
    most = F.col("source_size") * ceiling
    total = rows.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        capped = most <= F.col("weight") * level
        spent, open_weight, n = rows.agg(
            F.sum(F.when(capped, most)), F.sum(F.when(~capped, F.col("weight"))), F.count_if(capped)
        ).first()
        if not open_weight or n == full:
            break
        level, full = (total - (spent or 0.0)) / open_weight, n
    return rows.withColumn("target", F.least(most, F.col("weight") * level).cast("double"))


def _refined(rows: DataFrame, state: DataFrame, passes: int) -> DataFrame:
    """One histogram step of every open source."""
    at = state.filter("is_open").select(F.col("source").alias("of"), "low", "high", "fits", "budget")
    width = F.ceil((F.col("high") - F.col("low")) / BUCKETS)
    histogram = (
        rows.join(
            at,
            F.col("source").eqNullSafe(F.col("of"))
            & F.col("hash").between(F.col("low"), F.col("high") - 1)
            & F.col("size").between(1, F.col("fits")),
        )
        .groupBy("of", "budget", F.floor((F.col("hash") - F.col("low")) / width).alias("bucket"))
        .agg(F.sum("size").alias("size"), F.min("hash").alias("first"), F.max("hash").alias("last"))
    )
    so_far = F.sum("size").over(Window.partitionBy("of").orderBy("bucket"))
    over = F.col("so_far") > F.col("budget")
    edges = (
        histogram.withColumn("so_far", so_far)
        .groupBy("of")
        .agg(
            F.coalesce(F.max(F.when(~over, F.col("so_far"))), F.lit(0)).alias("used"),
            F.min(F.when(over, F.struct("bucket", "first", "last"))).alias("edge"),
        )
    )
    now = state.join(edges, F.col("source").eqNullSafe(F.col("of")), "left")
    end = F.lit(1 << HASH_BITS)
    left = F.col("budget") - F.coalesce(F.col("used"), F.lit(0))
    all_fit, found = F.col("edge").isNull(), F.col("edge.first") == F.col("edge.last")
    cut = F.struct(
        F.col("begin"), F.when(all_fit, end).otherwise(F.col("edge.first")).alias("end"), F.col("fits")
    )
    behind = F.col("edge.first") + 1
    ended = all_fit | found

    def moved(when_found: Column, otherwise: Column) -> Column:
        return F.when(found, when_found).otherwise(otherwise)

    is_open = F.col("is_open")
    return now.select(
        "source",
        F.when(is_open, left).otherwise(F.col("budget")).alias("budget"),
        F.when(is_open, moved(behind, F.col("begin"))).otherwise(F.col("begin")).alias("begin"),
        F.when(is_open, moved(behind, F.col("edge.first"))).otherwise(F.col("low")).alias("low"),
        F.when(is_open, moved(end, F.col("edge.last") + 1)).otherwise(F.col("high")).alias("high"),
        F.when(is_open, moved(left, F.col("fits"))).otherwise(F.col("fits")).alias("fits"),
        F.when(is_open & ended, F.concat("cuts", F.array(cut))).otherwise(F.col("cuts")).alias("cuts"),
        (is_open & ~all_fit & (~found | ((F.size("cuts") + 1 < passes) & (left >= 1)))).alias("is_open"),
    )


def _size() -> Column:
    """Number of words of ``text``."""
    return F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def _hash(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - HASH_BITS)


def _plan(rows: DataFrame, weights: Sequence[float], ceiling: int, passes: int) -> DataFrame:
    """``of, source_size, target, whole, cuts``: what the mix takes of each source."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = settled(source_targets(sizes, weights, ceiling).withColumn("whole", F.least(whole, F.lit(ceiling))))
    budget = F.col("target") - F.col("whole") * F.col("source_size")
    state = settled(
        sources.select(
            "source",
            budget.alias("budget"),
            F.lit(0).cast("long").alias("begin"),
            F.lit(0).cast("long").alias("low"),
            F.lit(1 << HASH_BITS).alias("high"),
            budget.alias("fits"),
            F.expr("cast(array() as array<struct<begin: bigint, end: bigint, fits: double>>)").alias("cuts"),
            (budget >= 1).alias("is_open"),
        )
    )
    while state.filter("is_open").limit(1).count():
        state = settled(_refined(rows, state, passes))
    return sources.join(
        state.select(F.col("source").alias("of"), "cuts"), F.col("source").eqNullSafe(F.col("of"))
    ).select(F.col("source").alias("of"), "source_size", "target", "whole", "cuts")


def _copies() -> Column:
    """How often the mix takes a document, from its ``hash`` and ``size`` and the plan of its source."""
    extra = F.exists(
        "cuts", lambda c: (F.col("hash") >= c["begin"]) & (F.col("hash") < c["end"]) & (F.col("size") <= c["fits"])
    )
    return (F.col("whole") + extra.cast("int")).cast("int")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    ceiling: int = 3,
    seed: int = 11,
    passes: int = 8,
) -> DataFrame:
    """``doc_id, text_hash, source, size, source_size, target, copies, taken`` for every row of ``docs``.

    ``size`` counts words; ``copies`` says how often the mix takes the document
    (0 to ``ceiling``) and ``taken`` how many words that makes.  A source never
    passes its target and misses it by less than its smallest documents that are left
    after ``passes`` searches.  Choices depend on ``seed``, id and text alone, so reruns agree and repeated
    rows are taken alike.  Null texts have size 0, null sources form one source.
    """
    text_hash = F.xxhash64("text").alias("text_hash")
    rows = settled(docs.select("doc_id", text_hash, "source", _size().alias("size"), _hash(seed).alias("hash")))
    return (
        rows.join(_plan(rows, weights, ceiling, passes), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("copies", _copies())
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select("doc_id", "text_hash", "source", "size", "source_size", "target", "copies", "taken")
    )


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), ceiling: int = 3, seed: int = 11, passes: int = 8
) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`mix_sources` takes it.

    The plan of its source decides on each document where it lies, so texts are not
    shuffled while the table of sources is small enough to broadcast.
    """

    @tidied
    def planned() -> DataFrame:
        rows = settled(docs.select("source", _size().alias("size"), _hash(seed).alias("hash")))
        return _plan(rows, weights, ceiling, passes)

    rows = docs.select(F.struct(*docs.columns).alias("row"), "source", _size().alias("size"), _hash(seed).alias("hash"))
    taken = rows.join(planned(), F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", _copies()).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
