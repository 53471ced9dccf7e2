"""Fingerprint documents by their terms of middling document frequency (I-Match).

Very common and very rare terms say little about what a document is a copy
of, so a lexicon keeps the terms whose document frequency lies in a band.  The
fingerprint hashes the sorted distinct terms of a document under several random
subsets of the lexicon.  Equal texts agree on all hashes; an edit changes only
the hashes of the subsets that hold a changed term.  In long documents the subsets
hold only a sample of the terms, which is enough to estimate likeness; one more hash covers
all terms, so that documents with different terms have different fingerprints.

Terms are counted and compared by their slot in a hashed vocabulary of fixed
size.  The lexicon is a bitmap over the slots, so it has the same size whatever the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.shared import SPACE_PATTERN, long_array

SLOTS = 1 << 18
SUBSETS = 64
#: In place of the 16-bit hash of a subset without terms.
EMPTY = -1


def _slots(text: Column) -> Column:
    """Slots of the distinct lower-case words of ``text``."""
    words = F.filter(F.split(F.lower(text), SPACE_PATTERN), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w).bitwiseAND(F.lit(SLOTS - 1)).cast("int")))


def fit_lexicon(docs: DataFrame, rarest: float = 0.001, commonest: float = 0.05) -> list[int]:
    """A bitmap, 64 slots to a number, of the terms in ``rarest`` to ``commonest`` of all rows of ``docs``."""
    rows = docs.count()
    found = (
        docs.select(F.explode(_slots(F.col("text"))).alias("slot"))
        .groupBy("slot")
        .count()
        .filter(F.col("count").between(rarest * rows, max(1.0, commonest * rows)))
        .groupBy(F.expr("slot div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, slot % 64))").alias("bits"))
        .collect()  # SLOTS / 64 rows at most
    )
    bits = {r["word"]: r["bits"] for r in found}
    return [bits.get(i, 0) for i in range(SLOTS // 64)]


def with_fingerprint(docs: DataFrame, text: str, lexicon: list[int], name: str) -> DataFrame:
    """Replace column ``text`` by ``name``: ``level, own, next, whole``, ``own`` and ``next`` with :data:`SUBSETS` hashes each.

    At level v, a subset is one of ``SUBSETS * 2**v`` equal random parts of the
    lexicon.  The level follows the number of terms, so that a subset keeps about
    one term of a short or a long document and most edits leave many subsets alone.  ``next`` has the hashes one level up, for
    comparison with slightly longer documents.  A subset without terms gives
    :data:`EMPTY`.  ``whole`` is the hash of all terms.  A text without terms in the lexicon uses all its terms.
    """
    bitmap = long_array(lexicon)
    others = [c for c in docs.columns if c not in (text, name)]
    kept = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), _slots(F.coalesce(F.col(text), F.lit(""))).alias("slots")
    )
    inside = F.filter("slots", lambda s: F.getbit(F.get(bitmap, F.shiftright(s, 6)), s.bitwiseAND(F.lit(63))) == 1)
    kept = kept.withColumn("inside", inside)
    kept = kept.withColumn("terms", F.when(F.size("inside") > 0, F.col("inside")).otherwise(F.col("slots")))
    level = F.floor(F.log2(F.greatest(2 * F.size("terms") / SUBSETS, F.lit(1.0)))).cast("int")
    kept = kept.withColumn("level", level)

    def hashes(terms: str, parts: Column) -> Column:
        def one(k: Column) -> Column:
            own = F.filter(terms, lambda s: F.pmod(F.hash(s), parts) == k)
            return F.when(F.size(own) == 0, EMPTY).otherwise(F.xxhash64(F.array_sort(own)).bitwiseAND(F.lit(0xFFFF)).cast("int"))

        none = F.array_repeat(F.lit(EMPTY), SUBSETS)
        # The size test also keeps Spark from computing ``terms`` anew for each subset.
        return F.when(F.size(terms) == 0, none).otherwise(F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), one))

    parts = F.lit(SUBSETS) * F.pow(F.lit(2), F.col("level")).cast("int")
    kept = (
        kept.withColumn("parts", parts)
        .withColumn("own", F.filter("terms", lambda s: F.pmod(F.hash(s), F.col("parts")) < SUBSETS))
        .withColumn("next", F.filter("own", lambda s: F.pmod(F.hash(s), F.col("parts") * 2) < SUBSETS))
    )
    made = F.struct(
        F.col("level").alias("level"),
        hashes("own", F.col("parts")).alias("own"),
        hashes("next", F.col("parts") * 2).alias("next"),
        F.lower(F.lpad(F.hex(F.xxhash64(F.array_sort("terms"))), 16, "0")).alias("whole"),
    )
    # In two steps: names in the same select as ``row.*`` could mean its columns.
    return kept.select("row", made.alias("made")).select("row.*", F.col("made").alias(name))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as one string: its level and all hashes, ``----`` for subsets without terms."""

    def digits(hashes: str) -> Column:
        return F.array_join(F.transform(hashes, lambda h: F.when(h == EMPTY, "----").otherwise(F.lower(F.lpad(F.hex(h), 4, "0")))), "")

    return F.concat(
        F.col(f"{fingerprint}.level").cast("string"),
        F.lit(":"),
        digits(f"{fingerprint}.own"),
        digits(f"{fingerprint}.next"),
        F.col(f"{fingerprint}.whole"),
    )


def likeness(a: str, b: str) -> Column:
    """Share of equal hashes, 0 to 1, among the subsets with terms in either fingerprint.

    Fingerprints are compared at a level that both have; without one they are unlike.
    Two fingerprints without any terms are alike.
    """
    apart = F.col(f"{b}.level") - F.col(f"{a}.level")
    left = F.when(apart == 1, F.col(f"{a}.next")).otherwise(F.col(f"{a}.own"))
    right = F.when(apart == -1, F.col(f"{b}.next")).otherwise(F.col(f"{b}.own"))
    # 0: neither has terms, 1: unlike, 2: alike
    pairs = F.zip_with(left, right, lambda x, y: F.when(x != y, 1).when(x == EMPTY, 0).otherwise(2))
    alike = F.size(F.filter(pairs, lambda p: p == 2))
    used = F.size(F.filter(pairs, lambda p: p > 0))
    return F.when(F.abs(apart) > 1, 0.0).when(used == 0, 1.0).otherwise(alike / used)
