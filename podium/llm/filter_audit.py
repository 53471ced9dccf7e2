"""How document filters interact: what each removes in every order, and what only it removes.

Four filters judge a text by itself; the fifth removes texts that a document
with a smaller id already has.  For it, whole texts are dealt out by prefixes,
which are lengthened where many texts share one, and inserted into compressed
tries whose terminals hold the smallest id of their text.  Each document then is a
mask of failed filters, and all orders are computed from the counts of masks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.shared import settled, shuffle_partitions

#: A: few words, B: few different words, C: many capitals, D: symbols, E: text of an earlier document.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"

JUDGED = "doc_id long, part string, failed int, text string"


def failed_alone(text: str, fewest_words: int = 200, least_different: int = 50, most_capitals: int = 2) -> int:
    """Mask of the filters A to D that ``text`` fails; the last two limits are percentages."""
    data = text.encode()
    words = data.split()
    fails = (
        len(words) < fewest_words,
        100 * len(set(words)) < least_different * len(words),
        100 * (len(data) - len(data.translate(None, CAPITALS))) > most_capitals * len(text),
        len(data) != len(data.translate(None, SYMBOLS)),
    )
    return sum(fail << i for i, fail in enumerate(fails))


class Node:
    """A run of characters, what may follow it, and the smallest id of the text that ends here."""

    __slots__ = ("run", "following", "least")

    def __init__(self, run: str):
        self.run, self.following, self.least = run, {}, None


def shared_length(run: str, text: str, at: int) -> int:
    """How many characters ``run`` shares with ``text`` from ``at`` on."""
    low, high = 0, min(len(run), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(run[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """A compressed trie of whole texts."""

    def __init__(self):
        self.root = Node("")

    def insert(self, text: str, doc_id: int | None) -> Node:
        """Add a text and return its terminal; null ids count as larger than all others."""
        node, at = self.root, 0
        while at < len(text):
            child = node.following.get(text[at])
            if child is None:
                child = node.following[text[at]] = Node(text[at:])
            elif not text.startswith(child.run, at):
                shared = shared_length(child.run, text, at)
                upper = node.following[text[at]] = Node(child.run[:shared])
                child.run = child.run[shared:]
                upper.following[child.run[0]] = child
                child = upper
            node, at = child, at + len(child.run)
        if doc_id is not None and (node.least is None or doc_id < node.least):
            node.least = doc_id
        return node


def judge(docs: DataFrame) -> DataFrame:
    """``doc_id, part, failed, text`` of every document; ``text`` only while an earlier one may have it."""

    def first_look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), [t or "" for t in batch.column("text").to_pylist()]
            trie = TextTrie()
            ends = [trie.insert(text, doc_id) for text, doc_id in zip(texts, ids, strict=True)]
            first = [end.least == doc_id for end, doc_id in zip(ends, ids, strict=True)]
            failed = [failed_alone(text) | (0 if new else REPEATED) for text, new in zip(texts, first, strict=True)]
            left = [text if new else None for text, new in zip(texts, first, strict=True)]
            columns = [batch.column("doc_id"), batch.column("part"), pa.array(failed, pa.int32()), pa.array(left, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "failed", "text"])

    part = F.coalesce(F.col("source").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), part.alias("part"), "text").mapInArrow(first_look, JUDGED)


def text_prefix(texts: DataFrame, most: int, shortest: int = 8) -> Column:
    """A prefix of ``text`` that at most ``most`` texts share, or the whole text.

    Where more texts share one, it is doubled in length.  At most one in
    ``most`` rows is the start of such a prefix, and only a hash of each reaches the driver.
    """
    lengths, crowded, among = [shortest], [], F.lit(True)
    while True:
        start = F.xxhash64(F.left("text", F.lit(lengths[-1])))
        counts = texts.filter(among).groupBy(start.alias("start")).agg(F.count("*").alias("n"), F.max(F.length("text")).alias("longest"))
        found = [r[0] for r in counts.filter((F.col("n") > most) & (F.col("longest") > lengths[-1])).select("start").collect()]
        if not found:
            break
        crowded.append(start.isin(found))
        among = among & crowded[-1]
        lengths.append(2 * lengths[-1])
    length = F.lit(lengths[-1])
    for shorter, is_crowded in zip(reversed(lengths[:-1]), reversed(crowded), strict=True):
        length = F.when(is_crowded, length).otherwise(F.lit(shorter))
    return F.left("text", length)


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id, part, failed`` of every row of ``docs``: its source and the mask of filters that it fails.

    Null text counts as empty and null source as the empty string.  Rows that
    share id and text are not earlier than each other.
    """
    judged = settled(judge(docs))
    texts = judged.filter(F.col("text").isNotNull())
    partitions = shuffle_partitions(docs)
    prefix = text_prefix(texts, most=max(1000, texts.count() // (4 * partitions)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, rows = TextTrie(), []
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("doc_id", "part", "failed", "text")]
            rows += [(doc_id, part, failed, trie.insert(text, doc_id)) for doc_id, part, failed, text in zip(*columns, strict=True)]
        for some in itertools.batched(rows, 10_000):
            failed = [mask | (0 if end.least == doc_id else REPEATED) for doc_id, _, mask, end in some]
            columns = [pa.array([r[0] for r in some], pa.int64()), pa.array([r[1] for r in some], pa.string()), pa.array(failed, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "failed"])

    dealt = texts.withColumn("prefix", prefix).repartitionByRange(partitions, "prefix").drop("prefix")
    compared = dealt.mapInArrow(compare, "doc_id long, part string, failed int")
    return compared.unionByName(judged.filter(F.col("text").isNull()).drop("text"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, per source.

    One row per ``part, filter_order, step`` with counts of documents: ``kept``
    after the step, ``removed`` by it, ``redundant`` (fail its filter, gone
    already), ``unique_fails`` (fail only its filter), ``good_lost`` and
    ``toxic_lost`` (removed, by ``labels``), and ``shapley``, the filter's
    removals summed over all orders.  Of repeated labels the largest counts.
    An empty table gives no rows.
    """
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    masks = (
        failed_filters(docs)
        .join(known, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(F.count("*").alias("n"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    )
    orders = F.split(F.lit(" ".join(map("".join, itertools.permutations(FILTERS)))), " ")
    steps = masks.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))

    def fails(place: Column) -> Column:
        """Whether a mask fails the filter at ``place`` of the order."""
        bit = F.instr(F.lit(FILTERS), F.substring("filter_order", place, F.lit(1))) - 1
        return F.expr("failed").bitwiseAND(F.call_function("shiftleft", F.lit(1), bit)) != 0

    own = fails(F.col("step"))
    gone = F.exists(F.sequence(F.lit(1), F.lit(len(FILTERS))), lambda i: (i < F.col("step")) & fails(i))
    removed = own & ~gone
    # Of all orders, a filter comes first among the m that a document fails in one of m.
    first_in = F.lit(120) / F.bit_count("failed")

    def total(value: Column, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, value)), F.lit(0)).cast("long")

    return steps.groupBy("part", "filter_order", "step").agg(
        total(F.col("n"), ~own & ~gone).alias("kept"),
        total(F.col("n"), removed).alias("removed"),
        total(F.col("n"), own & gone).alias("redundant"),
        total(F.col("n"), own & (F.bit_count("failed") == 1)).alias("unique_fails"),
        total(F.col("good"), removed).alias("good_lost"),
        total(F.col("toxic"), removed).alias("toxic_lost"),
        total(F.col("n") * first_in.cast("long"), own).alias("shapley"),
    )
