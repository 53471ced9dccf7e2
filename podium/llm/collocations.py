"""Phrases whose words occur together more often than apart.

Words get ids by falling frequency.  Pairs of neighbouring ids are counted in
tiles of the id space: crowded tiles by direct address, all others as sorted
coordinates.  Frequent pairs then get ids by falling frequency themselves, and two of them
that overlap are a longer phrase, so each length is counted like the first.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.shared import numbered, settled

BREAKS = b".,;:!?\n\x0b\x0c\r"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PLAIN = bytes.maketrans(CAPITALS + BREAKS + b"\t", CAPITALS.lower() + b"." * len(BREAKS) + b" ")

#: Ids along a side of a tile, and tiles along the side of the square that may hold crowded ones.
TILE, SIDE = 1 << 10, 16
#: Words that are looked up at once, and pairs that are held before they are counted or passed on.
HELD_WORDS, HELD_PAIRS = 1 << 18, 1 << 19
#: Words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
#: Frequent phrases that are sent to all workers at once, at 16 bytes each; more take several passes.
BLOCK = 1 << 22

READ = pa.schema({"lang": pa.string(), "word": pa.string(), "key": pa.int64(), "n": pa.int64(), "keys": pa.list_(pa.int64())})


class LocalWords(dict):
    """Numbers the words of one language in order of appearance; 0 is a break between phrases."""

    def __init__(self):
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return len(self) - 1


def as_lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """``values`` as one list per text, each from one of ``ends`` to the next."""
    return pa.ListArray.from_arrays(pa.array(ends - ends[0], pa.int32()), pa.array(values))


def read_words(docs: DataFrame, seed: int) -> DataFrame:
    """Texts as arrays of word keys (``keys``, 0 between phrases and last), and the words themselves (``lang, word, key, n``)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, LocalWords] = {}
        keys: dict[str, np.ndarray] = {}
        counts: dict[str, np.ndarray] = {}

        def row_batch(**columns) -> pa.RecordBatch:
            size = len(next(iter(columns.values())))
            arrays = [columns[f.name] if f.name == "keys" in columns else pa.array(columns.get(f.name, [None] * size), f.type) for f in READ]
            return pa.RecordBatch.from_arrays(arrays, schema=READ)

        def word_rows() -> Iterator[pa.RecordBatch]:
            for lang, words in known.items():
                names = [w.decode() for w in words][1:]
                for at in range(0, len(names), 100_000):
                    some, own = names[at : at + 100_000], slice(at + 1, at + 100_001)
                    yield row_batch(lang=[lang] * len(some), word=some, key=keys[lang][own], n=counts[lang][own])
            for held in (known, keys, counts):
                held.clear()

        def flush(lang: str, texts: list[np.ndarray]) -> pa.RecordBatch:
            words, numbers = known[lang], np.concatenate(texts)
            old = keys.get(lang, np.zeros(1, np.int64))
            new = itertools.islice(words, len(old), None)
            prefix = lang.encode() + b"\0"
            fresh = np.array([xxhash.xxh64_intdigest(prefix + w, seed) | 1 for w in new], dtype=np.uint64).view(np.int64)
            keys[lang] = np.concatenate([old, fresh])
            total = np.bincount(numbers, minlength=len(words))
            total[: len(old)] += counts.get(lang, np.zeros(1, np.int64))
            counts[lang] = total
            return row_batch(keys=as_lists(keys[lang][numbers], np.cumsum([0, *map(len, texts)])))

        for batch in batches:
            waiting: dict[str, list[np.ndarray]] = {}
            sizes: dict[str, int] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                tokens = (text or "").encode().translate(PLAIN).replace(b".", b" . ").split()
                tokens.append(b".")
                numbers = map(known.setdefault(lang, LocalWords()).__getitem__, tokens)
                waiting.setdefault(lang, []).append(np.fromiter(numbers, np.int64, len(tokens)))
                sizes[lang] = sizes.get(lang, 0) + len(tokens)
                if sizes[lang] >= HELD_WORDS:
                    yield flush(lang, waiting.pop(lang))
                    sizes[lang] = 0
            for lang, texts in waiting.items():
                yield flush(lang, texts)
            if sum(map(len, known.values())) > REMEMBERED_WORDS:
                yield from word_rows()
        yield from word_rows()

    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    rows = docs.select(lang.alias("lang"), "text")
    return rows.mapInArrow(read, "lang string, word string, key long, n long, keys array<long>")


def neighbour_keys(ids: np.ndarray) -> np.ndarray:
    """One key for each id and the next; 0 where either is 0, and for the last."""
    keys = np.zeros(len(ids), np.int64)  # of the last, nothing is known
    keys[:-1] = np.where((ids[:-1] > 0) & (ids[1:] > 0), ids[:-1] << 32 | ids[1:], 0)
    return keys


def count_pairs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys of id pairs and how often each occurs, tile by tile."""
    left, right = keys >> 32, keys & 0xFFFFFFFF
    inner = np.maximum(left, right) < TILE * SIDE
    tile = np.where(inner, left // TILE * SIDE + right // TILE, SIDE * SIDE)
    found, counts = [], []
    for crowded in np.flatnonzero(np.bincount(tile, minlength=SIDE * SIDE)[: SIDE * SIDE] >= TILE * TILE // 8):
        own = tile == crowded
        cells = np.bincount(left[own] % TILE * TILE + right[own] % TILE, minlength=TILE * TILE)
        used = np.flatnonzero(cells)
        a, b = crowded // SIDE * TILE + used // TILE, crowded % SIDE * TILE + used % TILE
        found.append(a << 32 | b)
        counts.append(cells[used])
        tile[own] = -1
    sparse, n = np.unique(keys[tile >= 0], return_counts=True)
    return np.concatenate([*found, sparse]), np.concatenate([*counts, n])


def merged_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The sum of several counts of :func:`count_pairs`."""
    keys, counts = (np.concatenate(side) for side in zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def frequent_pairs(texts: DataFrame, least: int) -> DataFrame:
    """``key, n`` of the neighbouring ids in ``ids`` that occur ``least`` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(waiting: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
            return count_pairs(np.concatenate(waiting))

        def rows(keys: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
            for at in range(0, len(keys), 100_000):
                own = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(keys[own]), pa.array(n[own])], names=["key", "n"])

        parts, waiting = [], []
        for batch in batches:
            all_ids = batch.column("ids").flatten().to_numpy()
            for at in range(0, len(all_ids), HELD_PAIRS):
                keys = neighbour_keys(all_ids[at : at + HELD_PAIRS + 1].astype(np.int64))
                waiting.append(keys[keys > 0])
                if sum(map(len, waiting)) >= HELD_PAIRS:
                    parts = [merged_counts([*parts, counted(waiting)])]
                    waiting = []
                    if len(parts[0][0]) >= HELD_PAIRS:
                        yield from rows(*parts.pop())
        if waiting:
            parts.append(counted(waiting))
        if parts:
            yield from rows(*merged_counts(parts))

    pairs = texts.select("ids").mapInArrow(count, "key long, n long")
    return pairs.groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def relabelled(texts: DataFrame, column: str, keys_of: Callable, frequent: DataFrame, total: int) -> DataFrame:
    """``ids``: for each place of ``column``, the id in ``frequent`` (``key, id``) of the key there, or 0."""
    spark = texts.sparkSession
    texts = texts.select(F.col(column).alias("old"), F.lit(None).cast("array<int>").alias("ids"))
    for start in range(0, max(total, 1), BLOCK):
        block = frequent.filter(F.col("id").between(start + 1, start + BLOCK)).select("key", "id").toArrow().sort_by("key")
        known = spark.sparkContext.broadcast(
            (np.append(block["key"].to_numpy(), np.iinfo(np.int64).max), np.append(block["id"].to_numpy(), 0).astype(np.int32))
        )
        is_last = start + BLOCK >= total

        def label(batches: Iterator[pa.RecordBatch], known=known, is_last=is_last) -> Iterator[pa.RecordBatch]:
            all_keys, all_ids = known.value
            for batch in batches:
                old, before = batch.column("old"), batch.column("ids")
                keys = keys_of(old.flatten().to_numpy())  # each text ends with 0, so no key spans two
                ids = np.zeros(len(keys), np.int32)
                for start in range(0, len(keys), HELD_WORDS):
                    own = keys[start : start + HELD_WORDS]
                    at = np.searchsorted(all_keys, own)
                    ids[start : start + HELD_WORDS] = np.where((all_keys[at] == own) & (own != 0), all_ids[at], 0)
                if before.null_count < len(before):
                    ids = np.maximum(ids, before.flatten().to_numpy())
                kept = pa.nulls(len(old), old.type) if is_last else old
                yield pa.RecordBatch.from_arrays([kept, as_lists(ids, old.offsets.to_numpy())], names=["old", "ids"])
                del batch, old, before, keys, kept
                pa.default_memory_pool().release_unused()

        texts = settled(texts.mapInArrow(label, texts.schema))
    return texts.select("ids")


def count_phrases(docs: DataFrame, least: int = 100, longest: int = 5) -> tuple[list[DataFrame], DataFrame]:
    """Frequent phrases of 1 to ``longest`` words, and the number of words per language.

    Each table has ``id, lang, words, n``, and from two words on ``left`` and
    ``right``, the ids of the phrases without the last and the first word.
    """
    for seed in itertools.count():
        read = settled(read_words(docs, seed))
        words = settled(read.filter(F.col("word").isNotNull()).groupBy("lang", "word", "key").agg(F.sum("n").alias("n")))
        # Two words with one key would be counted as one, so then all keys are drawn again.
        if words.groupBy("key").count().filter("count > 1").isEmpty():
            break
    sizes = words.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = words.filter(F.col("n") >= least).select("key", "lang", F.array("word").alias("words"), "n", (-F.col("n")).alias("order"))
    phrases, texts, column, keys_of = [], read.filter(F.col("keys").isNotNull()), "keys", np.asarray
    while True:
        placed, total = numbered(frequent, ["order", "key"], "id")
        placed = placed.withColumn("id", F.col("id") + 1).drop("order")
        phrases.append(placed)
        if len(phrases) == longest or not total:
            return phrases, sizes
        texts = relabelled(texts, column, keys_of, placed, total)
        column, keys_of = "ids", lambda ids: neighbour_keys(ids.astype(np.int64))
        pairs = frequent_pairs(texts, least).select("key", "n", F.shiftright("key", 32).alias("left"), F.expr("key & 4294967295").alias("right"))
        first = placed.select(F.col("id").alias("left"), "lang", F.col("words").alias("start"))
        last = placed.select(F.col("id").alias("right"), F.slice("words", -1, 1).alias("end"))
        frequent = pairs.join(first, "left").join(last, "right").select(
            "key", "lang", F.concat("start", "end").alias("words"), "n", "left", "right", (-F.col("n")).alias("order")
        )


def mine_collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words occur together than apart.

    A phrase of ``a`` occurrences is cut in two where ``score``, 1000 times
    ``a * n / (l * r)`` rounded down, is lowest; ``l`` and ``r`` count its parts and ``n`` all words of
    the language.  A phrase that occurs only inside one longer phrase is left
    out.  Null text counts as empty and null ``lang`` as ``und``; repeated rows count each time.
    """
    levels, sizes = count_phrases(docs, least, longest)
    counts = reduce(DataFrame.unionByName, [p.select("lang", F.array_join("words", " ").alias("phrase"), "n") for p in levels])
    candidates = []
    for level, longer in itertools.zip_longest(levels[1:], levels[2:]):
        if longer is not None:
            within = [longer.select(F.col(side).alias("id"), "n") for side in ("left", "right")]
            level = level.join(within[0].unionByName(within[1]), ["id", "n"], "left_anti")
        candidates.append(level.select("lang", "words", F.col("n").alias("a")))
    if not candidates:
        candidates = [levels[0].limit(0).select("lang", "words", F.col("n").alias("a"))]
    cuts = reduce(DataFrame.unionByName, candidates).withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select(
        "lang",
        F.array_join("words", " ").alias("phrase"),
        "a",
        "cut",
        F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("rest"),
    )
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    cuts = cuts.join(F.broadcast(sizes) if sizes.count() <= 10_000 else sizes, "lang")
    score = F.expr("cast(1000 * a as decimal(19, 0)) * cast(total as decimal(19, 0)) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))
    scored = scored.select("lang", "phrase", "a", "lowest.l", "lowest.r", F.col("total").alias("n"), "lowest.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
