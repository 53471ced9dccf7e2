"""Remove long byte strings that appeared before, in any document.

Every string of :data:`LENGTH` bytes holds an anchor: the 24-byte gram in it with the
smallest hash.  Equal strings have equal anchors at equal places, so only
occurrences of anchors that are found more than once are looked at, with the
bytes around them.  Where those bytes are the same too, which a hash tells, all but
the first occurrence are repeats from end to end.  The occurrences left differ around
the anchor: all strings through it are compared there, and of equal
ones all but the first are repeats.  This is exact for every repeat, however
short or long, and never sorts the suffixes of text that is found once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.shared import settled

LENGTH = 100
GRAM = 24
STARTS = LENGTH - GRAM + 1  # places of a gram in a string
#: Occurrences of one anchor that are compared in one task.
GROUP = 4096
TASK_ROWS = 40_000

_RANDOM = np.random.default_rng(7).integers(1, 1 << 63, size=(2, 256), dtype=np.uint64) | np.uint64(1)


def _extremes(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The extreme of each ``width`` neighbouring values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = choose(values[: len(values) - step], values[step:])
        span += step
    return values


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all strings in ``data``."""
    if len(data) < LENGTH:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    eight = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    grams = len(data) - GRAM + 1
    hashes = eight[:grams] * _RANDOM[0, 0]
    for i in (1, 2):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _RANDOM[0, i] + eight[8 * i : 8 * i + grams]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _RANDOM[0, 3]
    hashes ^= hashes >> np.uint64(29)
    least = _extremes(hashes, STARTS, np.minimum)
    # A gram is an anchor if it is the least of some string: if the largest minimum around it is its own.
    edge = np.zeros(STARTS - 1, dtype=np.uint64)
    at = np.flatnonzero(_extremes(np.concatenate([edge, least, edge]), STARTS, np.maximum) == hashes)
    return at, hashes[at]


def _text(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _powers(base: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(count, base % (1 << 64), dtype=np.uint64))


def _anchors_around(data: bytes, powers: np.ndarray, inverse: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each anchor in ``data``: its place and hash, how many bytes its strings reach past it, and the hash of all of them."""
    at, own = anchors(data)
    begin, end = np.maximum(at - STARTS + 1, 0), np.minimum(at + LENGTH, len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    if len(at):
        np.cumsum(_RANDOM[1][np.frombuffer(data, dtype=np.uint8)] * powers[: len(data)], out=sums[1:])
    around = (sums[end] - sums[begin]) * inverse[begin]
    around = (around ^ (around >> np.uint64(31))) * _RANDOM[0, 202]
    around += (at - begin).astype(np.uint64) * _RANDOM[0, 203] + (end - at).astype(np.uint64) * _RANDOM[0, 204]
    return at, own, end - at, around


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    base = int(_RANDOM[0, 205])
    for batch in batches:
        texts = [_text(text) for text in batch["text"]]
        longest = max(map(len, texts), default=0) + 1
        powers, inverse = _powers(base, longest), _powers(pow(base, -1, 1 << 64), longest)
        found = [_anchors_around(data, powers, inverse) for data in texts]
        counts = [len(one[0]) for one in found]
        rows = batch[["doc_id", "text_hash"]].astype({"doc_id": "Int64"})
        yield rows.iloc[np.repeat(np.arange(len(rows)), counts)].assign(
            spot=np.concatenate([one[0] * 128 + one[2] for one in found]),
            anchor=np.concatenate([one[1] for one in found]).view(np.int64),
            around=np.concatenate([one[3] for one in found]).view(np.int64),
        )


def _contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes around each shared anchor, and how many of them lie before it."""
    for batch in batches:
        rows = []
        for doc_id, text_hash, text, marks in zip(*[batch[c] for c in ("doc_id", "text_hash", "text", "marks")], strict=True):
            data = _text(text)
            for m in marks:
                at = m["at"]
                begin = max(0, at - STARTS + 1)
                rows.append((m["anchor"], m["parts"], at, at - begin, data[begin : at + LENGTH], doc_id, text_hash))
        names = ["anchor", "parts", "at", "before", "bytes", "doc_id", "text_hash"]
        yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})


def _window_hashes(before: np.ndarray, data: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the string that starts ``i`` bytes before each anchor, and whether there is one."""
    width = STARTS - 1 + LENGTH
    left = STARTS - 1 - before
    table = np.frombuffer(b"".join(b"\0" * a + d.ljust(width - a, b"\0") for a, d in zip(left.tolist(), data, strict=True)), dtype=np.uint8)
    terms = _RANDOM[1][table.reshape(-1, width)] * _RANDOM[0, :width]
    terms = (terms ^ (terms >> np.uint64(31))) * _RANDOM[0, 200]
    sums = np.concatenate([np.zeros((len(data), 1), dtype=np.uint64), np.cumsum(terms, axis=1, dtype=np.uint64)], axis=1)
    first = np.arange(STARTS)[::-1]  # column of the string's first byte when it starts i before the anchor
    end = left + np.fromiter(map(len, data), dtype=np.int64, count=len(data))
    return sums[:, first + LENGTH] - sums[:, first], (first >= left[:, None]) & (first + LENGTH <= end[:, None])


def _repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans covered by repeats, and the first strings of anchors that other tasks see too (with ``string``)."""
    rows = pd.concat(list(batches), ignore_index=True)
    if not len(rows):
        return
    # Repeated rows of the same id and text are one document; theirs always meet here.
    rows = rows.drop_duplicates(["doc_id", "text_hash", "at"])
    # Null ids come first.
    rows = rows.sort_values(["doc_id", "text_hash", "at"], na_position="first", ignore_index=True)
    parts = [
        _window_hashes(rows["before"].to_numpy()[i : i + 5000], rows["bytes"].tolist()[i : i + 5000])
        for i in range(0, len(rows), 5000)
    ]
    hashes, real = (np.concatenate(x) for x in zip(*parts, strict=True))
    repeated = real.copy()
    for i in range(STARTS):
        own = np.flatnonzero(real[:, i])
        _, first = np.unique(hashes[own, i], return_index=True)
        repeated[own[first], i] = False
    hit = repeated.any(axis=1)
    at = rows["at"].to_numpy()
    # All strings through an anchor overlap, so what they cover is one span.
    most, least = STARTS - 1 - repeated[:, ::-1].argmax(axis=1), repeated.argmax(axis=1)
    names = ["doc_id", "text_hash"]
    yield rows.loc[hit, names].assign(begin=(at - most)[hit], end=(at - least)[hit] + LENGTH, string=pd.NA).astype({"string": "Int64"})
    row, back = np.nonzero(real & ~repeated & (rows["parts"].to_numpy() > 1)[:, None])
    strings = (hashes[row, back] + back.astype(np.uint64) * _RANDOM[0, 201]).view(np.int64)
    begin = at[row] - back
    yield rows.loc[row, names].assign(begin=begin, end=begin + LENGTH, string=strings).astype({"string": "Int64"})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, spans``: the byte ranges of each text that repeat earlier strings of 100 bytes.

    A string is earlier if its document comes first by ``doc_id`` (nulls first) and text
    hash, or if it starts earlier in the same document.  Overlaps count, and
    strings are judged on the input.  Spans may overlap.  Documents without
    repeats are left out; repeated rows of the same id and text are one document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    found = texts.mapInPandas(_anchor_rows, "anchor long, around long, spot long, doc_id long, text_hash long")
    # Of equal texts, only the first is looked into; the others repeat it from end to end.
    firsts = texts.groupBy("text_hash").agg(F.min(F.struct("doc_id")).alias("first"))
    firsts = settled(firsts.withColumnRenamed("text_hash", "hash"))
    same_text = F.col("text_hash").eqNullSafe(F.col("hash"))
    is_first = F.struct("doc_id").eqNullSafe(F.col("first"))
    # ``spot`` holds the place and, below 128, how far the strings reach past it: one number is less to shuffle.
    at, after = F.shiftright("spot", 7).cast("int"), F.col("spot").bitwiseAND(127).cast("int")
    alike, anchor = Window.partitionBy("anchor", "around"), Window.partitionBy("anchor")
    place = F.struct("doc_id", "text_hash", "spot")
    is_new = F.col("is_new")
    mark = F.struct("anchor", F.ceil(F.col("count") / GROUP).cast("int").alias("parts"), at.alias("at"))
    again = F.struct(F.greatest(at - (STARTS - 1), F.lit(0)).alias("begin"), (at + after).alias("end"))
    shared = (
        found.repartition("anchor")  # serves both windows
        .withColumn("is_new", place.eqNullSafe(F.min(place).over(alike)))
        .withColumn("count", F.count_if(is_new).over(anchor))
        .filter(~is_new | (F.col("count") > 1))
        .join(firsts, same_text & is_first, "left_semi")
        .groupBy("doc_id", "text_hash")
    )
    # Both leave out nulls.
    shared = settled(
        shared.agg(F.collect_set(F.when(is_new, mark)).alias("marks"), F.collect_set(F.when(~is_new, again)).alias("again"))
    )
    total = shared.agg(F.coalesce(F.sum(F.size("marks")), F.lit(0))).first()[0]
    marked = texts.join(
        shared.filter(F.size("marks") > 0).select(F.struct("doc_id", "text_hash").alias("of"), "marks"), F.struct("doc_id", "text_hash").eqNullSafe(F.col("of"))
    ).select("doc_id", "text_hash", "text", "marks")
    around = marked.mapInPandas(
        _contexts, "anchor long, parts int, at int, before int, bytes binary, doc_id long, text_hash long"
    )
    part = F.pmod(F.xxhash64("doc_id", "text_hash", "at"), F.col("parts"))
    spread = around.withColumn("part", part).repartition(max(1, -(-total // TASK_ROWS)), "anchor", "part").drop("part")
    spans = settled(spread.mapInPandas(_repeats, "doc_id long, text_hash long, begin int, end int, string long"))
    place = F.struct("doc_id", "text_hash", "begin")
    several = spans.filter("string is not null")
    first = several.groupBy("string").agg(F.min(place).alias("first"))
    across = several.join(first, "string").filter(~place.eqNullSafe(F.col("first"))).select("doc_id", "text_hash", "begin", "end")
    size = F.octet_length("text").alias("end")
    copies = texts.select("doc_id", "text_hash", F.lit(0).alias("begin"), size).filter(F.col("end") >= LENGTH)
    copies = copies.join(firsts, same_text & ~is_first, "left_semi")
    again = shared.select("doc_id", "text_hash", F.inline("again"))
    spans = spans.filter("string is null").select("doc_id", "text_hash", "begin", "end").union(across).union(copies).union(again)
    return spans.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("spans"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row: what is left of each text, as bytes.

    ``n_spans`` counts the removed runs.  Null text counts as empty.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"], strict=True):
                data, kept, at, runs = _text(text), [], 0, 0
                for span in spans if spans is not None else ():
                    if span["begin"] > at or not runs:
                        kept.append(data[at : span["begin"]])
                        runs += 1
                    at = max(at, span["end"])
                left = b"".join([*kept, data[at:]])
                rows.append((len(data), len(data) - len(left), runs, left))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            yield out.assign(doc_id=batch["doc_id"].to_numpy()).astype({"doc_id": "Int64"})

    spans = repeated_spans(docs).select(F.struct("doc_id", "text_hash").alias("of"), "spans")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    joined = texts.join(spans, F.struct("doc_id", "text_hash").eqNullSafe(F.col("of")), "left")
    return joined.select("doc_id", "text", "spans").mapInPandas(
        cut, "n_bytes long, n_removed long, n_spans long, kept binary, doc_id long"
    ).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept")
