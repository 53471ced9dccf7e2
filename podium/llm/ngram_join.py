"""Join documents whose sets of word n-grams have a high Jaccard similarity, with PartEnum signatures.

Equal sets are one node.  A node of which too many elements are found in no other
node can't be similar to any, and is left out.  Each other node signs so that any two similar sets share a
signature: sizes fall into bands, the elements of a set are dealt into parts by
hash, and the subsets of a part that may agree are enumerated.  Nodes that share signatures
form families.  Only a family's own sets are compared, each pair exactly, in
blocks of bounded size, and links between them give the components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import floor

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.components import connected_components
from podium.llm.shared import chunks, mixed, settled, shuffle_partitions, sifted, tidied

#: Sets of a family that are compared in one task, with as many others.
BLOCK = 1500
#: The same for their shingles, so that long texts fit too.
BLOCK_SHINGLES = 2_000_000
#: Documents whose shingles a worker holds at once.
CHUNK_ROWS = 500
#: Bits of a sampled shingle that are kept.  Very few shingles are then taken for shared, and the sample needs less room.
SAMPLE_BITS = np.uint64((1 << 64) - (1 << 24))


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; a shorter text is one run, an empty one none."""
    words = text.encode("utf-8", "replace").lower().split()  # on bytes, both act on ASCII only
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    count = max(1, len(words) - size + 1)
    out = np.full(count, len(words) if len(words) < size else size, dtype=np.uint64)
    for i in range(min(size, len(words))):
        out = mixed(out + hashes[i : i + count])
    return np.unique(out)


def size_band(size: int, similarity: float) -> tuple[int, int]:
    """Number and largest size of the band of set sizes that holds ``size``.

    Sets of a similar pair lie in one band or in two neighbouring ones.
    """
    band, largest = 0, 1
    while largest < size:
        band, largest = band + 1, floor((largest + 1) / similarity + 1e-9)
    return band, largest


def signatures(grams: np.ndarray, similarity: float) -> np.ndarray:
    """Hashes of which any two sets with at least ``similarity`` have one in common.

    Two similar sets of a band differ in k elements at most.  The elements are
    dealt into k // 2 + spare parts, so ``spare`` parts have one difference at
    most.  Each part is dealt into thirds, and each two thirds give a signature:
    one difference leaves one of these three the same.  Similar sets thus share
    ``spare`` signatures, and each set can leave out one fewer.  It leaves out
    those over the fewest elements, which unlike sets share by chance.  All sets
    agree on that order, so one shared signature stays.  A set also signs for
    the next band.
    """
    band, largest = size_band(len(grams), similarity)
    found = []
    for number, top in ((band, largest), (band + 1, floor((largest + 1) / similarity + 1e-9))):
        differences = floor(2 * top * (1 - similarity) / (1 + similarity) + 1e-9)
        spare = 1 + differences // 8
        thirds = 3 * (differences // 2 + spare)
        third = (grams % np.uint64(thirds)).astype(np.int64)
        sums = np.zeros(thirds, dtype=np.uint64)
        np.add.at(sums, third, mixed(grams))
        sums, counts = sums.reshape(-1, 3), np.bincount(third, minlength=thirds).reshape(-1, 3)
        pairs = (sums.sum(axis=1, keepdims=True) - sums).ravel()
        elements = (counts.sum(axis=1, keepdims=True) - counts).ravel()
        signs = mixed(pairs + np.arange(number << 32, (number << 32) + thirds, dtype=np.uint64))
        found.append(signs[np.lexsort((signs, elements))[spare - 1 :]])
    return np.concatenate(found)


def set_key(grams: np.ndarray) -> int:
    """A 64-bit name of the set; a billion different sets share one with a chance of 3 %."""
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def _described(docs: DataFrame, words: int, every: int) -> DataFrame:
    """``doc_id, n_shingles, node, sample``; ``sample`` is one in ``every`` shingles, by hash.  Empty sets have no node."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, CHUNK_ROWS):
            sets = [shingles(text or "", words) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "node": pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                    "sample": pa.array([(s[s % np.uint64(every) == 0] & SAMPLE_BITS).view(np.int64) for s in sets], pa.list_(pa.int64())),
                }
            )

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return slim.mapInArrow(describe, "doc_id long, n_shingles long, node long, sample array<long>")


def _candidates(described: DataFrame, similarity: float) -> DataFrame:
    """``node, id`` of the nodes that can be similar to another; ``id`` is a document with that set.

    A set shares at least ``similarity`` of its shingles with any similar set.
    So it has none once more than the rest, in the sample alone, are its own.
    """
    nodes = described.filter("node is not null")
    shared = nodes.select("node", F.explode("sample").alias("gram")).groupBy("gram")
    own = shared.agg(F.min("node").alias("of"), F.max("node").alias("last")).filter("of = last").groupBy("of").agg(F.count("*").alias("own"))
    sets = nodes.groupBy("node").agg(F.min("doc_id").alias("id"), F.max("n_shingles").alias("size")).filter("id is not null")
    most = F.col("size") * (1 - similarity) + 1e-9
    return sets.join(own, F.col("node") == F.col("of"), "left").filter(F.coalesce("own", F.lit(0)) <= most).select("node", "id")


def _signed(docs: DataFrame, candidates: DataFrame, words: int, similarity: float) -> DataFrame:
    """``node, grams, signatures``: the whole set of each candidate and what it signs with.

    Texts are not moved to meet the candidates, so a few other sets may come along; these are similar to none.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, CHUNK_ROWS):
            sets = [s for s in (shingles(text or "", words) for text in batch["text"].to_pylist()) if len(s)]
            yield pa.RecordBatch.from_pydict(
                {
                    "node": pa.array([set_key(s) for s in sets], pa.int64()),
                    "grams": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                    "signatures": pa.array([signatures(s, similarity).view(np.int64) for s in sets], pa.list_(pa.int64())),
                }
            )

    texts = sifted(docs, F.col("doc_id").cast("long"), candidates.select("id"))[0]
    return texts.select("text").mapInArrow(sign, "node long, grams array<long>, signatures array<long>")


def _same_signature(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edges from the first node with a signature to the others, over rows sorted by signature.

    A signature may run on in other partitions, so the first nodes of a
    partition's first and last signature are given too, with their signature.
    """
    signature = hub = None
    ends = []
    for batch in batches:
        signs, nodes = batch["signature"].to_numpy(), batch["node"].to_numpy()
        if not len(signs):
            continue
        new = np.r_[signs[0] != signature, signs[1:] != signs[:-1]]
        run = np.cumsum(new)
        hubs = np.r_[nodes[0] if hub is None else hub, nodes[new]][run]
        if signature is None:
            ends.append((signs[0], nodes[0]))
        signature, hub = signs[-1], hubs[-1]
        far = nodes != hubs
        yield pd.DataFrame({"a": hubs[far], "b": nodes[far], "signature": None}).astype({"signature": "Int64"})
    if signature is not None:
        ends.append((signature, hub))
        yield pd.DataFrame([(n, n, s) for s, n in ends], columns=["a", "b", "signature"]).astype({"signature": "Int64"})


def _families(sets: DataFrame) -> DataFrame:
    """``node, root`` of all nodes that share signatures, directly or through others."""
    signed = sets.select(F.explode("signatures").alias("signature"), "node")
    # Sorted by node too, so that a signature with very many nodes spreads over several tasks.
    rows = signed.repartitionByRange(shuffle_partitions(signed), "signature", "node").sortWithinPartitions("signature", "node")
    edges = settled(rows.mapInPandas(_same_signature, "a long, b long, signature long"))
    ends = edges.filter("signature is not null")
    first = ends.groupBy("signature").agg(F.min("a").alias("first"))
    across = ends.join(first, "signature").select(F.col("first").alias("a"), "b")
    return connected_components(edges.filter("signature is null").select("a", "b").union(across))


def similar_sets(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set, the smallest index of a set that it reaches by links of at least ``similarity``."""
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    holders = owners[np.argsort(codes, kind="stable")]
    starts = np.r_[0, np.cumsum(np.bincount(codes))]
    root = np.arange(len(sets))
    for i, own in enumerate(np.split(codes, np.cumsum(sizes)[:-1])):
        counts = starts[own + 1] - starts[own]
        at = np.repeat(starts[own] - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
        common = np.bincount(holders[at], minlength=len(sets))
        linked = root[common >= similarity * (sizes + sizes[i] - common) - 1e-9]
        if len(np.unique(linked)) > 1:
            root[np.isin(root, linked)] = linked.min()
    return root


def _links(sets: DataFrame, families: DataFrame, similarity: float) -> DataFrame:
    """``a, b``: enough of the links between similar sets to connect their components."""
    sizes = families.join(sets.select("node", F.size("grams").alias("size")), "node").groupBy("root")
    sizes = sizes.agg(F.count("*").alias("sets"), F.sum("size").alias("grams")).filter("sets > 1")
    needed = F.greatest(F.col("sets") / BLOCK, F.col("grams") / BLOCK_SHINGLES)
    blocks = sizes.select("root", F.ceil(needed).cast("int").alias("blocks"))
    sets = sets.select("node", "grams").join(families.join(blocks, "root"), "node")
    # Each two blocks of a family meet in one task.
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.expr("sequence(0, blocks - 1)"))
    met = sets.withColumn("own", own).withColumn("other", other)
    met = met.select("root", "node", "grams", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node")
        root = similar_sets([g.view(np.uint64) for g in rows["grams"]], similarity)
        nodes = rows["node"].to_numpy()
        return pd.DataFrame({"a": nodes[root], "b": nodes})

    return met.groupBy("root", "i", "j").applyInPandas(link, "a long, b long")


@tidied
def join_near_copies(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents link when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``similarity``; ``component_id`` is the
    smallest id reachable by links.  Words are split at ASCII white space, A-Z
    in lower case.  Null texts and texts without words link with nothing.  Rows
    with a null id keep the ``component_id`` of what they link with, if anything.
    """
    # Sets without a similar one have mostly shingles of their own, so this share of them is enough to tell.
    every = max(1, int(0.65 / max(1 - similarity, 0.01)))
    described = settled(_described(docs, words, every))
    sets = settled(_signed(docs, settled(_candidates(described, similarity)), words, similarity))
    links = _links(sets, _families(sets), similarity)
    roots = connected_components(links)
    rows = described.select("doc_id", "n_shingles", "node").join(roots, "node", "left")
    rows = settled(rows.withColumn("root", F.coalesce("root", "node")))
    smallest = rows.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return rows.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")
    )


def without_near_copies(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Rows of ``docs``, without documents that link with one of a smaller id, directly or through others."""
    found = join_near_copies(docs, words, similarity)
    copies = settled(found.filter("component_id < doc_id").select("doc_id").distinct())
    suspects, others = sifted(docs, F.col("doc_id").cast("long"), copies)
    return suspects.join(copies, "doc_id", "left_anti").select(docs.columns).union(others)
