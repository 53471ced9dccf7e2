"""Corpus jobs over a folder of tables: each reads whole tables and reports one row per document, piece or hit."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import (
    byte_pairs,
    collocations,
    filter_audit,
    fingerprints,
    line_dedup,
    mixing,
    neighbours,
    ngram_join,
    packing,
    quality,
    repeats,
    secret_scan,
    sharding,
)
from podium.llm.shared import numbered, settled


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens.

    The tokenizer is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, at source weights 1, 2, 3, repeating."""
    mixed = mixing.mix_sources(_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def dedupe_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, how many lines it has and which of them nearly repeat an earlier line of the corpus."""
    docs = _table(spark, tables_dir, "documents")
    marks = line_dedup.removed_lines(docs).select(F.struct("doc_id", "text_hash").alias("of"), "removed")
    rows = docs.select(
        "doc_id",
        F.struct("doc_id", F.xxhash64("text")).alias("id"),
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
    )
    removed = F.coalesce("removed", F.expr("cast(array() as array<int>)"))
    return rows.join(marks, F.col("id").eqNullSafe(F.col("of")), "left").select(
        "doc_id", F.greatest("n_lines", F.lit(0)).alias("n_lines"), F.size(removed).cast("long").alias("n_removed"), removed.alias("removed")
    )


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors found for every vector whose id is divisible by 20."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.search(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def _edited(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, text, edited_text, next_id, next_hash``: the last quarter replaced by the next document's start.

    Documents follow each other by id, then text hash; the last is followed by the first.
    """
    text = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    places, total = numbered(
        text.groupBy("doc_id", "text_hash").agg((F.max(F.length("text")) / 4).cast("int").alias("quarter")),
        ["doc_id", "text_hash"],
        "row",
    )
    before = places.select(
        F.pmod(F.col("row") + 1, F.lit(max(total, 1))).alias("row"),
        F.struct("doc_id", "text_hash").alias("before"),
        F.col("quarter").alias("wanted"),
    )
    links = places.join(before, "row").select(F.struct("doc_id", "text_hash").alias("key"), "before", "wanted")
    keyed = text.select(F.struct("doc_id", "text_hash").alias("own"), "text")
    starts = (
        keyed.join(links, F.col("own").eqNullSafe(F.col("key")))
        .select("before", "key", F.expr("left(text, wanted)").alias("start"))
        .groupBy("before", "key")
        .agg(F.first("start").alias("start"))
        .withColumnRenamed("key", "following")
    )
    quarter = (F.length("text") / 4).cast("int")
    kept = F.substring("text", F.lit(1), F.length("text") - quarter)
    return keyed.join(starts, F.col("own").eqNullSafe(F.col("before"))).select(
        "own", "following", "text", F.concat(kept, "start").alias("edited_text")
    )


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness and that to the next document.

    The edited copy ends with the start of the next document by id in place of its own last quarter.
    """
    docs = _table(spark, tables_dir, "documents")
    lexicon = fingerprints.fit_lexicon(docs)
    rows = _edited(docs).select(
        "own",
        "following",
        "text",
        "edited_text",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"),
    )
    rows = fingerprints.with_fingerprint(rows, "text", lexicon, "plain")
    rows = settled(fingerprints.with_fingerprint(rows, "edited_text", lexicon, "edited"))
    after = rows.select(F.col("own").alias("next_key"), F.col("plain").alias("after")).dropDuplicates(["next_key"])
    return rows.join(after, F.col("following").eqNullSafe(F.col("next_key"))).select(
        F.col("own.doc_id").alias("doc_id"),
        "n_chars",
        "edited_sha256",
        fingerprints.as_text("plain").alias("fingerprint"),
        fingerprints.as_text("edited").alias("edited_fingerprint"),
        fingerprints.likeness("plain", "edited").alias("near_edited"),
        fingerprints.likeness("plain", "after").alias("near_next"),
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard, of 24, and the slot in it that a reproducible shuffle gives each document."""
    placed = sharding.shard_documents(_table(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
        "position",
    )


def join_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of each document under links of at least 0.9 between sets of three-word shingles."""
    return ngram_join.join_near_copies(_table(spark, tables_dir, "documents"), words=3, similarity=0.9)


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document, as sizes and a digest, without strings of 100 bytes that came before."""
    left = repeats.without_repeats(_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by rules fitted to four fifths of the labels; ``held_out`` marks the other fifth."""
    statistics = settled(quality.text_statistics(_table(spark, tables_dir, "documents")))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    rules = quality.fit_quality_rules(statistics, _table(spark, tables_dir, "labels").filter(~held_out))
    scored = statistics.select("doc_id", held_out.alias("held_out"), rules.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, in plain sight and under nested encodings."""

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secret_scan.scan_secrets(_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *[count(kind) for kind in secret_scan.KINDS],
        F.sha2(_span_list(F.col("base")), 256).alias("base_sha256"),
        _span_list(F.col("spans")).alias("spans"),
    )


def mine_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur together most beyond chance."""
    return collocations.mine_collocations(_table(spark, tables_dir, "documents"))


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order and step."""
    return filter_audit.audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def encode_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-pair tokens and of the text decoded from them.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = byte_pairs.encode_documents(_table(spark, tables_dir, "documents"), vocabulary)
    return byte_pairs.decode_documents(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
