"""Operators that treat documents one by one, or by source, against brute-force versions."""

import base64
import gzip
import os
import zlib
from collections import Counter
from urllib.parse import quote

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.llm import fingerprints, mixing, packing, quality, secret_scan, sharding

SCHEMA = "doc_id long, text string, source string, shard int, _level string"


def documents(spark, rows):
    """Rows of id, text and source; the other columns clash with names that operators use."""
    return spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA)


ODD = [(1, "a b c", "s"), (1, "a b c", "s"), (None, None, None), (2, "", "s"), (3, "word " * 30_000, None), (4, " \n", "t")]


def test_permutation_is_one_to_one_and_reversible():
    for size in (1, 2, 3, 24, 1000, 4097):
        there = sharding.permute(np.arange(size), size, seed=3)
        assert sorted(there) == list(range(size))
        assert list(sharding.permute(there, size, seed=3, inverse=True)) == list(range(size))


def test_shards_are_even_and_computable(spark):
    rows = [(i, f"text {i}", "s") for i in range(100)] + ODD
    placed = sharding.shard_documents(documents(spark, rows), shards=7, seed=5).collect()
    assert len(placed) == len(rows)
    assert sorted((r.slot, r.shard) for r in placed) == [(i // 7, i % 7) for i in range(len(rows))]
    for r in placed:
        assert sharding.row_at(r.shard, r.slot, len(rows), 7, 5) == r.row_number
    assert next(r for r in placed if r.doc_id is None).size == 8
    assert next(r for r in placed if r.doc_id == 50).text_crc32 == zlib.crc32(b"text 50")
    assert sharding.shard_documents(documents(spark, [])).count() == 0


def expected_targets(sizes, weights, ceiling):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, total = {}, sum(sizes.values())
    while len(target) < len(names):
        left = {s: weight[s] for s in names if s not in target}
        level = (total - sum(target.values())) / sum(left.values())
        over = {s: ceiling * sizes[s] for s in left if ceiling * sizes[s] <= level * weight[s]}
        target |= over or {s: level * weight[s] for s in left}
    return target


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i * i % 97), f"s{i % 3}" if i % 10 else None) for i in range(600)] + [(900, "w " * 40, "tiny")]
    found = mixing.mix_sources(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    for source, target in expected_targets(sizes, (1, 2, 3), 3).items():
        own = [r for r in found if r.source == source]
        assert own[0].target == pytest.approx(target) and own[0].source_size == sizes[source]
        assert 0 <= target - sum(r.taken for r in own) <= 0.01 * target + 1
        assert all(r.taken in (0, r.size, 2 * r.size, 3 * r.size) for r in own)


def test_mix_takes_odd_rows(spark):
    found = mixing.mix_sources(documents(spark, ODD)).collect()
    assert sorted(r.size for r in found) == [0, 0, 0, 3, 3, 30_000]
    assert len({r.taken for r in found if r.doc_id == 1}) == 1
    assert mixing.mix_sources(documents(spark, [])).count() == 0


def test_mixed_documents_come_as_often_as_planned(spark):
    rows = [(i, "word " * (i % 37), f"s{i % 3}" if i % 7 else None) for i in range(400)]
    docs = documents(spark, [*rows, *ODD]).withColumn("size", F.lit("clash")).withColumn("copies", F.lit(None).cast("int"))
    planned = Counter()
    for r in mixing.mix_sources(docs).collect():
        planned[r.doc_id] += r.copies
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == +planned
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_word_ids_equal_whole_text_ids(tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    words = packing.WordIds(tokenizer)
    for text in (
        "The cat's  hat, it'll do.\n\nOK 12.5%!", "Straße ÉCOLE été… éa ́x", "a\tb\x1cc d\r\ne", "", " ",
        "x<|endoftext|>Y <|ENDOFTEXT|>", "ab###́ cd***", "ΑΣ. İx. Kelvin", "we're.'s don't&&& $$$",
    ):
        assert list(np.frombuffer(words.of(text), "<u4")) == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_plain_words_go_straight_to_the_model(tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer, encoded = Tokenizer.from_file(tokenizer_file), []

    class Watched:
        model = tokenizer.model

        def encode(self, text, **options):
            encoded.append(text)
            return tokenizer.encode(text, **options)

    text = "Onethe hationlyingre, THE étude\nit's s t re qzxv. a ll"
    for own in (text, text.replace("é", "e")):
        ids = packing.WordIds(Watched()).of(own)
        assert list(np.frombuffer(ids, "<u4")) == tokenizer.encode(own, add_special_tokens=False).ids
    assert set(encoded) == {",", "étude", "it's", "."}


def test_best_fit_stays_above_its_bound():
    rng = np.random.default_rng(1)
    for top in (10, 60, 100):
        lengths = np.sort(rng.integers(1, top + 1, 400))[::-1]
        bins, offsets, filled = packing.best_fit(lengths, 100)
        assert filled.max() <= 100 and filled.sum() == lengths.sum()
        assert packing.fewest_sequences(lengths, 100) <= len(filled)
    assert packing.fewest_sequences(np.array([60, 60, 60]), 100) == 3


def test_pieces_cover_documents_and_fill_sequences(spark, tokenizer_file):
    rows = [(i + 10, "some words here " * (i % 40), "s") for i in range(300)] + ODD
    pieces = packing.tokenized_pieces(documents(spark, rows), tokenizer_file, capacity=64, keep_tokens=True).cache()
    placed = packing.pack_pieces(pieces, capacity=64, group_size=50)
    found = placed.collect()
    assert len(found) == pieces.count()
    total, by_sequence = sum(r.length for r in found), {}
    for r in found:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert len(by_sequence) <= 1.02 * total / 64 + 1
    unique = pieces.filter("doc_id >= 10")
    tokens = packing.sequence_tokens(packing.pack_pieces(unique, capacity=64), unique)
    assert tokens.agg(F.sum(F.size("token_ids"))).first()[0] == unique.agg(F.sum("length")).first()[0]
    assert packing.pack_documents(documents(spark, []), tokenizer_file).count() == 0


def test_equal_texts_share_fingerprints_and_edits_stay_near(spark):
    rng = np.random.default_rng(2)
    text = [" ".join(f"w{n}" for n in rng.integers(0, 9000, 200)) for _ in range(60)]
    rows = [(i, t, "s") for i, t in enumerate(text)] + [(100, text[0], "s"), (101, text[0][:-100] + " new end", "s")] + ODD
    docs = documents(spark, rows)
    made = fingerprints.with_fingerprint(docs.withColumnRenamed("_level", "own"), "text", fingerprints.fit_lexicon(docs), "print")
    assert "own" in made.columns
    pairs = made.select(F.col("doc_id").alias("a"), F.col("print").alias("x")).join(
        made.select(F.col("doc_id").alias("b"), F.col("print").alias("y")), F.col("a").isin(0, 2) & (F.col("b") >= 0)
    )
    near = {(r.a, r.b): r.near for r in pairs.select("a", "b", fingerprints.likeness("x", "y").alias("near")).collect()}
    assert near[0, 0] == near[0, 100] == near[2, 2] == 1
    assert near[0, 101] > 0.5 and near[0, 5] < 0.2
    assert made.count() == len(rows)


def test_one_changed_term_changes_the_fingerprint_of_a_long_text(spark):
    words = [f"w{n}" for n in range(1000)]
    rows = [(i, " ".join([*words[:i], "new", *words[i + 1 :]]), "s") for i in range(30)]
    every_term = [-1] * (fingerprints.SLOTS // 64)
    made = fingerprints.with_fingerprint(documents(spark, rows), "text", every_term, "print")
    assert made.select(fingerprints.as_text("print")).distinct().count() == len(rows)


def test_quality_rules_hold_on_unseen_documents(spark):
    # Text that is made up: good rows read as sentences, bad ones as symbols or one repeated word.
    def text(i):
        words = " ".join(f"{'abcdefgh'[(i + n) % 8]}word{n}" for n in range(20 + i % 30))
        return (words + ".", "### ".join(words.split()), "buy " * (20 + i % 9))[i % 3]

    docs = documents(spark, [(i, text(i), "s") for i in range(400)])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(None, 1), (301, None)], "doc_id long, quality int")
    statistics = quality.text_statistics(docs)
    rules = quality.fit_quality_rules(statistics, labels, trees=5)
    scores = {r.doc_id: r.score for r in statistics.select("doc_id", rules.score().alias("score")).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 == 0) for i in range(302, 400))
    odd = quality.text_statistics(documents(spark, ODD)).select(rules.score().alias("score")).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert quality.fit_quality_rules(statistics, labels.limit(0)).rules == ()


# Keys and passwords below are made up for the tests.
KEY = "AKIA" + "QWERTYUIOP123456"


def places(text):
    base, found = secret_scan.find_secrets(text)
    return [(text[a:b], k) for a, k, b in base], [(text[a:b], k) for a, k, b in found]


def test_plain_secrets():
    base, found = places(f'x Password = "hunter2hunter2" {KEY} token=short {"0af9" * 8}')
    assert base == found == [('Password = "hunter2hunter2', 0), (KEY, 1), ("0af9" * 8, 2)]


def test_secrets_under_encodings_are_found_in_place():
    url = quote(f"token={KEY}", safe="").replace("A", "%41")
    nested = base64.b64encode(gzip.compress(base64.b64encode(f"my key: {KEY}".encode()))).decode()
    code = "".join(f"\\u{ord(c):04x}" for c in "é" + KEY)
    for hidden in (url, nested, base64.b64encode(KEY.encode()).decode()):
        base, found = places(f"see {hidden} and again {hidden} end")
        assert not [b for b in base if b[1] == 1]
        assert [k for _, k in found].count(1) == 2, hidden
    assert places(f"see {code} end")[1] == [(code[6:], 1)]


@pytest.mark.parametrize("width", [16, 50, 64, 76])
def test_secrets_in_wrapped_base64_are_found_in_the_lines_that_hold_them(width):
    for before in range(0, 60, 7):
        digits = base64.b64encode(b"." * before + KEY.encode() + b"," * 90).decode()
        lines = [digits[i : i + width] for i in range(0, len(digits), width)]
        first, last = before * 4 // 3 // width, ((before + len(KEY)) * 4 - 1) // 3 // width
        for end in ("\n", "\r\n  "):
            text = end.join(["Attachment", *lines, "Regards"])
            assert places(text)[1] == [(end.join(lines[first : last + 1]), 1)]


def test_secrets_in_wrapped_and_joined_gzip_are_found():
    noise = np.random.default_rng(1).bytes(300).hex(" ").encode()
    packed = gzip.compress(noise) + gzip.compress(noise + KEY.encode() + b"\xff")
    block = base64.encodebytes(packed).decode().strip()
    assert places(f"Attachment\n{block}\n\nRegards")[1] == [(block, 1)]
    again = base64.encodebytes(gzip.compress(block.encode())).decode().strip()
    assert places(f"see {again}")[1] == [(again, 1)]


def test_secrets_far_into_compressed_data_are_found():
    packer = zlib.compressobj(9)
    parts = [packer.compress("é ".encode() * (1 << 19)) for _ in range(45)]
    packed = b"".join([*parts, packer.compress(KEY.encode()), packer.flush()])
    hidden = base64.b64encode(packed).decode()
    assert places(f"see {hidden} end")[1] == [(hidden, 1)]


def test_secret_scan_takes_odd_rows(spark):
    found = secret_scan.scan_secrets(documents(spark, ODD)).collect()
    assert len(found) == len(ODD) and not any(r.spans for r in found)
    assert secret_scan.scan_secrets(documents(spark, [])).count() == 0


@pytest.mark.parametrize("damage", ["%E9", "%C3", "%F0%9F", "\\ud83d", "\\ude00"])
def test_secrets_behind_damaged_escapes_are_found(damage):
    # A made-up credential.
    secret = "token=abcd1234efgh"
    as_url, as_unicode = "".join(f"%{ord(c):02X}" for c in secret), "".join(f"\\u{ord(c):04x}" for c in secret)
    for code in (as_url, as_unicode):
        text = f"see {damage}{code}{damage} end"
        start = text.index(code)
        assert secret_scan.find_secrets(text) == ([], [(start, 0, start + len(code))])


def test_encoded_secrets_never_look_like_words():
    # Made-up credentials, behind letters that encode to lower case.
    for secret in ("password:", "passwd:", "secret:", "token:", "apikey:", "api_key:", "AKIA", "deadbeef"):
        for cased in {secret, secret.upper(), secret.capitalize(), secret.swapcase()}:
            for before in ("", "y", "yo", "yoz"):
                code = base64.b64encode((before + cased + "zozozozozozo").encode()).decode()
                assert not (code.isalpha() and code[1:].islower())
