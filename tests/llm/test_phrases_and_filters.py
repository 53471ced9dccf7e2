"""Phrase mining, filter audit and byte-pair encoding against brute-force versions."""

import itertools
import os
import re
import shutil
from collections import Counter

import numpy as np
import pytest

from podium.llm import byte_pairs, collocations, filter_audit
from tests.llm.test_documents import ODD, documents


def phrases_by_hand(rows, least, longest, top):
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    inside = {(p[0], *p[1 + i : 1 + i + k]) for p in frequent for k in range(2, len(p) - 1) for i in range(len(p) - k)
              if counts[(p[0], *p[1 + i : 1 + i + k])] == frequent[p]}
    found = {}
    for phrase, a in frequent.items():
        if phrase not in inside:
            lang, *words = phrase
            parts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * sizes[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted(
        (lang, rank, p.decode(), -a, x, y, sizes[lang], -score)
        for lang, own in found.items()
        for rank, (score, a, p, x, y) in enumerate(sorted(own)[:top], 1)
    )


@pytest.mark.parametrize(("tile", "block"), [(1 << 10, 1 << 22), (4, 7)])
def test_phrases_equal_brute_force(spark, monkeypatch, tile, block):
    monkeypatch.setattr(collocations, "TILE", tile)
    monkeypatch.setattr(collocations, "BLOCK", block)
    monkeypatch.setattr(collocations, "HELD_WORDS", 500)
    monkeypatch.setattr(collocations, "HELD_PAIRS", 900)
    rng = np.random.default_rng(5)
    rows = [(None, None), ("en", ""), ("en", " .\n"), ("und", "New York " * 30), (None, "new\tyork; " * 9), ("", "Été Été " * 20)]
    for _ in range(60):
        words = [f"W{min(rng.geometric(0.08), 60)}" for _ in range(300)]
        for at in rng.integers(0, 290, 12):
            words[at : at + 5] = ["to", "be", "or", "not", "be"][: rng.integers(2, 6)]
        joined = "".join(w + str(rng.choice([" ", " ", " ", "  ", ", ", ".", "\n", "\t"])) for w in words)
        rows.append((str(rng.choice(["en", "fr"])), joined))
    docs = spark.createDataFrame([(i, lang, text, 5) for i, (lang, text) in enumerate(rows)], "doc_id long, lang string, text string, n long")
    found = collocations.mine_collocations(docs.repartition(3), least=15, top=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == phrases_by_hand(rows, 15, 5, 40)
    assert collocations.mine_collocations(docs.limit(0)).count() == 0


def test_large_scores_are_exact(spark):
    dividend = f"cast({10**15 - 1} as decimal(19, 0)) * cast({10**17 - 3} as decimal(19, 0))"
    assert spark.sql(f"select {dividend} div (cast({10**9 - 7} as decimal(19, 0)) * cast({10**9 - 9} as decimal(19, 0)))").first()[0] == (
        (10**15 - 1) * (10**17 - 3) // ((10**9 - 7) * (10**9 - 9))
    )


def audit_by_hand(rows, labels):
    quality = {i: q for i, q, _ in labels}
    toxic = {i: t for i, _, t in labels}
    least = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            least[text or ""] = min(least.get(text or "", doc_id), doc_id)
    judged = []
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": text in least and (doc_id is None or least[text] < doc_id),
        }
        judged.append((source or "", doc_id, {f for f, bad in fails.items() if bad}))
    found, shares = {}, Counter()
    for part in {p for p, _, _ in judged}:
        own = [(i, bad) for p, i, bad in judged if p == part]
        for order in map("".join, itertools.permutations("ABCDE")):
            for step, name in enumerate(order, 1):
                gone = set(order[: step - 1])
                removed = [i for i, bad in own if name in bad and not bad & gone]
                shares[part, name] += len(removed)
                found[part, order, step] = [
                    sum(not bad & (gone | {name}) for _, bad in own),
                    len(removed),
                    sum(name in bad and bool(bad & gone) for _, bad in own),
                    sum(bad == {name} for _, bad in own),
                    sum(quality.get(i) == 1 for i in removed),
                    sum(toxic.get(i) == 1 for i in removed),
                ]
    return {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def test_filter_audit_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    texts = [" ".join(f"w{n}" for n in rng.integers(0, top, rng.integers(150, 260))) for top in (40, 90, 5000) for _ in range(15)]
    texts += [t + end for t in texts[::3] for end in (" $", " ABCDEFGHIJKLMNOPQRSTUVWXYZABCDEFGH", "", " more")]
    rows = [(int(rng.integers(0, 10_000)), texts[rng.integers(len(texts))], ["a", "b", None][rng.integers(3)]) for _ in range(400)]
    rows += [(r[0], r[1], r[2]) for r in ODD] + [(None, texts[0], "a"), (None, texts[0], "a")]
    labels = [(i, i % 2, i % 3) for i in {r[0] for r in rows if r[0] is not None} if i % 5]
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(documents(spark, rows).repartition(4), table.union(table)).collect()
    wanted = audit_by_hand(rows, labels)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == wanted
    assert len(found) == len(wanted) == 600 * len({r[2] or "" for r in rows})
    assert filter_audit.audit_filters(documents(spark, []), table).count() == 0


def test_crowded_prefixes_are_lengthened(spark):
    texts = [f"shared beginning of all {i:04d}" for i in range(90)] + [f"{i:04d} other" for i in range(90)] + ["shared beginning of all "] * 50
    rows = documents(spark, [(i, t, "s") for i, t in enumerate(texts)])
    groups = rows.groupBy(filter_audit.text_prefix(rows, most=20).alias("prefix")).count().collect()
    assert max(r["count"] for r in groups if r.prefix != "shared beginning of all ") <= 20


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoding_equals_the_tokenizer(spark, vocabulary_file):
    from tokenizers import Tokenizer

    rng = np.random.default_rng(11)
    letters = [*"aeinorst  \n\t.,'0123", "'s", "'ll", "the", "é", "中", "\U0001f600", "　", "​", "<|endoftext|>", "\x00", "\x85", "ำ"]
    texts = ["".join(rng.choice(letters, rng.integers(1, 400))) for _ in range(300)]
    texts += ["", None, " ", "   ", "ab" * 3000, "a" * 5000, "the" * 2000, "=" * 999, "<|endoftext|>" * 3, " \n <|endoftext|>  x", "<|endoftext"]
    texts += ["".join(map(chr, range(start, start + 800))) for start in (0, 0x300, 0x2000, 0x1F000)]
    tokenizer = Tokenizer.from_file(vocabulary_file)
    encoded = byte_pairs.encode_documents(documents(spark, [(i, t, "s") for i, t in enumerate(texts)]), vocabulary_file)
    found = byte_pairs.decode_documents(encoded, vocabulary_file).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        wanted = tokenizer.encode(text, add_special_tokens=False).ids
        assert row.token_ids == wanted
        assert row.text == text == tokenizer.decode(wanted, skip_special_tokens=False)
    assert byte_pairs.encode_documents(documents(spark, []), vocabulary_file).count() == 0
    assert byte_pairs.encode_documents(documents(spark, ODD), vocabulary_file).count() == len(ODD)


def test_damaged_characters_decode_like_the_tokenizer(vocabulary_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_file)
    bytes_of = byte_pairs.token_bytes(byte_pairs.read_vocabulary(vocabulary_file))
    for ids in ([158], [64, 19526, 64], list(range(128, 256)), [50256, 197, 220]):
        assert byte_pairs.decoded(ids, bytes_of) == tokenizer.decode(ids, skip_special_tokens=False)


def test_words_are_remembered_from_task_to_task(vocabulary_file, tmp_path):
    own = shutil.copy(vocabulary_file, tmp_path / "vocabulary.json")
    first = byte_pairs.vocabulary_of(str(own))
    first.learn(["some words"])
    assert byte_pairs.vocabulary_of(str(own)) is first and "words" in first
    os.utime(own, ns=(1, 1))
    assert byte_pairs.vocabulary_of(str(own)) is not first
