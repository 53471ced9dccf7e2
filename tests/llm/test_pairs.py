"""Operators that compare documents, lines or vectors, against brute force over all pairs."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from podium.llm import line_dedup, neighbours, ngram_join, repeats, shared
from podium.llm.components import connected_components
from podium.llm.shared import sifted
from tests.llm.test_documents import ODD, documents


def roots_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_rings(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    wanted = roots_of({n for e in edges for n in e}, edges)
    assert len(found) == len(wanted)
    assert len(set(found.values())) == 3 == len(set(zip(found.values(), map(wanted.get, found), strict=True)))


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("most_bits", [1 << 24, 256])
def test_sifting_keeps_every_row_and_every_partner(spark, monkeypatch, most_bits):
    monkeypatch.setattr(shared, "SIEVE_BITS", most_bits)
    rows, keys = spark.range(3000), spark.range(0, 3000, 60)
    near, far = ([r.id for r in part.collect()] for part in sifted(rows, F.col("id"), keys))
    assert sorted(near + far) == list(range(3000))
    assert set(range(0, 3000, 60)) <= set(near) and len(near) < 1500
    assert [part.count() for part in sifted(rows, F.col("id"), keys.limit(0))] == [0, 3000]


def test_workers_take_large_batches_in_parts():
    batch = pa.RecordBatch.from_pydict({"n": list(range(7))})
    assert [part["n"].to_pylist() for part in shared.chunks(iter([batch, batch.slice(0, 0)]), 3)] == [[0, 1, 2], [3, 4, 5], [6]]


def test_texts_of_candidates_are_not_moved(spark):
    docs = documents(spark, [(i, f"text number {i}", "s") for i in range(9)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to send around
    try:
        signed = ngram_join._signed(docs, spark.createDataFrame([(7, 3)], "node long, id long"), 5, 0.8)
        assert "SortMergeJoin" not in plan_of(signed)
        assert signed.count() >= 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rare_shingles_are_moved_once(spark):
    own = "key long, own struct<doc_id:long,size:int,prefix:array<long>>"
    classes = spark.createDataFrame([(1, (5, 2, [10, 11])), (2, (4, 2, [11, 12])), (3, (None, 1, [13]))], own)
    found = line_dedup._shared(classes)
    assert plan_of(found).count("Exchange hashpartitioning") == 1
    assert sorted((r.token, r.key, r.n, r.hub.key) for r in found.collect()) == [(11, 1, 2, 2), (11, 2, 2, 2)]


def test_only_lines_with_equal_sets_are_moved_to_meet(spark):
    rows = [((1, 7, 0), 10, 2, [5, 6]), ((3, 7, 1), 10, 2, [5, 6]), ((2, 8, 0), 11, 1, [9])]
    table = spark.createDataFrame(rows, "at struct<doc_id:long,text_hash:long,line_no:int>, key long, size int, prefix array<long>")
    repeated = line_dedup._repeated(table)
    assert [(r.key, r.first.doc_id, r.last.doc_id) for r in repeated.collect()] == [(10, 1, 3)]
    found = line_dedup._classes(table, shared.settled(repeated))
    assert sorted((r.key, r.own.doc_id) for r in found.collect()) == [(10, 1), (11, 2)]
    _, alone = found._jdf.queryExecution().optimizedPlan().toString().split("LeftAnti")
    assert "Aggregate [key" not in alone


def test_samples_keep_the_upper_bits_of_shingles(spark):
    docs = documents(spark, [(1, " ".join(f"w{n}" for n in range(400)), "s")])
    sample = ngram_join._described(docs, 5, 3).first().sample
    assert len(set(sample)) == len(sample) > 90
    assert all(gram % (1 << 24) == 0 for gram in sample)


def varied_texts(rng, families, copies, words):
    """Families of texts, each an edit of an earlier one."""
    texts = []
    for _ in range(families):
        family = [[f"w{n}" for n in rng.integers(0, 5000, rng.integers(*words))]]
        for _ in range(copies):
            text = list(family[rng.integers(len(family))])
            for _ in range(rng.integers(0, 4)):
                text[rng.integers(len(text))] = f"e{rng.integers(5000)}"
            family.append(text)
        texts += [" ".join(t) for t in family]
    return texts


@pytest.mark.parametrize(("words", "similarity", "block"), [(3, 0.9, 1500), (5, 0.8, 7)])
def test_near_copies_equal_brute_force(spark, monkeypatch, words, similarity, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    texts = varied_texts(np.random.default_rng(3), 12, 14, (4, 160)) + ["a b", "A  B", "b a", "", " \n"]
    rows = [(i, t, "s") for i, t in enumerate(texts)]

    def grams(text):
        w = text.lower().split()
        return {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()

    sets = [grams(t) for t in texts]
    links = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and len(a & b) >= similarity * len(a | b) - 1e-9
    ]
    wanted = roots_of(range(len(texts)), links)
    found = ngram_join.join_near_copies(documents(spark, rows), words, similarity).collect()
    assert {r.doc_id: r.component_id for r in found} == wanted
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in enumerate(sets)}


@pytest.mark.parametrize("similarity", [0.8, 0.9])
def test_similar_sets_share_a_signature_and_others_rarely_do(similarity):
    rng = np.random.default_rng(11)
    unlike = []
    for size in (1, 2, 5, 9, 10, 11, 37, 100, 101, 640, 3000):
        for _ in range(40):
            grams = rng.integers(0, 1 << 63, size, dtype=np.uint64)
            # As many elements exchanged or dropped as the similarity allows.
            swapped = int(size * (1 - similarity) / (1 + similarity) + 1e-9)
            dropped = int(size * (1 - similarity) + 1e-9)
            near = np.r_[grams[swapped:], rng.integers(0, 1 << 63, swapped, dtype=np.uint64)]
            own = set(ngram_join.signatures(grams, similarity).tolist())
            assert own & set(ngram_join.signatures(near, similarity).tolist())
            assert own & set(ngram_join.signatures(grams[dropped:], similarity).tolist())
            unlike.append(own)
    shared = sum(len(a & b) > 0 for i, a in enumerate(unlike) for b in unlike[:i])
    assert shared < 0.01 * len(unlike) ** 2 / 2


def test_near_copies_take_odd_rows(spark):
    found = ngram_join.join_near_copies(documents(spark, [*ODD, (9, "a b c", "s"), (5, None, None)])).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in found) == [
        (-1, -1), (1, 1), (1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (9, 1),
    ]
    assert ngram_join.join_near_copies(documents(spark, [])).count() == 0


def test_repeated_lines_equal_brute_force(spark):
    texts = varied_texts(np.random.default_rng(4), 10, 12, (3, 60))
    lines = [*texts, "a b", "A  b", "", "x y z", "x y z", " "]
    order = np.random.default_rng(5).permutation(len(lines))
    rows = [(n, "\n".join(lines[i] for i in order[n * 4 : n * 4 + 4]), "s") for n in range(len(lines) // 4 + 1)]

    def grams(line):
        w = line.lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    places = [(n, i, grams(line)) for n, text, _ in rows for i, line in enumerate(text.split("\n"))]
    wanted = {
        (n, i) for k, (n, i, a) in enumerate(places) if any(a and len(a & b) >= 0.8 * len(a | b) - 1e-9 for *_, b in places[:k])
    }
    docs = documents(spark, rows)
    assert {(r.doc_id, r.line_no) for r in line_dedup.repeated_lines(docs).collect()} == wanted
    left = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    for n, text, _ in rows:
        kept = "\n".join(line for i, line in enumerate(text.split("\n")) if (n, i) not in wanted)
        assert left.get(n, "").strip() == kept.strip()


def test_line_dedup_takes_odd_rows(spark):
    docs = documents(spark, [*ODD, (9, "new line\na b c", "s"), (10, "a b c", "s")])
    left = line_dedup.without_repeated_lines(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or -1, (r.text or "")[:9]) for r in left.collect()) == [
        (-1, ""), (1, "a b c"), (1, "a b c"), (2, ""), (3, "word word"), (4, " \n"), (9, "new line"),
    ]
    assert line_dedup.without_repeated_lines(docs.limit(0)).count() == 0


def test_search_finds_most_neighbours_with_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 300)
    monkeypatch.setattr(neighbours, "CHUNK_ROWS", 20)
    vectors = np.random.default_rng(6).standard_normal((700, 16))
    vectors[100:250] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(900, None), (920, [0.0] * 16), (940, [float("nan")] * 16), (960, [None] * 16), (980, [1.0, 2.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.search(table, table.filter("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect():
        assert r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id], abs=1e-12)
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    hits = 0
    assert set(found) == set(range(0, 700, 20))
    for q, near in found.items():
        assert near == sorted(near) and len(near) == 5
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(700), -scores.round(9))) if i != q][:5]
        hits += len({i for _, i in near} & set(best))
    assert hits >= 0.9 * 5 * len(found)
    assert neighbours.search(table.limit(0), table, k=5).count() == 0


@pytest.mark.parametrize("group", [4096, 3])
def test_repeats_equal_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP", group)
    rng = np.random.default_rng(8)
    word = [f"é{n}" if n % 9 == 0 else f"w{n}" for n in range(400)]
    passages = [" ".join(word[n] for n in rng.integers(0, 400, 40)) for _ in range(6)]
    texts = []
    for _ in range(60):
        text = " ".join(word[n] for n in rng.integers(0, 400, rng.integers(1, 60)))
        for _ in range(rng.integers(0, 3)):
            p, cut = passages[rng.integers(6)], rng.integers(0, len(text) + 1)
            text = text[:cut] + p[rng.integers(0, 60) :] + text[cut:]
        texts.append(text)
    texts += [texts[0], "Buy " * 90, "x" * 150, "x" * 99, "x" * 100, ""]
    found = repeats.without_repeats(documents(spark, [(i, t, "s") for i, t in enumerate(texts)])).collect()
    seen = set()
    for r in sorted(found, key=lambda r: r.doc_id):
        data = texts[r.doc_id].encode()
        gone = np.zeros(len(data) + 1, dtype=int)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = 1
            seen.add(data[i : i + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=False) if not g)
        assert (r.n_bytes, r.n_removed, bytes(r.kept)) == (len(data), gone.sum(), kept), r.doc_id
        assert r.n_spans == (np.diff(gone, prepend=0) == 1).sum()


def test_repeats_take_odd_rows(spark):
    found = repeats.without_repeats(documents(spark, [*ODD, (10, "word " * 50, "s")])).collect()
    assert sorted((r.doc_id or -1, r.n_bytes - r.n_removed) for r in found) == [(-1, 0), (1, 5), (1, 5), (2, 0), (3, 5), (4, 2), (10, 0)]
    assert repeats.without_repeats(documents(spark, [])).count() == 0


def test_repeated_rows_keep_the_first_occurrence_of_a_passage(spark):
    passage = " ".join(f"w{n * n}" for n in range(60))
    rows = [(1, f"first {passage} one", "s"), (1, f"first {passage} one", "s"), (2, f"second {passage} two", "s")]
    found = repeats.without_repeats(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.n_removed) for r in found) == [(1, 0), (1, 0), (2, len(passage) + 2)]


def test_runs_of_words_are_hashed_line_by_line(spark):
    texts = ["a b c d e f\n\n  x \na b  c d e", "", "x\nf a b c d e\na\x00\na"]
    split = line_dedup._words(line_dedup._lines(documents(spark, [(i, text, "s") for i, text in enumerate(texts)])))
    rows = split.select("at.*", F.posexplode(F.transform(line_dedup._places(5), lambda place: line_dedup._run(place, 5))).alias("n", "run"))
    found = rows.orderBy("doc_id", "line_no", "n").collect()
    assert [(r.doc_id, r.line_no) for r in found] == [(0, 0), (0, 0), (0, 2), (0, 3), (2, 0), (2, 1), (2, 1), (2, 2), (2, 3)]
    runs = [r.run for r in found]
    assert runs[0] == runs[3] == runs[6] and runs[2] == runs[4]
    assert len(set(runs)) == 6
    assert line_dedup._words(line_dedup._lines(documents(spark, [(1, " ", "s")]))).count() == 0


def test_lines_are_compared_without_python_workers(spark, capsys):
    line_dedup._described(documents(spark, [(1, "a b c\nd e f", "s")]), 5, 0.8).explain()
    plan = capsys.readouterr().out
    assert "Project" in plan and not any(name in plan for name in ("Arrow", "Pandas", "Python"))
