"""Remove lines that nearly repeat an earlier line of the corpus (exact set-similarity join).

A line is the set of its five-word shingles.  Lines with equal sets form one
class.  Shingles are ordered from rare to common, and two similar sets must
share one of their few rarest shingles (prefix filter), early enough in both to
leave room for the overlap they need (positional filter), and be of similar
size (length filter).  Pairs that have too few rare shingles in common to reach
the similarity go too, and only the lines of the pairs left are read again and
compared exactly.

A line needs one similar line before it to go, not all of them.  So each line is
first compared with the earliest line under each of its rare shingles, which
settles most of a large family of near copies with one comparison a line.  Only
the lines that stay open then meet all others before them.

Rarity is counted in a hashed table of fixed size.  It decides only how many
pairs the filters leave, never which lines are similar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.shared import long_array, settled, sifted, tidied

SLOTS = 1 << 16


def _lines(docs: DataFrame) -> DataFrame:
    """``at`` (document and line number, in corpus order) and ``line``, without blank lines."""
    return docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    ).filter(F.trim("line") != "").select(F.struct("doc_id", "text_hash", "line_no").alias("at"), "line")


def _words(lines: DataFrame) -> DataFrame:
    """``at`` and ``words`` in lower case."""
    return lines.select("at", F.array_remove(F.split(F.lower("line"), " "), "").alias("words"))


def _places(words: int) -> Column:
    """Where the runs of ``words`` words start; a shorter line is one run."""
    return F.sequence(F.lit(0), F.greatest(F.size("words") - words, F.lit(0)))


def _run(place: Column, words: int) -> Column:
    """The hash of the run of words at ``place``."""
    return F.xxhash64(*[F.get("words", place + i) for i in range(words)])


def _commonness(split: DataFrame, words: int) -> Column:
    """For each slot of shingles, a class from 0 (rare) to 15 (common), shifted to the place where it sorts first."""
    runs = split.select("words", F.explode(_places(words)).alias("place"))
    counts = runs.groupBy(_run(F.col("place"), words).bitwiseAND(SLOTS - 1).alias("slot")).count()
    found = {r["slot"]: r["count"] for r in counts.collect()}  # SLOTS rows at most
    mean = max(sum(found.values()) / SLOTS, 1)
    return long_array([min(15, int(found.get(i, 0) / mean).bit_length()) << 59 for i in range(SLOTS)])


def _described(docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """``at, key, size, prefix`` of each line: the name and size of its set, and the rarest shingles, one of which any similar set shares."""
    split = _words(_lines(docs))
    commonness = _commonness(split, words)

    def ranked(run: Column) -> Column:
        """A number that sorts by how common the shingle is, then by hash."""
        return F.get(commonness, run.bitwiseAND(SLOTS - 1)).bitwiseOR(F.shiftrightunsigned(run, 5))

    # Hashed in a step of their own: used twice in one step, shingles would be hashed twice.
    runs = split.select("at", F.transform(_places(words), lambda place: _run(place, words)).alias("runs"))
    tokens = runs.select("at", F.sort_array(F.array_distinct(F.transform("runs", ranked))).alias("tokens"))
    # A set is named by a 64-bit hash; a billion different lines share a name with a chance of 3 %.
    size = F.size("tokens")
    rarest = F.slice("tokens", 1, size - F.ceil(size * similarity - 1e-9).cast("int") + 1)
    return tokens.select("at", F.xxhash64("tokens").alias("key"), size.alias("size"), rarest.alias("prefix"))


def _repeated(rows: DataFrame) -> DataFrame:
    """``key, first, last``: the places of each set that several rows have."""
    places = rows.groupBy("key").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"))
    return places.filter("n > 1").drop("n")


def _classes(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """``key, own``: one row for each set, with the first document that has it, its size and its rare shingles.

    Most sets have one row only, which stays where it is.
    """
    several, single = sifted(rows.select("key", F.struct("at.doc_id", "size", "prefix").alias("own")), F.col("key"), repeated.select("key"))
    return several.groupBy("key").agg(F.min("own").alias("own")).union(single)


def _shared(classes: DataFrame) -> DataFrame:
    """``token, doc, key, size, place, n, hub`` for each rare shingle that ``n > 1`` classes have; ``hub`` is the earliest of these.

    Most rare shingles are found in one class only.  All travel once, and only the others go on.
    """
    index = classes.select("key", "own.doc_id", "own.size", F.posexplode("own.prefix").alias("place", "token"))
    index = index.withColumnRenamed("doc_id", "doc")
    same = Window.partitionBy("token")
    found = index.withColumn("n", F.count(F.lit(1)).over(same)).filter("n > 1")
    return found.withColumn("hub", F.min(F.struct("doc", "key", "size", "place")).over(same))


def _promising(pairs: DataFrame, rare: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (``a, b``) that have enough rare shingles in common to be similar; ``rare`` has these by ``key``.

    What two sets have in common lies among the rare shingles of both, or
    among the other shingles of the one whose rare ones end first.
    """
    a = rare.select(F.col("key").alias("a"), F.col("size").alias("a_size"), F.col("tokens").alias("a_tokens"))
    b = rare.select(F.col("key").alias("b"), F.col("size").alias("b_size"), F.col("tokens").alias("b_tokens"))
    needed = F.ceil((F.col("a_size") + F.col("b_size")) * (similarity / (1 + similarity)) - 1e-9)
    others = F.ceil(F.greatest("a_size", "b_size") * similarity - 1e-9) - 1
    common = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return pairs.distinct().join(a, "a").join(b, "b").filter(common + others >= needed).select("a", "b")


def _sets(docs: DataFrame, rows: DataFrame, keys: DataFrame, words: int) -> DataFrame:
    """``key, first, tokens`` with the earliest place and the whole set of each class in ``keys``."""
    places = sifted(rows.select("key", "at"), F.col("key"), keys)[0].join(keys, "key")
    firsts = settled(places.groupBy("key").agg(F.min("at").alias("first")))
    near = sifted(docs.select("doc_id", "text"), F.col("doc_id"), firsts.select("first.doc_id"))[0]
    lines = sifted(_lines(near), F.col("at"), firsts.select("first"))[0]
    found = lines.join(firsts, F.col("at").eqNullSafe(F.col("first"))).select("at", "line", "key")
    # Repeated rows of one document hold the same line at the same place.
    found = found.groupBy("key").agg(F.first(F.struct("at", "line")).alias("own")).select("key", "own.*")
    split = _words(found.select(F.struct("key", "at").alias("at"), "line"))
    tokens = F.array_distinct(F.transform(_places(words), lambda place: _run(place, words)))
    return settled(split.select("at.key", F.col("at.at").alias("first"), tokens.alias("tokens")))


def _later(pairs: DataFrame, docs: DataFrame, rows: DataFrame, words: int, similarity: float) -> DataFrame:
    """``key`` of the later one of each similar pair in ``pairs`` (``a, b``)."""
    pairs = settled(pairs)
    sets = _sets(docs, rows, settled(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()), words)
    a = sets.select(F.col("key").alias("a"), F.col("first").alias("a_first"), F.col("tokens").alias("a_tokens"))
    b = sets.select(F.col("key").alias("b"), F.col("first").alias("b_first"), F.col("tokens").alias("b_tokens"))
    common = F.size(F.array_intersect("a_tokens", "b_tokens"))
    enough = (F.size("a_tokens") + F.size("b_tokens")) * similarity - 1e-9
    later = F.when(F.col("a_first") > F.col("b_first"), F.col("a")).otherwise(F.col("b"))
    similar = pairs.join(a, "a").join(b, "b").filter(common * (1 + similarity) >= enough)
    return settled(similar.select(later.alias("key")).distinct())


def repeated_lines(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id, text_hash, line_no`` of each line that has a similar one before it.

    Lines follow each other by ``doc_id`` (nulls first), text hash and line
    number, and are judged on the input, not on what is left of it.  Blank lines never count.
    Repeated rows of the same id and text are one document.
    """
    rows = settled(_described(docs, words, similarity))
    repeated = settled(_repeated(rows))
    shared = settled(_shared(_classes(rows, repeated)))
    rare = settled(shared.groupBy("key").agg(F.first("size").alias("size"), F.collect_set("token").alias("tokens")))

    def may_be_similar(a: str, b: str) -> Column:
        """The length and positional filters."""
        a_size, b_size = F.col(f"{a}.size"), F.col(f"{b}.size")
        needed = F.ceil((a_size + b_size) * (similarity / (1 + similarity)) - 1e-9)
        room = F.least(a_size - F.col(f"{a}.place"), b_size - F.col(f"{b}.place"))
        return (F.least(a_size, b_size) >= F.greatest(a_size, b_size) * similarity - 1e-9) & (room >= needed)

    def later_of(pairs: DataFrame) -> DataFrame:
        return _later(_promising(pairs, rare, similarity), docs, rows, words, similarity)

    near_hub = shared.alias("a").filter((F.col("key") != F.col("hub.key")) & may_be_similar("a", "hub"))
    later = later_of(near_hub.select(F.col("key").alias("a"), F.col("hub.key").alias("b")))

    several = shared.filter("n > 2 and key != hub.key")
    still_open, others = several.join(later, "key", "left_anti").alias("a"), several.alias("b")
    before = F.struct("b.doc").eqNullSafe(F.struct("a.doc")) | (F.struct("b.doc") < F.struct("a.doc"))
    met = still_open.join(
        others, (F.col("a.token") == F.col("b.token")) & (F.col("a.key") != F.col("b.key")) & before & may_be_similar("a", "b")
    )
    later = later.union(later_of(met.select(F.col("a.key").alias("a"), F.col("b.key").alias("b"))))

    # Most lines have a set of their own that is like no other, and don't move again.
    known = repeated.filter(~F.col("first").eqNullSafe(F.col("last"))).select("key", "first")
    known = settled(known.join(later.distinct().withColumn("is_later", F.lit(True)), "key", "full"))
    return (
        sifted(rows.select("key", "at"), F.col("key"), known.select("key"))[0]
        .join(known, "key")
        .filter(F.col("is_later") | ~F.col("at").eqNullSafe(F.col("first")))
        .select("at.*")
        .distinct()
    )


@tidied
def removed_lines(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id, text_hash, removed`` with the sorted numbers of the repeated lines of each document that has any."""
    lines = repeated_lines(docs, words, similarity).groupBy("doc_id", "text_hash")
    return lines.agg(F.array_sort(F.collect_list("line_no")).alias("removed"))


def without_repeated_lines(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; documents of which nothing is left go.

    All other columns and rows stay as they are, null and blank texts too.
    """
    marks = removed_lines(docs, words, similarity).select(F.struct("doc_id", "text_hash").alias("of"), "removed")
    own = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    marked, whole = sifted(docs, own, marks.select("of"))
    rows = marked.select(F.struct(*docs.columns).alias("row"), own.alias("id")).join(marks, F.col("id").eqNullSafe(F.col("of")), "left")
    left = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("removed", i))
    rows = rows.withColumn("text", F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n")))
    rows = rows.filter(F.col("removed").isNull() | (F.trim("text") != ""))
    return rows.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]).union(whole)
