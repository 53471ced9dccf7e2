"""Pack tokenised documents into as few fixed-length training sequences as possible.

Documents are tokenised and only those longer than a sequence are cut.  The
pieces are dealt into groups of bounded size, and each group is packed best
fit, longest piece first.  Dual feasible functions give each group a lower
bound on its number of sequences.  A group that reaches its bound is done, but
for its emptiest sequence.  The others have gaps: their unfilled sequences are
taken apart, exchange pieces with those of other groups and are packed again,
as long as that saves sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.shared import settled

#: Punctuation that the tokenizer always splits from letters before it.
TRAILING = ".,#$%&*|"
#: Words that a worker remembers before it starts afresh; bounds its memory only.
REMEMBERED_WORDS = 1_000_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
TOKENS = ", token_ids array<int>"
PLACES = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, filled long, is_held boolean"


class WordIds(dict):
    """Word to token ids (little-endian uint32 bytes), encoding each word once.

    No token spans a space or line feed, so a text's ids are those of its words.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.model = tokenizer.model

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(TRAILING)
        if stem != word and stem.isalpha():
            return self[stem] + self[word[len(stem):]]  # not remembered: both parts are
        if word.isascii() and word.isalpha():  # nothing to normalise or split, so the model alone gives the ids
            found = [token.id for token in self.model.tokenize(word.lower())]
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
        ids = np.array(found, dtype="<u4").tobytes()
        self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        if text.isascii() and "<|" not in text:  # the tokenizer lower-cases all but its special tokens
            text = text.lower()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def tokenized_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, keep_tokens: bool = False
) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``token_ids`` of each piece.

    Each document is its text's token ids and ``end_id``; null text counts as
    empty.  Documents of over ``capacity`` ids are cut every ``capacity`` ids.
    """
    end, step = np.array([end_id], dtype="<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from tokenizers import Tokenizer

        words = WordIds(Tokenizer.from_file(tokenizer_file))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = words.of(text or "") + end
                for piece, start in enumerate(range(0, len(ids), step)):
                    own = ids[start : start + step]
                    row = (doc_id, piece, start // 4, len(own) // 4, zlib.crc32(own))
                    rows.append((*row, np.frombuffer(own, dtype="<u4").astype(np.int32)) if keep_tokens else row)
            names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["token_ids"] * keep_tokens
            out = pd.DataFrame(rows, columns=names)
            yield out.astype({"doc_id": "Int64"})

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return slim.mapInPandas(cut, PIECES + TOKENS * keep_tokens)


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that ``lengths`` need, over a family of dual feasible functions.

    For each threshold t, pieces of over capacity - t count as whole sequences,
    pieces under t as nothing, and the others as their share of a sequence.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    mass = count * np.arange(capacity + 1)
    t = np.arange(capacity // 2 + 1)
    counts, masses = np.concatenate([[0], np.cumsum(count)]), np.concatenate([[0], np.cumsum(mass)])
    whole = counts[-1] - counts[capacity - t + 1]
    shares = masses[capacity - t + 1] - masses[t]
    return int((whole + -(-shares // capacity)).max())


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, taken in the given order, and how far each sequence is filled."""
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a sequence with room r is open
    filled: list[int] = []
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    for i, length in enumerate(lengths.tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, own = capacity, len(filled)
            filled.append(0)
        bins[i], offsets[i] = own, filled[own]
        filled[own] += length
        if room > length:
            by_room.setdefault(room - length, []).append(own)
            rooms |= 1 << (room - length)
    return bins, offsets, np.array(filled, dtype=np.int64)


def _packed(pieces: DataFrame, groups: int, turn: int, capacity: int) -> DataFrame:
    """Pack each of ``groups`` random groups; ``is_held`` marks sequences whose pieces may move on."""

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=[False, True, True, True])
        lengths = rows["length"].to_numpy()
        bins, offsets, filled = best_fit(lengths, capacity)
        held = filled < capacity
        if len(filled) <= fewest_sequences(lengths, capacity):
            held &= np.arange(len(filled)) == filled.argmin()
        return rows.drop(columns="group").assign(
            sequence_id=(turn << 56) + (int(key[0]) << 24) + bins,
            offset=offsets,
            filled=filled[bins],
            is_held=held[bins],
        )

    group = F.pmod(F.xxhash64("doc_id", "piece", "start", "ids_crc32", F.lit(turn)), F.lit(groups))
    return pieces.withColumn("group", group).groupBy("group").applyInPandas(pack, PLACES)


def pack_pieces(pieces: DataFrame, capacity: int = 2048, group_size: int = 16_384, turns: int = 5) -> DataFrame:
    """Add ``sequence_id, offset`` to the pieces of :func:`tokenized_pieces`.

    Sequences are gapless from offset 0 and hold ``capacity`` ids at most.  An
    empty table gives an empty result; repeated rows are packed one by one.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    opened = F.count_if(F.col("offset") == 0)
    done, pending, held, before = [], pieces.select(names), None, None
    for turn in range(turns):
        n = pending.count()
        packed = settled(_packed(pending, max(1, -(-n // group_size)), turn, capacity))
        now = packed.agg(opened).first()[0]
        if before is not None and now >= before:
            break  # the exchange saved nothing, so the earlier places stay
        done.append(packed.filter(~F.col("is_held")))
        held = packed.filter("is_held")
        before, tokens = held.agg(opened, F.coalesce(F.sum("length"), F.lit(0))).first()
        if before <= -(-tokens // capacity):
            break
        pending = held.select(names)
    return reduce(DataFrame.unionAll, [*done, held]).select(*names, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Tokenise, cut and place every document; see :func:`tokenized_pieces` and :func:`pack_pieces`."""
    return pack_pieces(settled(tokenized_pieces(docs, tokenizer_file, capacity)), capacity)


def sequence_tokens(placed: DataFrame, pieces: DataFrame) -> DataFrame:
    """``sequence_id, doc_ids, token_ids``: the training sequences themselves.

    ``pieces`` needs ``token_ids``.  Ids must be unique here: a sequence finds
    its tokens by ``doc_id`` and ``piece``.
    """
    part = F.struct("offset", "doc_id", "token_ids")
    return (
        placed.select("doc_id", "piece", "sequence_id", "offset")
        .join(pieces.select("doc_id", "piece", "token_ids"), ["doc_id", "piece"])
        .groupBy("sequence_id")
        .agg(F.array_sort(F.collect_list(part)).alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.flatten("parts.token_ids").alias("token_ids"),
        )
    )
