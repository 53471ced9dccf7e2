"""Byte-pair encoding of whole documents, and decoding back to text.

Texts are cut into words as the vocabulary's byte-level splitter does.  A word
is a run of bytes between boundaries.  The rank of each pair of neighbouring
parts is held in one contiguous array: the lowest rank is looked up, the
boundary between its parts goes, and only the ranks beside it are read anew.
The new words of many texts are merged side by side, in one array for all.
"""

from __future__ import annotations

import heapq
import itertools
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.shared import chunks

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters whose class may depend on the Unicode version; the vocabulary's own splitter knows which it takes.
RARE = regex.compile("[^%s-%s%s-%s]" % tuple(map(chr, (0, 0x557, 0x2000, 0x206F))))
#: Longer words keep their ranks in a heap, as scanning them all for each merge would grow with the square.
SHORT_WORD = 256
#: Where white space of several characters holds a space, words depend on what is behind it.
WIDE_SPACE = re.compile(r" \s|\s ")
#: Texts that a worker remembers before it starts afresh; bounds its memory only.
REMEMBERED = 600_000
NO_RANK = 1 << 60
#: Texts whose new words are merged together.
CHUNK_ROWS = 1_000


def byte_letters() -> list[str]:
    """The character that stands for each byte in a vocabulary file: itself if printable, else the next from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = itertools.count(0x100)
    return [chr(b if b in printable else next(others)) for b in range(0x100)]


def token_bytes(stored: dict) -> dict[int, bytes]:
    """The bytes of each token id of a vocabulary file, special tokens included."""
    value = {letter: b for b, letter in enumerate(byte_letters())}
    plain = {n: bytes(map(value.__getitem__, token)) for token, n in stored["model"]["vocab"].items()}
    return plain | {token["id"]: token["content"].encode() for token in stored["added_tokens"]}


def decoded(ids: list[int], bytes_of: dict[int, bytes]) -> str:
    """The text of ``ids``; bytes that are not valid UTF-8 become U+FFFD."""
    return b"".join(map(bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def read_vocabulary(tokenizer_file: str) -> dict:
    with open(tokenizer_file, encoding="utf-8") as file:
        return json.load(file)


class Vocabulary(dict):
    """Text between two spaces to token ids (little-endian uint32 bytes), the first space included.

    No word goes on behind a single space, so such texts are encoded once and remembered.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.splitter = Tokenizer.from_file(tokenizer_file).pre_tokenizer
        stored = read_vocabulary(tokenizer_file)
        self.words: dict[str, bytes] = {}
        self.ids = {token: n.to_bytes(4, "little") for n, token in token_bytes(stored).items()}
        value = {letter: b for b, letter in enumerate(byte_letters())}
        merges = (m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"])
        self.ranks = {tuple(bytes(map(value.__getitem__, side)) for side in m): rank for rank, m in enumerate(merges)}
        self._number_merges()
        self.special = {token["content"]: token["id"] for token in stored["added_tokens"]}
        names = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.special_pattern = regex.compile(f"({names})" if names else "(?!)()")

    def _number_merges(self) -> None:
        """The merges by token number, for :meth:`merged`: sorted pairs, their ranks, and the token that each rank makes."""
        number = {token: int.from_bytes(n, "little") for token, n in self.ids.items()}
        self.letters = np.array([number.get(bytes([b]), -1) for b in range(0x100)])
        pairs = np.array([number[a] << 32 | number[b] for a, b in self.ranks], dtype=np.int64)
        ranks = np.array(list(self.ranks.values()), dtype=np.int64)
        self.made = np.zeros(ranks.max(initial=0) + 1, dtype=np.int64)
        self.made[ranks] = [number[a + b] for a, b in self.ranks]
        order = np.argsort(pairs)
        # The last pair is none, so that a search always ends at a pair.
        self.pairs, self.pair_ranks = np.r_[pairs[order], NO_RANK << 2], np.r_[ranks[order], NO_RANK >> 32]

    def _ranks_at(self, at: np.ndarray, tokens: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The rank of each token at ``at`` with the next one of its word."""
        after = np.minimum(at + 1, len(tokens) - 1)
        pair = tokens[at] << 32 | tokens[after]
        found = np.searchsorted(self.pairs, pair)
        return np.where((self.pairs[found] == pair) & (word[after] == word[at]) & (after > at), self.pair_ranks[found], NO_RANK >> 32)

    def merged(self, words: list[bytes]) -> list[bytes]:
        """The ids of each of ``words``, none of them empty, as :meth:`parts` finds them one by one."""
        tokens = self.letters[np.frombuffer(b"".join(words), dtype=np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        ranks = self._ranks_at(np.arange(len(tokens)), tokens, word)
        done = []
        while len(tokens):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), starts)
            is_open = lowest >> 32 < NO_RANK >> 32
            stays = np.repeat(is_open, np.diff(np.r_[starts, len(tokens)]))
            done.append((word[~stays], tokens[~stays]))
            at = lowest[is_open] & 0xFFFFFFFF
            tokens[at] = self.made[ranks[at]]
            stays[at + 1] = False
            at = np.cumsum(stays)[at] - 1
            tokens, word, ranks = tokens[stays], word[stays], ranks[stays]
            ranks[at] = self._ranks_at(at, tokens, word)
            at = at[at > 0] - 1
            ranks[at] = self._ranks_at(at, tokens, word)
        word, tokens = (np.concatenate(x) for x in zip(*done, strict=True))
        data = tokens[np.argsort(word, kind="stable")].astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(word, minlength=len(words)))
        return [data[a:b] for a, b in itertools.pairwise([0, *ends.tolist()])]

    def learn(self, texts: list[str]) -> None:
        """Encode what is new in ``texts`` between spaces all at once, so that :meth:`encode` finds it."""
        if len(self) + len(self.words) > REMEMBERED:
            self.clear()
            self.words.clear()
        new = {piece for piece in set().union(*(text.split(" ") for text in texts)) - self.keys() if len(piece) < SHORT_WORD}
        words_of = {piece: self.split(" " + piece) for piece in new}
        words = list(set().union(*words_of.values()) - self.words.keys())
        if words:
            self.words.update(zip(words, self.merged([word.encode() for word in words]), strict=True))
        for piece, own in words_of.items():
            self[piece] = b"".join([self.words[word] for word in own])

    def parts(self, word: bytes) -> list[bytes]:
        """The tokens of one word: lowest-ranked neighbours merge first, the leftmost of equals."""
        if len(word) > SHORT_WORD:
            return self._parts_of_long(word)
        rank = self.ranks.get
        bounds = list(range(len(word) + 1))
        ranks = [rank((word[i : i + 1], word[i + 1 : i + 2]), NO_RANK) for i in range(len(word) - 1)]  # of each part with the next
        while ranks and (lowest := min(ranks)) < NO_RANK:
            i = ranks.index(lowest)
            del bounds[i + 1], ranks[i]
            own = word[bounds[i] : bounds[i + 1]]
            if i < len(ranks):
                ranks[i] = rank((own, word[bounds[i + 1] : bounds[i + 2]]), NO_RANK)
            if i:
                ranks[i - 1] = rank((word[bounds[i - 1] : bounds[i]], own), NO_RANK)
        return [word[a:b] for a, b in itertools.pairwise(bounds)]

    def _parts_of_long(self, word: bytes) -> list[bytes]:
        size = len(word)
        after, before = list(range(1, size + 2)), list(range(-1, size + 1))
        heap: list[tuple[int, int, int, int]] = []

        def push(start: int) -> None:
            if start >= 0 and (middle := after[start]) < size:
                end = after[middle]
                found = self.ranks.get((word[start:middle], word[middle:end]))
                if found is not None:
                    heapq.heappush(heap, (found, start, middle, end))

        for start in range(size):
            push(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if after[start] == middle and after[middle] == end:  # neither part has changed since
                after[start], before[end], after[middle] = end, start, -1
                push(start)
                push(before[start])
        bounds = [0]
        while bounds[-1] < size:
            bounds.append(after[bounds[-1]])
        return [word[a:b] for a, b in itertools.pairwise(bounds)]

    def split(self, text: str) -> list[str]:
        if RARE.search(text):
            return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]
        return WORDS.findall(text)

    def encode_whole(self, text: str) -> bytes:
        """Ids of ``text``, split into words as a whole."""
        return b"".join([self.words.get(word) or self.encode_word(word) for word in self.split(text)])

    def encode_word(self, word: str) -> bytes:
        ids = b"".join([self.ids[part] for part in self.parts(word.encode())])
        if len(word) <= SHORT_WORD:
            self.words[word] = ids
        return ids

    def __missing__(self, text: str) -> bytes:
        ids = self.encode_whole(" " + text)
        if len(text) <= SHORT_WORD:
            self[text] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``; the names of special tokens in it become those tokens."""
        found = []
        for i, piece in enumerate(self.special_pattern.split(text)):
            if i % 2:
                found.append(np.array([self.special[piece]], dtype="<u4").tobytes())
            elif WIDE_SPACE.search(piece):
                found.append(self.encode_whole(piece))
            else:
                first, *others = piece.split(" ")
                found.append(self.encode_whole(first))
                found += map(self.__getitem__, others)
        return np.frombuffer(b"".join(found), dtype="<u4").astype(np.int32)


@lru_cache(maxsize=1)
def _kept_vocabulary(tokenizer_file: str, changed: int) -> Vocabulary:
    return Vocabulary(tokenizer_file)


def vocabulary_of(tokenizer_file: str) -> Vocabulary:
    """The vocabulary with all words that this worker has met, also in earlier tasks; read again once the file changes."""
    return _kept_vocabulary(tokenizer_file, os.stat(tokenizer_file).st_mtime_ns)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, token_ids`` of every row of ``docs``, in any order.

    Null text counts as empty and has no tokens.  Repeated rows give repeated
    results; other columns are ignored.  ``tokenizer_file`` is a byte-level
    vocabulary in JSON that every worker can read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(tokenizer_file)
        for batch in chunks(batches, CHUNK_ROWS):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            vocabulary.learn(texts)
            ids = [vocabulary.encode(text) for text in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = np.concatenate([np.empty(0, np.int32), *ids])
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "token_ids"])

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return slim.mapInArrow(encode, "doc_id long, token_ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, token_ids, text`` from the token ids of :func:`encode_documents`; null ids give empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_of = token_bytes(read_vocabulary(tokenizer_file))
        for batch in batches:
            lists = (ids.values for ids in batch.column("token_ids"))
            texts = [decoded([] if ids is None else ids.to_numpy().tolist(), bytes_of) for ids in lists]
            columns = [batch.column("doc_id"), batch.column("token_ids"), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "token_ids", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, token_ids array<int>, text string")
