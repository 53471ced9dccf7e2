"""Find secrets in texts, also inside nested URL, Unicode, base64 and compressed encodings.

A worklist holds the layers of a text: the text itself first, then whatever
decodes from a layer.  Each layer is scanned with the same patterns and decoded
again until nothing new appears; a layer seen before at its place is not opened twice.  Each
layer knows where its characters lie in the original text, so every find is
reported there: under base64 at the lines that hold it, under compression at all lines of the
compressed data.

Base64 may be wrapped.  Lines that follow each other are decoded as one, from every
alignment at which a line starts, so words before or after the block do no harm.
Compressed data is unfolded to its end, in a temporary file if it is long, and
searched there, so that it takes disk rather than memory.
"""

from __future__ import annotations

import binascii
import hashlib
import mmap
import re
import tempfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
SHORTEST_ASSIGNED = 8
#: The same for bytes.
PACKED_ASSIGN = re.compile(ASSIGN.pattern.encode(), re.IGNORECASE)
PACKED_ACCESS, PACKED_HEX = (re.compile(pattern.pattern.encode()) for pattern in (ACCESS, HEX))

ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+")
ESCAPE = re.compile(rb"%([0-9A-Fa-f]{2})|\\u([0-9A-Fa-f]{4})")
#: The shortest secret, AKIA and 12 characters, or "token=" and 8, takes at least this many base64 digits.
FEWEST_DIGITS = 18
LINE = re.compile(rb"[A-Za-z0-9+/_-]++")
#: The first line of a base64 run: long enough alone, or followed by a line that starts with digits.
RUN = re.compile(rb"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{18,}+|[A-Za-z0-9+/_-]++(?=[ \t]*+(?:\r\n?|\n)[ \t]*+[A-Za-z0-9+/_-]))")
NEXT_LINE = re.compile(rb"[ \t]*+(?:\r\n?|\n)[ \t]*+([A-Za-z0-9+/_-]++)")
STANDARD = bytes.maketrans(b"-_", b"+/")
#: Compressed data is read in pieces of this size, and layers above it lie in a temporary file.
PIECE = 1 << 20

Span = tuple[int, int, int]  # start, index in KINDS, end


def matches(text: str) -> list[Span]:
    """Secrets in plain sight, by start and kind."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _unescaped(text: str, starts: list[int], ends: list[int]) -> tuple[str, list[int], list[int]] | None:
    """The layer with URL and Unicode escapes decoded in place, or None if it has none.

    Escapes that stand for no character, like half a pair, become one odd character each.
    """
    parts, new_starts, new_ends, at = [], [], [], 0
    for m in ESCAPES.finditer(text):
        code = m[0]
        coding = ("utf-8", "surrogateescape") if code[0] == "%" else ("utf-16-be", "surrogatepass")
        plain = bytes.fromhex(code.replace("%", "").replace("\\u", "")).decode(*coding)
        a, b = m.span()
        parts += [text[at:a], plain]
        new_starts += starts[at:a]
        new_ends += ends[at:a]
        # Each byte takes three characters, as %41 and as half of \u0041.
        sizes = [3 * len(c.encode(*coding)) for c in plain]
        for size in sizes:
            new_starts.append(starts[a])
            new_ends.append(ends[a + size - 1])
            a += size
        at = b
    if not parts:
        return None
    return "".join([*parts, text[at:]]), new_starts + starts[at:], new_ends + ends[at:]


def _is_packed(head: bytes) -> bool:
    """Whether gzip or zlib data starts with ``head``."""
    return head[:2] == b"\x1f\x8b" or (head[:1] == b"\x78" and len(head) > 1 and (head[0] << 8 | head[1]) % 31 == 0)


def _runs(data: bytes | mmap.mmap) -> Iterator[tuple[int, dict[int, int], dict[int, int]]]:
    """Base64 runs: their end, where to decode them as text, and where compressed data may start.

    Both kinds of places come with the number of the run's digits before them.
    """
    at = 0
    while m := RUN.search(data, at):
        a, b = m.span()
        count, plain, packed, words = 0, {}, {}, True
        while m:
            if all((count - other) % 4 for other in plain.values()):
                plain[a] = count
            head = data[a : min(b, a + 4)]
            if len(head) == 4 and _is_packed(binascii.a2b_base64(head.translate(STANDARD))):
                packed[a] = count
            # An ordinary long word.  Base64 of a secret's name, of AKIA and of hex digits always mixes cases or digits.
            words = words and b - a < PIECE and data[a:b].isalpha() and (b - a == 1 or data[a + 1 : b].islower())
            count += b - a
            at = b
            if m := NEXT_LINE.match(data, b):
                a, b = m.span(1)
        if count >= FEWEST_DIGITS and not words:
            yield at, plain, packed


def _decoded(data: bytes | mmap.mmap, start: int, end: int) -> Iterator[bytes]:
    """What the base64 digits from ``start`` to ``end`` stand for, piece by piece."""
    rest = b""
    for at in range(start, end, PIECE):
        rest += data[at : min(end, at + PIECE)].translate(STANDARD, b" \t\r\n")
        whole = len(rest) // 4 * 4
        yield binascii.a2b_base64(rest[:whole])
        rest = rest[whole:]
    if len(rest) > 1:
        yield binascii.a2b_base64(rest + b"=" * (4 - len(rest)))


def _unfolded(pieces: Iterator[bytes], used: list[int]) -> Iterator[bytes]:
    """All members of compressed data, up to damage if there is any; ``used`` gets the number of bytes they took."""
    engine, rest, taken = None, b"", 0
    for piece in pieces:
        taken += len(piece)
        rest += piece
        while True:
            if engine is None:
                rest = rest.lstrip(b"\0")  # members may be padded
                if len(rest) < 2:
                    break
                if not _is_packed(rest):
                    used.append(taken - len(rest))
                    return
                engine = zlib.decompressobj(wbits=47)
            try:
                plain = engine.decompress(rest, PIECE)
            except zlib.error:
                used.append(taken)
                return
            yield plain
            if engine.eof:
                engine, rest = None, engine.unused_data
            else:
                rest = engine.unconsumed_tail
                if len(plain) < PIECE and not rest:
                    break
    used.append(taken)


def _stored(pieces: Iterator[bytes]) -> bytes | mmap.mmap:
    """All pieces as one, in memory if they are short and else in a file that goes with the result."""
    with tempfile.SpooledTemporaryFile(PIECE) as file:
        for piece in pieces:
            file.write(piece)
        if file.tell() <= PIECE:
            file.seek(0)
            return file.read()
        file.flush()
        return mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)


def _plain_escapes(data: bytes | mmap.mmap) -> Iterator[bytes]:
    """``data`` with URL and Unicode escapes decoded; characters that no secret has become question marks."""
    at = 0
    for m in ESCAPE.finditer(data):
        for a in range(at, m.start(), PIECE):
            yield data[a : min(m.start(), a + PIECE)]
        code = int(m[1] or m[2], 16)
        yield bytes([code]) if code < 256 else b"?"
        at = m.end()
    for a in range(at, len(data), PIECE):
        yield data[a : a + PIECE]


def _kinds(data: bytes | mmap.mmap) -> set[int]:
    """Kinds of the secrets in unfolded data and in all that decodes from it."""
    found, seen, work = set(), set(), [data]
    while work:
        data = work.pop()
        digest = hashlib.blake2b()
        for at in range(0, len(data), PIECE):
            digest.update(data[at : at + PIECE])
        if digest.digest() in seen:
            continue
        seen.add(digest.digest())
        if any(m.end(2) - m.start(2) >= SHORTEST_ASSIGNED for m in PACKED_ASSIGN.finditer(data)):
            found.add(0)
        found.update(kind for kind, pattern in ((1, PACKED_ACCESS), (2, PACKED_HEX)) if pattern.search(data))
        if len(found) == len(KINDS):
            break
        if _is_packed(data[:2]):
            work.append(_stored(_unfolded((data[at : at + PIECE] for at in range(0, len(data), PIECE)), [])))
        for end, plain, packed in _runs(data):
            work += [_stored(_decoded(data, start, end)) for start in plain]
            work += [_stored(_unfolded(_decoded(data, start, end), [])) for start in packed]
        if ESCAPE.search(data):
            work.append(_stored(_plain_escapes(data)))
    return found


def _blocks(text: str) -> Iterator[tuple[str, list[int], list[int], set[int]]]:
    """What base64 runs decode to, with the first and last place of the lines that hold each character.

    Compressed data comes as an empty text, its place and the kinds of secrets in it.
    """
    data = text.encode("latin-1", "replace")  # one byte for each character
    for end, plain, packed in _runs(data):
        firsts, lasts = [], []
        for m in LINE.finditer(data, min(plain), end):
            a, b = m.span()
            padding = data[b : b + 2] if b == end else b""
            firsts += [a] * (b - a)
            lasts += [b + len(padding) - len(padding.lstrip(b"="))] * (b - a)
        for start, before in plain.items():
            layer = b"".join(_decoded(data, start, end)).decode("latin-1")
            # Byte i takes bits of the digits i * 4 // 3 and the next.
            digits = [before + i * 4 // 3 for i in range(len(layer))]
            yield layer, [firsts[i] for i in digits], [lasts[i + 1] for i in digits], set()
        for start, before in packed.items():
            used: list[int] = []
            kinds = _kinds(_stored(_unfolded(_decoded(data, start, end), used)))
            yield "", [firsts[before]], [lasts[before + -(-used[0] * 4 // 3) - 1]], kinds


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Secrets in plain sight, and all secrets with those under encodings, as places in ``text``."""
    base = matches(text)
    found, seen = set(base), {(text, 0)}
    work: list[tuple[str, list[int] | None, list[int] | None]] = [(text, None, None)]
    while work:
        layer, starts, ends = work.pop()
        if starts is not None:
            found.update((starts[a], kind, ends[b - 1]) for a, kind, b in matches(layer))
        for plain, firsts, lasts, kinds in _blocks(layer):
            if starts is not None:
                firsts, lasts = [starts[a] for a in firsts], [ends[b - 1] for b in lasts]
            found.update((firsts[0], kind, lasts[0]) for kind in kinds)
            if plain and (plain, firsts[0]) not in seen:
                seen.add((plain, firsts[0]))
                work.append((plain, firsts, lasts))
        if ESCAPES.search(layer):
            if starts is None:
                starts, ends = list(range(len(layer))), list(range(1, len(layer) + 1))
            opened = _unescaped(layer, starts, ends)
            if opened and (opened[0], starts[0]) not in seen:
                seen.add((opened[0], starts[0]))
                work.append(opened)
    return base, sorted(found)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, base, spans`` for every row; both list ``start, kind, end`` in code points, end exclusive.

    ``base`` has the secrets in plain sight, ``spans`` also those under
    encodings.  Null texts count as empty.  Rows are independent: repeated rows
    and null ids come out as they went in, other columns are ignored.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_secrets(text or "") for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("Int64"),
                    "base": [[{"start": a, "kind": KINDS[k], "end": b} for a, k, b in x[0]] for x in found],
                    "spans": [[{"start": a, "kind": KINDS[k], "end": b} for a, k, b in x[1]] for x in found],
                }
            )

    span = "array<struct<start: long, kind: string, end: long>>"
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return slim.mapInPandas(scan, f"doc_id long, base {span}, spans {span}")
