"""Vectorised word and shingle hashing over UTF-8 bytes, shared by the text operators.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Texts are hashed in pieces of bounded size, so the working memory depends
on the piece size and on the number of words, not on the number of documents in a batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SPACES = b" \t\n\x0b\x0c\r"
PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# ASCII characters that are neither letters nor digits.
PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def mix(x: np.ndarray) -> np.ndarray:
    """Finaliser that spreads every input bit over a 64-bit hash."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Alphabet:
    """How bytes make words: which bytes separate them, and whether A-Z reads as a-z."""

    def __init__(self, fold_case: bool, separators: bytes = SPACES):
        self.separator = np.zeros(256, dtype=bool)
        self.separator[list(separators)] = True
        self.codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        if fold_case:
            self.codes[ord("A") : ord("Z") + 1] = self.codes[ord("a") : ord("z") + 1]
        self.codes[self.separator] = 0


EXACT, FOLDED = Alphabet(False), Alphabet(True)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 2 * PIECE_BYTES:
            _POWERS[base] = have
    return have[:n]


def pieces(data: bytes, size: int = PIECE_BYTES) -> Iterator[tuple[int, bytes]]:
    """Cut ``data`` behind white space into (offset, piece) of about ``size`` bytes; a longer
    word stays whole."""
    at = 0
    while at < len(data):
        end = at + size
        while end < len(data) and data[end - 1] not in SPACES:
            end += 1
        yield at, data[at:end]
        at = end


def word_hashes(data: bytes, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray]:
    """Byte offset and 64-bit hash of every word."""
    starts, hashes = [], []
    for offset, piece in pieces(data):
        raw = np.frombuffer(piece, dtype=np.uint8)
        word = ~alphabet.separator[raw]
        first = word.copy()
        first[1:] &= ~word[:-1]
        at = np.flatnonzero(first)
        if not len(at):
            continue
        weighted = alphabet.codes[raw] * _powers(_BASE, len(raw))
        hashes.append(mix(np.add.reduceat(weighted, at) * _powers(_INVERSE, len(raw))[at]))
        starts.append(at + offset)
    if not starts:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def word_stops(data: bytes, alphabet: Alphabet) -> np.ndarray:
    """Byte offset of the last byte of every word."""
    word = ~alphabet.separator[np.frombuffer(data, np.uint8)]
    word[:-1] &= ~word[1:] if len(word) > 1 else True
    return np.flatnonzero(word)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values; empty if there are fewer."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + hashes[k : k + n]
    return mix(out + np.uint64(width))


def span_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Like ``window_hashes`` with other values, in a time that does not grow with ``width``."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(hashes * _powers(_BASE, len(hashes))))
    return mix((sums[width:] - sums[:n]) * _powers(_INVERSE, n) + np.uint64(width))


def grouped_texts(texts: Iterable[str | None], size: int = PIECE_BYTES) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """Join neighbouring texts into line-separated blocks of about ``size`` bytes.

    Yields (index of the first text, block, byte offset of each text in it). A missing text
    counts as empty.
    """
    first, parts, offsets, at, i = 0, [], [], 0, -1
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass")
        if parts and at + len(raw) > size:
            yield first, b"\n".join(parts), np.array(offsets)
            first, parts, offsets, at = i, [], [], 0
        parts.append(raw)
        offsets.append(at)
        at += len(raw) + 1
    if i >= 0:
        yield first, b"\n".join(parts), np.array(offsets)
