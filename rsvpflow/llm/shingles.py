"""Vectorised word hashing: a block of texts becomes word and shingle hashes in a few numpy passes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from unicodedata import category

import numpy as np

SPACE = 0x20
#: A-Z become lower case; the white space bytes tab to carriage return become a space.
WHITE_SPACE_WORDS = bytes(SPACE if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Letters and digits only: every other ASCII byte becomes a space, so that punctuation does not count.
#: For texts from plain, which does so with all other characters.
PLAIN_WORDS = bytes(
    b if b >= 128 or chr(b).isalnum() and not 65 <= b <= 90 else b + 32 if 65 <= b <= 90 else SPACE for b in range(256)
)

_ROOT = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[SPACE] = 0
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of a well-known 64-bit hash)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    """base^0 ... base^(n-1) modulo 2^64, kept for the next block."""
    if name not in _powers or len(_powers[name]) < n:
        steps = np.full(max(n, 1 << 20), base, dtype=np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:n]


def blocks(texts: list[str | None], size: int = 1 << 18) -> Iterator[slice]:
    """Consecutive slices of texts with about size characters each; a longer text is a slice of its own."""
    start, total = 0, 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if total and total + n > size:
            yield slice(start, i)
            start, total = i, 0
        total += n
    if start < len(texts):
        yield slice(start, len(texts))


def word_hashes(texts: Iterable[bytes], table: bytes = WHITE_SPACE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word of every text, in order, and where each text's words begin (one more entry than texts)."""
    parts = [t.translate(table) for t in texts]
    joined = np.frombuffer(b" ".join([b"", *parts, b""]), dtype=np.uint8)
    n = len(joined)
    word = joined != SPACE
    edges = np.flatnonzero(word[1:] != word[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum(_BYTES[joined] * _power("up", _ROOT, n), dtype=np.uint64)
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * _power("down", _INVERSE, n)[starts])
    texts_at = np.cumsum([1, *(len(p) + 1 for p in parts)])
    return hashes, np.searchsorted(starts, texts_at)


def word_lists(text: bytes, table: bytes = WHITE_SPACE_WORDS, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists from about size bytes each, so that a very long text is never one list."""
    text, start = text.translate(table), 0
    while start < len(text):
        end = text.find(b" ", start + size)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def plain(text: str | None) -> str:
    """The text in lower case, with spaces for characters beyond ASCII that are neither letters, marks nor digits."""
    text = (text or "").lower()
    if text.isascii():
        return text
    others = [c for c in set(text) if c > "\x7f" and category(c)[0] not in "LMN"]
    if len(others) > 50:
        return text.translate(dict.fromkeys(map(ord, others), " "))
    for c in others:
        text = text.replace(c, " ")
    return text


def shingle_sets(texts: list[str | None], k: int, table: bytes = WHITE_SPACE_WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct k-word shingles as sorted 64-bit hashes.

    With fewer than k words the whole sequence counts as one shingle; without words, or null, the set is empty.
    """
    for part in blocks(texts):
        hashes, at = word_hashes([(t or "").encode("utf-8", "surrogatepass") for t in texts[part]], table)
        for start, end in zip(at[:-1], at[1:]):
            yield np.unique(sequence_hashes(hashes[start:end], k))


def sequence_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """The hash of each run of k words, or of the whole sequence if it is shorter."""
    if not len(words):
        return words
    k = min(k, len(words))
    n = len(words) - k + 1
    total = np.full(n, k, dtype=np.uint64)
    for i in range(k):
        total = total * _ROOT + words[i : i + n]
    return mix(total)
