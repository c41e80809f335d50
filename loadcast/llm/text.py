"""Words and word hashes of texts, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

UPPER_TO_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def ascii_words(text: str | None) -> list[bytes]:
    """UTF-8 words between ASCII white space, with A-Z in lower case (null: none)."""
    return (text or "").encode().translate(UPPER_TO_LOWER).split()


# Bytes of words made of digits, letters and everything beyond ASCII.
WORD_BYTES = np.array([48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123 or b >= 128 for b in range(256)])
LOWER = np.frombuffer(UPPER_TO_LOWER, np.uint8)
# Random numbers for the bytes, and an odd multiplier with its inverse modulo 2**64.
BYTE_CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 1 << 64)
TEXT_BYTES = 1 << 20


class Words(NamedTuple):
    """All words of some texts: where they lie in ``data``, whose they are, and a hash of each."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit number over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hashed_words(texts: list[str | None], word_bytes: np.ndarray = WORD_BYTES) -> Words:
    """Find and hash the words of several texts at once, runs of ``word_bytes``; A-Z count as a-z.

    A line feed, which no word holds, stands between two texts. A word's hash is a polynomial in its bytes, taken from running sums.
    """
    encoded = [(t or "").encode() for t in texts]
    raw = np.frombuffer(b"\n".join([b"", *encoded, b""]), np.uint8)
    inside = word_bytes[raw].view(np.int8)
    turns = np.diff(inside)
    start, end = np.flatnonzero(turns == 1) + 1, np.flatnonzero(turns == -1) + 1
    low = LOWER[raw]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_CODES[low] * powers(STEP, len(low)), dtype=np.uint64)])
    hashes = mix((sums[end] - sums[start]) * powers(BACK, len(low))[start])
    first = np.cumsum([1 + len(e) for e in encoded])
    return Words(low.tobytes(), start, end, np.searchsorted(first, start, "right"), hashes)


def text_groups(texts: list[str | None]) -> Iterator[tuple[int, list[str | None]]]:
    """Consecutive texts of about ``TEXT_BYTES`` together, each with the place of its first."""
    at = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= TEXT_BYTES:
            yield at, texts[at:i + 1]
            at, size = i + 1, 0
    if at < len(texts):
        yield at, texts[at:]
