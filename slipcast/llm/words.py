"""Words of UTF-8 texts and their 64-bit hashes, for whole Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

#: Maps A-Z to a-z and every ASCII character that is neither a letter nor a digit to a space.
ALPHANUMERIC = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """The column's texts as UTF-8 bytes; a null is an empty text."""
    for value in batch.column(column).cast(pa.large_binary()):
        yield value.as_py() or b""


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Maximal runs of digits, ASCII letters (lower-cased) and non-ASCII characters."""
    return text.translate(ALPHANUMERIC).split()


def spaced_words(text: bytes) -> list[bytes]:
    """What stands between ASCII white space, with A-Z lower-cased."""
    return text.lower().split()


def hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(31))) * _FIRST
    h = (h ^ (h >> np.uint64(29))) * _SECOND
    return h ^ (h >> np.uint64(32))


def gram_hashes(h: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of k consecutive words, given the words' hashes; empty for fewer than k words."""
    if len(h) < k:
        return h[:0]
    total = h[: len(h) - k + 1] + np.uint64(k)
    for i in range(1, k):
        total = mixed(total) + h[i : len(h) - k + 1 + i]
    return mixed(total)
