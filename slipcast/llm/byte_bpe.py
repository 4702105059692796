"""Byte-level BPE encoding and decoding of long texts as a tree reduction.

A text is cut into halves until the parts are short; each part is encoded by itself, and
neighbours are joined by encoding again only a window around their seam. The window grows until
both of its edges lie between a character that is not white space and one that is. The split
pattern never lets a match run over such an edge, so the tokens outside the window are those of
the whole text. Decoding joins the bytes of token runs up the same tree.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

#: How texts are split before byte pairs are merged: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a leaf, and of the first window on each side of a seam.
LEAF, WINDOW = 512, 16
_EDGE = re.compile(r"(?<=\S)(?=[ \n\t\r])")


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content: a base64 token and its rank in each line."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def encode(coder: tiktoken.Encoding, text: str, leaf: int = LEAF) -> list[int]:
    """The ids of the whole text, equal to ``coder.encode_ordinary(text)`` for every leaf size."""
    if len(text) <= leaf:
        return coder.encode_ordinary(text)
    middle = len(text) // 2
    left, right = text[:middle], text[middle:]
    return join(coder, left, encode(coder, left, leaf), right, encode(coder, right, leaf))


def join(coder: tiktoken.Encoding, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
    """The ids of ``left + right`` from those of both parts."""
    width = WINDOW
    start = end = None
    while start is None or end is None:
        if start is None:
            edges = [m.start() for m in _EDGE.finditer(left, max(0, len(left) - width))]
            start = edges[-1] if edges else 0 if width >= len(left) else None
        if end is None:
            edge = _EDGE.search(right, 0, min(len(right), width) + 1)
            end = edge.start() if edge and edge.start() < len(right) else len(right) if width >= len(right) else None
        width *= 2
    kept = len(left_ids) - len(coder.encode_ordinary(left[start:]))
    dropped = len(coder.encode_ordinary(right[:end]))
    return left_ids[:kept] + coder.encode_ordinary(left[start:] + right[:end]) + right_ids[dropped:]


def decode(coder: tiktoken.Encoding, ids: list[int], leaf: int = LEAF) -> bytes:
    if len(ids) <= leaf:
        return coder.decode_bytes(ids)
    middle = len(ids) // 2
    return decode(coder, ids[:middle], leaf) + decode(coder, ids[middle:], leaf)


def encode_documents(docs: DataFrame, rank_file: str, key: str = "doc_id") -> DataFrame:
    """Each document's key, its ids packed as little-endian unsigned 32-bit integers, and their number.

    One row per input row; a null text has no ids, as an empty one. Other columns are ignored.
    """
    source = docs.select(docs[key].alias("doc_id"), docs["text"])
    ranks = docs.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(ranks.value)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = [np.array(encode(coder, text.as_py() or ""), "<u4") for text in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(map(len, ids), pa.int64())],
                    ["doc_id", "ids", "n_tokens"],
                )

    return source.mapInArrow(run, source.select("doc_id").schema.add("ids", "binary").add("n_tokens", "long"))


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """The output of ``encode_documents`` with the decoded bytes and the SHA-256 of the decimal ids joined by commas."""
    source = encoded.select("doc_id", "ids", "n_tokens")
    ranks = encoded.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(ranks.value)
        names = [str(i).encode() for i in range(coder.n_vocab)]
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = [np.frombuffer(x.as_py(), "<u4").tolist() for x in part.column("ids")]
                digests = [sha256(b",".join(map(names.__getitem__, x))).hexdigest() for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("n_tokens"), pa.array(digests), pa.array([decode(coder, x) for x in ids], pa.binary())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded"],
                )

    return source.mapInArrow(run, source.select("doc_id", "n_tokens").schema.add("ids_sha256", "string").add("decoded", "binary"))
