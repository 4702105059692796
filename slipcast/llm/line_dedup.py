"""Removal of lines that many documents share.

Every distinct line key of a document is one entry. Entries are range-partitioned by key and
document and sorted within each partition by key, then from the last document to the first; the
first entry of a key is then the occurrence that stays. A single pass over the sorted entries
counts each key's documents. As the document takes part in the ranges, a line that a third of all
documents hold is spread over many partitions, and each adds one row to the key's total. What comes
back to a document is a compressed bitmap of the lines to keep, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from slipcast.llm.words import texts_of
from slipcast.session import fresh_dir

#: Shortest key that counts, in code points, and the fewest documents that make it a repeated line.
MIN_CHARS, MIN_DOCS = 20, 3
_SPACE = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes:
    """The line without ASCII white space at its ends, A-Z lower-cased."""
    return line.strip(_SPACE).lower()


def line_entries(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``key``, ``doc_id``, the places ``lines`` of the key in the document and the document's ``n_lines``."""
    kind = pa.list_(pa.int32())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, lines, totals = [], [], [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch), strict=True):
                places: dict[bytes, list[int]] = {}
                for n, line in enumerate(whole := text.split(b"\n")):
                    # A key has at least as many bytes as code points.
                    if len(line) >= min_chars and len(key := line_key(line)) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                        places.setdefault(xxh3_128_digest(key), []).append(n)
                keys += places.keys()
                lines += places.values()
                ids += [doc] * len(places)
                totals += [len(whole)] * len(places)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(ids, pa.int64()), pa.array(lines, kind), pa.array(totals, pa.int32())], ["key", "doc_id", "lines", "n_lines"])

    return docs.where("doc_id is not null").select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(run, "key binary, doc_id long, lines array<int>, n_lines int")


def key_runs(min_docs: int):
    """Streams sorted entries and gives each key's documents and its first, the keeper. Keys that end inside a partition with too few documents are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, n, keeper, last, opening = None, 0, 0, None, True
        for batch in batches:
            found = []
            keys, docs = batch.column("key").to_pylist(), batch.column("doc_id").to_pylist()
            for k, d in zip(keys, docs, strict=True):
                if k != key:
                    if key is not None and (n >= min_docs or opening):
                        found.append((key, n, keeper))
                    opening = key is None
                    key, n, keeper = k, 1, d
                elif d != last:
                    n += 1
                last = d
            yield _runs(found)
        if key is not None:
            yield _runs([(key, n, keeper)])

    return run


def _runs(found: list[tuple]) -> pa.RecordBatch:
    keys, counts, keepers = zip(*found, strict=True) if found else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(counts, pa.int64()), pa.array(keepers, pa.int64())], ["key", "n_docs", "keeper"])


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for total, lines in zip(batch.column("n_lines").to_pylist(), batch.column("lines"), strict=True):
            keep = np.ones(total, bool)
            keep[np.asarray(lines.values)] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(maps, pa.binary())], ["doc_id", "keep"])


def keep_bitmaps(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id`` and ``keep`` for each document that loses lines: a zlib-compressed bitmap with a bit for each line.

    A line goes if its key has at least ``min_chars`` code points and stands in at least
    ``min_docs`` documents, unless this is the largest doc_id that holds it. Documents without a
    row keep all lines. Rows without a doc_id keep all lines and do not count.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "line_dedup")
    line_entries(docs, min_chars).write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    ranged = entries.select("key", "doc_id").repartitionByRange("key", F.desc("doc_id")).sortWithinPartitions("key", F.desc("doc_id"))
    runs = ranged.mapInArrow(key_runs(min_docs), "key binary, n_docs long, keeper long")
    repeated = runs.groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")).where(F.col("n_docs") >= min_docs)
    dropped = entries.join(repeated.select("key", "keeper"), "key").where("doc_id <> keeper")
    by_doc = dropped.groupBy("doc_id").agg(F.max("n_lines").alias("n_lines"), F.flatten(F.collect_list("lines")).alias("lines"))
    return by_doc.mapInArrow(_bitmaps, "doc_id long, keep binary")


def kept_lines(text: bytes, keep: bytes | None) -> tuple[bytes, int, int]:
    """The text that the bitmap leaves, and its lines before and dropped."""
    lines = text.split(b"\n")
    if keep is None:
        return text, len(lines), 0
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines)).tolist()
    kept = [line for line, bit in zip(lines, bits, strict=True) if bit]
    return b"\n".join(kept), len(lines), len(lines) - len(kept)


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS, counts: tuple[str, str] = ("n_lines", "n_dropped")
) -> DataFrame:
    """``docs`` with all columns, its ``text`` without repeated lines, and ``counts``: the lines before, and those dropped.

    Lines end at a line feed; a null or empty text has one empty line. A null text stays null. Rows
    that repeat a doc_id must have the same text. Input columns named like the two counts are replaced.
    """
    rows = docs.drop(*counts)
    # Columns travel under numbers, as the input may have any names.
    names, schema = rows.columns, rows.schema
    place = names.index("text")
    maps = keep_bitmaps(docs, min_docs, min_chars).toDF("doc", "keep")
    numbered = rows.toDF(*map(str, range(len(names))))
    joined = numbered.join(maps, numbered[str(names.index("doc_id"))] == maps["doc"], "left").drop("doc")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [kept_lines(text, keep.as_py()) for text, keep in zip(texts_of(batch, str(place)), batch.column("keep"), strict=True)]
            texts = [None if null else r[0] for r, null in zip(results, batch.column(place).is_null().to_pylist(), strict=True)]
            columns = [pa.array(texts, pa.binary()).cast(pa.string()) if i == place else batch.column(i) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([r[1] for r in results], pa.int64()), pa.array([r[2] for r in results], pa.int64())], [*names, *counts])

    return joined.mapInArrow(run, schema.add(counts[0], "long").add(counts[1], "long"))
