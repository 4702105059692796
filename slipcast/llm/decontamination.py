"""Benchmark passages in a corpus, found by winnowed fingerprints.

Both sides hash every run of k words and keep, for each window of ten words, the smallest hash in it: the
window's fingerprint. A document gives out a window only if its fingerprint is one of the benchmark's, and
such hits are extended to the whole window by a second hash, so no text is read again. As every window has a
fingerprint, no common passage of ten words is missed. Items of fewer than ten words are matched whole, by the
hash of all their words.

Each window is stored once with the set of items that hold it, and each such set once. A passage that thousands
of items share, such as an instruction, therefore meets a document as one row. The lists of items are put
together once for all documents that hold the same sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from slipcast.llm.words import alphanumeric_words, gram_hashes, hashes, texts_of
from slipcast.session import fresh_dir

#: Words of a matching passage, words of a fingerprint, and fingerprints that compete in a window.
SPAN, K = 10, 5
W = SPAN - K + 1
#: Bits of the fixed-size filter that holds the benchmark's fingerprints and windows (1 MB).
FILTER_BITS = 23
LOW = np.uint64((1 << FILTER_BITS) - 1)


class Leaks(NamedTuple):
    """``documents``: doc_id, n_words, n_hit (words inside benchmark passages) and ``found``, null without hits; ``items``: the sorted items of each ``found``."""

    documents: DataFrame
    items: DataFrame


def winnow(h: np.ndarray, window: int = W) -> np.ndarray:
    """For each window of consecutive hashes the position of its smallest (the last one, if equal)."""
    views = np.lib.stride_tricks.sliding_window_view(h, window)[:, ::-1]
    return np.arange(len(views)) + window - 1 - views.argmin(1)


def window_hashes(h: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The hash of the ten words from each position on."""
    if SPAN * len(at) > len(h):  # then hashing all of the text is less work
        return gram_hashes(h, SPAN)[at]
    return gram_hashes(h[at[:, None] + np.arange(SPAN)].ravel(), SPAN)[::SPAN]


def item_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``length``, ``print`` and ``window`` of every window of each item.

    ``length`` is the item's number of words if below ``SPAN`` (one window covers it all), else ``SPAN``.
    Items without words have no window.
    """
    source = benchmark.select(benchmark["item_id"].cast("string").alias("item_id"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column("item_id"), texts_of(batch), strict=True):
                h = hashes(alphanumeric_words(text))
                if not len(h):
                    continue
                length = min(len(h), SPAN)
                windows = gram_hashes(h, length)
                prints = windows
                if length == SPAN:
                    grams = gram_hashes(h, K)
                    prints = grams[winnow(grams)]
                n = len(windows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item.as_py()] * n, pa.string()), pa.array(np.full(n, length, np.int32)), pa.array(prints.view(np.int64)), pa.array(windows.view(np.int64))],
                    ["item_id", "length", "print", "window"],
                )

    return source.mapInArrow(run, "item_id string, length int, print long, window long")


_HIT = pa.struct([("print", pa.int64()), ("window", pa.int64()), ("at", pa.int32()), ("length", pa.int32())])


def document_windows(docs: DataFrame, bitmap: bytes, lengths: list[int]) -> DataFrame:
    """``doc_id``, ``n_words`` and the windows that the filter lets through, one row for each document."""
    source = docs.select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(np.frombuffer(shared.value, np.uint8)).astype(bool)
        for batch in batches:
            counts, found = [], []
            for text in texts_of(batch):
                h = hashes(alphanumeric_words(text))
                counts.append(len(h))
                rows = []
                for n in lengths:
                    if len(h) < n:
                        continue
                    if n < SPAN:
                        prints = windows = gram_hashes(h, n)
                        at = np.flatnonzero(known[windows & LOW])
                        prints = windows = windows[at]
                    else:
                        grams = gram_hashes(h, K)
                        marked = known[grams & LOW]
                        if not marked.any():
                            continue
                        chosen = winnow(grams)
                        at = np.flatnonzero(marked[chosen])
                        windows = window_hashes(h, at)
                        sure = known[windows & LOW]
                        at, windows = at[sure], windows[sure]
                        prints = grams[chosen[at]]
                    rows += [dict(zip(("print", "window", "at", "length"), (*r, n), strict=True)) for r in zip(_signed(prints), _signed(windows), at.tolist(), strict=True)]
                found.append(rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, pa.list_(_HIT))], ["doc_id", "n_words", "windows"])

    hit = StructType().add("print", "long").add("window", "long").add("at", "integer").add("length", "integer")
    schema = source.select("doc_id").schema.add("n_words", "long").add("windows", ArrayType(hit))
    return source.mapInArrow(run, schema)


def _signed(h: np.ndarray) -> list[int]:
    return h.view(np.int64).tolist()


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> Leaks:
    """The words of each document that stand in benchmark passages, and the items these are from.

    One row per input row. A null or empty text has no words. Rows that share a doc_id share their
    hits; a null doc_id counts as one more id. Items without words match nothing; items with equal
    texts are all reported. Other columns of either table are ignored.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "decontamination")
    holders = item_windows(benchmark).groupBy("print", "window", "length").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    holders.withColumn("holders", F.xxhash64("items")).write.parquet(f"{folder}/windows")
    stored = spark.read.parquet(f"{folder}/windows")
    # The filter has a fixed size, so what is collected and sent out is bounded for any benchmark.
    cells = stored.select(F.explode(F.array("print", "window")).alias("h")).select(F.expr(f"int(h & {int(LOW)}) as cell")).distinct().toPandas()["cell"].to_numpy(dtype=np.int64)
    bits = np.zeros(1 << FILTER_BITS, bool)
    bits[cells] = True
    lengths = sorted(r[0] for r in stored.select("length").distinct().collect())
    document_windows(docs, np.packbits(bits).tobytes(), lengths).write.parquet(f"{folder}/documents")
    scanned = spark.read.parquet(f"{folder}/documents")
    hits = scanned.select("doc_id", F.inline("windows")).join(stored.select("print", "window", "length", "holders"), ["print", "window", "length"])
    # A word is counted where no earlier window of its document has covered it.
    by_doc = (
        hits.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct(F.col("at").alias("first"), (F.col("at") + F.col("length") - 1).alias("last")))).alias("runs"), F.array_sort(F.collect_set("holders")).alias("found"))
        .withColumn("n_hit", F.expr("aggregate(runs, struct(0L as n, -1L as upto), (s, r) -> struct(s.n + greatest(0L, r.last - greatest(s.upto, r.first - 1)) as n, greatest(s.upto, r.last) as upto), s -> s.n)"))
        .select(F.col("doc_id").alias("hit_id"), "n_hit", "found")
    )
    by_doc.write.parquet(f"{folder}/hits")
    by_doc = spark.read.parquet(f"{folder}/hits")
    joined = scanned.select("doc_id", "n_words").join(by_doc, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left")
    sets = stored.select("holders", "items").dropDuplicates(["holders"])
    items = by_doc.select("found").distinct().select("found", F.explode("found").alias("holders")).join(sets, "holders")
    return Leaks(
        joined.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), "found"),
        items.groupBy("found").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")),
    )


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_hit`` of each document, as ``find_leaks`` gives them."""
    return find_leaks(docs, benchmark).documents.drop("found")
