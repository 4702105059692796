"""Stretches of text that repeat the same words over and over, and texts with each of them cut to one period.

A run is a stretch of consecutive words in which words one period apart are equal. Periods are sought
octave by octave. For periods from P to 2P - 1, a document is laid out in overlapping tiles whose size
grows with P, and each tile is solved by itself: its boundaries, P words apart, are so close that every
run holds one, and the Z-values of a boundary tell how far the words on both sides agree with those a
period later. What a tile finds is an interval that may end at its edge. Spark deals the intervals by
document and period and stitches those that overlap, so a run may be far longer than a tile.

Tiles are solved where the document was read, as each word lies in one tile of every octave or more;
only intervals are shuffled, and the texts that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slipcast.llm.words import hashes, mixed, texts_of
from slipcast.session import fresh_dir

#: Fewest words of a run.
MIN_WORDS = 12
#: Words of a tile, and of a tile in units of its octave's P, at least.
TILE, TILE_PERIODS = 4096, 16
#: Words that are solved at once, about.
SLICE_WORDS = 400_000


@lru_cache(maxsize=1)
def _smallest_factors(limit: int) -> np.ndarray:
    """Smallest prime factor of every number below ``limit``."""
    factor = np.arange(limit)
    for p in range(2, int(limit**0.5) + 1):
        if factor[p] == p:
            multiples = factor[p * p :: p]
            multiples[multiples == np.arange(p * p, limit, p)] = p
    return factor


class Tiles:
    """The words of several documents, one after the other, with hashes of all spans of 1, 2, 4, ... words.

    A word that equals no other stands between documents and at both ends, so no run passes them.
    """

    def __init__(self, documents: list[np.ndarray]):
        lengths = np.array([len(d) for d in documents], np.int64)
        self.longest = int(lengths.max(initial=0))
        self.ends = self.longest + np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        walls = mixed(np.arange(1, 3 * self.longest + len(documents) + 1, dtype=np.uint64))
        parts = [walls[: self.longest]]
        for i, words in enumerate(documents):
            parts += [words, walls[self.longest + i : self.longest + i + 1]]
        self.spans = [np.concatenate([*parts, walls[self.longest + len(documents) :]])]
        while 2 << len(self.spans) - 1 <= self.longest:
            half = 1 << len(self.spans) - 1
            self.spans.append(mixed(self.spans[-1][:-half]) + self.spans[-1][half:])

    def ahead(self, at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Z-values: how many words from ``at`` on equal those a period later."""
        z = np.zeros(len(at), np.int64)
        for k in reversed(range(len(self.spans))):
            z += (self.spans[k][at + z] == self.spans[k][at + z + period]).astype(np.int64) << k
        return z

    def behind(self, at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """The same for the words before ``at``, read backwards."""
        z = np.zeros(len(at), np.int64)
        for k in reversed(range(len(self.spans))):
            left = at - z - (1 << k)
            z += (self.spans[k][left] == self.spans[k][left + period]).astype(np.int64) << k
        return z

    def boundaries(self, octave: int, min_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Boundaries and periods of the octave where enough words agree on one side for a run to be possible.

        The words that agree around a boundary are at least ``max(period, min_words - period)``, so
        one side has half of them.
        """
        least = min(max(q, min_words - q) for q in range(octave, min(2 * octave, max(octave + 1, min_words))))
        k = min(((least + 1) // 2).bit_length() - 1, len(self.spans) - 1)
        rows = -(-int(self.ends[-1] - self.longest) // octave)
        found = np.zeros(rows * octave, bool)
        for shift in (0, -(1 << k)):
            span = self.spans[k][self.longest + shift :]
            # Words a period after a boundary are those of the next stretch of P words.
            found |= np.repeat(span[: rows * octave : octave], octave) == span[octave : (rows + 1) * octave]
        places = np.flatnonzero(found)
        return self.longest + places // octave * octave, places % octave + octave

    def intervals(self, octave: int, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Document, period, first word and end of the periodic stretches in every tile of the octave."""
        at, period = self.boundaries(octave, min_words)
        ahead, behind = self.ahead(at, period), self.behind(at, period)
        enough = ahead + behind >= np.maximum(period, min_words - period)
        at, period, ahead, behind = at[enough], period[enough], ahead[enough], behind[enough]
        document = np.searchsorted(self.ends, at - behind)
        origin = self.starts[document]
        # Tiles overlap by more than the shortest run and two periods, so a run that passes a tile's end is found in the next one too.
        width, overlap = max(TILE, TILE_PERIODS * octave), 4 * octave + min_words
        tile = origin + np.maximum(at - origin, 0) // width * width
        # The first boundary of a run may lie up to P words after its start.
        start, stop = np.maximum(at - behind, np.maximum(tile - octave, origin)), np.minimum(at + period + ahead, tile + width + overlap)
        whole = (stop - start >= np.maximum(min_words, 2 * period)) & self._smallest(start, period, octave)
        found = np.stack([document, period, start - origin, stop - origin])[:, whole]
        return tuple(np.unique(found, axis=1))

    def _smallest(self, start: np.ndarray, period: np.ndarray, octave: int) -> np.ndarray:
        """Whether the stretch, which has this period, has no smaller one. A smaller one would divide it."""
        smallest, rest = np.ones(len(start), bool), period.copy()
        span = self.spans[octave.bit_length() - 1]
        while (rest > 1).any():
            factor = np.maximum(_smallest_factors(1 << max(10, int(self.longest).bit_length()))[rest], 1)
            shift, tail = period // factor, start + period - octave
            same = (span[start] == span[start + shift]) & (span[tail] == span[tail + shift])
            smallest &= ~(same & (rest > 1))
            rest //= factor
        return smallest


def periodic_intervals(documents: list[np.ndarray], min_words: int = MIN_WORDS) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each octave, document, period, first word and end of the stretches in its tiles, given the documents' word hashes."""
    tiles, octave, found = Tiles(documents), 1, []
    while tiles.longest >= max(2 * octave, min_words):
        found.append(tiles.intervals(octave, min_words))
        octave *= 2
    return found


_SOLVED = "row long, doc_id {}, text string, intervals array<struct<period:long,start:long,stop:long>>"
_INTERVAL = pa.struct([("period", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())])


def _solve(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            first, held, words = 0, 0, []
            for i, text in enumerate(texts_of(batch)):
                words.append(text.split())
                held += len(words[-1])
                if held >= SLICE_WORDS or i + 1 == batch.num_rows:
                    own = [[] for _ in words]
                    for octave in periodic_intervals([hashes(w) for w in words], min_words):
                        for document, period, start, stop in zip(*(x.tolist() for x in octave), strict=True):
                            own[document].append({"period": period, "start": start, "stop": stop})
                    columns = [
                        pa.array(range(row, row + len(words)), pa.int64()), batch.column("doc_id").slice(first, len(words)),
                        pa.array([b" ".join(w) for w in words], pa.binary()).cast(pa.string()), pa.array(own, pa.list_(_INTERVAL)),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "text", "intervals"])
                    row, first, held, words = row + len(words), i + 1, 0, []

    return run


def stitch(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``period``, ``start`` and ``length`` of whole runs, from intervals (``keys``, period, start, stop) that overlap.

    Intervals of one run overlap by a period or more, different runs of a period by less.
    """
    ordered = Window.partitionBy(*keys, "period").orderBy("start", "stop")
    reach = F.max("stop").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col("start") + F.col("period") > reach).cast("int"), F.lit(1))
    numbered = intervals.withColumn("__opens", opens).withColumn("__run", F.sum("__opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    whole = numbered.groupBy(*keys, "period", "__run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    return whole.select(*keys, "period", "start", (F.col("stop") - F.col("start")).alias("length"))


def _one_period(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, runs in zip(texts_of(batch), batch.column("runs").to_pylist(), strict=True):
            words = np.array(text.split(), object)
            keep = np.ones(len(words), bool)
            for run in runs:
                keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
            texts.append(b" ".join(words[keep].tolist()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("runs"), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``runs`` and ``text``: every document's runs, and its words without what repeats in them.

    Words stand between ASCII white space. A run is a stretch of at least ``min_words`` words and two
    periods, which no neighbouring word extends, and its period is the smallest; ``runs`` has ``start``
    (from 0), ``length`` and ``period`` in this order. ``text`` has the words, joined by one space, that
    no run holds after its first period. A null text has no words, no runs and an empty text. Each input
    row gives one row, also where a doc_id is repeated or null. Other columns are ignored.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "word_runs")
    source = docs.select("doc_id", "text")
    solved = source.mapInArrow(_solve(min_words), _SOLVED.format(source.schema["doc_id"].dataType.simpleString()))
    # The written table fixes the row numbers, and is read once for the intervals and once for the texts.
    solved.write.option("compression", "zstd").parquet(folder)
    solved = spark.read.parquet(folder)
    plain, periodic = F.size("intervals") == 0, F.size("intervals") > 0
    intervals = solved.where(periodic).select("row", F.inline("intervals"))
    runs = stitch(intervals, ["row"]).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    open_texts = solved.where(periodic).select("row", "doc_id", "text").join(runs, "row").select("doc_id", "runs", "text")
    none = F.array().cast("array<struct<start:long,length:long,period:long>>")
    done = solved.where(plain).select("doc_id", none.alias("runs"), "text")
    return done.union(open_texts.mapInArrow(_one_period, open_texts.schema))
