"""Nearest vectors by inner product with an inverted multi-index.

Each half of a vector is quantised to its nearest centroid, so a vector lies in one cell of a grid of
centroid pairs. A query visits cells in the order of their summed distance, taken from a heap that
grows from the nearest pair, until they hold enough vectors; those are then ranked by their exact
inner products. Equal vectors are one entry of the index with their smallest ids. Small cells share a
block and crowded ones are split, so neither a frequent vector nor a crowded cell lands in one task,
and a query returns one short list from each block it visits. Many queries are dealt into chunks, each
with its own copy of the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slipcast.session import fresh_dir

#: Vectors that the centroids are fitted on at most; centroids for each half.
FIT_ROWS, CENTROIDS = 20_000, 16
#: Share of all entries that a query's cells hold at least. Vectors without clusters need a large one.
VISITED = 0.65
#: Entries of a block, and queries that one task compares with them, about.
BLOCK, QUERIES = 8192, 32_768


class Grid(NamedTuple):
    first: np.ndarray  # centroids of the first halves
    second: np.ndarray

    @property
    def size(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cells(self, x: np.ndarray) -> np.ndarray:
        half = self.first.shape[1]
        return nearest(x[:, :half], self.first) * len(self.second) + nearest(x[:, half:], self.second)


def nearest(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(1) - 2 * x @ centroids.T).argmin(1)


def k_means(x: np.ndarray, k: int, steps: int = 15, seed: int = 0) -> np.ndarray:
    """At most k centroids; fewer if x has fewer distinct rows."""
    distinct = np.unique(x, axis=0)
    centroids = np.random.default_rng(seed).permutation(distinct)[:k]
    for _ in range(steps if len(centroids) else 0):
        own = nearest(x, centroids)
        n = np.bincount(own, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, x)
        centroids = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centroids)
    return centroids


def visit(grid: Grid, counts: np.ndarray, query: np.ndarray, wanted: float) -> list[int]:
    """Non-empty cells in the order of summed distance until they hold ``wanted`` entries. The distance is the negative inner product."""
    half = grid.first.shape[1]
    a, b = -grid.first @ query[:half], -grid.second @ query[half:]
    order_a, order_b = np.argsort(a, kind="stable").tolist(), np.argsort(b, kind="stable").tolist()
    heap, cells, held = [(a[order_a[0]] + b[order_b[0]], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heappop(heap)
        cell = order_a[i] * len(order_b) + order_b[j]
        if counts[cell]:
            cells.append(cell)
            held += counts[cell]
        if j + 1 < len(order_b):
            heappush(heap, (a[order_a[i]] + b[order_b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(order_a):
            heappush(heap, (a[order_a[i + 1]] + b[order_b[0]], i + 1, 0))
    return cells


def usable(vectors: DataFrame) -> DataFrame:
    """``id`` and ``v`` (doubles) of vectors that are not null, zero, or with null or non-finite components."""
    v = F.col("v")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("v"))
    return known.where(F.col("id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(-1, size)


def index_entries(vectors: DataFrame, grid: Grid, n: int) -> DataFrame:
    """``cell``, ``v`` and the smallest ``n`` ids of each distinct vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, ids = _matrix(batch.column("v"), grid.size) + 0.0, np.asarray(batch.column("id"))
                order = np.lexsort((ids, *x.T))
                x, ids = x[order], ids[order]
                starts = np.flatnonzero(np.append(True, (x[1:] != x[:-1]).any(1)))
                groups = [i[:n] for i in np.split(ids, starts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(grid.cells(x[starts]), pa.int64()), pa.array([row.tobytes() for row in x[starts]], pa.binary()), pa.array(groups, pa.list_(pa.int64()))], ["cell", "v", "ids"])

    local = vectors.mapInArrow(run, "cell long, v binary, ids array<long>")
    # Each task has already cut its lists, so the lists of a frequent vector stay short.
    ids = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, n)
    return local.groupBy("cell", "v").agg(ids.alias("ids"))


def blocks_of(counts: np.ndarray, size: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Each cell's first block and its number of blocks: neighbouring small cells share one, a large cell has several."""
    first, splits, block, held = np.zeros(len(counts), np.int64), np.ones(len(counts), np.int64), 0, 0
    for cell, count in enumerate(counts.tolist()):
        if held and held + count > size:
            block, held = block + 1, 0
        first[cell], splits[cell] = block, max(1, -(-count // size))
        block, held = block + int(splits[cell]) - 1, held + count
    return first, splits


def search_blocks(n: int, n_cells: int):
    """Ranks a block's entries in each visiting query's cells and returns the best ``n`` ids of each."""

    def run(queries: pa.Table, entries: pa.Table) -> pa.Table:
        found: list[tuple[int, list[int], list[float]]] = []
        if queries.num_rows and entries.num_rows:
            q = np.frombuffer(b"".join(queries["v"].to_pylist()), np.float64).reshape(queries.num_rows, -1)
            e = np.frombuffer(b"".join(entries["v"].to_pylist()), np.float64).reshape(entries.num_rows, -1)
            own, visited, cell, ids = queries["id"].to_pylist(), queries["cells"].to_pylist(), entries["cell"].to_numpy(), entries["ids"].to_pylist()
            for at in range(0, len(q), 256):
                scores = q[at : at + 256] @ e.T
                for i, row in enumerate(scores, at):
                    seen = np.zeros(n_cells, bool)
                    seen[visited[i]] = True
                    among = np.flatnonzero(seen[cell])
                    # An entry has an id of its own at least, and the query may be one of the entries. Ties with the last one stay.
                    if len(among) > n + 1:
                        among = among[row[among] >= -np.partition(-row[among], n)[n]]
                    ranked = sorted((-row[j], v) for j in among.tolist() for v in ids[j] if v != own[i])[:n]
                    found.append((own[i], [v for _, v in ranked], [float(-s) for s, _ in ranked]))
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "ids": pa.array(columns[1], pa.list_(pa.int64())), "scores": pa.array(columns[2], pa.list_(pa.float64()))})

    return run


def nearest_vectors(vectors: DataFrame, is_query: str, n: int = 20, visited: float = VISITED, centroids: int = CENTROIDS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``n`` nearest other rows found for each query row.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on ``id``. Near means a
    large inner product in double precision; ties go to the smaller id. Vectors that are null, zero
    or not finite throughout take no part, nor do those whose length is not the commonest of the
    fitted sample. A repeated row counts once. Without usable vectors the result is empty.
    """
    spark, folder = vectors.sparkSession, fresh_dir(vectors.sparkSession, "vector_search")
    known = usable(vectors)
    sample = known.orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS).toPandas()["v"]
    sizes = sample.map(len)
    size = int(sizes.mode().iloc[0]) if len(sample) else 2
    x = np.array(sample[sizes == size].tolist(), np.float64).reshape(-1, size)
    grid = Grid(*(k_means(part, centroids) for part in (x[:, : size // 2], x[:, size // 2 :])))
    known = known.where(F.size("v") == size)

    index_entries(known, grid, n + 1).write.parquet(f"{folder}/index")
    entries = spark.read.parquet(f"{folder}/index")
    counts = np.zeros(max(1, len(grid.first) * len(grid.second)), np.int64)  # one number for each cell
    for cell, count in entries.groupBy("cell").count().collect():
        counts[cell] = count
    first, splits = blocks_of(counts)
    at_cell = (F.col("cell") + 1).cast("int")
    block = F.element_at(F.lit(first.tolist()), at_cell) + F.pmod(F.xxhash64("v"), F.element_at(F.lit(splits.tolist()), at_cell))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                q, rows = _matrix(part.column("v"), size), []
                for i, row in enumerate(q):
                    visits: dict[int, list[int]] = {}
                    # The query may be one of the entries, so n others need one more.
                    for cell in visit(grid, counts, row, max(visited * counts.sum(), n + 1)):
                        for b in range(first[cell], first[cell] + splits[cell]):
                            visits.setdefault(int(b), []).append(cell)
                    rows += [(b, i, cells) for b, cells in visits.items()]
                own = pa.array([i for _, i, _ in rows], pa.int64())
                packed = pa.array([row.tobytes() for row in q], pa.binary()).take(own)
                yield pa.RecordBatch.from_arrays([pa.array([b for b, *_ in rows], pa.int64()), part.column("id").take(own), packed, pa.array([c for *_, c in rows], pa.list_(pa.int32()))], ["block", "id", "v", "cells"])

    asked = known.where(is_query)
    chunks = max(1, -(-asked.count() // QUERIES))
    queries = asked.dropDuplicates(["id"]).mapInArrow(spread, "block long, id long, v binary, cells array<int>")
    queries = queries.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int"))
    placed = entries.withColumn("block", block).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    found = queries.groupBy("block", "chunk").cogroup(placed.groupBy("block", "chunk")).applyInArrow(search_blocks(n, len(counts)), "query_id long, ids array<long>, scores array<double>")
    each = found.select("query_id", F.explode(F.arrays_zip("ids", "scores")).alias("hit")).select("query_id", F.col("hit.ids").alias("vec_id"), F.col("hit.scores").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return each.withColumn("rank", rank).where(F.col("rank") <= n).select("query_id", "rank", "vec_id", "score")
