"""Peaks of whole runs with their support: the distance over which a sample tops all its neighbours.

A sample's support ends before the nearest sample on either side that is at least as large. Within a block
of samples, one pass with a stack finds both for every sample. Across blocks, only samples that top
everything up to an edge of their block are open, a few dozen for each block, because each tops twice as far
as the one before. They are settled in two steps: the block maxima of the run, one number for each block,
tell in which block the nearest larger sample lies, and that block then tells where.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slipcast.operators import segments
from slipcast.session import fresh_dir

BLOCK = ["run_id", "seg"]
#: Stands for "no sample at least as large on this side", beyond any distance in a run.
FAR = 1 << 62


def nearest_not_smaller(x: np.ndarray) -> np.ndarray:
    """Place of the last earlier sample that is at least as large as each, -1 if there is none."""
    found = np.full(len(x), -1, np.int64)
    stack: list[int] = []
    values = x.tolist()
    for i, value in enumerate(values):
        while stack and values[stack[-1]] < value:
            stack.pop()
        if stack:
            found[i] = stack[-1]
        stack.append(i)
    return found


_OPEN = "run_id long, seg long, n long, top double, peaks array<struct<i:long,sample_no:long,x:double,label:double,left:long,right:long>>"
_PEAK = pa.struct([("i", pa.int64()), ("sample_no", pa.int64()), ("x", pa.float64()), ("label", pa.float64()), ("left", pa.int64()), ("right", pa.int64())])


def _solve_block(least: int):
    def solve(key: tuple, block: pa.Table) -> pa.Table:
        at, first = np.unique(block.column("sample_no").to_numpy(), return_index=True)
        x, n = block.column("x").to_numpy()[first], len(at)
        # Only samples above both neighbours can be peaks, so plateaus and slopes need no further look.
        rises = np.append(True, x[1:] > x[:-1]) & np.append(x[:-1] > x[1:], True)
        before = nearest_not_smaller(x)
        after = n - 1 - nearest_not_smaller(x[::-1])[::-1]
        i = np.arange(n)
        left, right = np.where(before < 0, FAR, i - before), np.where(after >= n, FAR, after - i)
        # A side that the block leaves open reaches its edge at least.
        reach = np.minimum(np.minimum(left, right) - 1, FAR)
        keep = np.flatnonzero(rises & (reach >= least))
        labels = block.column("label").take(pa.array(first[keep])).to_pylist()
        columns = [keep, at[keep], x[keep], labels, left[keep], right[keep]]
        peaks = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PEAK, strict=True)], fields=list(_PEAK))
        listed = pa.ListArray.from_arrays(pa.array([0, len(keep)], pa.int32()), peaks)
        return pa.table({"run_id": pa.array([key[0].as_py()], pa.int64()), "seg": pa.array([key[1].as_py()], pa.int64()), "n": [n], "top": [float(x.max())], "peaks": listed})

    return solve


def _find_blocks(key: tuple, peaks: pa.Table, blocks: pa.Table) -> pa.Table:
    """The block with the nearest sample at least as large, for every open side of a run's peaks; rows without one are left out."""
    blocks = blocks.sort_by("seg")
    segs, tops = blocks.column("seg").to_numpy(), blocks.column("top").to_numpy()
    # Largest tops of 1, 2, 4, ... blocks from each block on: a search by halves for every peak.
    spans = [tops]
    while 2 << len(spans) - 1 <= len(tops):
        half = 1 << len(spans) - 1
        spans.append(np.maximum(spans[-1][:-half], spans[-1][half:]))
    place, x = np.searchsorted(segs, peaks.column("seg").to_numpy()), peaks.column("x").to_numpy()
    leftward = peaks.column("side").to_numpy() < 0
    at = np.where(leftward, place, place + 1)  # blocks before ``at``, or from it on, are still to be searched
    for span in reversed(range(len(spans))):
        width = 1 << span
        fits = np.where(leftward, at >= width, at + width <= len(tops))
        start = np.clip(np.where(leftward, at - width, at), 0, len(spans[span]) - 1)
        # Several steps of the widest span may be needed, then one of each smaller one.
        while (lower := fits & (spans[span][start] < x)).any():
            at = np.where(lower, np.where(leftward, at - width, at + width), at)
            fits = lower & np.where(leftward, at >= width, at + width <= len(tops))
            start = np.clip(np.where(leftward, at - width, at), 0, len(spans[span]) - 1)
    block = np.where(leftward, at - 1, at)
    found = (block >= 0) & (block < len(tops))
    out = peaks.filter(pa.array(found))
    return out.set_column(out.schema.get_field_index("seg"), "seg", pa.array(segs[block[found]], pa.int64()))


def _find_places(key: tuple, samples: pa.Table, peaks: pa.Table) -> pa.Table:
    """Where in a block the nearest sample at least as large lies, for peaks before or behind it."""
    at, first = np.unique(samples.column("sample_no").to_numpy(), return_index=True)
    x, value, leftward = samples.column("x").to_numpy()[first], peaks.column("x").to_numpy(), peaks.column("side").to_numpy() < 0
    from_start, from_end = np.maximum.accumulate(x), np.maximum.accumulate(x[::-1])
    place = np.where(leftward, len(at) - 1 - np.searchsorted(from_end, value), np.searchsorted(from_start, value))
    return pa.table({"run_id": peaks.column("run_id"), "sample_no": peaks.column("sample_no"), "side": peaks.column("side"), "block": peaks.column("seg"), "place": pa.array(place, pa.int64())})


def peak_catalogue(samples: DataFrame, min_support: int = 10, size: int = segments.DEFAULT_SIZE) -> DataFrame:
    """run_id, sample_no, x, support and label of every clean sample whose support is at least ``min_support``.

    The support is the largest distance, within the run on both sides, at which the sample is still larger
    than all others; samples count by their order among the clean ones. ``size`` is the length of a
    block; it does not change the result.
    """
    if min_support < 1:
        raise ValueError("min_support must be at least 1")
    spark, root = samples.sparkSession, fresh_dir(samples.sparkSession, "peaks")
    clean = segments.valid_samples(samples, size)
    clean.groupBy(*BLOCK).applyInArrow(_solve_block(min_support), _OPEN).write.parquet(f"{root}/blocks")

    def blocks() -> DataFrame:
        """One row for each block: where it starts in its run, and how long both are."""
        run = Window.partitionBy("run_id")
        before = F.coalesce(F.sum("n").over(run.orderBy("seg").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        return spark.read.parquet(f"{root}/blocks").select(*BLOCK, "n", "top", before.alias("start"), F.sum("n").over(run).alias("total"))

    peaks = spark.read.parquet(f"{root}/blocks").select(*BLOCK, F.inline("peaks")).join(blocks().drop("top"), BLOCK)
    place = F.col("start") + F.col("i")
    edge = F.least(place, F.col("total") - 1 - place)
    peaks = peaks.withColumns({"place": place, "edge": edge}).where(F.col("edge") >= min_support)

    # A side is open if nothing in the block ends it; it matters only if the other side reaches beyond the block's edge.
    sides = F.array(
        F.struct(F.lit(-1).alias("side"), F.col("left").alias("known"), F.least("right", "edge").alias("bound"), F.col("i").alias("inside")),
        F.struct(F.lit(1).alias("side"), F.col("right").alias("known"), F.least("left", "edge").alias("bound"), (F.col("n") - 1 - F.col("i")).alias("inside")),
    )
    opened = peaks.select(*BLOCK, "sample_no", "x", F.inline(sides)).where((F.col("known") == FAR) & (F.col("bound") > F.col("inside"))).select(*BLOCK, "sample_no", "x", "side")
    schema = "run_id long, seg long, sample_no long, x double, side int"
    located = opened.groupBy("run_id").cogroup(blocks().select(*BLOCK, "top").groupBy("run_id")).applyInArrow(_find_blocks, schema)
    located.write.parquet(f"{root}/located")
    located = spark.read.parquet(f"{root}/located")
    wanted = clean.select(*BLOCK, "sample_no", "x").join(located.select(*BLOCK).distinct(), BLOCK, "left_semi")
    found = wanted.groupBy(*BLOCK).cogroup(located.groupBy(*BLOCK)).applyInArrow(_find_places, "run_id long, sample_no long, side int, block long, place long")
    ends = found.join(blocks().select("run_id", F.col("seg").alias("block"), F.col("start").alias("block_start")), ["run_id", "block"])
    ends = ends.groupBy("run_id", "sample_no").agg(
        F.max(F.when(F.col("side") < 0, F.col("block_start") + F.col("place"))).alias("larger_before"), F.min(F.when(F.col("side") > 0, F.col("block_start") + F.col("place"))).alias("larger_after")
    )
    left = F.least("left", F.coalesce(F.col("place") - F.col("larger_before"), F.lit(FAR)))
    right = F.least("right", F.coalesce(F.col("larger_after") - F.col("place"), F.lit(FAR)))
    support = F.least("edge", left - 1, right - 1).alias("support")
    return peaks.join(ends, ["run_id", "sample_no"], "left").select("run_id", "sample_no", "x", support, "label").where(F.col("support") >= min_support)
