"""Amplitudes of runs, stations and everything from stored summaries of segments.

A summary holds a segment's number of samples and two sketches of fixed size: one for percentiles (KLL)
and one for distinct values (HyperLogLog). Sketches merge, so totals at any level come from the stored
table, without a second look at the samples; new segments only add their summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipcast.operators import segments

#: Size of a percentile sketch (ranks are off by less than 0.5 %), and the logarithm of a distinct sketch's.
RANK_SIZE, DISTINCT_LOG_SIZE = 800, 14
PERCENTILES = (1, 10, 50, 90, 99)


def segment_summaries(samples: DataFrame, size: int = segments.DEFAULT_SIZE) -> DataFrame:
    """run_id, seg, n, ranks and distinct_values: one summary for each segment of clean samples."""
    clean = segments.clean_segmented(samples, size)
    # The distinct sketch takes no doubles; the bits of a double tell values apart exactly.
    return clean.groupBy(*segments.KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("x", RANK_SIZE).alias("ranks"), F.hll_sketch_agg(F.xxhash64("x"), DISTINCT_LOG_SIZE).alias("distinct_values")
    )


def amplitude_rollup(summaries: DataFrame, runs: DataFrame) -> DataFrame:
    """level, run_id, station, n, approx_distinct and approx_percentile_1 to 99 for each run, each station and all.

    Runs that ``runs`` does not list share a station row without a name.
    """
    merged = [F.sum("n").alias("n"), F.kll_merge_agg_double("ranks", RANK_SIZE).alias("ranks"), F.hll_union_agg("distinct_values").alias("distinct_values")]
    by_run = summaries.groupBy("run_id").agg(*merged).join(runs.select("run_id", "station"), "run_id", "left")
    # Runs are merged first: a station, and everything, then has one row for each run.
    levels = F.array(
        F.struct(F.lit("run").alias("level"), F.col("run_id").alias("run"), F.col("station").alias("place")),
        F.struct(F.lit("station").alias("level"), F.lit(None).cast("bigint").alias("run"), F.col("station").alias("place")),
        F.struct(F.lit("all").alias("level"), F.lit(None).cast("bigint").alias("run"), F.lit(None).cast("string").alias("place")),
    )
    tagged = by_run.select("n", "ranks", "distinct_values", F.inline(levels)).groupBy("level", F.col("run").alias("run_id"), F.col("place").alias("station")).agg(*merged)
    values = [F.kll_sketch_get_quantile_double("ranks", F.lit(q / 100)).alias(f"approx_percentile_{q}") for q in PERCENTILES]
    return tagged.select("level", "run_id", "station", "n", F.hll_sketch_estimate("distinct_values").alias("approx_distinct"), *values)
