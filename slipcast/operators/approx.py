"""Approximate per-segment and per-run statistics from mergeable sketches.

``percentile_approx`` (a quantile sketch) and ``approx_count_distinct`` (HyperLogLog++) are
partial aggregates: every task builds a fixed-size sketch for its share of a group and the
sketches merge after the shuffle. No group, not even a run holding a tenth of all rows, has to
fit into one task. Percentiles of whole runs are ranked from bucket counts instead, because the
same result is wanted however the rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slipcast.functions.columns import plain_zero

# Quantile sketch accuracy: the rank error is at most n / accuracy, i.e. 0.0001 n here.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01

SEGMENT_QUANTILES = [10, 20, 30, 40, 50, 60, 70, 80, 90]
RUN_QUANTILES = [1, 10, 50, 90, 99]


def _quantile_columns(quantiles: list[int], accuracy: int) -> tuple[F.Column, list[F.Column]]:
    sketch = F.percentile_approx("x", [q / 100.0 for q in quantiles], accuracy).alias("_q")
    outs = [F.col("_q")[k].alias(f"approx_percentile_{q}") for k, q in enumerate(quantiles)]
    return sketch, outs


def approx_segment_percentiles(long_df: DataFrame, keys: list[str], accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Keys, n and approx_percentile_10..90 per segment, each an actual sample value."""
    sketch, outs = _quantile_columns(SEGMENT_QUANTILES, accuracy)
    return long_df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), sketch).select(*keys, "n", *outs)


def approx_unique_ratio(long_df: DataFrame, keys: list[str], rsd: float = DISTINCT_RSD) -> DataFrame:
    """Keys, n and approx_ratio_unique_values: sketched distinct count (0 and -0 equal) over n."""
    return long_df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.approx_count_distinct(plain_zero(F.col("x")), rsd).alias("_d")
    ).select(*keys, "n", (F.col("_d") / F.col("n").cast("double")).alias("approx_ratio_unique_values"))


def approx_run_percentiles(long_df: DataFrame) -> DataFrame:
    """run_id, n and approx_percentile_1/10/50/90/99 over each whole run's clean samples.

    Each value is the sample at the rank below (n - 1) q / 100. Samples are counted in buckets of
    width 1; only the buckets that hold a wanted rank are counted by value. All counts combine
    before their shuffle, and none depends on the partitioning, as merged sketches do.
    """
    rows = long_df.select("run_id", F.floor("x").alias("bucket"), "x")
    upto = Window.partitionBy("run_id").orderBy("bucket")
    buckets = rows.groupBy("run_id", "bucket").agg(F.count(F.lit(1)).alias("c"))
    ranked = buckets.select("run_id", "bucket", (F.sum("c").over(upto) - F.col("c")).alias("before"), "c", F.sum("c").over(Window.partitionBy("run_id")).alias("n"))
    wanted = ranked.select("*", F.explode(F.array(*map(F.lit, RUN_QUANTILES))).alias("q")).withColumn("rank", F.floor((F.col("n") - 1) * F.col("q") / 100))
    wanted = wanted.where("rank >= before and rank < before + c").select("run_id", "bucket", "n", "q", (F.col("rank") - F.col("before")).alias("rank"))
    values = rows.join(wanted.select("run_id", "bucket").distinct(), ["run_id", "bucket"], "left_semi").groupBy("run_id", "bucket", "x").agg(F.count(F.lit(1)).alias("c"))
    reached = F.sum("c").over(Window.partitionBy("run_id", "bucket").orderBy("x"))
    found = values.withColumn("reached", reached).join(wanted, ["run_id", "bucket"]).where("reached > rank")
    outs = [F.min(F.when(F.col("q") == q, F.col("x"))).alias(f"approx_percentile_{q}") for q in RUN_QUANTILES]
    return found.groupBy("run_id").agg(F.first("n").alias("n"), *outs)
