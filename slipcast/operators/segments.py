"""Cleaning and segmentation of the labelled signal.

The labelled signal arrives in delivery order, with re-sent blocks, dropouts and late batches.
``segment_long_form`` turns it into the long form every feature is computed from: one row per
clean sample with its run, segment and 0-based position ``i`` within the segment.

Scale: the whole signal is shuffled exactly once, by ``(run_id, seg)``. A segment holds at most
``size`` samples, so no task ever receives more than one bounded segment per group, even when
one run holds a large share of all rows. Every later step (dedup, windows, aggregates) reuses
that partitioning without another exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slipcast.functions.columns import is_finite, plain_zero
from slipcast.sources.tables import clustered

DEFAULT_SIZE = 150_000
KEYS = ["run_id", "seg"]


def _check_size(size: int) -> int:
    if size is None or int(size) <= 0:
        raise ValueError("segment size must be a positive integer")
    return int(size)


def distinct_samples(samples: DataFrame) -> DataFrame:
    """One row per (run_id, sample_no); repeated deliveries of a sample are identical rows."""
    return samples.dropDuplicates(["run_id", "sample_no"])


def valid_samples(samples: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """Finite samples with their segment: run_id, seg, sample_no, x, label. Repeated deliveries are kept."""
    size = _check_size(size)
    return samples.where(is_finite(F.col("acoustic_data"))).select(
        "run_id",
        F.floor(F.col("sample_no") / F.lit(size)).cast("bigint").alias("seg"),
        "sample_no",
        plain_zero(F.col("acoustic_data")).alias("x"),
        F.col("time_to_failure").alias("label"),
    )


def clean_segmented(samples: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """Finite, de-duplicated samples with their segment, clustered by ``(run_id, seg)``.

    Columns: run_id, seg, sample_no, x, label. Not yet numbered within the segment.
    """
    return clustered(valid_samples(samples, size), samples, *KEYS).dropDuplicates(["run_id", "seg", "sample_no"])


def segment_long_form(samples: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """Clean samples cut into consecutive segments of ``size`` within each run.

    A sample goes to segment ``floor(sample_no / size)`` of its run; ``i`` is its 0-based rank
    among the clean samples of that segment. Short last segments and segments thinned by left-out
    samples are kept. Columns: run_id, seg, i, sample_no, x, label.
    """
    w = Window.partitionBy(*KEYS).orderBy("sample_no")
    return clean_segmented(samples, size).select(
        "run_id",
        "seg",
        (F.row_number().over(w) - 1).cast("bigint").alias("i"),
        "sample_no",
        "x",
        "label",
    )


def segment_targets(samples: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """Each segment's regression target: the label of its last clean sample, NULL kept.

    A plain hash aggregate: ``max_by`` keeps the label of the largest sample_no even when it is
    NULL, which neither ``last`` nor ``min`` would do.
    """
    return clean_segmented(samples, size).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("sample_no").alias("first_sample_no"),
        F.max("sample_no").alias("last_sample_no"),
        F.max_by("label", "sample_no").alias("target"),
    )


def last_labels(samples: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """run_id, seg and target alone, as in ``segment_targets``.

    Copies of a sample have one label, so they need not be removed, and every task reduces its rows
    to one for each segment before the shuffle.
    """
    seg = F.floor(F.col("sample_no") / F.lit(_check_size(size))).cast("bigint").alias("seg")
    clean = samples.where(is_finite(F.col("acoustic_data"))).select("run_id", seg, "sample_no", "time_to_failure")
    return clean.groupBy(*KEYS).agg(F.max_by("time_to_failure", "sample_no").alias("target"))


def segment_sample_arrays(samples: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """The array form: one row per segment with its samples in time order and its target.

    ``collect_list`` gives no order after a shuffle, so the pairs are collected with their
    sample number and sorted inside the array. One array holds one bounded segment.
    """
    return (
        clean_segmented(samples, size)
        .groupBy(*KEYS)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sort_array(F.collect_list(F.struct("sample_no", "x"))).alias("_pairs"),
            F.max_by("label", "sample_no").alias("target"),
        )
        .select(*KEYS, "n", F.col("_pairs.x").alias("samples"), "target")
    )


def explode_arrays(arrays: DataFrame, keys: list[str], samples_col: str = "samples") -> DataFrame:
    """The inverse of the array form: (keys, i, x) rows from an array column."""
    return arrays.select(*keys, F.posexplode(samples_col).alias("i", "x")).withColumn("i", F.col("i").cast("bigint"))


def run_segment_inventory(samples: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """Per run: rows delivered, clean and left-out samples, full and partial segments, unlabelled samples.

    Two aggregation levels, both partial before their shuffle: distinct samples per run first,
    then segments per run. No step collects a run into one task.
    """
    size = _check_size(size)
    # One row per distinct sample with its number of copies: raw rows are the sum of copies, so
    # the samples are read and shuffled once for both counts.
    distinct = samples.groupBy("run_id", "sample_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("acoustic_data").alias("acoustic_data"),
        F.first("time_to_failure").alias("time_to_failure"),
    ).select(
        "run_id",
        "copies",
        F.floor(F.col("sample_no") / F.lit(size)).cast("bigint").alias("seg"),
        is_finite(F.col("acoustic_data")).alias("ok"),
        F.col("time_to_failure").isNull().alias("nolabel"),
    )
    per_seg = distinct.groupBy("run_id", "seg").agg(
        F.sum("copies").alias("raw"),
        F.count_if("ok").alias("n"),
        F.count_if(~F.col("ok")).alias("bad"),
        F.count_if(F.col("ok") & F.col("nolabel")).alias("unl"),
    )
    per_run = per_seg.groupBy("run_id").agg(
        F.sum("raw").cast("bigint").alias("raw_rows"),
        F.sum("n").cast("bigint").alias("clean_samples"),
        F.sum("bad").cast("bigint").alias("left_out"),
        F.count_if(F.col("n") > 0).alias("segments"),
        F.count_if(F.col("n") == size).alias("full_segments"),
        F.count_if((F.col("n") > 0) & (F.col("n") < size)).alias("partial_segments"),
        F.max_by("n", F.when(F.col("n") > 0, F.col("seg"))).alias("last_segment_n"),
        F.sum("unl").cast("bigint").alias("unlabelled"),
    )
    return per_run.select(
        "run_id",
        "raw_rows",
        "clean_samples",
        "left_out",
        "segments",
        "full_segments",
        "partial_segments",
        F.coalesce(F.col("last_segment_n"), F.lit(0)).cast("bigint").alias("last_segment_n"),
        "unlabelled",
    )


def segment_names(df: DataFrame, prefix: str = "train_", seg_col: str = "seg", name: str = "seg_id") -> DataFrame:
    """Adds a readable segment name, ``<prefix><seg>``, for delivered tables keyed by name."""
    return df.withColumn(name, F.concat(F.lit(prefix), F.col(seg_col).cast("string")))
