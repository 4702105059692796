"""Unlabelled probe segments: positions from file order, the manifest, coverage and scoring windows.

Probe samples have no position column; row order in the file is time order. The samples are
shuffled once, by segment, and numbered there by file and row index. A segment is bounded, and the
windows that need its length use the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slipcast.sources.tables import read_in_file_order, table_path, with_file_order

DEFAULT_TAIL = 150_000


class MissingSegmentError(ValueError):
    """The manifest lists segment ids that have no samples."""


def probe_sample_positions(spark: SparkSession, probe_path: str) -> DataFrame:
    """(seg_name, i, x): every probe sample with its 0-based rank among its segment's rows in file order."""
    located = read_in_file_order(spark, probe_path).select("seg_name", F.col("acoustic_data").alias("x"), "_file", "_row")
    return positions_in_file_order(located)


def positions_in_file_order(located: DataFrame) -> DataFrame:
    """Positions for rows with ``seg_name``, ``x``, ``_file`` and ``_row``.

    One window per segment over file order, so it holds for segments that are interleaved or lie in
    several files; steps that need a whole segment later reuse its partitioning.
    """
    w = Window.partitionBy("seg_name").orderBy("_file", "_row")
    return located.select("seg_name", (F.row_number().over(w) - 1).cast("bigint").alias("i"), "x")


def manifest_ingest(spark: SparkSession, manifest_path: str) -> DataFrame:
    """(ordinal, seg_name): the manifest in file order, ids exactly as stored.

    A NULL or repeated id is an error, because each listed id yields exactly one prediction line.
    """
    m = with_file_order(read_in_file_order(spark, manifest_path).select("seg_name", "_file", "_row"), "ordinal")
    out = m.select(F.col("ordinal").cast("bigint"), "seg_name")
    check_manifest(out)
    return out


def check_manifest(manifest: DataFrame) -> None:
    """Raises when a seg_name is NULL or listed more than once."""
    bad = manifest.groupBy("seg_name").agg(F.count(F.lit(1)).alias("c")).where(F.col("seg_name").isNull() | (F.col("c") > 1))
    rows = bad.collect()
    if rows:
        names = ", ".join("NULL" if r.seg_name is None else repr(r.seg_name) for r in rows)
        raise ValueError(f"manifest seg_name must be unique and not NULL; offending: {names}")


def segment_lengths(positions: DataFrame) -> DataFrame:
    """(seg_name, n) for positioned probe samples."""
    return positions.groupBy("seg_name").agg(F.count(F.lit(1)).alias("n"))


def require_listed_present(manifest: DataFrame, present: DataFrame) -> None:
    """Raises naming every manifest id that has no samples in ``present`` (a seg_name column)."""
    missing = manifest.join(present.select("seg_name").distinct(), "seg_name", "left_anti").select("seg_name")
    names = sorted(r.seg_name for r in missing.collect())
    if names:
        raise MissingSegmentError(f"listed segment(s) without samples: {', '.join(names)}")


def probe_tail_segments(positions: DataFrame, manifest: DataFrame, size: int = DEFAULT_TAIL) -> DataFrame:
    """(seg_name, i, x): the last ``size`` samples of each listed segment, renumbered from 0.

    Listed ids without samples are an error that names them. The segment lengths come from a window
    on the partitioning that numbered the samples.
    """
    if size is None or int(size) <= 0:
        raise ValueError("tail size must be a positive integer")
    require_listed_present(manifest, positions)
    start = F.greatest(F.col("n") - F.lit(int(size)), F.lit(0))
    return (
        positions.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("seg_name")))
        .where(F.col("i") >= start)
        .join(manifest.select("seg_name"), "seg_name", "left_semi")
        .select("seg_name", (F.col("i") - start).cast("bigint").alias("i"), "x")
    )


def manifest_coverage_check(positions_or_samples: DataFrame, manifest: DataFrame) -> DataFrame:
    """(seg_name, status): 'missing' for listed ids without samples, 'unlisted' for unlisted segments."""
    present = positions_or_samples.select("seg_name").distinct().withColumn("_has", F.lit(True))
    listed = manifest.select("seg_name").distinct().withColumn("_listed", F.lit(True))
    both = present.join(listed, "seg_name", "full_outer")
    return both.where(F.col("_has").isNull() | F.col("_listed").isNull()).select(
        "seg_name", F.when(F.col("_listed").isNull(), F.lit("unlisted")).otherwise(F.lit("missing")).alias("status")
    )


def probe_segment_inventory(samples: DataFrame, manifest: DataFrame, size: int = DEFAULT_TAIL) -> DataFrame:
    """(seg_name, n, listed, kept, ordinal) for every probe segment.

    ``kept`` is the scoring window's length, min(n, size), for listed segments and 0 otherwise.
    """
    lengths = samples.groupBy("seg_name").agg(F.count(F.lit(1)).alias("n"))
    joined = lengths.join(manifest.select("seg_name", "ordinal"), "seg_name", "left")
    listed = F.col("ordinal").isNotNull()
    return joined.select(
        "seg_name",
        "n",
        listed.alias("listed"),
        F.when(listed, F.least(F.col("n"), F.lit(int(size)))).otherwise(F.lit(0)).cast("bigint").alias("kept"),
        F.col("ordinal").cast("bigint"),
    )


def read_probe_positions(spark: SparkSession, folder: str) -> DataFrame:
    return probe_sample_positions(spark, table_path(folder, "probe_samples"))


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return manifest_ingest(spark, table_path(folder, "manifest"))
