"""Jobs over a folder of tables: segments, features, quality reports and probe preparation.

Every function takes ``(spark, folder)``, where ``folder`` holds ``<table>.parquet`` for the
project's tables, and returns a lazy DataFrame with the documented columns. Feature jobs share
one segmentation plan: the signal is shuffled once by ``(run_id, seg)`` and every calculator
family runs on that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipcast.functions.registry import FEATURE_NAMES, resolve
from slipcast.operators import approx, peaks, probes, quality, rollup, segments
from slipcast.operators.features import extract_features, in_one_pass
from slipcast.operators.segment_arrays import array_features
from slipcast.session import fresh_dir
from slipcast.sources import csv_files, sample_store
from slipcast.sources.tables import read_table, table_path
from slipcast.streaming.segments import stream_segment_features

SIZE = segments.DEFAULT_SIZE
KEYS = segments.KEYS


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "acoustic_samples")


def long_form(spark: SparkSession, folder: str, size: int = SIZE) -> DataFrame:
    """Clean samples numbered within segments of ``size``: run_id, seg, i, sample_no, x, label."""
    return segments.segment_long_form(_samples(spark, folder), size)


def segment_features(spark: SparkSession, folder: str, names: list[str] | None = None, size: int = SIZE) -> DataFrame:
    """run_id, seg, n and the named features (all 87 when ``names`` is None) per segment."""
    if in_one_pass(features := resolve(names)):
        return array_features(segments.valid_samples(_samples(spark, folder), size), KEYS, features, "sample_no")
    return extract_features(long_form(spark, folder, size), KEYS, names)


def _features(names: list[str]):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return segment_features(spark, folder, names)

    job.__doc__ = f"Per segment of 150,000 samples: run_id, seg, n, {', '.join(names)}."
    return job


basic_segment_stats = _features(["mean", "max", "min", "std", "var", "ptp"])
segment_percentiles = _features([f"percentile_{q}" for q in range(10, 100, 10)])
skew_kurtosis = _features(["skew", "kurtosis"])
kstat_features = _features([f"kstat_{k}" for k in range(1, 5)])
central_moments = _features([f"moment_{k}" for k in range(1, 5)])
energy_and_mean_counts = _features(["abs_energy", "count_above_mean", "count_below_mean", "var_larger_than_std_dev"])
amplitude_band_counts = _features([n for n in FEATURE_NAMES if n.startswith("range_")])
unique_value_ratio = _features(["ratio_unique_values"])
binned_entropy_features = _features([f"binned_entropy_{b}" for b in (5, 10, 20, 50, 80, 100)])
change_features = _features(["abs_sum_of_changes", "mean_abs_change", "mean_change"])
extremum_locations = _features(["first_loc_min", "first_loc_max", "last_loc_min", "last_loc_max"])
time_reversal_asymmetry = _features([f"time_rev_asym_stat_{lag}" for lag in (1, 10, 100, 1000)])
autocorrelation_features = _features([f"autocorrelation_{lag}" for lag in (5, 10, 50, 100, 1000)])
c3_nonlinearity = _features([f"c3_{lag}" for lag in (5, 10, 100)])
longest_strikes = _features(["long_strk_above_mean", "long_strk_below_mean"])
complexity_estimate = _features(["cid_ce_0", "cid_ce_1"])
zero_crossings = _features(["num_crossing_0"])
peak_counts = _features([f"num_peaks_{s}" for s in (10, 50, 100, 500)])
fourier_coefficients = _features([f"fft_{k}_{p}" for k in (1, 2, 3) for p in ("real", "imag", "angle")])
welch_density = _features([f"spkt_welch_density_{k}" for k in (1, 10, 50, 100)])

# The narrow request used to show that only the named calculators are planned.
SUBSET_EXAMPLE = ["mean", "percentile_50", "autocorrelation_1000", "num_peaks_500", "spkt_welch_density_10"]


def feature_subset_selection(spark: SparkSession, folder: str, names: list[str] | None = None, size: int = SIZE) -> DataFrame:
    """Only the named features, in the given order, repeats dropped; unknown names are an error."""
    return segment_features(spark, folder, list(names) if names is not None else SUBSET_EXAMPLE, size)


def segment_feature_job(spark: SparkSession, folder: str, size: int = SIZE) -> DataFrame:
    """The feature table: run_id, seg, n, target and all 87 features, one row per segment."""
    return labelled_features(_samples(spark, folder), size)


def labelled_features(samples: DataFrame, size: int = SIZE) -> DataFrame:
    """run_id, seg, n, target and all 87 features of labelled samples, which are shuffled once."""
    return array_features(segments.valid_samples(samples, size), KEYS, resolve(None), "sample_no", "label")


def streamed_feature_job(spark: SparkSession, folder: str, size: int = SIZE) -> DataFrame:
    """The feature table from a stream of samples; ``complete`` tells which segments had all their samples."""
    return stream_segment_features(spark, table_path(folder, "acoustic_samples"), size)


def stored_feature_job(spark: SparkSession, folder: str, size: int = SIZE) -> DataFrame:
    """Stores the clean samples by segment and computes the feature table from the store, without another shuffle."""
    path = fresh_dir(spark, "sample_store")
    table = path.rsplit("/", 1)[1].replace("-", "_")
    sample_store.write_sample_store(_samples(spark, folder), table, path, size)
    return sample_store.stored_features(spark, table)


def csv_feature_job(spark: SparkSession, csv_folder: str, size: int = SIZE, output: str | None = None, prefix: str = "train_") -> DataFrame:
    """The feature table, with segment names ``seg_id``, of a folder with one headed signal CSV per run.

    With ``output`` the table is written there as Parquet and read back.
    """
    samples = csv_files.read_signal_csv(spark, csv_folder).withColumnRenamed("pos", "sample_no")
    table = segments.segment_names(labelled_features(samples, size), prefix)
    return spark.read.parquet(csv_files.write_feature_table(table, output)) if output else table


def probe_feature_job(spark: SparkSession, folder: str, size: int | None = SIZE) -> DataFrame:
    """The probe feature table: seg_name, n and all 87 features of each listed segment's tail window.

    ``size=None`` uses every sample of each listed segment.
    """
    positions = probes.read_probe_positions(spark, folder)
    manifest = probes.read_manifest(spark, folder)
    if size is None:
        probes.require_listed_present(manifest, positions.select("seg_name").distinct())
        window = positions.join(manifest.select("seg_name"), "seg_name", "left_semi")
    else:
        window = probes.probe_tail_segments(positions, manifest, size)
    return extract_features(window, ["seg_name"], None)


def segment_long_form(spark: SparkSession, folder: str, size: int = SIZE) -> DataFrame:
    """Clean labelled samples numbered within segments of ``size``: run_id, seg, i, sample_no, x, label."""
    return long_form(spark, folder, size)


def segment_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Each segment's extent and target (label of its last clean sample): run_id, seg, n, first/last sample_no, target."""
    return segments.segment_targets(_samples(spark, folder), SIZE)


def segment_sample_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """The array form: run_id, seg, n, samples (time-ordered array) and target."""
    return segments.segment_sample_arrays(_samples(spark, folder), SIZE)


def run_segment_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: raw rows, clean and left-out samples, full and partial segments, unlabelled samples."""
    return segments.run_segment_inventory(_samples(spark, folder), SIZE)


def raw_sample_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine table of samples that must not enter features, with the reason."""
    return quality.raw_sample_validation(_samples(spark, folder))


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: raw rows, distinct samples, extra rows, repeated samples and most copies of one sample."""
    return quality.duplicate_delivery_report(_samples(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: samples, samples received after a later sample, and the largest delay in seconds."""
    return quality.late_arrival_report(_samples(spark, folder))


def run_reference_check(spark: SparkSession, folder: str) -> DataFrame:
    """Run ids found in only one of runs and acoustic_samples: unknown_run or no_samples."""
    return quality.run_reference_check(read_table(spark, folder, "runs"), _samples(spark, folder))


def label_cycle_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Failure cycles of each run's label: extent, labelled samples, largest and smallest label."""
    return quality.label_cycle_summary(_samples(spark, folder))


def failure_precursor_profile(spark: SparkSession, folder: str, parts: int = 10) -> DataFrame:
    """How acoustic activity changes from the start of a failure cycle to the failure, over all cycles."""
    return quality.failure_precursor_profile(_samples(spark, folder), parts)


def approx_segment_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched percentiles 10..90 per segment, within 0.1% of n in rank."""
    return approx.approx_segment_percentiles(segments.clean_segmented(_samples(spark, folder), SIZE), KEYS)


def approx_unique_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched share of distinct values per segment."""
    return approx.approx_unique_ratio(segments.clean_segmented(_samples(spark, folder), SIZE), KEYS)


def approx_run_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched percentiles 1, 10, 50, 90, 99 of each whole run; no run has to fit one task."""
    return approx.approx_run_percentiles(segments.clean_segmented(_samples(spark, folder), SIZE))


def amplitude_rollup_job(spark: SparkSession, folder: str, size: int = SIZE) -> DataFrame:
    """Amplitudes by run, by station and overall, from one stored summary per segment."""
    root = fresh_dir(spark, "segment_summaries")
    rollup.segment_summaries(_samples(spark, folder), size).write.parquet(root)
    return rollup.amplitude_rollup(spark.read.parquet(root), read_table(spark, folder, "runs"))


def peak_catalogue(spark: SparkSession, folder: str, min_support: int = 10) -> DataFrame:
    """Every acoustic peak of a run with the distance over which it tops all neighbours."""
    return peaks.peak_catalogue(_samples(spark, folder), min_support)


def probe_sample_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Probe samples numbered by file order within their segment: seg_name, i, x."""
    return probes.read_probe_positions(spark, folder)


def manifest_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest in file order: ordinal, seg_name."""
    return probes.read_manifest(spark, folder)


def probe_tail_segments(spark: SparkSession, folder: str, size: int = SIZE) -> DataFrame:
    """The last ``size`` samples of each listed probe segment, renumbered from 0."""
    return probes.probe_tail_segments(probes.read_probe_positions(spark, folder), probes.read_manifest(spark, folder), size)


def manifest_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    """Listed ids without samples (missing) and probe segments nobody listed (unlisted)."""
    samples = read_table(spark, folder, "probe_samples").select("seg_name")
    return probes.manifest_coverage_check(samples, read_table(spark, folder, "manifest"))


def probe_segment_inventory(spark: SparkSession, folder: str, size: int = SIZE) -> DataFrame:
    """Every probe segment with its length, whether it is listed, its scoring window and manifest ordinal."""
    samples = read_table(spark, folder, "probe_samples").select("seg_name")
    return probes.probe_segment_inventory(samples, probes.read_manifest(spark, folder), size)


def feature_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row per feature column: its name, 1-based position, NULL count and segment count.

    One aggregate over the feature table counts the NULLs of all 87 columns at once; the single
    result row is unpivoted into 87 rows.
    """
    table = segment_feature_job(spark, folder)
    counts = table.agg(
        F.count(F.lit(1)).alias("_segments"),
        *[F.count_if(F.col(n).isNull()).alias(f"_null_{k}") for k, n in enumerate(FEATURE_NAMES)],
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(n).alias("feature"), F.lit(k + 1).cast("bigint").alias("position"), F.col(f"_null_{k}").alias("null_segments"))
                for k, n in enumerate(FEATURE_NAMES)
            ]
        )
    )
    return counts.select(stacked.alias("_f"), "_segments").select(
        "_f.feature", "_f.position", F.col("_f.null_segments").cast("bigint").alias("null_segments"), F.col("_segments").cast("bigint").alias("segments")
    )


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows as learner input: run_id, seg, label and the 87 features as an ordered double array."""
    table = segment_feature_job(spark, folder).where(F.col("target").isNotNull())
    return table.select(
        *KEYS, F.col("target").alias("label"), F.array(*[F.col(n).cast("double") for n in FEATURE_NAMES]).alias("features")
    )


def _amplitude_profile(x):
    """Example user calculators: root mean square, peak magnitude, and the share of samples
    whose magnitude exceeds three times the root mean square (burst share)."""
    import numpy as np

    rms = float(np.sqrt(np.mean(x * x)))
    peak = float(np.max(np.abs(x)))
    bursts = float(np.mean(np.abs(x) > 3.0 * rms)) if rms > 0 else 0.0
    return {"rms": rms, "peak_magnitude": peak, "burst_share": bursts}


def custom_feature_function(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table with a user's own per-segment calculators appended (here an amplitude profile)."""
    from pyspark.sql.types import DoubleType, StructField

    from slipcast.operators.custom import with_custom_features

    lf = long_form(spark, folder)
    outputs = [StructField("rms", DoubleType()), StructField("peak_magnitude", DoubleType()), StructField("burst_share", DoubleType())]
    table = extract_features(lf, KEYS, None, label="label")
    return with_custom_features(table, lf, KEYS, _amplitude_profile, outputs)
