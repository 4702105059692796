"""Quality reports on the labelled signal as delivered: bad samples, re-sent data, late batches,
run references and the failure cycles that the label holds.

Every report that needs an order along ``sample_no`` works in two levels instead of one window
over a whole run, because a single run may hold a large share of all rows:

1. rows are clustered by ``(run_id, block)``, with blocks of ``BLOCK`` consecutive sample numbers,
   and ordered within the block (bounded work per window partition);
2. a small table with one row per block carries what crosses block edges (a running minimum,
   the last label of the previous block, a running count), and is joined back on the block key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slipcast.functions.columns import invalid_reason, is_finite
from slipcast.sources.tables import clustered

# Sample numbers per block in the two-level scans; a block is the unit of ordered work.
BLOCK = 1 << 20


def _block(col: str = "sample_no") -> F.Column:
    return F.floor(F.col(col) / F.lit(BLOCK)).cast("bigint")


def _keyed(samples: DataFrame) -> DataFrame:
    """Samples with their (never NULL) keys stated as such.

    The block table is joined back to the rows it came from; the join makes the optimizer infer
    non-NULL keys on one side only, which would make the two sides differ and shuffle the samples
    twice. Stating the filter at the source keeps both sides identical, so the exchange is reused.
    """
    return samples.where(F.col("run_id").isNotNull() & F.col("sample_no").isNotNull())


def raw_sample_validation(samples: DataFrame) -> DataFrame:
    """Quarantine table: one row per distinct (run_id, sample_no) whose acoustic_data is not finite.

    The filter runs before the de-duplication, so only the few bad rows are shuffled.
    """
    bad = samples.where(~is_finite(F.col("acoustic_data")))
    return bad.groupBy("run_id", "sample_no").agg(
        invalid_reason(F.first("acoustic_data")).alias("reason"),
        F.first("time_to_failure").alias("label"),
        F.first("received_at").alias("received_at"),
    ).select("run_id", "sample_no", "reason", "label", "received_at")


def duplicate_delivery_report(samples: DataFrame) -> DataFrame:
    """Per run: raw rows, distinct samples, extra rows, samples sent more than once, most copies.

    Two hash aggregates with map-side combining: copies per sample, then per run.
    """
    copies = samples.groupBy("run_id", "sample_no").agg(F.count(F.lit(1)).alias("c"))
    return copies.groupBy("run_id").agg(
        F.sum("c").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_samples"),
        F.count_if(F.col("c") > 1).alias("repeated_samples"),
        F.max("c").cast("bigint").alias("max_copies"),
    ).select(
        "run_id",
        "raw_rows",
        "distinct_samples",
        (F.col("raw_rows") - F.col("distinct_samples")).alias("extra_rows"),
        "repeated_samples",
        "max_copies",
    )


def late_arrival_report(samples: DataFrame) -> DataFrame:
    """Per run: distinct samples, samples received after a later sample, and the largest delay.

    A sample is late when a larger sample_no of its run has an earlier received_at; its delay is
    measured from the earliest such arrival. The suffix minimum of received_at is built per block
    (ordered window inside the block) and across blocks (one row per block), never over a run.
    """
    rows = clustered(_keyed(samples).select("run_id", "sample_no", "received_at", _block().alias("blk")), samples, "run_id", "blk")
    # Repeated rows are identical; one per sample. Clustering on (run_id, blk) already satisfies it.
    rows = rows.groupBy("run_id", "blk", "sample_no").agg(F.min("received_at").alias("received_at"))
    per_block = rows.groupBy("run_id", "blk").agg(F.min("received_at").alias("blk_min"))
    # Suffix minima are written as prefix frames over the reversed order: Spark extends a frame
    # that starts at the partition's first row incrementally, but recomputes a frame that ends
    # at the partition's last row for every row.
    later = Window.partitionBy("run_id").orderBy(F.col("blk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    after = per_block.select("run_id", "blk", F.min("blk_min").over(later).alias("after_blk"))
    within = Window.partitionBy("run_id", "blk").orderBy(F.col("sample_no").desc()).rowsBetween(Window.unboundedPreceding, -1)
    scored = rows.select("run_id", "blk", "received_at", F.min("received_at").over(within).alias("after_in")).join(
        after, ["run_id", "blk"], "left"
    )
    earliest_later = F.least(F.col("after_in"), F.col("after_blk"))
    delay = F.unix_micros(F.col("received_at")) - F.unix_micros(earliest_later)
    late = earliest_later.isNotNull() & (delay > 0)
    return scored.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(late).alias("late_samples"),
        F.coalesce(F.max(F.when(late, delay)), F.lit(0)).alias("_delay_us"),
    ).select("run_id", "samples", "late_samples", (F.col("_delay_us") / F.lit(1e6)).alias("max_delay_seconds"))


def run_reference_check(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Run ids found in only one of runs and acoustic_samples, with their status.

    ``unknown_run``: samples whose run is not registered (sample_rows counts them, repeats
    included); ``no_samples``: a registered run that delivered nothing.
    """
    per_run = samples.groupBy("run_id").agg(F.count(F.lit(1)).alias("sample_rows"))
    registered = runs.select("run_id", F.lit(True).alias("_reg")).distinct()
    both = per_run.join(registered, "run_id", "full_outer")
    return both.where(F.col("_reg").isNull() | F.col("sample_rows").isNull()).select(
        "run_id",
        F.when(F.col("_reg").isNull(), F.lit("unknown_run")).otherwise(F.lit("no_samples")).alias("status"),
        F.coalesce(F.col("sample_rows"), F.lit(0)).cast("bigint").alias("sample_rows"),
    )


class UnknownRunError(ValueError):
    """Samples refer to run ids that the runs table does not hold."""


def samples_with_known_runs(runs: DataFrame, samples: DataFrame, on_unknown: str = "fail") -> DataFrame:
    """Guards feature building against samples of unregistered runs.

    ``on_unknown="fail"`` raises naming the unknown runs; ``"quarantine"`` keeps only samples of
    registered runs (left semi join; the unknown ones stay visible in ``run_reference_check``).
    """
    if on_unknown not in ("fail", "quarantine"):
        raise ValueError("on_unknown must be 'fail' or 'quarantine'")
    if on_unknown == "fail":
        unknown = run_reference_check(runs, samples).where(F.col("status") == "unknown_run")
        ids = [r.run_id for r in unknown.select("run_id").collect()]
        if ids:
            raise UnknownRunError(f"samples refer to unregistered run_id(s): {', '.join(map(str, ids))}")
        return samples
    return samples.join(runs.select("run_id").distinct(), "run_id", "left_semi")


def _in_cycles(rows: DataFrame, samples: DataFrame) -> DataFrame:
    """Labelled ``samples`` (run_id, blk, sample_no, label and any others) without repeats, with ``cycle``.

    A cycle starts at a run's first labelled sample and wherever the label exceeds the previous
    labelled sample's. Starts are found with a lag inside each block, the block's first row is
    compared with the previous block's last label, and cycle numbers are a running count of
    starts: per block in the small block table, per row inside the block.
    """
    clean = clustered(rows.where(F.col("blk").isNotNull()), samples, "run_id", "blk").dropDuplicates(["run_id", "blk", "sample_no"])
    w = Window.partitionBy("run_id", "blk").orderBy("sample_no")
    flagged = clean.select(
        "*",
        (F.row_number().over(w) == 1).alias("_first"),
        (F.col("label") > F.lag("label").over(w)).alias("_rise"),
    )
    blocks = flagged.groupBy("run_id", "blk").agg(
        F.min_by("label", "sample_no").alias("first_label"),
        F.max_by("label", "sample_no").alias("last_label"),
        F.count_if(F.coalesce(F.col("_rise"), F.lit(False))).alias("inner_starts"),
    )
    wb = Window.partitionBy("run_id").orderBy("blk")
    prev_last = F.lag("last_label").over(wb)
    blocks = blocks.select(
        "run_id", "blk", "inner_starts", (prev_last.isNull() | (F.col("first_label") > prev_last)).alias("first_starts")
    )
    starts = F.col("inner_starts") + F.col("first_starts").cast("bigint")
    blocks = blocks.select(
        "run_id",
        "blk",
        "first_starts",
        F.coalesce(F.sum(starts).over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
    )
    placed = flagged.join(blocks, ["run_id", "blk"], "inner")
    start_here = F.when(F.col("_first"), F.col("first_starts")).otherwise(F.coalesce(F.col("_rise"), F.lit(False)))
    running = F.sum(start_here.cast("bigint")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return placed.select(*rows.columns, (F.col("offset") + running - 1).alias("cycle"))


def _labelled(samples: DataFrame, known: F.Column, *others: F.Column) -> DataFrame:
    """Clean samples whose label is ``known``, with their block."""
    return (
        _keyed(samples)
        .where(is_finite(F.col("acoustic_data")) & known)
        .select("run_id", "sample_no", F.col("time_to_failure").alias("label"), _block().alias("blk"), *others)
    )


def label_cycle_summary(samples: DataFrame) -> DataFrame:
    """Failure cycles of each run: maximal stretches of labelled clean samples whose label never rises."""
    cycles = _in_cycles(_labelled(samples, F.col("time_to_failure").isNotNull()), samples)
    return cycles.groupBy("run_id", "cycle").agg(
        F.min("sample_no").alias("first_sample_no"),
        F.max("sample_no").alias("last_sample_no"),
        F.count(F.lit(1)).alias("samples"),
        F.max("label").alias("max_label"),
        F.min("label").alias("min_label"),
    ).select("run_id", F.col("cycle").cast("bigint"), "first_sample_no", "last_sample_no", "samples", "max_label", "min_label")


def failure_precursor_profile(samples: DataFrame, parts: int = 10) -> DataFrame:
    """Acoustic activity in each of ``parts`` equal parts of the failure cycles, from their start to the failure.

    One row per part with samples: part, cycles, samples, mean_abs, rms, max_abs. A sample's place in
    its cycle is its rank inside the block plus the cycle's samples in earlier blocks, so a cycle of
    any length is spread over many tasks.
    """
    if parts < 1:
        raise ValueError("parts must be a positive integer")
    label = F.col("time_to_failure")
    rows = _in_cycles(_labelled(samples, label.isNotNull() & ~F.isnan(label.cast("double")), F.abs(F.col("acoustic_data").cast("double")).alias("x")), samples)
    keys = ["run_id", "blk", "cycle"]
    whole = Window.partitionBy("run_id", "cycle")
    earlier = whole.orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).select(
        *keys, F.sum("n").over(whole).alias("m"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("sample_no")) - 1
    # The join would deal the samples to the configured number of tasks.
    ranked = clustered(rows.withColumn("rank", rank), samples, *keys)
    placed = ranked.join(pieces, keys).withColumn("part", F.expr(f"{int(parts)}L * (before + rank) div m"))
    each = placed.groupBy("part", "run_id", "cycle").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("total"), F.sum(F.col("x") * F.col("x")).alias("squares"), F.max("x").alias("peak")
    )
    sums = each.groupBy("part").agg(
        F.count(F.lit(1)).alias("cycles"), F.sum("n").alias("samples"), F.max("peak").alias("max_abs"),
        (F.sum("total") / F.sum("n")).alias("mean"), F.sqrt(F.sum("squares") / F.sum("n")).alias("root"),
    )
    # Rounding must not put the mean above the root mean square, nor either above the maximum.
    mean = F.least("mean", "max_abs")
    return sums.select("part", "cycles", "samples", mean.alias("mean_abs"), F.least(F.greatest("root", mean), F.col("max_abs")).alias("rms"), "max_abs")
