"""Per-segment feature extraction with native Spark expressions.

Input is a long form: key columns, ``i`` (dense 0-based position within the segment) and ``x``.
Output is one row per segment: keys, ``n`` and the requested features in the requested order.

The plan has up to four branches, each planned only when a requested feature needs it. All of
them read the same input, which the caller has clustered by the segment keys (one shuffle), and
none adds an exchange of the samples:

1. ordered: one window pass over the segment in ``i`` order (leads, running frames, whole-segment
   mean and extremes), then one hash aggregate for the moment and sequence features;
2. histogram: a hash aggregate of (segment, value) counts, from which exact percentiles, the
   distinct ratio and the binned entropies follow over a few thousand rows per segment;
3. welch: every sample joins its (at most two) half-overlapping frames; a hash aggregate per
   frame gives the windowed Fourier sums, a second one averages frame powers;
4. peaks: running maxima inside blocks of the support length give every sample's largest
   neighbour on each side in O(1), instead of a sliding frame that rescans ``s`` rows per row.

The branches meet in joins on the segment keys. Each side has one row per segment and shares
the input's partitioning, so the joins move feature rows, never samples.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slipcast.functions.columns import plain_zero, safe_div
from slipcast.functions.registry import (
    BANDS,
    ENTROPY_BINS,
    FOURIER_BINS,
    PEAK_SUPPORTS,
    PERCENTILES,
    WELCH_BINS,
    WELCH_FRAME,
    Feature,
    resolve,
)
from slipcast.operators.segment_arrays import array_features

AUTOCORRELATION_MIN_VARIANCE = 1e-8
# Peak supports up to this length take the backward block maximum without a second sort.
SHORT_BLOCK = 64


def _lead_name(lag: int) -> str:
    return f"_x{lag}"


def _needed_leads(names: set[str]) -> list[int]:
    leads: set[int] = set()
    if names & {"abs_sum_of_changes", "mean_abs_change", "cid_ce_0", "cid_ce_1", "num_crossing_0"}:
        leads.add(1)
    for name in names:
        if name.startswith("time_rev_asym_stat_"):
            lag = int(name.rsplit("_", 1)[1])
            leads |= {lag, 2 * lag}
        elif name.startswith("autocorrelation_"):
            leads.add(int(name.rsplit("_", 1)[1]))
        elif name.startswith("c3_"):
            lag = int(name.rsplit("_", 1)[1])
            leads |= {lag, 2 * lag}
    return sorted(leads)


def _mean(x: Column, over=lambda c: c) -> Column:
    """The mean, exact for a constant segment, where a sum's rounding would put samples above or below it."""
    low, high = over(F.min(x)), over(F.max(x))
    return F.when(low == high, low).otherwise(over(F.avg(x)))


def _moments_branch(long_df: DataFrame, keys: list[str], feats: list[Feature]) -> DataFrame:
    """Features that do not depend on the samples' order: one aggregate without a window or a sort."""
    x = F.col("x")
    bands = [F.count_if((F.lit(True) if lo is None else x >= lo) & (F.lit(True) if hi is None else x < hi)).alias(name) for lo, hi, name in BANDS]
    agg = long_df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), _mean(x).alias("mean"), F.min(x).alias("min"), F.max(x).alias("max"), F.var_pop(x).alias("_m2"),
        F.skewness(x).alias("_g1"), F.kurtosis(x).alias("_g2"), F.sum(x * x).alias("abs_energy"), *bands,
    )
    m2 = F.col("_m2")
    third, fourth = F.col("_g1") * F.pow(m2, 1.5), (F.col("_g2") + 3.0) * m2 * m2
    agg = agg.withColumns({"_m3": F.when(m2 > 0, third).otherwise(0.0), "_m4": F.when(m2 > 0, fourth).otherwise(0.0)})
    return agg.select(*keys, F.col("_n").cast("bigint").alias("n"), *_finish_ordered({f.name for f in feats}))


def _ordered_branch(long_df: DataFrame, keys: list[str], feats: list[Feature], with_target: bool = False) -> DataFrame:
    names = {f.name for f in feats}
    w = Window.partitionBy(*keys).orderBy("i")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = F.col("x")
    mu = F.col("_mu")

    cols = [*keys, "i", "x", F.count(F.lit(1)).over(whole).alias("_n"), _mean(x, lambda c: c.over(whole)).alias("_mu")]
    if with_target:
        cols.append("_label")
    cols += [F.min(x).over(whole).alias("_lo"), F.max(x).over(whole).alias("_hi")]
    cols += [F.lead(x, lag).over(w).alias(_lead_name(lag)) for lag in _needed_leads(names)]
    windowed = long_df.select(*cols)
    # The running break index compares with the mean, itself a window value, so it is a second
    # window pass over the same partitioning and order: no new exchange or sort is planned.
    breaks = []
    if "long_strk_above_mean" in names:
        breaks.append(F.max(F.when(x <= mu, F.col("i"))).over(running).alias("_brk_up"))
    if "long_strk_below_mean" in names:
        breaks.append(F.max(F.when(x >= mu, F.col("i"))).over(running).alias("_brk_dn"))
    if breaks:
        windowed = windowed.select("*", *breaks)

    d = F.col("x") - mu
    nd = F.col("_n").cast("double")
    aggs: dict[str, Column] = {
        "_n": F.first("_n"),
        "mean": F.first(mu),
        "max": F.max(x),
        "min": F.min(x),
        "_m2": F.avg(d * d),
        "_m3": F.avg(d * d * d),
        "_m4": F.avg(d * d * d * d),
        "abs_energy": F.sum(x * x),
        "count_above_mean": F.count_if(x > mu),
        "count_below_mean": F.count_if(x < mu),
        "_first": F.min_by(x, F.col("i")),
        "_last": F.max_by(x, F.col("i")),
        "_fmin": F.min(F.when(x == F.col("_lo"), F.col("i"))),
        "_lmin": F.max(F.when(x == F.col("_lo"), F.col("i"))),
        "_fmax": F.min(F.when(x == F.col("_hi"), F.col("i"))),
        "_lmax": F.max(F.when(x == F.col("_hi"), F.col("i"))),
    }
    for lo, hi, name in BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (x >= F.lit(float(lo)))
        if hi is not None:
            cond = cond & (x < F.lit(float(hi)))
        aggs[name] = F.count_if(cond)
    if 1 in _needed_leads(names):
        x1 = F.col(_lead_name(1))
        aggs["_abs_sum"] = F.sum(F.abs(x1 - x))
        aggs["_sq_sum"] = F.sum((x1 - x) * (x1 - x))
        aggs["num_crossing_0"] = F.count_if(x1.isNotNull() & ((x > 0) != (x1 > 0)))
    for name in names:
        if name.startswith("time_rev_asym_stat_"):
            lag = int(name.rsplit("_", 1)[1])
            a, b = F.col(_lead_name(lag)), F.col(_lead_name(2 * lag))
            aggs[f"_tr{lag}"] = F.avg(b * b * a - a * x * x)
        elif name.startswith("autocorrelation_"):
            lag = int(name.rsplit("_", 1)[1])
            aggs[f"_ac{lag}"] = F.sum(d * (F.col(_lead_name(lag)) - mu))
        elif name.startswith("c3_"):
            lag = int(name.rsplit("_", 1)[1])
            aggs[f"_c3{lag}"] = F.avg(x * F.col(_lead_name(lag)) * F.col(_lead_name(2 * lag)))
    for k in FOURIER_BINS:
        if names & {f"fft_{k}_real", f"fft_{k}_imag", f"fft_{k}_angle"}:
            t = F.lit(2.0 * math.pi * k) * F.col("i").cast("double") / nd
            aggs[f"_re{k}"] = F.sum(x * F.cos(t))
            aggs[f"_im{k}"] = -F.sum(x * F.sin(t))
    if "long_strk_above_mean" in names:
        aggs["long_strk_above_mean"] = F.max(F.when(x > mu, F.col("i") - F.coalesce(F.col("_brk_up"), F.lit(-1))))
    if "long_strk_below_mean" in names:
        aggs["long_strk_below_mean"] = F.max(F.when(x < mu, F.col("i") - F.coalesce(F.col("_brk_dn"), F.lit(-1))))

    if with_target:
        aggs["target"] = F.max_by(F.col("_label"), F.col("i"))
    agg = windowed.groupBy(*keys).agg(*[c.alias(k) for k, c in aggs.items()])
    target = ["target"] if with_target else []
    return agg.select(*keys, F.col("_n").cast("bigint").alias("n"), *target, *_finish_ordered(names))


def _finish_ordered(names: set[str]) -> list[Column]:
    n = F.col("_n").cast("double")
    m2, m3, m4 = F.col("_m2"), F.col("_m3"), F.col("_m4")
    std = F.sqrt(m2)
    out: dict[str, Column] = {
        "mean": F.col("mean"),
        "max": F.col("max"),
        "min": F.col("min"),
        "std": std,
        "var": m2,
        "ptp": F.col("max") - F.col("min"),
        "skew": F.when(m2 > 0, safe_div(m3, F.pow(m2, 1.5))),
        "kurtosis": F.when(m2 > 0, safe_div(m4, m2 * m2) - 3.0),
        "kstat_1": F.col("mean"),
        "kstat_2": F.when(n >= 2, safe_div(n * m2, n - 1)),
        "kstat_3": F.when(n >= 3, safe_div(n * n * m3, (n - 1) * (n - 2))),
        "kstat_4": F.when(n >= 4, safe_div(n * n * ((n + 1) * m4 - 3 * (n - 1) * m2 * m2), (n - 1) * (n - 2) * (n - 3))),
        "moment_1": F.lit(0.0),
        "moment_2": m2,
        "moment_3": m3,
        "moment_4": m4,
        "abs_energy": F.col("abs_energy"),
        "count_above_mean": F.col("count_above_mean"),
        "count_below_mean": F.col("count_below_mean"),
        "var_larger_than_std_dev": (m2 > std).cast("bigint"),
        "first_loc_min": F.col("_fmin") / n,
        "first_loc_max": F.col("_fmax") / n,
        "last_loc_min": (F.col("_lmin") + 1) / n,
        "last_loc_max": (F.col("_lmax") + 1) / n,
    }
    for _, _, band in BANDS:
        out[band] = F.col(band)
    if "_abs_sum" in names or names & {"abs_sum_of_changes", "mean_abs_change", "cid_ce_0", "cid_ce_1", "num_crossing_0"}:
        abs_sum = F.coalesce(F.col("_abs_sum"), F.lit(0.0))
        cid0 = F.sqrt(F.coalesce(F.col("_sq_sum"), F.lit(0.0)))
        out["abs_sum_of_changes"] = abs_sum
        out["mean_abs_change"] = F.when(n > 1, safe_div(abs_sum, n - 1))
        out["cid_ce_0"] = cid0
        out["cid_ce_1"] = F.when(m2 > 0, safe_div(cid0, std)).otherwise(F.lit(0.0))
        out["num_crossing_0"] = F.col("num_crossing_0")
    out["mean_change"] = F.when(n > 1, safe_div(F.col("_last") - F.col("_first"), n - 1))
    for name in names:
        if name.startswith("time_rev_asym_stat_"):
            lag = int(name.rsplit("_", 1)[1])
            out[name] = F.coalesce(F.col(f"_tr{lag}"), F.lit(0.0))
        elif name.startswith("autocorrelation_"):
            lag = int(name.rsplit("_", 1)[1])
            out[name] = F.when((n > lag) & (m2 > AUTOCORRELATION_MIN_VARIANCE), safe_div(F.col(f"_ac{lag}"), (n - lag) * m2))
        elif name.startswith("c3_"):
            lag = int(name.rsplit("_", 1)[1])
            out[name] = F.coalesce(F.col(f"_c3{lag}"), F.lit(0.0))
    for k in FOURIER_BINS:
        defined = F.floor(n / 2) >= k
        re, im = plain_zero(F.col(f"_re{k}")), plain_zero(F.col(f"_im{k}"))
        if f"fft_{k}_real" in names:
            out[f"fft_{k}_real"] = F.when(defined, re)
        if f"fft_{k}_imag" in names:
            out[f"fft_{k}_imag"] = F.when(defined, im)
        if f"fft_{k}_angle" in names:
            angle = F.degrees(F.atan2(im, re))
            out[f"fft_{k}_angle"] = F.when(defined, F.when(angle == -180.0, 180.0).otherwise(angle))
    for side in ("above", "below"):
        name = f"long_strk_{side}_mean"
        if name in names:
            out[name] = F.coalesce(F.col(name), F.lit(0)).cast("bigint")
    return [c.alias(k) for k, c in out.items() if k in names]


def _histogram_branch(long_df: DataFrame, keys: list[str], feats: list[Feature]) -> DataFrame:
    """Exact percentiles, distinct ratio and binned entropy from per-segment value counts.

    One chain, no join: the (segment, value) counts get their cumulative rank with one window;
    every count row is then tagged once for the order statistics (``b = 0``) and once per
    requested bin count with its bin index; an aggregate at (segment, b, bin) level sums the bin
    counts and picks the values at the percentile ranks; a last aggregate per segment finishes
    percentiles, distinct ratio and entropies. The count table has one row per distinct value,
    a few thousand per segment, so the tagged rows stay small.
    """
    names = {f.name for f in feats}
    want_q = [q for q in PERCENTILES if f"percentile_{q}" in names]
    want_bins = [b for b in ENTROPY_BINS if f"binned_entropy_{b}" in names]
    hist = long_df.groupBy(*keys, "x").agg(F.count(F.lit(1)).alias("c"))
    wk = Window.partitionBy(*keys)
    wx = wk.orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.select(
        *keys,
        "x",
        "c",
        F.sum("c").over(wx).alias("_cum"),
        F.sum("c").over(wk).alias("_n"),
        F.min("x").over(wk).alias("_lo"),
        F.max("x").over(wk).alias("_hi"),
    )
    x = F.col("x")
    hist = with_bin_index(hist, "x", "_lo", "_hi", want_bins)
    tags = [F.struct(F.lit(0).alias("b"), F.lit(0).alias("j"))]
    tags += [F.struct(F.lit(b).alias("b"), F.col(f"_bin{b}").alias("j")) for b in want_bins]
    tagged = hist.select(*keys, "x", "c", "_cum", "_n", F.explode(F.array(*tags)).alias("_t")).select(
        *keys, "x", "c", "_cum", "_n", F.col("_t.b").alias("b"), F.col("_t.j").alias("j")
    )

    n = F.col("_n").cast("double")
    order_row = F.col("b") == 0
    hi_rank, lo_rank = F.col("_cum"), F.col("_cum") - F.col("c")
    level1 = [F.sum("c").alias("cnt"), F.first("_n").alias("_n"), F.count_if(order_row).alias("_distinct")]
    for q in want_q:
        r = (n - 1) * q / 100.0
        k0 = F.floor(r)
        k1 = F.least(k0 + 1, n - 1)
        level1.append(F.max(F.when(order_row & (lo_rank <= k0) & (k0 < hi_rank), x)).alias(f"_a{q}"))
        level1.append(F.max(F.when(order_row & (lo_rank <= k1) & (k1 < hi_rank), x)).alias(f"_b{q}"))
    bins = tagged.groupBy(*keys, "b", "j").agg(*level1)

    p = F.col("cnt") / n
    level2 = [F.first("_n").alias("_n"), F.sum("_distinct").alias("_distinct")]
    level2 += [F.max(f"_a{q}").alias(f"_a{q}") for q in want_q] + [F.max(f"_b{q}").alias(f"_b{q}") for q in want_q]
    level2 += [F.sum(F.when(F.col("b") == b, -p * F.log(p))).alias(f"_h{b}") for b in want_bins]
    seg = bins.groupBy(*keys).agg(*level2)

    n = F.col("_n").cast("double")
    finals = [*keys, F.col("_n").cast("bigint").alias("n")]
    for q in want_q:
        r = (n - 1) * q / 100.0
        a, b = F.col(f"_a{q}"), F.col(f"_b{q}")
        finals.append((a + (b - a) * (r - F.floor(r))).alias(f"percentile_{q}"))
    if "ratio_unique_values" in names:
        finals.append((F.col("_distinct") / n).alias("ratio_unique_values"))
    finals += [plain_zero(F.col(f"_h{b}")).alias(f"binned_entropy_{b}") for b in want_bins]
    return seg.select(*finals)


def with_bin_index(df: DataFrame, x: str, lo: str, hi: str, bins_list: list[int]) -> DataFrame:
    """Adds ``_bin<b>``: the equal-width bin of ``x`` on ``[lo, hi]`` for each b, as ``numpy.histogram`` assigns it.

    Edges are ``lo + j * (hi - lo) / b`` with the last edge exactly ``hi``; a value on an inner
    edge goes to the upper bin and ``hi`` to the last bin; a constant segment (``lo = hi``) has
    one bin. The float index is corrected against the edges so that rounding never moves a value
    across one. Each correction step is its own column, which keeps the expressions flat.
    """
    X, LO, HI = F.col(x), F.col(lo), F.col(hi)
    width = HI - LO
    out = df.select("*", *[
        F.least(F.floor(safe_div((X - LO) * F.lit(float(b)), width)).cast("int"), F.lit(b - 1)).alias(f"_bin{b}") for b in bins_list
    ])

    def edge(j: Column, b: int) -> Column:
        return LO + j.cast("double") * (width / F.lit(float(b)))

    out = out.select(*[c for c in out.columns if not c.startswith("_bin")], *[
        F.when(X < edge(F.col(f"_bin{b}"), b), F.col(f"_bin{b}") - 1).otherwise(F.col(f"_bin{b}")).alias(f"_bin{b}") for b in bins_list
    ])
    out = out.select(*[c for c in out.columns if not c.startswith("_bin")], *[
        F.when((F.col(f"_bin{b}") < b - 1) & (X >= edge(F.col(f"_bin{b}") + 1, b)), F.col(f"_bin{b}") + 1).otherwise(F.col(f"_bin{b}")).alias(f"_bin{b}")
        for b in bins_list
    ])
    return out.select(*[c for c in out.columns if not c.startswith("_bin")], *[
        F.when(HI > LO, F.col(f"_bin{b}")).otherwise(F.lit(0)).alias(f"_bin{b}") for b in bins_list
    ])


def _welch_branch(long_df: DataFrame, keys: list[str], feats: list[Feature]) -> DataFrame:
    """Welch density with frames of ``L = min(n, 256)``, hop ``L - L div 2``, Hann window, frame mean removed."""
    bins = [k for k in WELCH_BINS if f"spkt_welch_density_{k}" in {f.name for f in feats}]
    w = Window.partitionBy(*keys)
    rows = long_df.select(*keys, "i", "x", F.count(F.lit(1)).over(w).alias("_n"))
    L = F.least(F.col("_n"), F.lit(WELCH_FRAME))
    hop = L - F.floor(L / 2)
    frames = F.floor((F.col("_n") - L) / hop) + 1
    f1 = F.floor(F.col("i") / hop)
    framed = rows.select(*keys, "i", "x", "_n", L.alias("_L"), hop.alias("_hop"), frames.alias("_F"), F.explode(F.array(f1 - 1, f1)).alias("f"))
    start = F.col("f") * F.col("_hop")
    framed = framed.where((F.col("f") >= 0) & (F.col("f") < F.col("_F")) & (F.col("i") >= start) & (F.col("i") < start + F.col("_L")))
    j = (F.col("i") - start).cast("double")
    Ld = F.col("_L").cast("double")
    # The window and the per-bin weights depend on the position in the frame only; they are
    # computed once per row as columns, so each aggregate below only multiplies and adds.
    h = F.lit(0.5) - F.lit(0.5) * F.cos(F.lit(2 * math.pi) * j / Ld)
    weights = [h.alias("_h")]
    for k in bins:
        t = F.lit(2 * math.pi * k) * j / Ld
        weights += [(h * F.cos(t)).alias(f"_wc{k}"), (h * F.sin(t)).alias(f"_ws{k}")]
    framed = framed.select(*keys, "f", "_n", "_L", "x", *weights)
    x = F.col("x")
    aggs = [F.sum("x").alias("_sx"), F.sum(F.col("_h") * F.col("_h")).alias("_hh")]
    for k in bins:
        wc, ws = F.col(f"_wc{k}"), F.col(f"_ws{k}")
        aggs += [F.sum(x * wc).alias(f"_xc{k}"), F.sum(x * ws).alias(f"_xs{k}"), F.sum(wc).alias(f"_hc{k}"), F.sum(ws).alias(f"_hs{k}")]
    per_frame = framed.groupBy(*keys, "f", "_n", "_L").agg(*aggs)
    mean_f = F.col("_sx") / F.col("_L").cast("double")
    powers = []
    for k in bins:
        re = F.col(f"_xc{k}") - mean_f * F.col(f"_hc{k}")
        im = F.col(f"_xs{k}") - mean_f * F.col(f"_hs{k}")
        single = (F.lit(k) == 0) | ((F.col("_L") % 2 == 0) & (F.lit(k) * 2 == F.col("_L")))
        scale = F.when(single, F.lit(1.0)).otherwise(F.lit(2.0))
        powers.append((scale * safe_div(re * re + im * im, F.col("_hh"))).alias(f"_p{k}"))
    per_frame = per_frame.select(*keys, "_n", "_L", *powers)
    out = per_frame.groupBy(*keys).agg(F.first("_n").alias("_n"), F.first("_L").alias("_L"), *[F.avg(f"_p{k}").alias(f"_p{k}") for k in bins])
    return out.select(
        *keys,
        F.col("_n").cast("bigint").alias("n"),
        *[F.when(F.lit(k) <= F.floor(F.col("_L") / 2), F.col(f"_p{k}")).alias(f"spkt_welch_density_{k}") for k in bins],
    )


def _peaks_branch(long_df: DataFrame, keys: list[str], feats: list[Feature]) -> DataFrame:
    """Peaks of support s: samples strictly above every neighbour within s on both sides.

    For blocks of s samples, ``p`` is the running maximum from the block start and ``q`` the
    running maximum to the block end. The s neighbours left of i span at most two blocks, so
    their maximum is ``max(q[i-s], p[i-1])``; those on the right give ``max(q[i+1], p[i+s])``.
    """
    supports = [s for s in PEAK_SUPPORTS if f"num_peaks_{s}" in {f.name for f in feats}]
    w = Window.partitionBy(*keys).orderBy("i")
    cur = long_df.select(*keys, "i", "x", F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_n"))
    for s in supports:
        blk = f"_blk{s}"
        cur = cur.withColumn(blk, F.floor(F.col("i") / s))
        # The forward maximum is a prefix frame, which Spark extends row by row. Spark recomputes
        # a frame that ends at the block's last row for every row, so the backward maximum costs
        # about s/2 steps per row that way: cheaper than a second sort for short blocks, dearer
        # for long ones, which get the reversed order instead.
        ordered = Window.partitionBy(*keys, blk).orderBy("i")
        fwd = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        if s <= SHORT_BLOCK:
            bwd = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        else:
            bwd = Window.partitionBy(*keys, blk).orderBy(F.col("i").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cur = cur.select("*", F.max("x").over(fwd).alias(f"_p{s}"), F.max("x").over(bwd).alias(f"_q{s}")).drop(blk)
    cols = [*keys, "i", "x", "_n"]
    for s in supports:
        p, q = F.col(f"_p{s}"), F.col(f"_q{s}")
        left = F.greatest(F.lag(q, s).over(w), F.lag(p, 1).over(w))
        right = F.greatest(F.lead(q, 1).over(w), F.lead(p, s).over(w))
        cols += [left.alias(f"_l{s}"), right.alias(f"_r{s}")]
    nb = cur.select(*cols)
    aggs = [F.first("_n").alias("_n")]
    for s in supports:
        inside = (F.col("i") >= s) & (F.col("i") <= F.col("_n") - 1 - s)
        aggs.append(F.count_if(inside & (F.col("x") > F.col(f"_l{s}")) & (F.col("x") > F.col(f"_r{s}"))).alias(f"num_peaks_{s}"))
    return nb.groupBy(*keys).agg(*aggs).select(*keys, F.col("_n").cast("bigint").alias("n"), *[f"num_peaks_{s}" for s in supports])


_BRANCHES = {
    "ordered": _ordered_branch,
    "histogram": _histogram_branch,
    "welch": _welch_branch,
    "peaks": _peaks_branch,
    "moments": _moments_branch,
}


def _branch(f: Feature) -> str:
    """The counts around the mean need it beside each sample, which the ordered branch has."""
    return "ordered" if f.family == "sequence" or f.name in ("count_above_mean", "count_below_mean") else f.family


def in_one_pass(features: list[Feature]) -> bool:
    """Whether one pass over a segment's array beats the expressions: for more than two branches, and for
    peaks and Welch frames, which need several sorts, or every sample twice."""
    branches = {_branch(f) for f in features}
    return len(branches) > 2 or bool(branches & {"peaks", "welch"})


def extract_features(
    long_df: DataFrame, keys: list[str], names: list[str] | None = None, label: str | None = None, arrays: bool | None = None
) -> DataFrame:
    """One row per segment: keys, n, [target,] then the requested features (all 87 by default).

    ``long_df`` needs the key columns, ``i`` (0..n-1 within each segment) and ``x`` (finite doubles).
    With ``label`` set, ``target`` is that column's value at the segment's last sample (NULL kept),
    computed in the same aggregate as the ordered features. Only the branches that the requested
    features need are planned. Wide requests, and peaks and Welch densities, are computed from each
    segment's array in one pass; ``arrays`` forces or forbids that.
    """
    feats = resolve(names)
    if in_one_pass(feats) if arrays is None else arrays:
        return array_features(long_df, keys, feats, label=label)
    by_branch: dict[str, list[Feature]] = {}
    if label is not None:
        by_branch["ordered"] = []
    for f in feats:
        by_branch.setdefault(_branch(f), []).append(f)
    if not by_branch:
        by_branch["ordered"] = []
    src = long_df.select(*keys, "i", "x", *([F.col(label).alias("_label")] if label is not None else []))
    parts = []
    for b, fs in by_branch.items():
        if b == "ordered":
            parts.append(_ordered_branch(src, keys, fs, with_target=label is not None))
        else:
            parts.append(_BRANCHES[b](src.select(*keys, "i", "x"), keys, fs))
    first = parts[0]
    for other in parts[1:]:
        first = first.join(other.drop("n"), keys, "inner")
    target = [F.col("target").cast("double")] if label is not None else []
    return first.select(*keys, "n", *target, *[F.col(f.name).cast(f.dtype).alias(f.name) for f in feats])
