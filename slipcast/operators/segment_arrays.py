"""All features of a segment from one sorted array.

The expressions in ``features`` read a segment's samples once for each family of calculators: the best
plan for a few features, as Spark prunes and spills them. With most of the 87 asked for, one pass in
NumPy is faster. Spark groups the samples by segment, which bounds the memory of a task, and hands every
segment over as an Arrow table; repeated deliveries of a sample are dropped and the samples sorted here,
so the plan has one shuffle and no window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from slipcast.functions.registry import (
    AUTOCORRELATION_LAGS, BANDS, C3_LAGS, ENTROPY_BINS, FOURIER_BINS, PEAK_SUPPORTS, PERCENTILES, TIME_REVERSAL_LAGS_ORDER, WELCH_BINS, WELCH_FRAME, Feature,
)

#: Autocorrelation is undefined below this variance.
LEAST_VARIANCE = 1e-8


def _moments(x: np.ndarray) -> dict:
    n, low, high = len(x), x.min(), x.max()
    mean = low if low == high else x.mean()
    d = x - mean
    square = d * d
    m2, m3, m4 = square.mean(), (square * d).mean(), (square * square).mean()
    varies = m2 > 0
    out = {
        "mean": mean, "max": high, "min": low, "std": m2**0.5, "var": m2, "ptp": high - low,
        "skew": m3 / m2**1.5 if varies else None, "kurtosis": m4 / m2**2 - 3 if varies else None,
        "kstat_1": mean, "kstat_2": n * m2 / (n - 1) if n > 1 else None, "kstat_3": n * n * m3 / ((n - 1) * (n - 2)) if n > 2 else None,
        "kstat_4": n * n * ((n + 1) * m4 - 3 * (n - 1) * m2 * m2) / ((n - 1) * (n - 2) * (n - 3)) if n > 3 else None,
        "moment_1": 0.0, "moment_2": m2, "moment_3": m3, "moment_4": m4, "abs_energy": x @ x,
        "count_above_mean": np.count_nonzero(x > mean), "count_below_mean": np.count_nonzero(x < mean), "var_larger_than_std_dev": int(m2 > m2**0.5),
    }
    edges = np.array([low_edge for low_edge, _, _ in BANDS[1:]], float)
    counts = np.bincount(np.searchsorted(edges, x, "right"), minlength=len(BANDS))
    return out | {name: count for (_, _, name), count in zip(BANDS, counts, strict=True)}


def _longest(inside: np.ndarray) -> int:
    """Length of the longest stretch of true values."""
    breaks = np.flatnonzero(~inside)
    return int(np.diff(breaks, prepend=-1, append=len(inside)).max()) - 1


def _sequence(x: np.ndarray) -> dict:
    n, low, high = len(x), x.min(), x.max()
    mean = low if low == high else x.mean()
    d, steps = x - mean, np.diff(x)
    m2 = (d * d).mean()
    change, length = np.abs(steps).sum(), (steps @ steps) ** 0.5
    lows, highs = np.flatnonzero(x == low), np.flatnonzero(x == high)
    out = {
        "abs_sum_of_changes": change, "mean_abs_change": change / (n - 1) if n > 1 else None, "mean_change": (x[-1] - x[0]) / (n - 1) if n > 1 else None,
        "first_loc_min": lows[0] / n, "first_loc_max": highs[0] / n, "last_loc_min": (lows[-1] + 1) / n, "last_loc_max": (highs[-1] + 1) / n,
        "cid_ce_0": length, "cid_ce_1": length / m2**0.5 if m2 > 0 else 0.0, "num_crossing_0": np.count_nonzero(np.diff(x > 0)),
        "long_strk_above_mean": _longest(x > mean), "long_strk_below_mean": _longest(x < mean),
    }
    for lag in (1, *TIME_REVERSAL_LAGS_ORDER):
        a, b, c = x[: -2 * lag], x[lag:-lag], x[2 * lag :]
        out[f"time_rev_asym_stat_{lag}"] = (c * c * b - b * a * a).mean() if n > 2 * lag else 0.0
    for lag in AUTOCORRELATION_LAGS:
        out[f"autocorrelation_{lag}"] = d[:-lag] @ d[lag:] / ((n - lag) * m2) if n > lag and m2 > LEAST_VARIANCE else None
    for lag in C3_LAGS:
        out[f"c3_{lag}"] = (x[: -2 * lag] * x[lag:-lag] * x[2 * lag :]).mean() if n > 2 * lag else 0.0
    waves = np.fft.rfft(x)
    for k in FOURIER_BINS:
        # Adding 0.0 turns -0.0 into 0.0, whose angle is another.
        re, im = (waves[k].real + 0.0, waves[k].imag + 0.0) if k <= n // 2 else (None, None)
        out |= {f"fft_{k}_real": re, f"fft_{k}_imag": im, f"fft_{k}_angle": None if re is None else np.degrees(np.arctan2(im, re))}
    return out


def _histogram(x: np.ndarray) -> dict:
    values, counts = np.unique(x, return_counts=True)
    n, upto = len(x), np.cumsum(counts)
    out = {"ratio_unique_values": len(values) / n}
    for q in PERCENTILES:
        rank = (n - 1) * q / 100
        low, high = values[np.searchsorted(upto, [int(rank), min(int(rank) + 1, n - 1)], "right")]
        out[f"percentile_{q}"] = low + (high - low) * (rank - int(rank))
    for bins in ENTROPY_BINS:
        share = np.histogram(values, bins, weights=counts)[0] / n
        share = share[share > 0]
        out[f"binned_entropy_{bins}"] = 0.0 - share @ np.log(share)
    return out


def _welch(x: np.ndarray) -> dict:
    frame = min(len(x), WELCH_FRAME)
    j = np.arange(frame)
    hann = 0.5 - 0.5 * np.cos(2 * np.pi * j / frame)
    frames = sliding_window_view(x, frame)[:: frame - frame // 2]
    frames = (frames - frames.mean(1, keepdims=True)) * hann
    out = {}
    for k in WELCH_BINS:
        wave = np.exp(-2j * np.pi * k * j / frame)
        both = 1 if k in (0, frame / 2) else 2
        out[f"spkt_welch_density_{k}"] = both * (np.abs(frames @ wave) ** 2).mean() / (hann @ hann) if k <= frame // 2 and hann.any() else None
    return out


def _peaks(x: np.ndarray) -> dict:
    out, n, widest, width = {}, len(x), x, 1
    for s in sorted(PEAK_SUPPORTS):
        if n <= 2 * s:
            out[f"num_peaks_{s}"] = 0
            continue
        while 2 * width <= s:
            widest, width = np.maximum(widest[:-width], widest[width:]), 2 * width
        # The largest of s samples, from two overlapping spans.
        top = np.maximum(widest[: n - s + 1], widest[s - width :][: n - s + 1])
        inner = x[s : n - s]
        out[f"num_peaks_{s}"] = np.count_nonzero((inner > top[: n - 2 * s]) & (inner > top[s + 1 :]))
    return out


_FAMILIES = {"moments": _moments, "sequence": _sequence, "histogram": _histogram, "welch": _welch, "peaks": _peaks}


def output_schema(rows: DataFrame, keys: list[str], features: list[Feature], label: str | None) -> StructType:
    out = StructType([rows.schema[k] for k in keys]).add("n", "long")
    out = out.add("target", "double") if label else out
    for f in features:
        out = out.add(f.name, f.dtype.replace("bigint", "long"))
    return out


def segment_solver(out: StructType, keys: list[str], features: list[Feature], order: str, label: str | None):
    """A function from a segment's key and samples to its row of ``out``."""
    families = list(dict.fromkeys(f.family for f in features))
    names = out.names[:]
    kinds = [pa.int64() if f.dataType.typeName() == "long" else pa.float64() for f in out.fields[len(keys) :]]

    def solve(key: tuple, table: pa.Table) -> pa.Table:
        at, first = np.unique(table.column(order).to_numpy(), return_index=True)
        x = table.column("x").to_numpy()[first] + 0.0
        found = {"n": len(at)}
        if label:
            found["target"] = table.column(label)[int(first[-1])].as_py()
        for family in families:
            found |= _FAMILIES[family](x)
        values = [*(k.as_py() for k in key), *(found[name] for name in names[len(keys) :])]
        return pa.Table.from_arrays([pa.array([v], kind) for v, kind in zip(values, [*(k.type for k in key), *kinds], strict=True)], names=names)

    return solve


def array_features(rows: DataFrame, keys: list[str], features: list[Feature], order: str = "i", label: str | None = None) -> DataFrame:
    """Keys, n, [target,] and the features of every segment of ``rows`` (keys, ``order``, x and the label column).

    Rows that agree in the keys and ``order`` are copies and count once. ``target`` is the label of the last sample.
    """
    out = output_schema(rows, keys, features, label)
    return rows.select(*keys, order, "x", *([label] if label else [])).groupBy(*keys).applyInArrow(segment_solver(out, keys, features, order, label), out)
