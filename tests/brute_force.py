"""Plain NumPy definitions of the 87 features, written loop by loop for checking the Spark plans."""

from __future__ import annotations

import math

import numpy as np

from slipcast.functions.registry import BANDS


def features(x) -> dict:
    x = np.asarray(x, dtype=float)
    n = len(x)
    mu = x.mean()
    d = x - mu
    m2, m3, m4 = (d**2).mean(), (d**3).mean(), (d**4).mean()
    out = {"mean": mu, "max": x.max(), "min": x.min(), "std": math.sqrt(m2), "var": m2, "ptp": x.max() - x.min()}
    s = np.sort(x)
    for q in range(10, 100, 10):
        r = (n - 1) * q / 100
        lo = math.floor(r)
        hi = min(lo + 1, n - 1)
        out[f"percentile_{q}"] = s[lo] + (r - lo) * (s[hi] - s[lo])
    out["skew"] = m3 / m2**1.5 if m2 > 0 else None
    out["kurtosis"] = m4 / m2**2 - 3 if m2 > 0 else None
    out["kstat_1"] = mu
    out["kstat_2"] = n * m2 / (n - 1) if n >= 2 else None
    out["kstat_3"] = n * n * m3 / ((n - 1) * (n - 2)) if n >= 3 else None
    out["kstat_4"] = n * n * ((n + 1) * m4 - 3 * (n - 1) * m2 * m2) / ((n - 1) * (n - 2) * (n - 3)) if n >= 4 else None
    out.update({"moment_1": 0.0, "moment_2": m2, "moment_3": m3, "moment_4": m4})
    out["abs_energy"] = float((x * x).sum())
    steps = np.diff(x)
    out["abs_sum_of_changes"] = float(np.abs(steps).sum())
    out["count_above_mean"] = int((x > mu).sum())
    out["count_below_mean"] = int((x < mu).sum())
    out["mean_abs_change"] = float(np.abs(steps).mean()) if n > 1 else None
    out["mean_change"] = (x[-1] - x[0]) / (n - 1) if n > 1 else None
    out["var_larger_than_std_dev"] = int(m2 > math.sqrt(m2))
    for lo, hi, name in BANDS:
        lo_v = -math.inf if lo is None else lo
        hi_v = math.inf if hi is None else hi
        out[name] = int(((x >= lo_v) & (x < hi_v)).sum())
    out["ratio_unique_values"] = len(set((x + 0.0).tolist())) / n
    out["first_loc_min"] = int(np.argmin(x)) / n
    out["first_loc_max"] = int(np.argmax(x)) / n
    out["last_loc_min"] = (n - int(np.argmin(x[::-1]))) / n
    out["last_loc_max"] = (n - int(np.argmax(x[::-1]))) / n
    for lag in (10, 100, 1000):
        out[f"time_rev_asym_stat_{lag}"] = _trev(x, lag)
    for lag in (5, 10, 50, 100, 1000):
        if lag >= n or m2 <= 1e-8:
            out[f"autocorrelation_{lag}"] = None
        else:
            out[f"autocorrelation_{lag}"] = float(sum(d[i] * d[i + lag] for i in range(n - lag)) / ((n - lag) * m2))
    for lag in (5, 10, 100):
        terms = [x[i] * x[i + lag] * x[i + 2 * lag] for i in range(n - 2 * lag)]
        out[f"c3_{lag}"] = float(np.mean(terms)) if terms else 0.0
    for k in (1, 2, 3):
        if k > n // 2:
            re = im = ang = None
        else:
            t = 2 * math.pi * k * np.arange(n) / n
            re, im = float((x * np.cos(t)).sum()), float(-(x * np.sin(t)).sum())
            ang = math.degrees(math.atan2(im, re))
        out[f"fft_{k}_real"], out[f"fft_{k}_imag"], out[f"fft_{k}_angle"] = re, im, ang
    out["long_strk_above_mean"] = _longest(x > mu)
    out["long_strk_below_mean"] = _longest(x < mu)
    cid = math.sqrt(float((steps * steps).sum()))
    out["cid_ce_0"] = cid
    out["cid_ce_1"] = cid / math.sqrt(m2) if m2 > 0 else 0.0
    for b in (5, 10, 20, 50, 80, 100):
        out[f"binned_entropy_{b}"] = _entropy(x, b)
    out["num_crossing_0"] = int(sum((x[i] > 0) != (x[i + 1] > 0) for i in range(n - 1)))
    for s_ in (10, 50, 100, 500):
        out[f"num_peaks_{s_}"] = _peaks(x, s_)
    for k in (1, 10, 50, 100):
        out[f"spkt_welch_density_{k}"] = _welch(x, k)
    out["time_rev_asym_stat_1"] = _trev(x, 1)
    return out


def _trev(x, lag):
    n = len(x)
    if 2 * lag >= n:
        return 0.0
    return float(np.mean([x[i + 2 * lag] ** 2 * x[i + lag] - x[i + lag] * x[i] ** 2 for i in range(n - 2 * lag)]))


def _longest(flags):
    best = cur = 0
    for f in flags:
        cur = cur + 1 if f else 0
        best = max(best, cur)
    return best


def _entropy(x, bins):
    lo, hi = x.min(), x.max()
    if lo == hi:
        return 0.0
    counts, _ = np.histogram(x, bins=bins, range=(lo, hi))
    p = counts[counts > 0] / len(x)
    return float(-(p * np.log(p)).sum())


def _peaks(x, s):
    n = len(x)
    count = 0
    for i in range(s, n - s):
        neighbours = np.concatenate([x[i - s : i], x[i + 1 : i + s + 1]])
        if (x[i] > neighbours).all():
            count += 1
    return count


def _welch(x, k):
    n = len(x)
    L = min(n, 256)
    if k > L // 2:
        return None
    hop = L - L // 2
    j = np.arange(L)
    h = 0.5 - 0.5 * np.cos(2 * math.pi * j / L)
    powers = []
    for start in range(0, n - L + 1, hop):
        y = x[start : start + L]
        y = (y - y.mean()) * h
        a = (y * np.exp(-2j * math.pi * j * k / L)).sum()
        p = abs(a) ** 2 / (h * h).sum()
        if not (k == 0 or (L % 2 == 0 and 2 * k == L)):
            p *= 2
        powers.append(p)
    return float(np.mean(powers))
