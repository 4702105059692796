"""The feature registry: every built-in feature column, its output type and the family that computes it.

Names, types and order come from this one list, so the feature table, the design matrix and
the learner can never disagree about which value sits in which place.

Families decide which part of the extraction plan computes a column:

- ``moments``: order-free aggregates over the ordered samples (one hash aggregate).
- ``sequence``: order-dependent aggregates that need lags and running frames (same aggregate).
- ``histogram``: percentiles, distinct ratio and binned entropy from the value histogram.
- ``welch``: Welch power spectral density from overlapping frames.
- ``peaks``: peak counts from block-wise running maxima.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Feature:
    name: str
    dtype: str  # "double" or "bigint"
    family: str


# Amplitude band edges for the ten range counts, in natural order; None stands for an infinite edge.
BAND_EDGES = [None, -4000, -3000, -2000, -1000, 0, 1000, 2000, 3000, 4000, None]

# Calculator parameters of the default feature set, in the order their columns appear.
PERCENTILES = [10, 20, 30, 40, 50, 60, 70, 80, 90]
TIME_REVERSAL_LAGS_ORDER = [10, 100, 1000]
AUTOCORRELATION_LAGS = [5, 10, 50, 100, 1000]
C3_LAGS = [5, 10, 100]
FOURIER_BINS = [1, 2, 3]
ENTROPY_BINS = [5, 10, 20, 50, 80, 100]
PEAK_SUPPORTS = [10, 50, 100, 500]
WELCH_BINS = [1, 10, 50, 100]
WELCH_FRAME = 256


def _band_name(lo, hi) -> str:
    def edge(v, inf):
        if v is None:
            return inf
        if v == 0:
            return "0"
        return ("m" if v < 0 else "p") + str(abs(v))

    return f"range_{edge(lo, 'minf')}_{edge(hi, 'pinf')}"


BANDS = [(BAND_EDGES[k], BAND_EDGES[k + 1], _band_name(BAND_EDGES[k], BAND_EDGES[k + 1])) for k in range(10)]


def _build() -> list[Feature]:
    d, b = "double", "bigint"
    out = [Feature(name, d, "moments") for name in ("mean", "max", "min", "std", "var", "ptp")]
    out += [Feature(f"percentile_{q}", d, "histogram") for q in PERCENTILES]
    out += [Feature("skew", d, "moments"), Feature("kurtosis", d, "moments")]
    out += [Feature(f"kstat_{k}", d, "moments") for k in range(1, 5)]
    out += [Feature(f"moment_{k}", d, "moments") for k in range(1, 5)]
    out += [
        Feature("abs_energy", d, "moments"),
        Feature("abs_sum_of_changes", d, "sequence"),
        Feature("count_above_mean", b, "moments"),
        Feature("count_below_mean", b, "moments"),
        Feature("mean_abs_change", d, "sequence"),
        Feature("mean_change", d, "sequence"),
        Feature("var_larger_than_std_dev", b, "moments"),
    ]
    out += [Feature(name, b, "moments") for _, _, name in BANDS]
    out += [Feature("ratio_unique_values", d, "histogram")]
    out += [Feature(n, d, "sequence") for n in ("first_loc_min", "first_loc_max", "last_loc_min", "last_loc_max")]
    out += [Feature(f"time_rev_asym_stat_{lag}", d, "sequence") for lag in TIME_REVERSAL_LAGS_ORDER]
    out += [Feature(f"autocorrelation_{lag}", d, "sequence") for lag in AUTOCORRELATION_LAGS]
    out += [Feature(f"c3_{lag}", d, "sequence") for lag in C3_LAGS]
    for k in FOURIER_BINS:
        out += [Feature(f"fft_{k}_{part}", d, "sequence") for part in ("real", "imag", "angle")]
    out += [Feature("long_strk_above_mean", b, "sequence"), Feature("long_strk_below_mean", b, "sequence")]
    out += [Feature("cid_ce_0", d, "sequence"), Feature("cid_ce_1", d, "sequence")]
    out += [Feature(f"binned_entropy_{bins}", d, "histogram") for bins in ENTROPY_BINS]
    out += [Feature("num_crossing_0", b, "sequence")]
    out += [Feature(f"num_peaks_{s}", b, "peaks") for s in PEAK_SUPPORTS]
    out += [Feature(f"spkt_welch_density_{k}", d, "welch") for k in WELCH_BINS]
    out += [Feature("time_rev_asym_stat_1", d, "sequence")]
    return out


FEATURES: list[Feature] = _build()
FEATURE_NAMES: list[str] = [f.name for f in FEATURES]
BY_NAME: dict[str, Feature] = {f.name: f for f in FEATURES}


def resolve(names: list[str] | None) -> list[Feature]:
    """The requested features in the requested order, each once; all 87 when ``names`` is None.

    Names match exactly, case included. Unknown names raise one error that lists all of them.
    """
    if names is None:
        return list(FEATURES)
    unknown = [n for n in names if n not in BY_NAME]
    if unknown:
        raise ValueError(f"unknown feature name(s): {', '.join(repr(n) for n in unknown)}")
    seen: list[str] = []
    for n in names:
        if n not in seen:
            seen.append(n)
    return [BY_NAME[n] for n in seen]
