"""Plain SQL statements (DuckDB dialect) of what the signal jobs return, over views named after the tables.

They restate each job's definition in the most direct way, with no regard for scale, so that
tests can compare the Spark plans with an independent computation on small tables.
"""

from __future__ import annotations

# Clean samples numbered within segments of 150,000 (repeats once, non-finite values left out).
_LONG_FORM = """
WITH dedup AS (
  SELECT DISTINCT run_id, sample_no, acoustic_data, time_to_failure FROM acoustic_samples
), clean AS (
  SELECT run_id, sample_no, CASE WHEN acoustic_data = 0 THEN 0.0 ELSE acoustic_data END AS x,
         time_to_failure AS label
  FROM dedup
  WHERE acoustic_data IS NOT NULL AND NOT isnan(acoustic_data) AND NOT isinf(acoustic_data)
), lf AS (
  SELECT run_id, CAST(sample_no // 150000 AS BIGINT) AS seg,
         CAST(row_number() OVER (PARTITION BY run_id, sample_no // 150000 ORDER BY sample_no) - 1 AS BIGINT) AS i,
         sample_no, x, label
  FROM clean
), st AS (
  SELECT run_id, seg, COUNT(*) AS n, AVG(x) AS mu, MIN(x) AS lo, MAX(x) AS hi,
         AVG(x * x) - AVG(x) * AVG(x) AS m2_raw
  FROM lf GROUP BY run_id, seg
), cm AS (
  SELECT lf.run_id, lf.seg, st.n, st.mu, AVG(POWER(x - st.mu, 2)) AS m2, AVG(POWER(x - st.mu, 3)) AS m3,
         AVG(POWER(x - st.mu, 4)) AS m4
  FROM lf JOIN st USING (run_id, seg) GROUP BY lf.run_id, lf.seg, st.n, st.mu
)
"""

SEGMENT_LONG_FORM_SQL = _LONG_FORM + "SELECT run_id, seg, i, sample_no, x, label FROM lf"

BASIC_SEGMENT_STATS_SQL = _LONG_FORM + """
SELECT run_id, seg, CAST(COUNT(*) AS BIGINT) AS n, AVG(x) AS mean, MAX(x) AS max, MIN(x) AS min,
       STDDEV_POP(x) AS std, VAR_POP(x) AS var, MAX(x) - MIN(x) AS ptp
FROM lf GROUP BY run_id, seg
"""

SEGMENT_PERCENTILES_SQL = _LONG_FORM + """
SELECT run_id, seg, CAST(COUNT(*) AS BIGINT) AS n,
       quantile_cont(x, 0.1) AS percentile_10, quantile_cont(x, 0.2) AS percentile_20,
       quantile_cont(x, 0.3) AS percentile_30, quantile_cont(x, 0.4) AS percentile_40,
       quantile_cont(x, 0.5) AS percentile_50, quantile_cont(x, 0.6) AS percentile_60,
       quantile_cont(x, 0.7) AS percentile_70, quantile_cont(x, 0.8) AS percentile_80,
       quantile_cont(x, 0.9) AS percentile_90
FROM lf GROUP BY run_id, seg
"""

SKEW_KURTOSIS_SQL = _LONG_FORM + """
SELECT run_id, seg, CAST(n AS BIGINT) AS n,
       CASE WHEN m2 > 0 THEN m3 / POWER(m2, 1.5) END AS skew,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis
FROM cm
"""

KSTAT_FEATURES_SQL = _LONG_FORM + """
SELECT run_id, seg, CAST(n AS BIGINT) AS n, mu AS kstat_1,
       CASE WHEN n >= 2 THEN n * m2 / (n - 1) END AS kstat_2,
       CASE WHEN n >= 3 THEN CAST(n AS DOUBLE) * n * m3 / ((n - 1.0) * (n - 2.0)) END AS kstat_3,
       CASE WHEN n >= 4 THEN CAST(n AS DOUBLE) * n * ((n + 1.0) * m4 - 3.0 * (n - 1.0) * m2 * m2)
                             / ((n - 1.0) * (n - 2.0) * (n - 3.0)) END AS kstat_4
FROM cm
"""

CENTRAL_MOMENTS_SQL = _LONG_FORM + """
SELECT run_id, seg, CAST(n AS BIGINT) AS n, 0.0::DOUBLE AS moment_1, m2 AS moment_2, m3 AS moment_3, m4 AS moment_4
FROM cm
"""

ENERGY_AND_MEAN_COUNTS_SQL = _LONG_FORM + """
SELECT lf.run_id, lf.seg, CAST(COUNT(*) AS BIGINT) AS n, SUM(x * x) AS abs_energy,
       CAST(SUM(CASE WHEN x > cm.mu THEN 1 ELSE 0 END) AS BIGINT) AS count_above_mean,
       CAST(SUM(CASE WHEN x < cm.mu THEN 1 ELSE 0 END) AS BIGINT) AS count_below_mean,
       CAST(CASE WHEN ANY_VALUE(cm.m2) > SQRT(ANY_VALUE(cm.m2)) THEN 1 ELSE 0 END AS BIGINT) AS var_larger_than_std_dev
FROM lf JOIN cm USING (run_id, seg) GROUP BY lf.run_id, lf.seg
"""

AMPLITUDE_BAND_COUNTS_SQL = _LONG_FORM + """
SELECT run_id, seg, CAST(COUNT(*) AS BIGINT) AS n,
  CAST(SUM(CASE WHEN x < -4000 THEN 1 ELSE 0 END) AS BIGINT) AS range_minf_m4000,
  CAST(SUM(CASE WHEN x >= -4000 AND x < -3000 THEN 1 ELSE 0 END) AS BIGINT) AS range_m4000_m3000,
  CAST(SUM(CASE WHEN x >= -3000 AND x < -2000 THEN 1 ELSE 0 END) AS BIGINT) AS range_m3000_m2000,
  CAST(SUM(CASE WHEN x >= -2000 AND x < -1000 THEN 1 ELSE 0 END) AS BIGINT) AS range_m2000_m1000,
  CAST(SUM(CASE WHEN x >= -1000 AND x < 0 THEN 1 ELSE 0 END) AS BIGINT) AS range_m1000_0,
  CAST(SUM(CASE WHEN x >= 0 AND x < 1000 THEN 1 ELSE 0 END) AS BIGINT) AS range_0_p1000,
  CAST(SUM(CASE WHEN x >= 1000 AND x < 2000 THEN 1 ELSE 0 END) AS BIGINT) AS range_p1000_p2000,
  CAST(SUM(CASE WHEN x >= 2000 AND x < 3000 THEN 1 ELSE 0 END) AS BIGINT) AS range_p2000_p3000,
  CAST(SUM(CASE WHEN x >= 3000 AND x < 4000 THEN 1 ELSE 0 END) AS BIGINT) AS range_p3000_p4000,
  CAST(SUM(CASE WHEN x >= 4000 THEN 1 ELSE 0 END) AS BIGINT) AS range_p4000_pinf
FROM lf GROUP BY run_id, seg
"""

UNIQUE_VALUE_RATIO_SQL = _LONG_FORM + """
SELECT run_id, seg, CAST(COUNT(*) AS BIGINT) AS n, COUNT(DISTINCT x) / COUNT(*) AS ratio_unique_values
FROM lf GROUP BY run_id, seg
"""

_LEADS = """
, ld AS (
  SELECT lf.*, st.n, st.mu, st.lo, st.hi,
         LEAD(x, 1) OVER w AS x1, LEAD(x, 2) OVER w AS x2, LEAD(x, 5) OVER w AS x5, LEAD(x, 10) OVER w AS x10,
         LEAD(x, 20) OVER w AS x20, LEAD(x, 50) OVER w AS x50, LEAD(x, 100) OVER w AS x100,
         LEAD(x, 200) OVER w AS x200, LEAD(x, 1000) OVER w AS x1000, LEAD(x, 2000) OVER w AS x2000
  FROM lf JOIN st USING (run_id, seg)
  WINDOW w AS (PARTITION BY run_id, seg ORDER BY i)
)
"""

CHANGE_FEATURES_SQL = _LONG_FORM + _LEADS + """
SELECT run_id, seg, CAST(ANY_VALUE(n) AS BIGINT) AS n,
       COALESCE(SUM(ABS(x1 - x)), 0.0) AS abs_sum_of_changes,
       CASE WHEN ANY_VALUE(n) > 1 THEN SUM(ABS(x1 - x)) / (ANY_VALUE(n) - 1) END AS mean_abs_change,
       CASE WHEN ANY_VALUE(n) > 1 THEN (arg_max(x, i) - arg_min(x, i)) / (ANY_VALUE(n) - 1) END AS mean_change
FROM ld GROUP BY run_id, seg
"""

EXTREMUM_LOCATIONS_SQL = _LONG_FORM + _LEADS + """
SELECT run_id, seg, CAST(ANY_VALUE(n) AS BIGINT) AS n,
       MIN(CASE WHEN x = lo THEN i END) / ANY_VALUE(n) AS first_loc_min,
       MIN(CASE WHEN x = hi THEN i END) / ANY_VALUE(n) AS first_loc_max,
       (MAX(CASE WHEN x = lo THEN i END) + 1) / ANY_VALUE(n) AS last_loc_min,
       (MAX(CASE WHEN x = hi THEN i END) + 1) / ANY_VALUE(n) AS last_loc_max
FROM ld GROUP BY run_id, seg
"""

TIME_REVERSAL_ASYMMETRY_SQL = _LONG_FORM + _LEADS + """
SELECT run_id, seg, CAST(ANY_VALUE(n) AS BIGINT) AS n,
       COALESCE(AVG(x2 * x2 * x1 - x1 * x * x), 0.0) AS time_rev_asym_stat_1,
       COALESCE(AVG(x20 * x20 * x10 - x10 * x * x), 0.0) AS time_rev_asym_stat_10,
       COALESCE(AVG(x200 * x200 * x100 - x100 * x * x), 0.0) AS time_rev_asym_stat_100,
       COALESCE(AVG(x2000 * x2000 * x1000 - x1000 * x * x), 0.0) AS time_rev_asym_stat_1000
FROM ld GROUP BY run_id, seg
"""

AUTOCORRELATION_FEATURES_SQL = _LONG_FORM + _LEADS + """
, ac AS (
  SELECT ld.run_id, ld.seg, ANY_VALUE(ld.n) AS n, ANY_VALUE(cm.m2) AS m2,
         SUM((x - ld.mu) * (x5 - ld.mu)) AS s5, SUM((x - ld.mu) * (x10 - ld.mu)) AS s10,
         SUM((x - ld.mu) * (x50 - ld.mu)) AS s50, SUM((x - ld.mu) * (x100 - ld.mu)) AS s100,
         SUM((x - ld.mu) * (x1000 - ld.mu)) AS s1000
  FROM ld JOIN cm USING (run_id, seg) GROUP BY ld.run_id, ld.seg
)
SELECT run_id, seg, CAST(n AS BIGINT) AS n,
       CASE WHEN n > 5 AND m2 > 1e-8 THEN s5 / ((n - 5) * m2) END AS autocorrelation_5,
       CASE WHEN n > 10 AND m2 > 1e-8 THEN s10 / ((n - 10) * m2) END AS autocorrelation_10,
       CASE WHEN n > 50 AND m2 > 1e-8 THEN s50 / ((n - 50) * m2) END AS autocorrelation_50,
       CASE WHEN n > 100 AND m2 > 1e-8 THEN s100 / ((n - 100) * m2) END AS autocorrelation_100,
       CASE WHEN n > 1000 AND m2 > 1e-8 THEN s1000 / ((n - 1000) * m2) END AS autocorrelation_1000
FROM ac
"""

C3_NONLINEARITY_SQL = _LONG_FORM + _LEADS + """
SELECT run_id, seg, CAST(ANY_VALUE(n) AS BIGINT) AS n,
       COALESCE(AVG(x * x5 * x10), 0.0) AS c3_5,
       COALESCE(AVG(x * x10 * x20), 0.0) AS c3_10,
       COALESCE(AVG(x * x100 * x200), 0.0) AS c3_100
FROM ld GROUP BY run_id, seg
"""

LONGEST_STRIKES_SQL = _LONG_FORM + _LEADS + """
, runs_of AS (
  SELECT run_id, seg, n, i, SIGN(x - mu) AS side,
         i - row_number() OVER (PARTITION BY run_id, seg, SIGN(x - mu) ORDER BY i) AS island
  FROM ld
), lens AS (
  SELECT run_id, seg, side, island, COUNT(*) AS len FROM runs_of GROUP BY ALL
)
SELECT st.run_id, st.seg, CAST(st.n AS BIGINT) AS n,
       CAST(COALESCE((SELECT MAX(len) FROM lens WHERE lens.run_id = st.run_id AND lens.seg = st.seg AND side = 1), 0) AS BIGINT)
         AS long_strk_above_mean,
       CAST(COALESCE((SELECT MAX(len) FROM lens WHERE lens.run_id = st.run_id AND lens.seg = st.seg AND side = -1), 0) AS BIGINT)
         AS long_strk_below_mean
FROM st
"""

COMPLEXITY_ESTIMATE_SQL = _LONG_FORM + _LEADS + """
SELECT ld.run_id, ld.seg, CAST(ANY_VALUE(ld.n) AS BIGINT) AS n,
       SQRT(COALESCE(SUM((x1 - x) * (x1 - x)), 0.0)) AS cid_ce_0,
       CASE WHEN ANY_VALUE(cm.m2) > 0 THEN SQRT(COALESCE(SUM((x1 - x) * (x1 - x)), 0.0)) / SQRT(ANY_VALUE(cm.m2))
            ELSE 0.0 END AS cid_ce_1
FROM ld JOIN cm USING (run_id, seg) GROUP BY ld.run_id, ld.seg
"""

ZERO_CROSSINGS_SQL = _LONG_FORM + _LEADS + """
SELECT run_id, seg, CAST(ANY_VALUE(n) AS BIGINT) AS n,
       CAST(SUM(CASE WHEN x1 IS NOT NULL AND (x > 0) <> (x1 > 0) THEN 1 ELSE 0 END) AS BIGINT) AS num_crossing_0
FROM ld GROUP BY run_id, seg
"""

FOURIER_COEFFICIENTS_SQL = _LONG_FORM + _LEADS + """
, fs AS (
  SELECT run_id, seg, ANY_VALUE(n) AS n,
         SUM(x * COS(2 * PI() * 1 * i / n)) AS re1, -SUM(x * SIN(2 * PI() * 1 * i / n)) AS im1,
         SUM(x * COS(2 * PI() * 2 * i / n)) AS re2, -SUM(x * SIN(2 * PI() * 2 * i / n)) AS im2,
         SUM(x * COS(2 * PI() * 3 * i / n)) AS re3, -SUM(x * SIN(2 * PI() * 3 * i / n)) AS im3
  FROM ld GROUP BY run_id, seg
)
SELECT run_id, seg, CAST(n AS BIGINT) AS n,
  CASE WHEN n // 2 >= 1 THEN re1 END AS fft_1_real, CASE WHEN n // 2 >= 1 THEN im1 END AS fft_1_imag,
  CASE WHEN n // 2 >= 1 THEN DEGREES(ATAN2(im1, re1)) END AS fft_1_angle,
  CASE WHEN n // 2 >= 2 THEN re2 END AS fft_2_real, CASE WHEN n // 2 >= 2 THEN im2 END AS fft_2_imag,
  CASE WHEN n // 2 >= 2 THEN DEGREES(ATAN2(im2, re2)) END AS fft_2_angle,
  CASE WHEN n // 2 >= 3 THEN re3 END AS fft_3_real, CASE WHEN n // 2 >= 3 THEN im3 END AS fft_3_imag,
  CASE WHEN n // 2 >= 3 THEN DEGREES(ATAN2(im3, re3)) END AS fft_3_angle
FROM fs
"""

# Largest neighbour within 10, 50, 100 and 500 samples on each side, per sample.
_PEAK_NEIGHBOURS = """
, nb AS (
  SELECT run_id, seg, n, i, x,
    GREATEST(MAX(x) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING), MAX(x) OVER (w ROWS BETWEEN 1 FOLLOWING AND 10 FOLLOWING)) AS m10,
    GREATEST(MAX(x) OVER (w ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING), MAX(x) OVER (w ROWS BETWEEN 1 FOLLOWING AND 50 FOLLOWING)) AS m50,
    GREATEST(MAX(x) OVER (w ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING), MAX(x) OVER (w ROWS BETWEEN 1 FOLLOWING AND 100 FOLLOWING)) AS m100,
    GREATEST(MAX(x) OVER (w ROWS BETWEEN 500 PRECEDING AND 1 PRECEDING), MAX(x) OVER (w ROWS BETWEEN 1 FOLLOWING AND 500 FOLLOWING)) AS m500
  FROM ld WINDOW w AS (PARTITION BY run_id, seg ORDER BY i)
)
"""

PEAK_COUNTS_SQL = _LONG_FORM + _LEADS + _PEAK_NEIGHBOURS + """
SELECT run_id, seg, CAST(ANY_VALUE(n) AS BIGINT) AS n,
  CAST(SUM(CASE WHEN i >= 10 AND i <= n - 11 AND x > m10 THEN 1 ELSE 0 END) AS BIGINT) AS num_peaks_10,
  CAST(SUM(CASE WHEN i >= 50 AND i <= n - 51 AND x > m50 THEN 1 ELSE 0 END) AS BIGINT) AS num_peaks_50,
  CAST(SUM(CASE WHEN i >= 100 AND i <= n - 101 AND x > m100 THEN 1 ELSE 0 END) AS BIGINT) AS num_peaks_100,
  CAST(SUM(CASE WHEN i >= 500 AND i <= n - 501 AND x > m500 THEN 1 ELSE 0 END) AS BIGINT) AS num_peaks_500
FROM nb GROUP BY run_id, seg
"""

SEGMENT_TARGETS_SQL = _LONG_FORM + """
SELECT run_id, seg, CAST(COUNT(*) AS BIGINT) AS n, MIN(sample_no) AS first_sample_no, MAX(sample_no) AS last_sample_no,
       arg_max_null(label, sample_no) AS target
FROM lf GROUP BY run_id, seg
"""

RAW_SAMPLE_VALIDATION_SQL = """
SELECT DISTINCT run_id, sample_no,
       CASE WHEN acoustic_data IS NULL THEN 'null' WHEN isnan(acoustic_data) THEN 'nan' ELSE 'infinite' END AS reason,
       time_to_failure AS label, received_at
FROM acoustic_samples
WHERE acoustic_data IS NULL OR isnan(acoustic_data) OR isinf(acoustic_data)
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH c AS (SELECT run_id, sample_no, COUNT(*) AS c FROM acoustic_samples GROUP BY run_id, sample_no)
SELECT run_id, CAST(SUM(c) AS BIGINT) AS raw_rows, CAST(COUNT(*) AS BIGINT) AS distinct_samples,
       CAST(SUM(c) - COUNT(*) AS BIGINT) AS extra_rows,
       CAST(SUM(CASE WHEN c > 1 THEN 1 ELSE 0 END) AS BIGINT) AS repeated_samples, CAST(MAX(c) AS BIGINT) AS max_copies
FROM c GROUP BY run_id
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (SELECT DISTINCT run_id, sample_no, received_at FROM acoustic_samples),
s AS (
  SELECT run_id, sample_no, received_at,
         MIN(received_at) OVER (PARTITION BY run_id ORDER BY sample_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later
  FROM d
)
SELECT run_id, CAST(COUNT(*) AS BIGINT) AS samples,
       CAST(SUM(CASE WHEN later < received_at THEN 1 ELSE 0 END) AS BIGINT) AS late_samples,
       COALESCE(MAX(CASE WHEN later < received_at THEN (epoch_us(received_at) - epoch_us(later)) / 1e6 END), 0.0)
         AS max_delay_seconds
FROM s GROUP BY run_id
"""

RUN_REFERENCE_CHECK_SQL = """
WITH s AS (SELECT run_id, COUNT(*) AS c FROM acoustic_samples GROUP BY run_id)
SELECT s.run_id, 'unknown_run' AS status, CAST(s.c AS BIGINT) AS sample_rows
FROM s WHERE s.run_id NOT IN (SELECT run_id FROM runs)
UNION ALL
SELECT r.run_id, 'no_samples' AS status, CAST(0 AS BIGINT) AS sample_rows
FROM (SELECT DISTINCT run_id FROM runs) r WHERE r.run_id NOT IN (SELECT run_id FROM s)
"""

LABEL_CYCLE_SUMMARY_SQL = _LONG_FORM + """
, lab AS (
  SELECT run_id, sample_no, label,
         CASE WHEN LAG(label) OVER (PARTITION BY run_id ORDER BY sample_no) IS NULL
                OR label > LAG(label) OVER (PARTITION BY run_id ORDER BY sample_no) THEN 1 ELSE 0 END AS start
  FROM lf WHERE label IS NOT NULL
), cyc AS (
  SELECT *, SUM(start) OVER (PARTITION BY run_id ORDER BY sample_no ROWS UNBOUNDED PRECEDING) - 1 AS cycle FROM lab
)
SELECT run_id, CAST(cycle AS BIGINT) AS cycle, MIN(sample_no) AS first_sample_no, MAX(sample_no) AS last_sample_no,
       CAST(COUNT(*) AS BIGINT) AS samples, MAX(label) AS max_label, MIN(label) AS min_label
FROM cyc GROUP BY run_id, cycle
"""

RUN_SEGMENT_INVENTORY_SQL = """
WITH d AS (
  SELECT DISTINCT run_id, sample_no, acoustic_data, time_to_failure FROM acoustic_samples
), f AS (
  SELECT run_id, sample_no // 150000 AS seg,
         acoustic_data IS NOT NULL AND NOT isnan(acoustic_data) AND NOT isinf(acoustic_data) AS ok,
         time_to_failure IS NULL AS nolabel
  FROM d
), ps AS (
  SELECT run_id, seg, SUM(CASE WHEN ok THEN 1 ELSE 0 END) AS n, SUM(CASE WHEN ok THEN 0 ELSE 1 END) AS bad,
         SUM(CASE WHEN ok AND nolabel THEN 1 ELSE 0 END) AS unl
  FROM f GROUP BY run_id, seg
), raw AS (SELECT run_id, COUNT(*) AS raw_rows FROM acoustic_samples GROUP BY run_id)
SELECT ps.run_id, CAST(ANY_VALUE(raw.raw_rows) AS BIGINT) AS raw_rows, CAST(SUM(n) AS BIGINT) AS clean_samples,
       CAST(SUM(bad) AS BIGINT) AS left_out,
       CAST(SUM(CASE WHEN n > 0 THEN 1 ELSE 0 END) AS BIGINT) AS segments,
       CAST(SUM(CASE WHEN n = 150000 THEN 1 ELSE 0 END) AS BIGINT) AS full_segments,
       CAST(SUM(CASE WHEN n > 0 AND n < 150000 THEN 1 ELSE 0 END) AS BIGINT) AS partial_segments,
       CAST(COALESCE(arg_max(n, CASE WHEN n > 0 THEN seg END), 0) AS BIGINT) AS last_segment_n,
       CAST(SUM(unl) AS BIGINT) AS unlabelled
FROM ps JOIN raw USING (run_id) GROUP BY ps.run_id
"""

MANIFEST_COVERAGE_CHECK_SQL = """
SELECT seg_name, 'missing' AS status FROM manifest WHERE seg_name NOT IN (SELECT seg_name FROM probe_samples)
UNION ALL
SELECT DISTINCT seg_name, 'unlisted' AS status FROM probe_samples WHERE seg_name NOT IN (SELECT seg_name FROM manifest)
"""

SEGMENT_SAMPLE_ARRAYS_SQL = _LONG_FORM + """
SELECT run_id, seg, CAST(COUNT(*) AS BIGINT) AS n, list(x ORDER BY i) AS samples, arg_max_null(label, i) AS target
FROM lf GROUP BY run_id, seg
"""

# Equal-width bins on [min, max]: the float index, clipped to the last bin, then moved down when the
# value lies below its bin's lower edge and up when it reaches the next inner edge.
_ENTROPY_BINS = (5, 10, 20, 50, 80, 100)
_BIN_ROWS = "\nUNION ALL\n".join(
    f"""  SELECT run_id, seg, n, {b} AS b, x,
         LEAST(CAST(floor((x - lo) * {b} / (hi - lo)) AS BIGINT), {b - 1}) AS j0, lo, hi FROM vals WHERE hi > lo"""
    for b in _ENTROPY_BINS
)
BINNED_ENTROPY_FEATURES_SQL = _LONG_FORM + f"""
, vals AS (
  SELECT lf.run_id, lf.seg, st.n, lf.x, st.lo, st.hi FROM lf JOIN st USING (run_id, seg)
), raw_bins AS (
{_BIN_ROWS}
), down AS (
  SELECT *, CASE WHEN x < lo + j0 * ((hi - lo) / b) THEN j0 - 1 ELSE j0 END AS j1 FROM raw_bins
), up AS (
  SELECT *, CASE WHEN j1 < b - 1 AND x >= lo + (j1 + 1) * ((hi - lo) / b) THEN j1 + 1 ELSE j1 END AS j FROM down
), counts AS (
  SELECT run_id, seg, b, j, COUNT(*) / ANY_VALUE(n) AS p FROM up GROUP BY run_id, seg, b, j
), ent AS (
  SELECT run_id, seg, b, -SUM(p * ln(p)) AS h FROM counts GROUP BY run_id, seg, b
)
SELECT st.run_id, st.seg, CAST(st.n AS BIGINT) AS n,
""" + ",\n".join(
    f"       COALESCE((SELECT h + 0.0 FROM ent WHERE ent.run_id = st.run_id AND ent.seg = st.seg AND ent.b = {b}), 0.0) AS binned_entropy_{b}"
    for b in _ENTROPY_BINS
) + "\nFROM st\n"

# Welch density: half-overlapping frames of L = min(n, 256) samples, each mean-removed and
# Hann-weighted, power at bins 1, 10, 50 and 100 averaged over the complete frames.
_WELCH_FRAMES = """
, geo AS (
  SELECT run_id, seg, n, LEAST(n, 256) AS len, LEAST(n, 256) - LEAST(n, 256) // 2 AS hop FROM st
), fr AS (
  SELECT run_id, seg, n, len, hop, UNNEST(range(0, (n - len) // hop + 1)) AS f FROM geo
), fx AS (
  SELECT fr.run_id, fr.seg, fr.n, fr.len, fr.f, CAST(lf.i - fr.f * fr.hop AS DOUBLE) AS j, lf.x
  FROM fr JOIN lf ON lf.run_id = fr.run_id AND lf.seg = fr.seg AND lf.i >= fr.f * fr.hop AND lf.i < fr.f * fr.hop + fr.len
), fm AS (
  SELECT run_id, seg, f, AVG(x) AS m FROM fx GROUP BY run_id, seg, f
), fw AS (
  SELECT fx.*, fx.x - fm.m AS y, 0.5 - 0.5 * COS(2 * PI() * fx.j / fx.len) AS h FROM fx JOIN fm USING (run_id, seg, f)
), pw AS (
  SELECT run_id, seg, f, ANY_VALUE(n) AS n, ANY_VALUE(len) AS len, SUM(h * h) AS hh,
         SUM(y * h * COS(2 * PI() * 1 * j / len)) AS c1, SUM(y * h * SIN(2 * PI() * 1 * j / len)) AS s1,
         SUM(y * h * COS(2 * PI() * 10 * j / len)) AS c10, SUM(y * h * SIN(2 * PI() * 10 * j / len)) AS s10,
         SUM(y * h * COS(2 * PI() * 50 * j / len)) AS c50, SUM(y * h * SIN(2 * PI() * 50 * j / len)) AS s50,
         SUM(y * h * COS(2 * PI() * 100 * j / len)) AS c100, SUM(y * h * SIN(2 * PI() * 100 * j / len)) AS s100
  FROM fw GROUP BY run_id, seg, f
), dens AS (
  SELECT run_id, seg, ANY_VALUE(n) AS n, ANY_VALUE(len) AS len,
         AVG(CASE WHEN len % 2 = 0 AND 2 * 1 = len THEN 1 ELSE 2 END * (c1 * c1 + s1 * s1) / hh) AS p1,
         AVG(CASE WHEN len % 2 = 0 AND 2 * 10 = len THEN 1 ELSE 2 END * (c10 * c10 + s10 * s10) / hh) AS p10,
         AVG(CASE WHEN len % 2 = 0 AND 2 * 50 = len THEN 1 ELSE 2 END * (c50 * c50 + s50 * s50) / hh) AS p50,
         AVG(CASE WHEN len % 2 = 0 AND 2 * 100 = len THEN 1 ELSE 2 END * (c100 * c100 + s100 * s100) / hh) AS p100
  FROM pw GROUP BY run_id, seg
)
"""

WELCH_DENSITY_SQL = _LONG_FORM + _WELCH_FRAMES + """
SELECT run_id, seg, CAST(n AS BIGINT) AS n,
       CASE WHEN 1 <= len // 2 THEN p1 END AS spkt_welch_density_1,
       CASE WHEN 10 <= len // 2 THEN p10 END AS spkt_welch_density_10,
       CASE WHEN 50 <= len // 2 THEN p50 END AS spkt_welch_density_50,
       CASE WHEN 100 <= len // 2 THEN p100 END AS spkt_welch_density_100
FROM dens
"""

FEATURE_SUBSET_SELECTION_SQL = _LONG_FORM + _LEADS + _PEAK_NEIGHBOURS + _WELCH_FRAMES + """
, pk AS (
  SELECT run_id, seg, CAST(SUM(CASE WHEN i >= 500 AND i <= n - 501 AND x > m500 THEN 1 ELSE 0 END) AS BIGINT) AS num_peaks_500
  FROM nb GROUP BY run_id, seg
), ac AS (
  SELECT ld.run_id, ld.seg, SUM((x - ld.mu) * (x1000 - ld.mu)) AS s1000 FROM ld GROUP BY ld.run_id, ld.seg
), pc AS (
  SELECT run_id, seg, quantile_cont(x, 0.5) AS p50 FROM lf GROUP BY run_id, seg
)
SELECT cm.run_id, cm.seg, CAST(cm.n AS BIGINT) AS n, cm.mu AS mean, pc.p50 AS percentile_50,
       CASE WHEN cm.n > 1000 AND cm.m2 > 1e-8 THEN ac.s1000 / ((cm.n - 1000) * cm.m2) END AS autocorrelation_1000,
       pk.num_peaks_500,
       CASE WHEN 10 <= dens.len // 2 THEN dens.p10 END AS spkt_welch_density_10
FROM cm JOIN pc USING (run_id, seg) JOIN ac USING (run_id, seg) JOIN pk USING (run_id, seg) JOIN dens USING (run_id, seg)
"""

BASELINE_PREDICTION_FILE_SQL = _LONG_FORM + """
, tg AS (SELECT run_id, seg, arg_max_null(label, sample_no) AS target FROM lf GROUP BY run_id, seg)
SELECT seg_name, (SELECT AVG(target) FROM tg WHERE target IS NOT NULL) AS time_to_failure FROM manifest
"""

STATEMENTS: dict[str, str] = {
    "segment_long_form": SEGMENT_LONG_FORM_SQL,
    "basic_segment_stats": BASIC_SEGMENT_STATS_SQL,
    "segment_percentiles": SEGMENT_PERCENTILES_SQL,
    "skew_kurtosis": SKEW_KURTOSIS_SQL,
    "kstat_features": KSTAT_FEATURES_SQL,
    "central_moments": CENTRAL_MOMENTS_SQL,
    "energy_and_mean_counts": ENERGY_AND_MEAN_COUNTS_SQL,
    "amplitude_band_counts": AMPLITUDE_BAND_COUNTS_SQL,
    "unique_value_ratio": UNIQUE_VALUE_RATIO_SQL,
    "change_features": CHANGE_FEATURES_SQL,
    "extremum_locations": EXTREMUM_LOCATIONS_SQL,
    "time_reversal_asymmetry": TIME_REVERSAL_ASYMMETRY_SQL,
    "autocorrelation_features": AUTOCORRELATION_FEATURES_SQL,
    "c3_nonlinearity": C3_NONLINEARITY_SQL,
    "longest_strikes": LONGEST_STRIKES_SQL,
    "complexity_estimate": COMPLEXITY_ESTIMATE_SQL,
    "zero_crossings": ZERO_CROSSINGS_SQL,
    "fourier_coefficients": FOURIER_COEFFICIENTS_SQL,
    "peak_counts": PEAK_COUNTS_SQL,
    "segment_targets": SEGMENT_TARGETS_SQL,
    "segment_sample_arrays": SEGMENT_SAMPLE_ARRAYS_SQL,
    "binned_entropy_features": BINNED_ENTROPY_FEATURES_SQL,
    "welch_density": WELCH_DENSITY_SQL,
    "feature_subset_selection": FEATURE_SUBSET_SELECTION_SQL,
    "baseline_prediction_file": BASELINE_PREDICTION_FILE_SQL,
    "raw_sample_validation": RAW_SAMPLE_VALIDATION_SQL,
    "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "run_reference_check": RUN_REFERENCE_CHECK_SQL,
    "label_cycle_summary": LABEL_CYCLE_SUMMARY_SQL,
    "run_segment_inventory": RUN_SEGMENT_INVENTORY_SQL,
    "manifest_coverage_check": MANIFEST_COVERAGE_CHECK_SQL,
}
