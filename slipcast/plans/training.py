"""Training, tuning and scoring jobs: folds, boosted trees with early stopping, grid search, predictions.

The learner's input is small next to the signal (one row per segment of 150,000 samples), but
it is costly to compute, so each job writes the feature tables once to its run folder under the
cluster's shared folder and reads them back: later fits scan Parquet instead of re-running the
feature plan, and the written tables cut the lineage. Model fits are MLlib jobs; those of different
folds and grid settings run side by side.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import ceil

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipcast.functions.columns import is_finite
from slipcast.functions.registry import FEATURE_NAMES, resolve
from slipcast.ml import boosting, folds, importance, metrics
from slipcast.ml.boosting import BoostParams
from slipcast.ml.side_by_side import side_by_side
from slipcast.operators import probes, screening, segments
from slipcast.operators.segment_arrays import array_features
from slipcast.plans import signal
from slipcast.session import fresh_dir
from slipcast.sources import csv_files
from slipcast.sources.tables import read_table

KEYS = ["run_id", "seg"]
# The tuning grid: (tree depth, tree count) in the order that breaks ties.
GRID = [(3, 100), (3, 200), (6, 100), (6, 200)]
#: A small model for forecasts and for runs it has not seen.
SMALL_MODEL = BoostParams(max_trees=100, max_depth=3)
ENSEMBLE_FOLDS = 5
GRID_FOLDS = 2


@dataclass
class Workspace:
    """A run folder under the shared folder and the feature tables written into it."""

    root: str
    training: DataFrame
    probe: DataFrame | None = None


def prepare(
    spark: SparkSession, folder: str, with_probe: bool = False, purpose: str = "training", probe_size: int | None = signal.SIZE, size: int = signal.SIZE
) -> Workspace:
    """Writes the labelled training rows (segments of ``size``) and optionally the probe feature rows, and reads them back."""
    root = fresh_dir(spark, purpose)
    signal.segment_feature_job(spark, folder, size).where(F.col("target").isNotNull()).write.parquet(f"{root}/training_features")
    training = spark.read.parquet(f"{root}/training_features")
    probe = None
    if with_probe:
        signal.probe_feature_job(spark, folder, probe_size).write.parquet(f"{root}/probe_features")
        probe = spark.read.parquet(f"{root}/probe_features")
    return Workspace(root, training, probe)


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows of segments with a known target."""
    return signal.segment_feature_job(spark, folder).where(F.col("target").isNotNull())


def known_targets(spark: SparkSession, folder: str, size: int = signal.SIZE) -> DataFrame:
    """run_id, seg and target of the training segments."""
    return segments.last_labels(read_table(spark, folder, "acoustic_samples"), size).where(F.col("target").isNotNull())


def kfold_assignment(spark: SparkSession, folder: str, k: int = ENSEMBLE_FOLDS, seed: int = 42, size: int = signal.SIZE) -> DataFrame:
    """run_id, seg, fold: shuffled, seeded folds of near-equal size over the training segments."""
    root = fresh_dir(spark, "fold_targets")
    known_targets(spark, folder, size).write.parquet(root)
    targets = spark.read.parquet(root)
    return folds.kfold_assignment(targets.select(*KEYS), KEYS, k, seed)


def baseline_fold_mae(spark: SparkSession, folder: str, size: int = signal.SIZE) -> DataFrame:
    """Per fold and pooled MAE of the out-of-fold mean target; targets and folds are written and used for both steps."""
    root = fresh_dir(spark, "baseline_fold_mae")
    known_targets(spark, folder, size).write.parquet(f"{root}/targets")
    targets = spark.read.parquet(f"{root}/targets")
    folds.kfold_assignment(targets.select(*KEYS), KEYS, ENSEMBLE_FOLDS, 42).write.parquet(f"{root}/folds")
    return metrics.baseline_fold_mae(spark.read.parquet(f"{root}/folds").join(targets, KEYS))


@dataclass
class FoldModels:
    assignment: DataFrame
    fits: dict[int, boosting.FitResult]
    out_of_fold: DataFrame
    root: str


def train_folds(ws: Workspace, params: BoostParams = BoostParams(), k: int = ENSEMBLE_FOLDS, seed: int = 42, own: DataFrame | None = None) -> FoldModels:
    """Fits one early-stopped model per fold; writes folds, models and out-of-fold predictions.

    ``own`` (run_id, seg, fold) replaces the k shuffled folds; it must name every training segment once.
    """
    spark = ws.training.sparkSession
    assignment = folds.kfold_assignment(ws.training.select(*KEYS), KEYS, k, seed) if own is None else folds.own_folds(ws.training, own)
    assignment.write.parquet(f"{ws.root}/folds")
    assignment = spark.read.parquet(f"{ws.root}/folds")
    rows = ws.training.join(assignment, KEYS, "inner").cache()
    names = sorted(r.fold for r in assignment.select("fold").distinct().collect())

    def fit(f: int) -> boosting.FitResult:
        held = rows.where(F.col("fold") == f)
        result = boosting.fit_with_patience(rows.where(F.col("fold") != f), held, FEATURE_NAMES, "target", params)
        result.model.write().overwrite().save(f"{ws.root}/models/fold={f}")
        result.model.transform(held).select(*KEYS, F.col("fold").cast("bigint"), "target", "prediction").write.parquet(f"{ws.root}/out_of_fold/part={f}")
        return result

    rows.count()
    fits = side_by_side(spark, {f"fold {f}": partial(fit, f) for f in names})
    fits = dict(zip(names, fits.values(), strict=True))
    rows.unpersist()
    best = [(f, r.best_round, r.stopped_round) for f, r in fits.items()]
    spark.createDataFrame(best, "fold bigint, best_round bigint, stopped_round bigint").write.parquet(f"{ws.root}/best_rounds")
    return FoldModels(assignment, fits, spark.read.parquet(f"{ws.root}/out_of_fold").drop("part"), ws.root)


def out_of_fold_predictions(
    spark: SparkSession, folder: str, size: int = signal.SIZE, params: BoostParams = BoostParams(), own: DataFrame | None = None
) -> DataFrame:
    """run_id, seg, fold, target, prediction: each training segment scored by the model that never saw it, with shuffled or the caller's ``own`` folds."""
    return train_folds(prepare(spark, folder, purpose="out_of_fold", size=size), params, own=own).out_of_fold


def learning_curve(spark: SparkSession, folder: str, size: int = signal.SIZE, params: BoostParams = BoostParams()) -> DataFrame:
    """fold, round, train_mae, valid_mae after every boosting round up to each fold's stop."""
    trained = train_folds(prepare(spark, folder, purpose="learning_curve", size=size), params)
    rows = [
        (f, r + 1, float(fit.train_curve[r]), float(fit.valid_curve[r]))
        for f, fit in trained.fits.items()
        for r in range(fit.stopped_round)
    ]
    return spark.createDataFrame(rows, "fold bigint, round bigint, train_mae double, valid_mae double")


def kfold_ensemble_job(
    spark: SparkSession, folder: str, output_csv: str | None = None, size: int = signal.SIZE, params: BoostParams = BoostParams(), own: DataFrame | None = None
) -> DataFrame:
    """The main job: features, five early-stopped fold models, held-out error, averaged probe predictions.

    Writes under the run folder: training and probe feature tables, folds, fold models, best
    rounds, out-of-fold predictions, fold and pooled MAE/RMSE, and the prediction CSV
    (``output_csv`` or ``<run folder>/submission.csv``). Returns seg_name, time_to_failure in
    manifest order. ``size`` is the training segment length; probe windows stay 150,000. ``own`` are the
    caller's folds, numbered from 0, in place of five shuffled ones.
    """
    ws = prepare(spark, folder, with_probe=True, purpose="kfold_ensemble", size=size)
    trained = train_folds(ws, params, own=own)
    metrics.fold_error_metrics(trained.out_of_fold).write.parquet(f"{ws.root}/fold_metrics")
    parts = []
    for f, fit in trained.fits.items():
        parts.append(fit.model.transform(ws.probe).select(F.lit(f).cast("bigint").alias("fold"), "seg_name", "prediction"))
    preds = parts[0]
    for p in parts[1:]:
        preds = preds.unionByName(p)
    preds.write.parquet(f"{ws.root}/probe_predictions")
    manifest = probes.read_manifest(spark, folder)
    final = metrics.ensemble_average(spark.read.parquet(f"{ws.root}/probe_predictions"), manifest, len(trained.fits))
    export_predictions(final, manifest, output_csv or f"{ws.root}/submission.csv")
    return final


def export_predictions(predictions: DataFrame, manifest: DataFrame, path: str, value_col: str = "time_to_failure") -> DataFrame:
    """Writes the delivered CSV (header seg_name,time_to_failure; one line per manifest id, in order).

    A listed id without a prediction, or with several, is an error naming it; unlisted predictions are ignored.
    Returns the file read back as (line, seg_name, time_to_failure).
    """
    preds = predictions.select("seg_name", F.col(value_col).cast("double").alias("time_to_failure"))
    joined = manifest.join(preds, "seg_name", "left")
    missing = [r.seg_name for r in joined.where(F.col("time_to_failure").isNull()).select("seg_name").collect()]
    if missing:
        raise ValueError(f"no prediction for listed segment(s): {', '.join(missing)}")
    repeated = [r.seg_name for r in joined.groupBy("seg_name").count().where("count > 1").collect()]
    if repeated:
        raise ValueError(f"several predictions for listed segment(s): {', '.join(repeated)}")
    csv_files.write_single_csv(joined.select("ordinal", "seg_name", "time_to_failure"), path, order_by="ordinal")
    return csv_files.read_prediction_file(manifest.sparkSession, path)


def baseline_prediction_file(spark: SparkSession, folder: str, output_csv: str | None = None) -> DataFrame:
    """Every listed segment gets the mean training target over segments; also written as the delivered CSV."""
    targets = known_targets(spark, folder)
    mean = targets.agg(F.avg("target").alias("t"), F.count(F.lit(1)).alias("c")).first()
    if not mean["c"]:
        raise ValueError("no segment has a known target; the baseline is undefined")
    manifest = probes.read_manifest(spark, folder)
    out = manifest.orderBy("ordinal").select("seg_name", F.lit(float(mean["t"])).alias("time_to_failure"))
    export_predictions(out, manifest, output_csv or f"{fresh_dir(spark, 'baseline')}/submission.csv")
    return out


def _grid_scores(rows: DataFrame, params: BoostParams) -> list[tuple[int, int, float]]:
    """Mean RMSE over the two folds of ``rows`` (fold column 0/1) for every grid setting; all fits run side by side."""
    rmse = RegressionEvaluator(labelCol="target", predictionCol="prediction", metricName="rmse")

    def error(vectors: boosting.Vectors, f: int, depth: int, trees: int) -> float:
        return rmse.evaluate(vectors.fit(params, trees, depth).transform(rows.where(F.col("fold") == f)))

    with ExitStack() as held:
        vectors = [held.enter_context(boosting.Vectors(rows.where(F.col("fold") != f), FEATURE_NAMES, "target")) for f in range(GRID_FOLDS)]
        fits = {
            f"setting {i} (depth {depth}, {trees} trees) without fold {f}": partial(error, vectors[f], f, depth, trees)
            for i, (depth, trees) in enumerate(GRID) for f in range(GRID_FOLDS)
        }
        errors = list(side_by_side(rows.sparkSession, fits).values())
    return [(depth, trees, sum(errors[i * GRID_FOLDS : (i + 1) * GRID_FOLDS]) / GRID_FOLDS) for i, (depth, trees) in enumerate(GRID)]


def _choose(scores: list[tuple[int, int, float]]) -> int:
    return min(range(len(scores)), key=lambda k: (scores[k][2], k))


def _grid_table(spark: SparkSession, scores: list[tuple[int, int, float]]) -> DataFrame:
    chosen = _choose(scores)
    rows = [(d, t, float(r), k == chosen) for k, (d, t, r) in enumerate(scores)]
    return spark.createDataFrame(rows, "max_depth bigint, num_trees bigint, mean_rmse double, chosen boolean")


def grid_search_metrics(spark: SparkSession, folder: str, params: BoostParams = BoostParams(), size: int = signal.SIZE) -> DataFrame:
    """max_depth, num_trees, mean_rmse, chosen: two-fold cross-validated RMSE of the four settings."""
    ws = prepare(spark, folder, purpose="grid_search", size=size)
    folds.kfold_assignment(ws.training.select(*KEYS), KEYS, GRID_FOLDS, params.seed).write.parquet(f"{ws.root}/folds")
    rows = ws.training.join(spark.read.parquet(f"{ws.root}/folds"), KEYS, "inner").cache()
    return _grid_table(spark, _grid_scores(rows, params))


def grid_search_scoring_job(spark: SparkSession, folder: str, params: BoostParams = BoostParams(), model_path: str | None = None, size: int = signal.SIZE) -> DataFrame:
    """Tunes depth and tree count, refits the winner on all training rows, stores it, scores probes.

    Probe rows are whole listed segments. Writes the grid table and the refit model (to
    ``model_path`` or ``<run folder>/model``). Returns seg_name, prediction in manifest order.
    """
    ws = prepare(spark, folder, with_probe=True, purpose="grid_search_scoring", probe_size=None, size=size)
    folds.kfold_assignment(ws.training.select(*KEYS), KEYS, GRID_FOLDS, params.seed).write.parquet(f"{ws.root}/folds")
    rows = ws.training.join(spark.read.parquet(f"{ws.root}/folds"), KEYS, "inner").cache()
    scores = _grid_scores(rows, params)
    _grid_table(spark, scores).write.parquet(f"{ws.root}/grid_search_metrics")
    depth, n_trees, _ = scores[_choose(scores)]
    model = boosting.fit_fixed(ws.training, FEATURE_NAMES, "target", params, n_trees, depth)
    path = model_path or f"{ws.root}/model"
    model.write().overwrite().save(path)
    manifest = probes.read_manifest(spark, folder)
    scored = model.transform(ws.probe).select("seg_name", "prediction")
    return manifest.join(scored, "seg_name", "inner").orderBy("ordinal").select("seg_name", "prediction")


def holdout_rmse(spark: SparkSession, folder: str, params: BoostParams = BoostParams(), size: int = signal.SIZE) -> DataFrame:
    """segments, rmse, mae on fold 0 of five, with the setting chosen and fitted on folds 1 to 4 only."""
    ws = prepare(spark, folder, purpose="holdout", size=size)
    folds.kfold_assignment(ws.training.select(*KEYS), KEYS, ENSEMBLE_FOLDS, params.seed).write.parquet(f"{ws.root}/folds5")
    rows = ws.training.join(spark.read.parquet(f"{ws.root}/folds5"), KEYS, "inner")
    held = rows.where(F.col("fold") == 0).drop("fold")
    rest = rows.where(F.col("fold") != 0).drop("fold")
    folds.kfold_assignment(rest.select(*KEYS), KEYS, GRID_FOLDS, params.seed).write.parquet(f"{ws.root}/folds2")
    inner = rest.join(spark.read.parquet(f"{ws.root}/folds2"), KEYS, "inner").cache()
    scores = _grid_scores(inner, params)
    depth, n_trees, _ = scores[_choose(scores)]
    model = boosting.fit_fixed(rest, FEATURE_NAMES, "target", params, n_trees, depth)
    err = F.col("target") - F.col("prediction")
    return model.transform(held).agg(
        F.count(F.lit(1)).alias("segments"), F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae")
    )


def probe_scoring(spark: SparkSession, folder: str, model_path: str) -> DataFrame:
    """seg_name, prediction for every listed probe segment, from a stored model (never refit)."""
    model = PipelineModel.load(model_path)
    rows = signal.probe_feature_job(spark, folder, signal.SIZE)
    manifest = probes.read_manifest(spark, folder)
    scored = model.transform(rows).select("seg_name", "prediction")
    return manifest.join(scored, "seg_name", "inner").orderBy("ordinal").select("seg_name", "prediction")


def truncated_tree_predictions(spark: SparkSession, folder: str, model_path: str, trees: int) -> DataFrame:
    """seg_name, trees, prediction: listed probe segments scored with the stored model's first ``trees`` trees."""
    model = PipelineModel.load(model_path)
    rows = signal.probe_feature_job(spark, folder, signal.SIZE)
    scored = boosting.score_first_trees(model, rows, trees).select("seg_name", "prediction")
    manifest = probes.read_manifest(spark, folder)
    return manifest.join(scored, "seg_name", "inner").orderBy("ordinal").select(
        "seg_name", F.lit(int(trees)).cast("bigint").alias("trees"), "prediction"
    )


def feature_screening_job(spark: SparkSession, folder: str, size: int = signal.SIZE) -> DataFrame:
    """Per feature: how closely it follows the target, and how far its values shift from training to probe segments."""
    ws = prepare(spark, folder, with_probe=True, purpose="feature_screening", probe_size=size, size=size)
    return screening.screen_features(ws.training, ws.probe, FEATURE_NAMES)


def next_failure_forecast_job(spark: SparkSession, folder: str, size: int = signal.SIZE, params: BoostParams = SMALL_MODEL) -> DataFrame:
    """run_id, station, signal_seconds, seconds_to_failure, failure_at of every run whose newest segment has no label yet.

    A run that ``runs`` does not list, or lists without a usable sample rate, has no point in time.
    """
    root = fresh_dir(spark, "next_failure")
    signal.segment_feature_job(spark, folder, size).write.parquet(root)
    features = spark.read.parquet(root)
    known = features.where(F.col("target").isNotNull() & ~F.isnan("target"))
    if known.isEmpty():
        raise ValueError("no segment has a target to learn from")
    model = boosting.fit_fixed(known, FEATURE_NAMES, "target", params, params.max_trees)

    clean = read_table(spark, folder, "acoustic_samples").where(is_finite(F.col("acoustic_data")))
    newest = clean.groupBy("run_id").agg(F.max("sample_no").alias("last"), F.max_by("time_to_failure", "sample_no").alias("label"))
    open_runs = newest.where(F.col("label").isNull()).select("run_id", "last", F.floor(F.col("last") / F.lit(size)).cast("bigint").alias("seg"))
    forecast = model.transform(features.join(open_runs, KEYS)).select("run_id", "last", F.col("prediction").alias("seconds_to_failure"))

    rate = F.col("sample_rate_hz").cast("double")
    seconds = F.when(is_finite(rate) & (rate > 0), F.col("last") / rate)
    later = ((F.col("signal_seconds") + F.col("seconds_to_failure")) * 1e6).try_cast("bigint")
    at = F.timestamp_micros(F.try_add(F.unix_micros(F.col("started_at").cast("timestamp")), later))
    timed = forecast.join(read_table(spark, folder, "runs"), "run_id", "left").withColumn("signal_seconds", seconds)
    return timed.select("run_id", "station", "signal_seconds", "seconds_to_failure", at.alias("failure_at"))


def unseen_run_validation_job(
    spark: SparkSession, folder: str, size: int = signal.SIZE, k: int = 2, seed: int = 42, params: BoostParams = SMALL_MODEL
) -> DataFrame:
    """run_id, fold, segments, mae, baseline_mae: errors on runs that the model has not seen, and one pooled row without run_id.

    All segments of a run share a fold, so no neighbour of a predicted segment is learned from.
    """
    ws = prepare(spark, folder, purpose="unseen_runs", size=size)
    folds.kfold_assignment(ws.training.select("run_id").distinct(), ["run_id"], k, seed, "run").write.parquet(f"{ws.root}/folds")
    rows = ws.training.join(spark.read.parquet(f"{ws.root}/folds"), "run_id")

    def score(f: int) -> None:
        seen = rows.where(F.col("fold") != f)
        model = boosting.fit_fixed(seen, FEATURE_NAMES, "target", params, params.max_trees)
        constant = seen.agg(F.avg("target")).first()[0]
        held = model.transform(rows.where(F.col("fold") == f))
        errors = [F.abs(F.col("target") - p).alias(name) for name, p in (("error", F.col("prediction")), ("baseline", F.lit(constant)))]
        held.select("run_id", "fold", *errors).write.parquet(f"{ws.root}/errors/part={f}")

    side_by_side(spark, {f"fold {f}": partial(score, f) for f in range(k)})
    errors = spark.read.parquet(f"{ws.root}/errors")
    figures = [F.count(F.lit(1)).alias("segments"), F.avg("error").alias("mae"), F.avg("baseline").alias("baseline_mae")]
    pooled = errors.agg(*figures).select(F.lit(None).cast("bigint").alias("run_id"), F.lit(None).cast("bigint").alias("fold"), "*")
    return errors.groupBy("run_id", "fold").agg(*figures).unionByName(pooled)


def time_block_validation_job(
    spark: SparkSession, folder: str, size: int = signal.SIZE, k: int = ENSEMBLE_FOLDS, embargo: int = 1, own: DataFrame | None = None, params: BoostParams = SMALL_MODEL
) -> DataFrame:
    """fold, segments, train_segments, baseline_mae, mae: errors on whole stretches of time.

    Each run is cut into k stretches, or ``own`` (run_id, seg, fold) names the fold of every labelled
    segment. A fold's model does not learn from segments within ``embargo`` of the fold's own. A fold
    that leaves nothing to learn from has no errors.
    """
    ws = prepare(spark, folder, purpose="time_blocks", size=size)
    assignment = folds.time_blocks(ws.training, k) if own is None else folds.own_folds(ws.training, own)
    ws.training.join(assignment, KEYS).write.parquet(f"{ws.root}/assigned")
    assigned = spark.read.parquet(f"{ws.root}/assigned")
    folds.purged_training(assigned, embargo).write.parquet(f"{ws.root}/purged")
    purged = spark.read.parquet(f"{ws.root}/purged")
    sizes = {r.held_out: (r.n, r.mean) for r in purged.groupBy("held_out").agg(F.count(F.lit(1)).alias("n"), F.avg("target").alias("mean")).collect()}
    names = sorted(r.fold for r in assigned.select("fold").distinct().collect())

    def score(f: int) -> None:
        held, (n, mean) = assigned.where(F.col("fold") == f), sizes.get(f, (0, None))
        scored = held.withColumn("prediction", F.lit(None).cast("double"))
        if n:
            scored = boosting.fit_fixed(purged.where(F.col("held_out") == f), FEATURE_NAMES, "target", params, params.max_trees).transform(held)
        errors = [F.avg(F.abs(F.col("target") - p)).alias(name) for name, p in (("baseline_mae", F.lit(mean).cast("double")), ("mae", F.col("prediction")))]
        figures = scored.groupBy("fold").agg(F.count(F.lit(1)).alias("segments"), F.lit(n).cast("bigint").alias("train_segments"), *errors)
        figures.write.parquet(f"{ws.root}/errors/part={f}")

    side_by_side(spark, {f"fold {f}": partial(score, f) for f in names})
    return spark.read.parquet(f"{ws.root}/errors").drop("part")


def _small_fold_models(ws: Workspace, params: BoostParams, seed: int) -> tuple[DataFrame, dict[int, PipelineModel]]:
    """Training rows with their fold, and for each fold a model of the other four."""
    spark = ws.training.sparkSession
    folds.kfold_assignment(ws.training.select(*KEYS), KEYS, ENSEMBLE_FOLDS, seed).write.parquet(f"{ws.root}/folds")
    rows = ws.training.join(spark.read.parquet(f"{ws.root}/folds"), KEYS)
    fits = {
        f"fold {f}": partial(boosting.fit_fixed, rows.where(F.col("fold") != f), FEATURE_NAMES, "target", params, params.max_trees)
        for f in range(ENSEMBLE_FOLDS)
    }
    return rows, dict(enumerate(side_by_side(spark, fits).values()))


def prediction_interval_job(
    spark: SparkSession, folder: str, coverage: float = 0.9, params: BoostParams = SMALL_MODEL, size: int = signal.SIZE
) -> DataFrame:
    """seg_name, prediction, low, high: listed probe segments with a range that holds the true value in a share ``coverage`` of cases.

    The range is as wide on each side as the error that this share of held-out training segments stays
    within (the rank is corrected for their number). With too few of them, it is NULL.
    """
    if not 0 < coverage < 1:
        raise ValueError("coverage must lie between 0 and 1")
    ws = prepare(spark, folder, with_probe=True, purpose="prediction_interval", size=size)
    rows, models = _small_fold_models(ws, params, 42)
    for f, model in models.items():
        held = model.transform(rows.where(F.col("fold") == f))
        held.select(*KEYS, F.abs(F.col("target") - F.col("prediction")).alias("error")).write.parquet(f"{ws.root}/errors/part={f}")
        model.transform(ws.probe).select("seg_name", "prediction").write.parquet(f"{ws.root}/predictions/part={f}")
    errors = spark.read.parquet(f"{ws.root}/errors")
    n = errors.count()
    rank = ceil((n + 1) * Fraction(str(coverage)))
    margin = None
    if rank <= n:
        margin = folds.global_positions(errors.select("error", *KEYS), ["error", *KEYS], "rank").where(F.col("rank") == rank - 1).first()["error"]
    width = F.lit(margin).cast("double")
    means = spark.read.parquet(f"{ws.root}/predictions").groupBy("seg_name").agg(F.avg("prediction").alias("prediction"))
    listed = probes.read_manifest(spark, folder).join(means, "seg_name").orderBy("ordinal")
    return listed.select("seg_name", "prediction", (F.col("prediction") - width).alias("low"), (F.col("prediction") + width).alias("high"))


def feature_importance_job(spark: SparkSession, folder: str, seed: int = 42, params: BoostParams = SMALL_MODEL, size: int = signal.SIZE) -> DataFrame:
    """feature, mae, mae_increase: how much worse unseen segments are predicted once a feature's values are shuffled among them."""
    ws = prepare(spark, folder, purpose="feature_importance", size=size)
    rows, models = _small_fold_models(ws, params, seed)
    return importance.permutation_importance(rows, models, FEATURE_NAMES, KEYS, seed, f"{ws.root}/shuffled")


def csv_file_scoring_job(spark: SparkSession, path: str, model_path: str) -> DataFrame:
    """seg_name, n, prediction for a headed one-column signal CSV, or every one in a folder, from a stored model.

    ``n`` counts the finite samples. A file without any, or with a line that is no number, is an error
    that names the file.
    """
    features = array_features(csv_files.read_signal_files(spark, path), ["seg_name"], resolve(None))
    scored = PipelineModel.load(model_path).transform(features).select("seg_name", "n", "prediction")
    root = fresh_dir(spark, "file_scores")
    scored.write.parquet(root)
    scored = spark.read.parquet(root)
    empty = sorted(r.seg_name for r in csv_files.list_csv_stems(spark, path).join(scored, "seg_name", "left_anti").collect())
    if empty:
        raise ValueError(f"file(s) without samples: {', '.join(f'{name}.csv' for name in empty)}")
    return scored
