"""Training jobs: split, preprocessing fitted on training rows, both learners, evaluation, bundles.

Label thresholds and the drift reference use all labelled events (test rows
included), as the label definition requires; preprocessing is fitted on the
training side only and fitted once before cross-validation. A query fits only
the learners it returns; fits are kept per session and input state.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.functions.scoring import sigmoid
from stormline.operators import metrics as M
from stormline.operators.boosting import BoostedParams, fit_boosted
from stormline.operators.drift import drift_reference
from stormline.operators.forest import batch_margin
from stormline.operators.preprocess import Preprocessor, fit_preprocessor, weight_column
from stormline.operators.scoring import score_with
from stormline.operators.split import stratified_folds, stratified_split, temporal_split
from stormline.operators.train import fit_logistic, logistic_probability
from stormline.operators.trees import Ensemble, node_table, with_shapley
from stormline.plans import datasets as D
from stormline.plans.request_queries import valid_requests
from stormline.session import materialize, memo, remembered, work_dir
from stormline.sources.bundle import Bundle, bundle_path, load_bundle, save_bundle
from stormline.sources.tables import read_table, table_path
from stormline.spec import DEFAULT_SPEC

LEARNERS = ("logistic", "boosted")
N_FOLDS = 5
QUALITY = ("roc_auc", "pr_auc", "brier")

log = logging.getLogger(__name__)


@dataclass
class TrainingData:
    """``train`` has fold, w_logistic and w_boosted; both sides have the model's inputs and the ``features`` vector."""

    preprocessor: Preprocessor
    train: DataFrame
    test: DataFrame


def training_data(split: DataFrame, seed: int = 42, n_folds: int = N_FOLDS) -> TrainingData:
    """Folds, preprocessing and class weights, all from the training side of a table with ``split``."""
    columns = ["event_id", "event_ts", "high_impact", *DEFAULT_SPEC.tracked]
    train = materialize(stratified_folds(split.where("split = 'train'").select(*columns), seed=seed, n_folds=n_folds), "training-folds")
    pre = fit_preprocessor(train)
    weights = {f"w_{name}": weight_column(train, name) for name in LEARNERS}
    features = pre.features_column().alias("features")
    return TrainingData(
        pre,
        materialize(train.select("*", features).withColumns(weights), "training-rows"),
        materialize(split.where("split = 'test'").select(*columns, features), "test-rows"),
    )


def shared_training_data(spark: SparkSession, tables_dir: str) -> TrainingData:
    def build() -> TrainingData:
        return training_data(materialize(stratified_split(D.labelled_features(spark, tables_dir)), "training-split"))

    return memo(spark, "training-data", [table_path(tables_dir, "outage_events")], build)


@dataclass
class Fitted:
    """A learner's model, its probabilities of the test rows, and with ``cv`` the held-out quality of its fold models."""

    name: str
    model: object
    test_scores: DataFrame
    cv: DataFrame | None


def fit(name: str, data: TrainingData, params: BoostedParams = BoostedParams(), n_folds: int = N_FOLDS) -> Fitted:
    """Fit one learner on all training rows and, in the same passes, once without each fold."""

    def probability(models: list, which: Column | None = None) -> Column:
        p = logistic_probability(models, which) if name == "logistic" else sigmoid(batch_margin(models, which))
        return p.alias("probability")

    if name == "logistic":
        model, fold_models = fit_logistic(data.train, "w_logistic", n_folds)
    else:
        model, fold_models = fit_boosted(data.train, data.preprocessor, "w_boosted", n_folds=n_folds, params=params)
    scores = materialize(data.test.select("event_id", "event_ts", "high_impact", probability([model])), f"test-scores-{name}")
    cv = None
    if n_folds:
        held_out = data.train.select("fold", "high_impact", probability(fold_models, F.col("fold")))
        cv = M.ranking_metrics(held_out, ["fold"]).agg(
            F.avg("roc_auc").alias("cv_roc_auc_mean"), F.stddev_pop("roc_auc").alias("cv_roc_auc_std"), F.count(F.lit(1)).cast("int").alias("n_folds")
        )
        cv = materialize(cv.select(F.lit(name).alias("model"), "*"), f"cv-{name}")
    return Fitted(name, model, scores, cv)


def shared_fit(spark: SparkSession, tables_dir: str, name: str, params: BoostedParams = BoostedParams(), n_folds: int = N_FOLDS) -> Fitted:
    """The learner fitted on the shared split; a fit with folds also serves callers that need none."""
    inputs = [table_path(tables_dir, "outage_events")]
    with_folds = remembered(spark, f"fit-{name}-{params}-{N_FOLDS}", inputs)
    return with_folds or memo(spark, f"fit-{name}-{params}-{n_folds}", inputs, lambda: fit(name, shared_training_data(spark, tables_dir), params, n_folds))


def quality_on_test(fitted: Fitted) -> DataFrame:
    quality = M.quality(fitted.test_scores).select(F.lit(fitted.name).alias("model"), *QUALITY)
    cv = F.lit(fitted.cv.first()["cv_roc_auc_mean"] if fitted.cv is not None else None)
    return quality.withColumn("cv_roc_auc", cv.cast("double"))


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test quality of the class-balanced logistic baseline, with its cross-validated ROC-AUC."""
    return quality_on_test(shared_fit(spark, tables_dir, "logistic"))


def train_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test quality of the boosted trees, with their cross-validated ROC-AUC."""
    return quality_on_test(shared_fit(spark, tables_dir, "boosted"))


def cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and spread of the held-out ROC-AUC of both learners over the folds."""
    logistic, boosted = (shared_fit(spark, tables_dir, name).cv for name in LEARNERS)
    return logistic.unionByName(boosted)


def temporal_validation(spark: SparkSession, tables_dir: str, cut_ts: str = "2014-01-01 00:00:00", params: BoostedParams = BoostedParams()) -> DataFrame:
    """Train both learners on the outages before ``cut_ts`` and measure them on each later year.

    A year with one class only has NULL ranking metrics.
    """
    data = training_data(materialize(temporal_split(D.labelled_features(spark, tables_dir), cut_ts), "temporal-split"))
    scores = None
    for name in LEARNERS:
        part = fit(name, data, params, n_folds=0).test_scores.select(F.lit(name).alias("model"), F.year("event_ts").alias("year"), "high_impact", "probability")
        scores = part if scores is None else scores.unionByName(part)
    q = M.quality(scores, ["model", "year"])
    n_positive = F.coalesce("n_positive", F.lit(0)).cast("bigint")
    both = (n_positive > 0) & (n_positive < F.col("n_rows"))
    return q.select("model", "year", "n_rows", n_positive.alias("n_positive"), *[F.when(both, F.col(c)).alias(c) for c in ("roc_auc", "pr_auc")], "brier")


# --- The training job --------------------------------------------------------------


@dataclass
class TrainingRun:
    version: str
    data: TrainingData
    model: Ensemble
    metrics: DataFrame  # model, roc_auc, pr_auc, brier, cv_roc_auc (4 decimals)
    cv_std: float | None
    calibration: DataFrame
    bundle_root: str


def new_version() -> str:
    """A version name no earlier run has: the UTC time of training."""
    return datetime.now(timezone.utc).strftime("%Y.%m%d.%H%M%S%f")


def run_training(spark: SparkSession, tables_dir: str, bundle_root: str | None = None, params: BoostedParams = BoostedParams(), n_folds: int = N_FOLDS) -> TrainingRun:
    """Label, split, fit preprocessing, train and evaluate both learners, check calibration, and store all of it.

    The bundle gets a new version and holds the drift reference and the
    attributions of the test rows. Done once per session, settings and input state.
    """

    def build() -> TrainingRun:
        version = new_version()
        data = shared_training_data(spark, tables_dir)
        fits = {name: shared_fit(spark, tables_dir, name, params, n_folds) for name in LEARNERS}
        table = quality_on_test(fits["logistic"]).unionByName(quality_on_test(fits["boosted"]))
        metrics = materialize(table.select("model", *[F.round(c, 4).alias(c) for c in (*QUALITY, "cv_roc_auc")]), "training-metrics")
        calibration = materialize(M.calibration_gap(M.calibration_bins(fits["boosted"].test_scores)), "training-calibration")
        gap = calibration.first()
        log.info("calibration gap of version %s: %s, acceptable: %s", version, gap["max_gap"], gap["acceptable"])
        trees = fits["boosted"].model
        model = Ensemble(version, trees.base_margin, trees.trees)
        bundle = Bundle(
            version,
            data.preprocessor,
            fits["logistic"].model,
            model,
            data.preprocessor.vocabulary_frame(spark),
            metrics,
            drift_reference(D.labelled_features(spark, tables_dir)),
            calibration,
        )
        root = bundle_root or work_dir(spark, "bundles")
        save_bundle(spark, root, bundle)
        cv = fits["boosted"].cv
        run = TrainingRun(version, data, model, metrics, None if cv is None else cv.first()["cv_roc_auc_std"], calibration, root)
        attribution_table(data, model).write.parquet(attributions_path(run))
        return run

    return memo(spark, f"training-run-{bundle_root}-{params}-{n_folds}", [table_path(tables_dir, "outage_events")], build)


def train_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training job's metrics table, one row per learner."""
    return run_training(spark, tables_dir).metrics


def save_bundle_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the saved bundle, rescore the test rows and compare with the stored test metrics."""
    run = run_training(spark, tables_dir)
    return reproduced_metrics(run.data.test, load_bundle(spark, run.bundle_root, run.version))


def reproduced_metrics(test: DataFrame, bundle: Bundle) -> DataFrame:
    """The stored test metrics of a bundle beside those that its loaded models give."""
    probabilities = {"logistic": logistic_probability([bundle.logistic]), "boosted": sigmoid(batch_margin([bundle.boosted]))}
    scored = None
    for name, p in probabilities.items():
        part = test.select(F.lit(name).alias("model"), "high_impact", p.alias("probability"))
        scored = part if scored is None else scored.unionByName(part)
    reloaded = M.quality(scored, ["model"]).select("model", *[F.round(c, 4).alias(f"reloaded_{c}") for c in QUALITY])
    same = F.lit(True)
    for c in QUALITY:
        same = same & F.col(c).eqNullSafe(F.col(f"reloaded_{c}"))
    return (
        bundle.metrics.select("model", *QUALITY)
        .join(reloaded, "model")
        .select(
            F.lit(bundle.version).alias("version"),
            "model",
            *QUALITY,
            *[f"reloaded_{c}" for c in QUALITY],
            same.alias("reproduced"),
            F.lit(len(bundle.preprocessor.feature_names())).alias("n_features"),
        )
    )


def stored_boosted_model(spark: SparkSession, tables_dir: str, params: BoostedParams = BoostedParams()) -> Bundle:
    """The boosted model alone, stored with its preprocessing under a new version and loaded back."""

    def build() -> tuple[str, str]:
        fitted = shared_fit(spark, tables_dir, "boosted", params, n_folds=0)
        version, root = new_version(), work_dir(spark, "bundles")
        model = Ensemble(version, fitted.model.base_margin, fitted.model.trees)
        pre = shared_training_data(spark, tables_dir).preprocessor
        save_bundle(spark, root, Bundle(version, pre, boosted=model, feature_names=pre.vocabulary_frame(spark)))
        return root, version

    return load_bundle(spark, *memo(spark, f"stored-boosted-{params}", [table_path(tables_dir, "outage_events")], build))


def serve_trained_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid request scored by the newly trained model, as loaded from its bundle."""
    scored = score_with(valid_requests(spark, tables_dir).drop("model_version"), stored_boosted_model(spark, tables_dir).boosted)
    return scored.select("request_id", "probability", "prediction", "risk_tier", "model_version")


def attribution_table(data: TrainingData, model: Ensemble) -> DataFrame:
    """One row per test event and model feature: the exact attribution of the boosted model's log-odds."""
    shap = with_shapley(data.test, model, keep=["event_id"])
    base = F.lit(model.base_value())
    margin = base + F.aggregate("shap", F.lit(0.0), lambda total, x: total + x["shap_value"])
    # a split on ``column=level`` reads the matrix column ``column_level``
    places = {feature.replace("=", "_", 1): i for i, feature in enumerate(model.features())}
    names = F.array(*[F.struct(F.lit(name).alias("feature"), F.lit(places.get(name, -1)).alias("place")) for name in data.preprocessor.feature_names()])
    # a feature without a split has no place in the array
    value = F.coalesce(F.get("shap", F.col("name.place"))["shap_value"], F.lit(0.0))
    rows = shap.select("event_id", "shap", margin.alias("margin"), F.explode(names).alias("name"))
    return rows.select("event_id", "name.feature", value.alias("shap_value"), base.alias("base_value"), "margin")


def attributions_path(run: TrainingRun) -> str:
    return os.path.join(bundle_path(run.bundle_root, run.version), "attributions")


def explain_trained_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The attribution table of the newly trained model's test rows, as written."""
    model = stored_boosted_model(spark, tables_dir).boosted
    return materialize(attribution_table(shared_training_data(spark, tables_dir), model), "trained-attributions")


# --- Promotion ----------------------------------------------------------------------


def register(run: TrainingRun, registry: DataFrame, nodes: DataFrame, promoted: bool, root: str) -> None:
    """Write the registry and its trees with the new version, as the active one if promoted.

    ``root`` then holds ``model_registry`` and ``model_nodes`` as every scoring job reads them.
    """
    spark = registry.sparkSession
    boosted = run.metrics.where("model = 'boosted'").first()
    values = {
        "version": run.version,
        "trained_ts": datetime.now(timezone.utc),
        "status": "active" if promoted else "candidate",
        "base_margin": run.model.base_margin,
        "n_trees": len(run.model.trees),
        "train_rows": run.data.train.count(),
        "test_roc_auc": boosted["roc_auc"],
        "test_pr_auc": boosted["pr_auc"],
        "test_brier": boosted["brier"],
        "cv_roc_auc_mean": boosted["cv_roc_auc"],
        "cv_roc_auc_std": run.cv_std,
        "max_calibration_gap": run.calibration.first()["max_gap"],
        "notes": "trained on the current events",
    }
    row = spark.createDataFrame([tuple(values.get(f.name) for f in registry.schema.fields)], registry.schema)
    retired = F.when(F.lit(promoted) & (F.col("status") == "active"), F.lit("retired")).otherwise(F.col("status"))
    # the trees first: a version in the registry always has its trees
    nodes.unionByName(node_table(spark, run.model), allowMissingColumns=True).write.mode("overwrite").parquet(table_path(root, "model_nodes"))
    registry.withColumn("status", retired).unionByName(row).write.mode("overwrite").parquet(table_path(root, "model_registry"))


def retrain_and_promote(spark: SparkSession, tables_dir: str, registry_root: str | None = None, params: BoostedParams = BoostedParams()) -> DataFrame:
    """Retrain on the current events; promote the new version only if its boosted test PR-AUC holds or beats the active one's.

    Either way the new version is registered with its trees; see ``register``.
    """
    registry, nodes = (read_table(spark, tables_dir, t) for t in ("model_registry", "model_nodes"))
    active = registry.where("status = 'active'").select("version", "test_pr_auc").first()
    run = run_training(spark, tables_dir, params=params)
    new_pr = run.metrics.where("model = 'boosted'").first()["pr_auc"]
    promoted = new_pr is not None and new_pr >= active["test_pr_auc"]
    register(run, registry, nodes, promoted, registry_root or work_dir(spark, "registry"))
    return spark.createDataFrame(
        [(run.version, new_pr, active["version"], active["test_pr_auc"], promoted)],
        "new_version string, new_pr_auc double, active_version string, active_pr_auc double, promoted boolean",
    )
