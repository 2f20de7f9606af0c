"""Queries over stored model versions: scoring, quality, calibration and explanations.

Each query takes (spark, tables_dir) and returns a DataFrame. The labelled
events are scored with the compiled trees of the registry's active version
unless stated otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormline.operators import metrics as M
from stormline.operators.ordered import exact_percentiles
from stormline.operators.scoring import score_with
from stormline.operators.trees import Ensemble, active_version, load_ensembles, margin_expr, mean_attributions, with_shapley
from stormline.plans import datasets as D
from stormline.session import materialize, shared_table
from stormline.sources.tables import read_table, table_path
from stormline.spec import OUTCOMES, PROXY_FEATURES


@dataclass
class Models:
    registry: DataFrame
    nodes: DataFrame
    ensembles: dict[str, Ensemble]
    active: str

    @property
    def active_model(self) -> Ensemble:
        return self.ensembles[self.active]


def load_models(spark: SparkSession, tables_dir: str, only_active: bool = False) -> Models:
    """The stored versions, or the active one alone where no other is scored with."""
    registry = read_table(spark, tables_dir, "model_registry")
    nodes = read_table(spark, tables_dir, "model_nodes")
    active = active_version(registry)
    return Models(registry, nodes, load_ensembles(registry, nodes, [active] if only_active else None), active)


def scored_events(spark: SparkSession, tables_dir: str, models: Models | None = None) -> DataFrame:
    """Labelled events with derived features, scored by the active version (written once per session)."""

    def build():
        m = models or load_models(spark, tables_dir, only_active=True)
        return score_with(D.labelled_features(spark, tables_dir), m.active_model), None

    inputs = [table_path(tables_dir, t) for t in ("outage_events", "model_registry", "model_nodes")]
    return shared_table(spark, "scored-events", inputs, build)[0]


def score_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_events(spark, tables_dir).select(
        "event_id", "probability", "prediction", "risk_tier", "model_version", "margin", "high_impact"
    )


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_events(spark, tables_dir).select("event_id", "nerc_region", "probability", "margin", "high_impact")


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.ranking_metrics(_scores(spark, tables_dir)).select("roc_auc", "n_positive", "n_negative")


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.ranking_metrics(_scores(spark, tables_dir)).select("pr_auc")


def brier_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.brier(_scores(spark, tables_dir))


def calibration_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.calibration_bins(_scores(spark, tables_dir))


def calibration_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.calibration_gap(calibration_bins(spark, tables_dir))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.threshold_sweep(_scores(spark, tables_dir))


def subgroup_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = M.quality(_scores(spark, tables_dir), ["nerc_region"])
    n_positive = F.coalesce("n_positive", F.lit(0)).cast("bigint")
    pr_auc = F.when((n_positive > 0) & (n_positive < F.col("n_rows")), F.col("pr_auc"))  # needs both classes
    return q.select("nerc_region", "n_rows", n_positive.alias("n_positive"), "roc_auc", pr_auc.alias("pr_auc"), "brier")


def version_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored version scored on the same labelled events.

    The labelled events are written once; each version then scores that table
    in its own projection (one compiled model per generated method) and the
    scores are stacked for one grouped pass of the metrics.
    """
    models = load_models(spark, tables_dir)
    events = D.labelled_features(spark, tables_dir)
    parts = [
        events.select("high_impact", F.lit(v).alias("version"), margin_expr(models.ensembles[v]).alias("margin"))
        for v in sorted(models.ensembles)
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    long = materialize(stacked.withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))), "version-scores")
    q = M.quality(long, ["version"])
    return q.select(
        "version",
        F.round("roc_auc", 4).alias("roc_auc"),
        F.round("pr_auc", 4).alias("pr_auc"),
        F.round("brier", 4).alias("brier"),
        "n_rows",
    )


def platt_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recalibrate the active model: one-feature logistic fit of the label on the margin."""
    from stormline.operators.train import fit_platt

    scored = _scores(spark, tables_dir)
    a, b = fit_platt(scored, "margin", "high_impact")
    recal = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(a) * F.col("margin") + F.lit(b))))
    return scored.agg(
        F.avg(F.pow(F.col("probability") - F.col("high_impact"), 2)).alias("brier_before"),
        F.avg(F.pow(recal - F.col("high_impact"), 2)).alias("brier_after"),
    ).select(F.lit(a).alias("a"), F.lit(b).alias("b"), "brier_before", "brier_after")


# --- Registry ---------------------------------------------------------------


def model_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    registry = read_table(spark, tables_dir, "model_registry")
    nodes = read_table(spark, tables_dir, "model_nodes")
    sizes = nodes.groupBy("version").agg(
        F.countDistinct("tree_id").alias("n_trees"), F.countDistinct("feature").alias("n_features")
    )
    return registry.drop("n_trees").join(sizes, "version", "left").select(
        "version",
        "status",
        "trained_ts",
        F.coalesce("n_trees", F.lit(0)).cast("bigint").alias("n_trees"),
        F.coalesce("n_features", F.lit(0)).cast("bigint").alias("n_features"),
        "test_roc_auc",
        "test_pr_auc",
        "test_brier",
        "cv_roc_auc_mean",
    )


def promotion_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each version against the one trained just before it (the registry is small and does not grow)."""
    registry = read_table(spark, tables_dir, "model_registry")
    w = Window.partitionBy().orderBy("trained_ts", "version")
    prev_version = F.lag("version").over(w)
    prev_pr = F.lag("test_pr_auc").over(w)
    return registry.select(
        "version",
        prev_version.alias("previous_version"),
        (F.col("test_pr_auc") - prev_pr).alias("pr_auc_change"),
        (F.col("test_pr_auc") >= prev_pr).alias("promote"),
    )


def acceptance_gates(spark: SparkSession, tables_dir: str) -> DataFrame:
    registry = read_table(spark, tables_dir, "model_registry")
    nodes = read_table(spark, tables_dir, "model_nodes")
    outcome_nodes = nodes.groupBy("version").agg(
        F.sum(F.when(F.col("feature").isin(*OUTCOMES), 1).otherwise(0)).alias("n_outcome")
    )
    r = registry.join(outcome_nodes, "version", "left").select(
        "version",
        F.coalesce("n_outcome", F.lit(0)).cast("double").alias("n_outcome"),
        "max_calibration_gap",
        "cv_roc_auc_std",
    )
    gates = F.array(
        F.struct(F.lit("no_outcome_feature").alias("gate"), F.col("n_outcome").alias("value"), (F.col("n_outcome") == 0).alias("passed")),
        F.struct(F.lit("calibration_gap").alias("gate"), F.col("max_calibration_gap").alias("value"), (F.col("max_calibration_gap") < 0.10).alias("passed")),
        F.struct(F.lit("cv_stability").alias("gate"), F.col("cv_roc_auc_std").alias("value"), (F.col("cv_roc_auc_std") < 0.05).alias("passed")),
    )
    per_gate = r.select("version", F.inline(gates))
    failed = per_gate.groupBy("version").agg(F.sum(F.when(F.col("passed"), 0).otherwise(1)).cast("double").alias("value"))
    overall = failed.select("version", F.lit("all").alias("gate"), "value", (F.col("value") == 0).alias("passed"))
    return per_gate.unionByName(overall)


# --- Attributions -------------------------------------------------------------


def attributions(spark: SparkSession, tables_dir: str, models: Models | None = None) -> DataFrame:
    """One row per labelled event and split feature of the active version."""
    models = models or load_models(spark, tables_dir)
    model = models.active_model
    scored = scored_events(spark, tables_dir, models)
    with_shap = with_shapley(scored, model, keep=["event_id", "margin"])
    table = with_shap.select(
        "event_id",
        F.inline("shap"),
        F.lit(model.base_value()).alias("base_value"),
        "margin",
    )
    return materialize(table, "attributions")


def shapley_attributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attributions(spark, tables_dir).select("event_id", "feature", "shap_value", "base_value", "margin")


def _ranked_importance(spark: SparkSession, tables_dir: str, models: Models) -> DataFrame:
    means = mean_attributions(scored_events(spark, tables_dir, models), models.active_model)
    # One row per model feature: the ranking table is as small as the model.
    w = Window.partitionBy().orderBy(F.desc("mean_abs_shap"), F.asc("feature"))
    return means.withColumn("rank", F.row_number().over(w))


def global_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranked = _ranked_importance(spark, tables_dir, load_models(spark, tables_dir, only_active=True))
    return ranked.where(F.col("rank") <= 10).select(F.col("rank").cast("int"), "feature", "mean_abs_shap")


def top_factors_array(shap: str = "shap", k: int = 8):
    """The k strongest entries of an attribution array, as formatted factor structs, without a shuffle."""
    ordered = F.array_sort(
        F.transform(F.col(shap), lambda x: F.struct(F.negative(F.abs(x["shap_value"])).alias("neg_abs"), x["feature"].alias("feature"), x["shap_value"].alias("shap_value")))
    )
    top = F.slice(ordered, 1, k)
    return F.transform(
        top,
        lambda x: F.struct(
            x["feature"].alias("feature"),
            F.round(x["shap_value"], 4).alias("shap_value"),
            F.when(x["shap_value"] > 0, F.lit("risk ↑")).otherwise(F.lit("risk ↓")).alias("direction"),
        ),
    )


def top_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled event's eight strongest factors, ranked inside the row (no shuffle)."""
    models = load_models(spark, tables_dir)
    scored = scored_events(spark, tables_dir, models)
    with_shap = materialize(with_shapley(scored, models.active_model, keep=["event_id"]), "event-shap")
    return with_shap.select("event_id", F.posexplode(top_factors_array("shap", 8)).alias("pos", "f")).select(
        "event_id", (F.col("pos") + 1).cast("int").alias("rank"), "f.feature", "f.shap_value", "f.direction"
    )


def explain_events_topk(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """The k strongest factors of the active model over the events of each region and season, NULL being a group too."""
    models = load_models(spark, tables_dir, only_active=True)
    group = ["nerc_region", "season"]
    shap = with_shapley(scored_events(spark, tables_dir, models), models.active_model, keep=group).select(*group, F.inline("shap"))
    means = shap.groupBy(*group, "feature").agg(
        F.avg(F.abs("shap_value")).alias("mean_abs_shap"), F.avg("shap_value").alias("mean_shap"), F.count("*").alias("n_events")
    )
    w = Window.partitionBy(*group).orderBy(F.desc("mean_abs_shap"), F.asc("feature"))  # one row per feature of the model
    direction = F.when(F.col("mean_shap") > 0, F.lit("risk ↑")).otherwise(F.lit("risk ↓"))
    return means.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        *group, "rank", "feature", "mean_abs_shap", "mean_shap", direction.alias("direction"), "n_events"
    )


def attribution_summary(spark: SparkSession, tables_dir: str, n_top: int = 15) -> DataFrame:
    """Per top feature: mean |attribution|, its 5/50/95% quantiles and correlation with the feature value."""
    models = load_models(spark, tables_dir, only_active=True)
    top = materialize(_ranked_importance(spark, tables_dir, models).where(F.col("rank") <= n_top), "top-features")
    names = [r["feature"] for r in top.select("feature").collect()]
    # quantiles need the attributions in order: those of the top features are written, no others
    shap = with_shapley(scored_events(spark, tables_dir, models), models.active_model, keep=[], with_values=True)
    top_attr = materialize(shap.select(F.inline(F.filter("shap", lambda x: x["feature"].isin(names)))), "top-attributions")
    q = exact_percentiles(top_attr, ["feature"], "shap_value", [0.05, 0.5, 0.95])
    qs = q.groupBy("feature").agg(
        *[F.max(F.when(F.col("prob") == p, F.col("quantile"))).alias(n) for p, n in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95"))]
    )
    corr = top_attr.where(F.col("value").isNotNull()).groupBy("feature").agg(
        F.corr("value", "shap_value").alias("value_corr"),
        F.stddev_pop("value").alias("_sv"),
        F.stddev_pop("shap_value").alias("_ss"),
    )
    return (
        top.join(qs, "feature", "left")
        .join(corr, "feature", "left")
        .select(
            "feature",
            "mean_abs_shap",
            "p05",
            "p50",
            "p95",
            F.when((F.col("_sv") > 0) & (F.col("_ss") > 0), F.col("value_corr")).alias("value_corr"),
        )
    )


def proxy_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of mean |attribution| carried by socioeconomic proxy features."""
    models = load_models(spark, tables_dir)
    ranked = _ranked_importance(spark, tables_dir, models)
    used = set(models.active_model.features())
    n_used = sum(1 for p in PROXY_FEATURES if p in used)
    is_proxy = F.col("feature").isin(*PROXY_FEATURES)
    return ranked.agg(
        (F.sum(F.when(is_proxy, F.col("mean_abs_shap")).otherwise(0.0)) / F.sum("mean_abs_shap")).alias("proxy_share"),
        F.max(F.when(F.col("rank") == 1, is_proxy)).alias("top_is_proxy"),
    ).select("proxy_share", F.lit(n_used).cast("int").alias("n_proxy_used"), "top_is_proxy")


# --- Reference SQL (DuckDB) ------------------------------------------------------

MODEL_INFO_SQL = """
SELECT r.version, r.status, r.trained_ts,
  coalesce(n.n_trees, 0) AS n_trees, coalesce(n.n_features, 0) AS n_features,
  r.test_roc_auc, r.test_pr_auc, r.test_brier, r.cv_roc_auc_mean
FROM model_registry r
LEFT JOIN (SELECT version, count(DISTINCT tree_id) AS n_trees, count(DISTINCT feature) AS n_features
           FROM model_nodes GROUP BY version) n USING (version)
"""

PROMOTION_CHECK_SQL = """
SELECT version,
  lag(version) OVER w AS previous_version,
  test_pr_auc - lag(test_pr_auc) OVER w AS pr_auc_change,
  test_pr_auc >= lag(test_pr_auc) OVER w AS promote
FROM model_registry WINDOW w AS (ORDER BY trained_ts, version)
"""

ACCEPTANCE_GATES_SQL = """
WITH o AS (
  SELECT r.version, CAST(coalesce(sum(CASE WHEN n.feature IN ('customers_affected', 'outage_duration') THEN 1 ELSE 0 END), 0) AS DOUBLE) AS n_outcome,
    any_value(r.max_calibration_gap) AS gap, any_value(r.cv_roc_auc_std) AS cv_std
  FROM model_registry r LEFT JOIN model_nodes n USING (version) GROUP BY r.version
), g AS (
  SELECT version, 'no_outcome_feature' AS gate, n_outcome AS value, n_outcome = 0 AS passed FROM o
  UNION ALL SELECT version, 'calibration_gap', gap, gap < 0.10 FROM o
  UNION ALL SELECT version, 'cv_stability', cv_std, cv_std < 0.05 FROM o
)
SELECT * FROM g
UNION ALL
SELECT version, 'all', CAST(sum(CASE WHEN passed THEN 0 ELSE 1 END) AS DOUBLE), sum(CASE WHEN passed THEN 0 ELSE 1 END) = 0 FROM g GROUP BY version
"""
