"""Queries over the scoring request log: parsing, validation and scoring.

Each query takes (spark, tables_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.plans.datasets import with_derived_features
from stormline.session import shared_table
from stormline.sources.requests import REQUEST_KEYS, distinct_requests, typed_requests, with_validity
from stormline.sources.tables import read_table, table_path
from stormline.spec import LOW_TIER, RISK_TIERS


def registry_versions(spark: SparkSession, tables_dir: str) -> list[str]:
    return [r["version"] for r in read_table(spark, tables_dir, "model_registry").select("version").collect()]


def checked_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requests, typed, with violations and validity (written once per session, then reread)."""

    def build():
        raw = distinct_requests(read_table(spark, tables_dir, "risk_requests"))
        return with_validity(typed_requests(raw), registry_versions(spark, tables_dir)), None

    inputs = [table_path(tables_dir, "risk_requests"), table_path(tables_dir, "model_registry")]
    return shared_table(spark, "checked-requests", inputs, build)[0]


def valid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests with derived features: the current side of drift and the input of scoring."""
    checked = checked_requests(spark, tables_dir)
    return with_derived_features(checked.where(F.col("valid")).drop("violations", "valid"))


def parse_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = distinct_requests(read_table(spark, tables_dir, "risk_requests"))
    return typed_requests(raw).drop("body_violations")


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checked_requests(spark, tables_dir).select("request_id", "violations", "valid")


def quarantine(checked: DataFrame) -> DataFrame:
    """Rejected requests with their violations."""
    return checked.where(~F.col("valid")).select(*REQUEST_KEYS, "violations")


def _models(spark: SparkSession, tables_dir: str):
    from stormline.plans.model_queries import load_models

    return load_models(spark, tables_dir)


def named_or_active(version: str, active: str):
    """Rows scored by ``version``: those naming it, and (for the active one) those naming none.

    Written as plain comparisons so the filter reaches the Parquet scan.
    """
    named = F.col("model_version") == F.lit(version)
    return named | F.col("model_version").isNull() if version == active else named


def _per_version(valid: DataFrame, models, build) -> DataFrame:
    """Apply ``build(rows, model)`` to each version's rows and stack the results.

    Each branch compiles one model, which keeps generated code small; the
    input is a written table, so every branch is a filtered column-pruned scan.
    """
    parts = [build(valid.where(named_or_active(v, models.active)), models.ensembles[v]) for v in sorted(models.ensembles)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scored_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests scored with their named version or the active one (unrounded probability)."""
    from stormline.operators.scoring import score_with

    def build():
        models = _models(spark, tables_dir)
        valid = valid_requests(spark, tables_dir)
        columns = [*REQUEST_KEYS, "margin", "probability", "prediction", "risk_tier"]
        return _per_version(valid, models, lambda rows, m: score_with(rows, m).select(*columns)), None

    inputs = [table_path(tables_dir, t) for t in ("risk_requests", "model_registry", "model_nodes")]
    return shared_table(spark, "scored-requests", inputs, build)[0]


def score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability (4 decimals), label, tier and version of every valid request."""
    return scored_requests(spark, tables_dir).select(
        "request_id", F.round("probability", 4).alias("probability"), "prediction", "risk_tier", "model_version"
    )


def region_risk_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live events, expected high-impact outages and the highest tier per reliability region and UTC day.

    An event counts once a day, by its latest request of that day, in the region
    which that request names; requests without a region form a group of their own.
    """
    tiers = [LOW_TIER, *[name for name, _ in reversed(RISK_TIERS)]]
    live = scored_requests(spark, tables_dir).where(F.col("event_id").isNotNull())
    latest = live.groupBy("event_id", F.to_date("sent_ts").alias("day")).agg(
        F.max_by(F.struct("request_id", "probability", "risk_tier"), F.struct("sent_ts", "request_id")).alias("latest")
    )
    regions = valid_requests(spark, tables_dir).select("request_id", "nerc_region")
    level = F.array_position(F.array(*map(F.lit, tiers)), F.col("risk_tier"))
    return (
        latest.select("day", "latest.*")
        .join(regions, "request_id")
        .groupBy("nerc_region", "day")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.sum("probability").alias("expected_high_impact"),
            F.count(F.when(F.col("risk_tier").isin("HIGH", "CRITICAL"), 1)).alias("n_high_or_critical"),
            F.max_by("risk_tier", level).alias("highest_tier"),
        )
    )


def explained_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests with probability, tier, version and their eight strongest attributed factors."""
    from stormline.operators.scoring import score_with
    from stormline.operators.trees import with_shapley
    from stormline.plans.model_queries import top_factors_array

    def build():
        models = _models(spark, tables_dir)
        valid = valid_requests(spark, tables_dir)

        def explain(rows: DataFrame, model) -> DataFrame:
            scored = score_with(rows, model)
            keep = ["request_id", "probability", "risk_tier", "model_version"]
            return with_shapley(scored, model, keep=keep).select(
                "request_id", "probability", "risk_tier", "model_version", top_factors_array("shap", 8).alias("factors")
            )

        return _per_version(valid, models, explain), None

    inputs = [table_path(tables_dir, t) for t in ("risk_requests", "model_registry", "model_nodes")]
    return shared_table(spark, "explained-requests", inputs, build)[0]


def explain_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = explained_requests(spark, tables_dir)
    return e.select("request_id", F.round("probability", 4).alias("probability"), "risk_tier", "model_version", "factors")


def briefing_text(tier, probability, factors):
    """Plain-text briefing: tier, percentage to one decimal and one signed line per factor."""
    lines = F.transform(
        factors,
        lambda f: F.concat(
            F.lit("\n| "), f["feature"], F.lit(" | "), F.format_string("%+.4f", f["shap_value"]), F.lit(" | "), f["direction"], F.lit(" |")
        ),
    )
    return F.concat(
        F.lit("Risk Tier: "),
        tier,
        F.lit("\nProbability of high-impact outage: "),
        F.format_string("%.1f", probability * 100),
        F.lit("%"),
        F.array_join(lines, ""),
    )


def risk_briefing(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = explained_requests(spark, tables_dir)
    return e.select("request_id", briefing_text(F.col("risk_tier"), F.col("probability"), F.col("factors")).alias("briefing"))
