"""Queries over the event store: curation, cleaning, labels and derived features.

Each query takes (spark, tables_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.functions.cleaning import normalize_month as normalize_month_expr
from stormline.operators.labelling import absolute_label, label_summary as summarize, threshold_review as review_thresholds
from stormline.plans import datasets as D
from stormline.sources.tables import read_table
from stormline.spec import DERIVED_NUMERIC


def curate_event_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current events: the latest ingested version of every outage event."""
    return D.current_events(spark, tables_dir)


def normalize_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw month text of the event store with its normalized form and row count."""
    events = read_table(spark, tables_dir, "outage_events")
    return (
        events.groupBy(F.col("month").alias("raw_month"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("raw_month", normalize_month_expr(F.col("raw_month")).alias("month"), "n_rows")
    )


def prepare_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled events: cleaned current events plus the high-impact label."""
    columns = read_table(spark, tables_dir, "outage_events").columns
    return D.labelled_events(spark, tables_dir).select(*columns, "high_impact")


def impact_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 0.75 quantile of customers affected and of outage duration."""
    t = D.labelled(spark, tables_dir).thresholds
    return spark.createDataFrame([(t.customers, t.duration)], "customers_threshold double, duration_threshold double")


def label_high_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.labelled_events(spark, tables_dir).select("event_id", "customers_affected", "outage_duration", "high_impact")


def label_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    lab = D.labelled(spark, tables_dir)
    return summarize(lab.events, lab.thresholds)


def label_absolute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label by fixed limits and compare with the quantile label."""
    events = D.labelled_events(spark, tables_dir)
    absolute = absolute_label(F.col("customers_affected"), F.col("outage_duration"))
    return events.select(
        "event_id",
        F.coalesce(absolute, F.lit(0)).alias("high_impact_abs"),
        (F.coalesce(absolute, F.lit(0)) == F.col("high_impact")).alias("agrees"),
    )


def threshold_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's own impact thresholds, and how labels would change under them or under fixed limits."""
    return review_thresholds(D.labelled_events(spark, tables_dir))


def high_impact_by_region_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of high-impact outages by reliability region and season."""
    events = D.labelled_features(spark, tables_dir)
    return (
        events.groupBy("nerc_region", "season")
        .agg(F.count(F.lit(1)).alias("n_events"), F.sum("high_impact").cast("bigint").alias("n_high_impact"))
        .withColumn("high_impact_share", F.col("n_high_impact") / F.col("n_events"))
    )


def derive_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.labelled_features(spark, tables_dir).select("event_id", *DERIVED_NUMERIC, "season")


# --- Preprocessing, weights and splits --------------------------------------


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median of each numeric model feature over the labelled events."""
    from stormline.operators.preprocess import medians_frame

    return medians_frame(D.labelled_features(spark, tables_dir))


def fitted_preprocessor(spark: SparkSession, tables_dir: str):
    from stormline.operators.preprocess import fit_preprocessor

    return fit_preprocessor(D.labelled_features(spark, tables_dir))


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted scaling of each numeric feature: median, mean and population std after filling."""
    return fitted_preprocessor(spark, tables_dir).scaling_frame(spark)


def one_hot_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered model feature names with their source columns."""
    return fitted_preprocessor(spark, tables_dir).vocabulary_frame(spark)


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model input vector of each labelled event."""
    from stormline.operators.preprocess import transform

    events = D.labelled_features(spark, tables_dir)
    return transform(events, fitted_preprocessor(spark, tables_dir))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stormline.operators.preprocess import class_weights as weights

    return weights(D.labelled_events(spark, tables_dir))


def stratified_split(spark: SparkSession, tables_dir: str, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    from stormline.operators.split import stratified_split as split

    events = D.labelled_events(spark, tables_dir).select("event_id", "high_impact")
    return split(events, seed=seed, test_share=test_share).select("event_id", "high_impact", "split")


def stratified_folds(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    from stormline.operators.split import stratified_folds as folds

    train = stratified_split(spark, tables_dir, seed).where(F.col("split") == "train").drop("split")
    return folds(train, seed=seed).select("event_id", "high_impact", "fold")


def temporal_split(spark: SparkSession, tables_dir: str, cut_ts: str = "2014-01-01 00:00:00") -> DataFrame:
    from stormline.operators.split import temporal_split as split

    return split(D.labelled_events(spark, tables_dir), cut_ts).select("event_id", "split")


def approx_impact_thresholds(spark: SparkSession, tables_dir: str, accuracy: int = 100_000) -> DataFrame:
    """Impact thresholds from a mergeable quantile sketch: one pass, rank error at most n / accuracy.

    Each result is a value of its outcome whose rank is within 0.001 * n of
    the exact position, for any accuracy of at least 1,000.
    """
    cleaned = D.cleaned_events(spark, tables_dir)
    return cleaned.agg(
        F.percentile_approx("customers_affected", 0.75, accuracy).cast("double").alias("customers_threshold"),
        F.percentile_approx("outage_duration", 0.75, accuracy).cast("double").alias("duration_threshold"),
    )


# --- Reference SQL (DuckDB, over the tables as views named like the tables) -----------

# Current events cleaned: latest ingestion per event, NaN as NULL, month
# normalized, rows missing both outcomes dropped; derived season included.
CLEANED_EVENTS_SQL = r"""
cur AS (
  SELECT * FROM outage_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts DESC) = 1
),
clean AS (
  SELECT event_id, event_ts, nerc_region,
    CASE WHEN isnan(customers_affected) THEN NULL ELSE customers_affected END AS customers_affected,
    CASE WHEN isnan(outage_duration) THEN NULL ELSE outage_duration END AS outage_duration,
    CASE WHEN isnan(demand_loss_mw) THEN NULL ELSE demand_loss_mw END AS demand_loss_mw,
    CASE WHEN isnan(total_customers) THEN NULL ELSE total_customers END AS total_customers,
    CASE WHEN isnan(res_sales) THEN NULL ELSE res_sales END AS res_sales,
    CASE WHEN isnan(total_sales) THEN NULL ELSE total_sales END AS total_sales,
    CASE WHEN isnan(res_price) THEN NULL ELSE res_price END AS res_price,
    CASE WHEN isnan(ind_price) THEN NULL ELSE ind_price END AS ind_price,
    CASE WHEN isnan(popden_urban) THEN NULL ELSE popden_urban END AS popden_urban,
    CASE WHEN isnan(popden_rural) THEN NULL ELSE popden_rural END AS popden_rural,
    CASE WHEN isnan(anomaly_level) THEN NULL ELSE anomaly_level END AS anomaly_level,
    CASE WHEN isnan(com_price) THEN NULL ELSE com_price END AS com_price,
    CASE WHEN isnan(total_price) THEN NULL ELSE total_price END AS total_price,
    CASE WHEN isnan(pc_realgsp_state) THEN NULL ELSE pc_realgsp_state END AS pc_realgsp_state,
    CASE WHEN isnan(pc_realgsp_rel) THEN NULL ELSE pc_realgsp_rel END AS pc_realgsp_rel,
    CASE WHEN isnan(pc_realgsp_change) THEN NULL ELSE pc_realgsp_change END AS pc_realgsp_change,
    CASE WHEN isnan(util_realgsp) THEN NULL ELSE util_realgsp END AS util_realgsp,
    CASE WHEN isnan(util_contri) THEN NULL ELSE util_contri END AS util_contri,
    CASE WHEN isnan(population) THEN NULL ELSE population END AS population,
    CASE WHEN isnan(poppct_urban) THEN NULL ELSE poppct_urban END AS poppct_urban,
    CASE WHEN isnan(areapct_urban) THEN NULL ELSE areapct_urban END AS areapct_urban,
    CASE WHEN isnan(pct_land) THEN NULL ELSE pct_land END AS pct_land,
    CASE WHEN isnan(pct_water_tot) THEN NULL ELSE pct_water_tot END AS pct_water_tot,
    CAST(NULLIF(CASE WHEN regexp_full_match(trim(month), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      THEN CAST(trunc(CAST(trim(month) AS DOUBLE)) AS BIGINT) END, -1) AS VARCHAR) AS month
  FROM cur
  WHERE NOT (coalesce(isnan(customers_affected), true) AND coalesce(isnan(outage_duration), true))
),
thr AS (
  SELECT quantile_cont(customers_affected, 0.75) AS ct, quantile_cont(outage_duration, 0.75) AS dt FROM clean
),
labelled AS (
  SELECT clean.*,
    CASE
      WHEN customers_affected IS NOT NULL AND outage_duration IS NOT NULL
        THEN CAST(customers_affected >= ct AND outage_duration >= dt AS INTEGER)
      WHEN customers_affected IS NOT NULL THEN CAST(customers_affected >= ct AS INTEGER)
      WHEN outage_duration IS NOT NULL THEN CAST(outage_duration >= dt AS INTEGER)
      ELSE 0 END AS high_impact,
    CASE WHEN month IN ('0', '1', '2', '3') THEN 'winter' WHEN month IN ('4', '5', '6') THEN 'spring'
         WHEN month IN ('7', '8', '9') THEN 'summer' WHEN month IN ('10', '11', '12') THEN 'fall' END AS season
  FROM clean, thr
)
"""

NORMALIZE_MONTH_SQL = r"""
SELECT month AS raw_month,
  CAST(NULLIF(CASE WHEN regexp_full_match(trim(month), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    THEN CAST(trunc(CAST(trim(month) AS DOUBLE)) AS BIGINT) END, -1) AS VARCHAR) AS month,
  count(*) AS n_rows
FROM outage_events GROUP BY 1
"""

IMPACT_THRESHOLDS_SQL = "WITH " + CLEANED_EVENTS_SQL + " SELECT ct AS customers_threshold, dt AS duration_threshold FROM thr"

LABEL_HIGH_IMPACT_SQL = "WITH " + CLEANED_EVENTS_SQL + " SELECT event_id, customers_affected, outage_duration, high_impact FROM labelled"

LABEL_SUMMARY_SQL = (
    "WITH "
    + CLEANED_EVENTS_SQL
    + """ SELECT count(*) AS n_rows, CAST(sum(high_impact) AS BIGINT) AS n_positive,
    sum(high_impact) / count(*) AS positive_rate, any_value(ct) AS customers_threshold, any_value(dt) AS duration_threshold
  FROM labelled, thr"""
)

LABEL_ABSOLUTE_SQL = (
    "WITH "
    + CLEANED_EVENTS_SQL
    + """, absolute AS (
  SELECT event_id, high_impact,
    CASE
      WHEN customers_affected IS NOT NULL AND outage_duration IS NOT NULL
        THEN CAST(customers_affected > 100000 AND outage_duration > 1440 AS INTEGER)
      WHEN customers_affected IS NOT NULL THEN CAST(customers_affected > 100000 AS INTEGER)
      WHEN outage_duration IS NOT NULL THEN CAST(outage_duration > 1440 AS INTEGER)
      ELSE 0 END AS high_impact_abs
  FROM labelled)
SELECT event_id, high_impact_abs, high_impact_abs = high_impact AS agrees FROM absolute"""
)

HIGH_IMPACT_BY_REGION_SEASON_SQL = (
    "WITH "
    + CLEANED_EVENTS_SQL
    + """ SELECT nerc_region, season, count(*) AS n_events, CAST(sum(high_impact) AS BIGINT) AS n_high_impact,
    sum(high_impact) / count(*) AS high_impact_share
  FROM labelled GROUP BY nerc_region, season"""
)

DERIVE_FEATURES_SQL = (
    "WITH "
    + CLEANED_EVENTS_SQL
    + """ SELECT event_id,
    CASE WHEN total_customers <> 0 THEN demand_loss_mw / (total_customers / 1000) END AS demand_per_1k_cust,
    CASE WHEN total_sales <> 0 THEN res_sales / total_sales END AS res_sales_share,
    res_price - ind_price AS price_spread_res_ind,
    CASE WHEN popden_rural <> 0 THEN popden_urban / popden_rural END AS urban_rural_density_ratio,
    season
  FROM labelled"""
)

CLASS_WEIGHTS_SQL = (
    "WITH "
    + CLEANED_EVENTS_SQL
    + """, c AS (SELECT high_impact, count(*) AS n_rows FROM labelled GROUP BY high_impact),
  t AS (SELECT sum(n_rows) AS n, sum(CASE WHEN high_impact = 0 THEN n_rows ELSE 0 END) AS n_neg,
               sum(CASE WHEN high_impact = 1 THEN n_rows ELSE 0 END) AS n_pos FROM c)
SELECT high_impact, n_rows, n / (2.0 * n_rows) AS logistic_weight,
  CASE WHEN high_impact = 1 THEN n_neg / greatest(n_pos, 1) ELSE 1.0 END AS boosted_weight
FROM c, t"""
)

TEMPORAL_SPLIT_SQL = (
    "WITH "
    + CLEANED_EVENTS_SQL
    + """ SELECT event_id, CASE WHEN event_ts < TIMESTAMPTZ '2014-01-01 00:00:00+00' THEN 'train' ELSE 'test' END AS split
  FROM labelled WHERE event_ts IS NOT NULL"""
)

CURATE_EVENT_STORE_SQL = """
SELECT * FROM outage_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts DESC) = 1
"""

# Labelled events with the derived numeric features, as one CTE chain.
FEATURES_SQL = (
    CLEANED_EVENTS_SQL
    + """, features AS (
  SELECT *,
    CASE WHEN total_customers <> 0 THEN demand_loss_mw / (total_customers / 1000) END AS demand_per_1k_cust,
    CASE WHEN total_sales <> 0 THEN res_sales / total_sales END AS res_sales_share,
    res_price - ind_price AS price_spread_res_ind,
    CASE WHEN popden_rural <> 0 THEN popden_urban / popden_rural END AS urban_rural_density_ratio
  FROM labelled
), feature_order(position, feature) AS (VALUES
  (1, 'anomaly_level'), (2, 'demand_loss_mw'), (3, 'res_price'), (4, 'com_price'), (5, 'ind_price'),
  (6, 'total_price'), (7, 'total_sales'), (8, 'total_customers'), (9, 'pc_realgsp_state'), (10, 'pc_realgsp_rel'),
  (11, 'pc_realgsp_change'), (12, 'util_realgsp'), (13, 'util_contri'), (14, 'population'), (15, 'poppct_urban'),
  (16, 'popden_urban'), (17, 'popden_rural'), (18, 'areapct_urban'), (19, 'pct_land'), (20, 'pct_water_tot'),
  (21, 'demand_per_1k_cust'), (22, 'res_sales_share'), (23, 'price_spread_res_ind'), (24, 'urban_rural_density_ratio')
), long AS (
  UNPIVOT (SELECT event_id, anomaly_level, demand_loss_mw, res_price, com_price, ind_price, total_price, total_sales,
                  total_customers, pc_realgsp_state, pc_realgsp_rel, pc_realgsp_change, util_realgsp, util_contri,
                  population, poppct_urban, popden_urban, popden_rural, areapct_urban, pct_land, pct_water_tot,
                  demand_per_1k_cust, res_sales_share, price_spread_res_ind, urban_rural_density_ratio FROM features)
  ON COLUMNS(* EXCLUDE (event_id)) INTO NAME feature VALUE value
)"""
)

IMPUTE_MEDIAN_SQL = (
    "WITH "
    + FEATURES_SQL
    + """ SELECT o.position, o.feature, m.median, coalesce(m.n_values, 0) AS n_values
FROM feature_order o LEFT JOIN (
  SELECT feature, quantile_cont(value, 0.5) AS median, count(value) AS n_values FROM long GROUP BY feature
) m USING (feature)"""
)

DRIFT_REFERENCE_SQL = (
    "WITH "
    + FEATURES_SQL
    + """ SELECT feature, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, max(value) AS max,
  count(value) AS n_values
FROM long GROUP BY feature"""
)
