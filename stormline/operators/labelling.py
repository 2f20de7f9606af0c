"""Cleaning of current events and the high-impact label.

Thresholds are the 0.75 quantiles of both outcomes over all cleaned events
(training and test rows alike, as the label definition requires).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from stormline.functions.cleaning import nan_to_null, normalize_month
from stormline.operators.ordered import exact_percentiles
from stormline.spec import ABSOLUTE_CUSTOMERS_LIMIT, ABSOLUTE_DURATION_LIMIT, IMPACT_QUANTILE, OUTCOMES


def clean_events(current: DataFrame) -> DataFrame:
    """NaN doubles to NULL, month normalized, rows missing both outcomes dropped."""
    exprs = []
    for field in current.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            exprs.append(nan_to_null(F.col(field.name)).alias(field.name))
        elif field.name == "month":
            exprs.append(normalize_month(F.col("month")).alias("month"))
        else:
            exprs.append(F.col(field.name))
    cleaned = current.select(*exprs)
    return cleaned.where(F.col(OUTCOMES[0]).isNotNull() | F.col(OUTCOMES[1]).isNotNull())


@dataclass(frozen=True)
class Thresholds:
    customers: float | None
    duration: float | None


def impact_thresholds_frame(cleaned: DataFrame, quantile: float = IMPACT_QUANTILE) -> DataFrame:
    """One row: the exact interpolated quantile of each outcome over its non-NULL values."""
    long = cleaned.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(name).alias("outcome"), F.col(name).cast("double").alias("value")) for name in OUTCOMES]
            )
        ).alias("o")
    ).select("o.outcome", "o.value")
    q = exact_percentiles(long, ["outcome"], "value", [quantile])
    names = {OUTCOMES[0]: "customers_threshold", OUTCOMES[1]: "duration_threshold"}
    return q.groupBy().agg(
        *[F.max(F.when(F.col("outcome") == k, F.col("quantile"))).alias(v) for k, v in names.items()]
    )


def impact_thresholds(cleaned: DataFrame, quantile: float = IMPACT_QUANTILE) -> Thresholds:
    """The two thresholds as driver-side constants (one small aggregate row)."""
    row = impact_thresholds_frame(cleaned, quantile).first()
    if row is None:
        return Thresholds(None, None)
    return Thresholds(row["customers_threshold"], row["duration_threshold"])


def outcome_label(customers: Column, duration: Column, customers_limit: Column, duration_limit: Column, strict: bool = False) -> Column:
    """1 when both present outcomes reach their limits; a single present outcome decides alone; none gives 0."""

    def reach(x: Column, limit: Column) -> Column:
        return x > limit if strict else x >= limit

    c_ok = reach(customers, customers_limit)
    d_ok = reach(duration, duration_limit)
    both = customers.isNotNull() & duration.isNotNull()
    return (
        F.when(both, c_ok & d_ok)
        .when(customers.isNotNull(), c_ok)
        .when(duration.isNotNull(), d_ok)
        .otherwise(F.lit(False))
    ).cast("int")


def label_high_impact(cleaned: DataFrame, thresholds: Thresholds, label: str = "high_impact") -> DataFrame:
    """Append the high-impact label computed against fixed thresholds."""
    c_thr = F.lit(thresholds.customers).cast("double")
    d_thr = F.lit(thresholds.duration).cast("double")
    return cleaned.withColumn(
        label, F.coalesce(outcome_label(F.col(OUTCOMES[0]), F.col(OUTCOMES[1]), c_thr, d_thr), F.lit(0))
    )


def absolute_label(customers: Column, duration: Column) -> Column:
    """Label by fixed limits: more than 100,000 customers and more than 24 hours, strictly."""
    return outcome_label(
        customers, duration, F.lit(ABSOLUTE_CUSTOMERS_LIMIT), F.lit(ABSOLUTE_DURATION_LIMIT), strict=True
    )


def threshold_review(labelled: DataFrame) -> DataFrame:
    """Per year: its own thresholds, and the high-impact events under the overall, its own and the fixed limits."""
    outcomes = F.array(*[F.struct(F.lit(name).alias("outcome"), F.col(name).cast("double").alias("value")) for name in OUTCOMES])
    quantiles = exact_percentiles(labelled.select("year", F.inline(outcomes)), ["year", "outcome"], "value", [IMPACT_QUANTILE])
    limits = quantiles.groupBy("year").agg(
        *[F.max(F.when(F.col("outcome") == name, F.col("quantile"))).alias(limit) for name, limit in zip(OUTCOMES, ("customers_threshold", "duration_threshold"))]
    )
    customers, duration = map(F.col, OUTCOMES)
    own = F.coalesce(outcome_label(customers, duration, F.col("customers_threshold"), F.col("duration_threshold")), F.lit(0))
    fixed = F.coalesce(absolute_label(customers, duration), F.lit(0))
    judged = labelled.select("year", "high_impact", *OUTCOMES).join(limits, "year").withColumns({"own": own, "fixed": fixed})
    return judged.groupBy("year").agg(
        F.count("*").alias("n_events"),
        F.max("customers_threshold").alias("customers_threshold"),
        F.max("duration_threshold").alias("duration_threshold"),
        F.sum("high_impact").alias("n_high_impact"),
        F.sum("own").alias("n_high_impact_own"),
        F.count_if(F.col("own") != F.col("high_impact")).alias("n_changed"),
        F.sum("fixed").alias("n_high_impact_abs"),
    )


def label_summary(labelled: DataFrame, thresholds: Thresholds, label: str = "high_impact") -> DataFrame:
    """Rows, positives, positive rate and both thresholds in one row."""
    return labelled.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col(label) == 1, 1)), F.lit(0)).cast("bigint").alias("n_positive"),
    ).select(
        "n_rows",
        "n_positive",
        F.try_divide(F.col("n_positive").cast("double"), F.col("n_rows").cast("double")).alias("positive_rate"),
        F.lit(thresholds.customers).cast("double").alias("customers_threshold"),
        F.lit(thresholds.duration).cast("double").alias("duration_threshold"),
    )
