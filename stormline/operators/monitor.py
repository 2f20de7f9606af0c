"""Request-stream monitors: data quality, volume, score shifts, arrival order and usage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormline.spec import TRACKED_FEATURES


def null_rates(requests: DataFrame, features: Sequence[str] = TRACKED_FEATURES, day: str = "day", limit: float = 0.5) -> DataFrame:
    """Per day and feature: requests, share with the feature NULL, alert above ``limit``."""
    agg = requests.groupBy(day).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.sum(F.col(f).isNull().cast("int")).alias(f"{f}__null") for f in features]
    )
    long = agg.select(
        day, "n_rows", F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"{f}__null").alias("_nulls")) for f in features]))
    )
    rate = F.col("_nulls") / F.col("n_rows")
    return long.select(day, "feature", "n_rows", rate.alias("null_rate"), (rate > limit).alias("alert"))


def range_counts(requests: DataFrame, bounds: list[tuple[str, float, float]]) -> DataFrame:
    """Per feature: non-NULL request values and values outside [low, high] (bounds inside), in one pass."""
    aggs = []
    for f, low, high in bounds:
        c = F.col(f)
        aggs += [F.count(c).alias(f"{f}__n"), F.sum(((c < low) | (c > high)).cast("int")).alias(f"{f}__out")]
    row = requests.agg(*aggs)
    long = row.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(f).alias("feature"), F.col(f"{f}__n").alias("n_values"), F.coalesce(F.col(f"{f}__out"), F.lit(0)).cast("bigint").alias("n_out_of_range"))
                    for f, _, _ in bounds
                ]
            )
        )
    )
    return long.withColumn("warn", F.col("n_out_of_range") > 0)


def hourly_counts(requests: DataFrame, ts: str = "sent_ts") -> DataFrame:
    return requests.groupBy(F.date_trunc("hour", F.col(ts)).alias("hour_start")).agg(F.count(F.lit(1)).alias("n"))


def hourly_volume(counts: DataFrame, baseline_start: str = "2025-01-01", baseline_end: str = "2025-02-01") -> DataFrame:
    """Requests per UTC hour from the first to the last hour, empty hours as 0, against a baseline.

    baseline: mean hourly count over every hour of [baseline_start,
    baseline_end). status: 'low' below 10% of it, 'high' above 500%, else 'ok'.
    """
    span = counts.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    filled = hours.join(counts, "hour_start", "left").select("hour_start", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_requests"))
    start = F.to_timestamp(F.lit(baseline_start))
    end = F.to_timestamp(F.lit(baseline_end))
    n_hours = (F.unix_timestamp(end) - F.unix_timestamp(start)) / 3600.0
    in_base = (F.col("hour_start") >= start) & (F.col("hour_start") < end)
    baseline = F.sum(F.when(in_base, F.col("n_requests")).otherwise(0)).over(Window.partitionBy()) / n_hours
    out = filled.withColumn("baseline", baseline)
    status = F.when(F.col("n_requests") < 0.1 * F.col("baseline"), "low").when(F.col("n_requests") > 5 * F.col("baseline"), "high").otherwise("ok")
    return out.withColumn("status", status)


def binary_entropy_bits(p: Column) -> Column:
    def part(x: Column) -> Column:
        return F.when(x > 0, -x * F.log2(x)).otherwise(0.0)

    return part(p) + part(F.lit(1.0) - p)


def score_summary(scored: DataFrame, keys: Sequence[str] = (), p: str = "probability") -> DataFrame:
    return scored.groupBy(*keys).agg(
        F.avg(p).alias("mean_p"),
        F.avg((F.col(p) >= 0.5).cast("double")).alias("positive_rate"),
        F.avg(binary_entropy_bits(F.col(p))).alias("entropy"),
    )


def prediction_shift(daily: DataFrame, baseline: dict) -> DataFrame:
    """Daily alerts against training: mean shift > 0.15, positive rate beyond 2x or 0.5x, entropy below 70%."""
    return daily.select(
        "day",
        "mean_p",
        "positive_rate",
        "entropy",
        (F.abs(F.col("mean_p") - F.lit(baseline["mean_p"])) > 0.15).alias("mean_shift_alert"),
        ((F.col("positive_rate") > 2 * F.lit(baseline["positive_rate"])) | (F.col("positive_rate") < 0.5 * F.lit(baseline["positive_rate"]))).alias("rate_alert"),
        (F.col("entropy") < 0.7 * F.lit(baseline["entropy"])).alias("entropy_alert"),
    )


def severity(n_drifted: Column, mean_shift_alert: Column, n_tracked: int = 30) -> Column:
    return (
        F.when(n_drifted / F.lit(float(n_tracked)) >= 0.30, "CRITICAL")
        .when((n_drifted >= 3) | mean_shift_alert, "WARN")
        .when(n_drifted >= 1, "INFO")
        .otherwise("NONE")
    )


ORDER_BUCKET_ROWS = 65536


def late_arrivals(rows: DataFrame, ts: str = "sent_ts", order_cols: Sequence[str] = ("_file", "_row"), lateness_hours: float = 24.0) -> DataFrame:
    """Per UTC day: rows, rows later than ``lateness_hours`` behind the newest earlier time, and the largest gap.

    The running maximum over table order comes from bucket maxima (a window
    over the small bucket table) plus a window inside each bucket.
    """
    file_col, row_col = order_cols
    b = rows.withColumn("_bucket", F.floor(F.col(row_col) / ORDER_BUCKET_ROWS))
    maxima = b.groupBy(file_col, "_bucket").agg(F.max(ts).alias("_bmax"))
    prior = maxima.select(
        file_col,
        "_bucket",
        F.max("_bmax").over(Window.partitionBy().orderBy(file_col, "_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    j = b.join(prior, [file_col, "_bucket"])
    within = Window.partitionBy(file_col, "_bucket").orderBy(row_col).rowsBetween(Window.unboundedPreceding, -1)
    newest = F.greatest(F.col("_before"), F.max(ts).over(within))
    gap_hours = (F.unix_micros(newest) - F.unix_micros(F.col(ts))) / 3.6e9
    flagged = j.select(F.to_date(ts).alias("day"), gap_hours.alias("_gap"))
    late = F.col("_gap") > lateness_hours
    return flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(late.cast("int")), F.lit(0)).cast("bigint").alias("n_late"),
        F.max(F.when(late, F.col("_gap"))).alias("max_delay_hours"),
    )
