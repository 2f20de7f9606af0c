"""Running totals in value order and exact quantiles without a single-task window.

A window ordered over a whole table, or partitioned only by a feature or class,
puts every distinct value of that group in one task. Both helpers here instead
sort the distinct values into ranges whose borders Spark samples from the data,
total each range, turn the range totals into offsets with a window over the
small totals table, and finish with a window inside each range. Ranges hold
about equally many values whatever their spread, and a small table ends up in
one range. Counting distinct values first collapses hot values (one value
holding a third of the rows is a single row here).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormline.session import materialize


def value_ranges(counts: DataFrame, keys: Sequence[str], value: str, n_ranges: int | None = None) -> DataFrame:
    """Add ``_range``: ascending numbers of ranges of (keys, value), evenly filled.

    The table is written, since a second sampling could move the borders. By
    default ``spark.sql.shuffle.partitions`` limits the number of ranges and
    adaptive execution merges small neighbours.
    """
    order = [F.col(c) for c in (*keys, value)]
    ranged = counts.repartitionByRange(n_ranges, *order) if n_ranges else counts.repartitionByRange(*order)
    return materialize(ranged.withColumn("_range", F.spark_partition_id()), "value-ranges")


def running_totals(counts: DataFrame, keys: Sequence[str], value: str, measures: Sequence[str], n_ranges: int | None = None) -> DataFrame:
    """Prefix sums of measures in ascending value order within each key group.

    ``counts`` holds one row per (keys, value) with non-NULL numeric measures.
    Adds, for each measure ``m``: ``m_below`` (sum of ``m`` over the group's
    smaller values) and ``m_total`` (the group's sum), plus ``next_value``
    (the group's next larger value, NULL for the largest).
    """
    ranged = value_ranges(counts, keys, value, n_ranges)
    totals = ranged.groupBy(*keys, "_range").agg(
        *[F.sum(m).alias(f"_{m}_range") for m in measures],
        F.min(value).alias("_range_min"),
    )
    by_key = Window.partitionBy(*keys)  # one row per range
    ordered = by_key.orderBy("_range")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *keys,
        "_range",
        *[F.coalesce(F.sum(f"_{m}_range").over(before), F.lit(0)).alias(f"_{m}_offset") for m in measures],
        *[F.sum(f"_{m}_range").over(by_key).alias(f"{m}_total") for m in measures],
        F.lead("_range_min").over(ordered).alias("_next_range_min"),
    )
    in_range = Window.partitionBy(*keys, "_range").orderBy(value)
    in_before = in_range.rowsBetween(Window.unboundedPreceding, -1)
    return join_on_keys(ranged, totals, [*keys, "_range"]).select(
        *counts.columns,
        *[(F.col(f"_{m}_offset") + F.coalesce(F.sum(m).over(in_before), F.lit(0))).alias(f"{m}_below") for m in measures],
        *[F.col(f"{m}_total") for m in measures],
        F.coalesce(F.lead(value).over(in_range), F.col("_next_range_min")).alias("next_value"),
    )


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL group is a group too)."""
    keys = list(keys)
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        eq = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = eq if cond is None else cond & eq
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def value_counts(df: DataFrame, keys: Sequence[str], value: str, weight: Column | None = None) -> DataFrame:
    """One row per (keys, non-NULL value) with its row count ``n`` (or summed weight)."""
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(measure.alias("n"))


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], n_ranges: int | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation, per key group.

    For each probability q over the group's n non-NULL values sorted
    x0..x(n-1): h = q * (n - 1), result x(floor h) + (h - floor h) *
    (x(floor h + 1) - x(floor h)). Returns one row per (keys, prob) with
    ``quantile`` and ``n_values``; groups with no value give no row.
    """
    keys = list(keys)
    numbers = df.select(*keys, F.col(value).cast("double").alias(value))
    totals = running_totals(value_counts(numbers, keys, value), keys, value, ["n"], n_ranges)
    prob_array = F.array(*[F.lit(float(p)) for p in probs])

    def rank_of(p: Column) -> Column:
        return F.floor(p * (F.col("n_total") - 1))

    hits = totals.select(
        *keys,
        F.col(value).alias("_v"),
        "n",
        "n_below",
        "n_total",
        "next_value",
        F.explode(
            F.filter(prob_array, lambda p: (rank_of(p) >= F.col("n_below")) & (rank_of(p) < F.col("n_below") + F.col("n")))
        ).alias("prob"),
    )
    h = F.col("prob") * (F.col("n_total") - 1)
    frac = h - F.floor(h)
    upper = F.when(F.floor(h) + 1 < F.col("n_below") + F.col("n"), F.col("_v")).otherwise(F.col("next_value"))
    quantile = F.when(frac == 0, F.col("_v")).otherwise(F.col("_v") + frac * (upper - F.col("_v")))
    return hits.select(*keys, "prob", quantile.alias("quantile"), F.col("n_total").alias("n_values"))
