"""Classifier quality measures over scored tables, optionally per group.

ROC-AUC and average precision need the label counts below each score; they
come from ``running_totals`` over distinct scores, so no task ever holds all
scores of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormline.operators.ordered import exact_percentiles, join_on_keys, running_totals


def _score_counts(scored: DataFrame, keys: Sequence[str], score: str, label: str) -> DataFrame:
    return (
        scored.where(F.col(score).isNotNull())
        .groupBy(*keys, score)
        .agg(
            F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
            F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("bigint").alias("neg"),
        )
    )


def ranking_metrics(scored: DataFrame, keys: Sequence[str] = (), score: str = "probability", label: str = "high_impact") -> DataFrame:
    """roc_auc, pr_auc, n_positive and n_negative per group.

    roc_auc: share of (positive, negative) pairs ordered correctly, ties half;
    NULL without both classes. pr_auc: sum over distinct scores, descending,
    of the recall step times the precision at that score; NULL without
    positives.
    """
    keys = list(keys)
    totals = running_totals(_score_counts(scored, keys, score, label), keys, score, ["pos", "neg"])
    tp = F.col("pos_total") - F.col("pos_below")
    fp = F.col("neg_total") - F.col("neg_below")
    agg = totals.groupBy(*keys).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_auc_num"),
        F.sum(F.when(F.col("pos") > 0, F.col("pos") * tp / (tp + fp))).alias("_ap_num"),
        F.max("pos_total").alias("n_positive"),
        F.max("neg_total").alias("n_negative"),
    )
    return agg.select(
        *keys,
        F.when((F.col("n_positive") > 0) & (F.col("n_negative") > 0), F.col("_auc_num") / (F.col("n_positive") * F.col("n_negative"))).alias("roc_auc"),
        F.when(F.col("n_positive") > 0, F.col("_ap_num") / F.col("n_positive")).alias("pr_auc"),
        F.col("n_positive").cast("bigint").alias("n_positive"),
        F.col("n_negative").cast("bigint").alias("n_negative"),
    )


def brier(scored: DataFrame, keys: Sequence[str] = (), score: str = "probability", label: str = "high_impact") -> DataFrame:
    return scored.groupBy(*keys).agg(F.avg(F.pow(F.col(score) - F.col(label), 2)).alias("brier"))


def quality(scored: DataFrame, keys: Sequence[str] = (), score: str = "probability", label: str = "high_impact") -> DataFrame:
    """Rows, positives, ROC-AUC, PR-AUC and Brier score per group."""
    keys = list(keys)
    base = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.pow(F.col(score) - F.col(label), 2)).alias("brier"),
    )
    ranks = ranking_metrics(scored, keys, score, label)
    if keys:
        joined = join_on_keys(base, ranks, keys, "left")
    else:
        joined = side_by_side(base, ranks)
    return joined


def side_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Two one-row aggregates side by side (each is a single row, so they are combined on the driver)."""
    from pyspark.sql.types import StructType

    a, b = left.first(), right.first()
    schema = StructType(left.schema.fields + right.schema.fields)
    values = (tuple(a) if a is not None else (None,) * len(left.columns)) + (tuple(b) if b is not None else (None,) * len(right.columns))
    return left.sparkSession.createDataFrame([values], schema)


def calibration_bins(scored: DataFrame, n_bins: int = 8, score: str = "probability", label: str = "high_impact") -> DataFrame:
    """Observed rate against mean score in quantile bins of the score.

    Edges are the exact k/n_bins quantiles; a row's bin is the number of edges
    strictly below its score, so a score on an edge goes to the lower bin.
    """
    probs = [k / n_bins for k in range(1, n_bins)]
    edges = [r["quantile"] for r in exact_percentiles(scored, [], score, probs).orderBy("prob").collect()]
    bin_expr = F.lit(0)
    for e in edges:
        bin_expr = bin_expr + F.when(F.col(score) > F.lit(e), 1).otherwise(0)
    return (
        scored.where(F.col(score).isNotNull())
        .groupBy(bin_expr.cast("int").alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg(score).alias("mean_score"),
            F.avg(F.col(label).cast("double")).alias("observed_rate"),
        )
    )


def calibration_gap(bins: DataFrame, limit: float = 0.10) -> DataFrame:
    gap = F.max(F.abs(F.col("observed_rate") - F.col("mean_score")))
    return bins.agg(gap.alias("max_gap")).select(
        "max_gap", (F.col("max_gap") < limit).alias("acceptable"), (~(F.col("max_gap") < limit)).alias("recalibrate")
    )


DEFAULT_CUTOFFS = (0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9)


def threshold_sweep(scored: DataFrame, cutoffs: Sequence[float] = DEFAULT_CUTOFFS, score: str = "probability", label: str = "high_impact") -> DataFrame:
    """Confusion counts and rates at each cut-off, from one aggregate pass."""
    is_pos = F.col(label) == 1
    sums = []
    for i, c in enumerate(cutoffs):
        hit = F.col(score) >= F.lit(c)
        sums += [
            F.sum(F.when(hit & is_pos, 1).otherwise(0)).alias(f"tp{i}"),
            F.sum(F.when(hit & ~is_pos, 1).otherwise(0)).alias(f"fp{i}"),
        ]
    sums += [F.sum(F.when(is_pos, 1).otherwise(0)).alias("P"), F.sum(F.when(is_pos, 0).otherwise(1)).alias("N")]
    row = scored.agg(*sums)
    entries = F.array(
        *[
            F.struct(
                F.lit(float(c)).alias("cutoff"),
                F.col(f"tp{i}").cast("bigint").alias("tp"),
                F.col(f"fp{i}").cast("bigint").alias("fp"),
                (F.col("P") - F.col(f"tp{i}")).cast("bigint").alias("fn"),
                (F.col("N") - F.col(f"fp{i}")).cast("bigint").alias("tn"),
            )
            for i, c in enumerate(cutoffs)
        ]
    )
    out = row.select(F.inline(entries))
    return out.select(
        "cutoff",
        "tp",
        "fp",
        "fn",
        "tn",
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")).alias("recall"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
        F.try_divide(F.col("fp").cast("double"), (F.col("fp") + F.col("tn")).cast("double")).alias("false_alarm_rate"),
    )
