"""Probability, label and risk tier from a model margin."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormline.spec import LOW_TIER, RISK_TIERS


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def predicted_label(probability: Column, cutoff: float = 0.5) -> Column:
    """1 when the probability reaches the cut-off (a tie counts as positive)."""
    return (probability >= F.lit(cutoff)).cast("int")


def risk_tier(probability: Column) -> Column:
    """Tier of the unrounded probability."""
    expr = None
    for name, lower in RISK_TIERS:
        expr = F.when(probability >= lower, F.lit(name)) if expr is None else expr.when(probability >= lower, F.lit(name))
    return expr.otherwise(F.lit(LOW_TIER))

