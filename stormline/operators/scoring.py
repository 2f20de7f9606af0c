"""Scoring tables with compiled tree models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormline.functions.scoring import predicted_label, risk_tier, sigmoid
from stormline.operators.trees import Ensemble, align_columns, margin_expr


def score_with(df: DataFrame, model: Ensemble) -> DataFrame:
    """Append margin, probability, prediction, risk_tier and model_version under one model."""
    scored = align_columns(df, model).withColumn("margin", margin_expr(model))
    return add_prediction_columns(scored, F.lit(model.version))


def add_prediction_columns(scored: DataFrame, version: Column) -> DataFrame:
    p = sigmoid(F.col("margin"))
    return scored.withColumns(
        {
            "probability": p,
            "prediction": predicted_label(p),
            "risk_tier": risk_tier(p),
            "model_version": version,
        }
    )
