"""Labels, tiers and alerts exactly at their limits, and the smaller metrics against plain Python."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormline.functions.scoring import predicted_label, risk_tier
from stormline.operators import metrics as M
from stormline.operators.trees import Ensemble, Node, align_columns


def test_labels_and_tiers_at_their_limits(spark):
    rows = spark.createDataFrame([(p,) for p in (0.0, 0.2499999, 0.25, 0.4999999, 0.5, 0.7499999, 0.75, 1.0)], "p double")
    got = rows.select(predicted_label(F.col("p")).alias("label"), risk_tier(F.col("p")).alias("tier")).collect()
    assert [r["label"] for r in got] == [0, 0, 0, 0, 1, 1, 1, 1]
    assert [r["tier"] for r in got] == ["LOW", "LOW", "MODERATE", "MODERATE", "HIGH", "HIGH", "CRITICAL", "CRITICAL"]


@pytest.mark.parametrize("shift, acceptable", [(0.05, True), (0.15, False)])
def test_calibration_gap(spark, shift, acceptable):
    bins = spark.createDataFrame([(0.2, 0.21), (0.5, 0.5 + shift), (0.9, 0.88)], "mean_score double, observed_rate double")
    row = M.calibration_gap(bins).first()
    assert row["max_gap"] == pytest.approx(shift) and (row["acceptable"], row["recalibrate"]) == (acceptable, not acceptable)


def test_absent_inputs_are_added_as_missing(spark):
    split = {0: Node(0, "cause=wind", 0.5, 1, 2, False, None, 3.0), 1: Node(1, "price", 1.0, 3, 4, True, None, 2.0)}
    leaves = {i: Node(i, None, None, None, None, None, float(i), 1.0) for i in (2, 3, 4)}
    df = align_columns(spark.range(1), Ensemble("v", 0.0, {0: split | leaves}))
    assert dict(df.dtypes) == {"id": "bigint", "cause": "string", "price": "double"} and df.first()["price"] is None
