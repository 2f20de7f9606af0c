from pyspark.sql import functions as F

from stormline.functions.cleaning import normalize_month
from stormline.functions.features import derived_columns, season
from stormline.operators.curate import latest_versions, merge_into_store
from stormline.operators.labelling import Thresholds, label_high_impact


def test_label_rule(spark):
    rows = [(100.0, 10.0), (100.0, 9.0), (100.0, None), (None, 10.0), (99.0, None), (None, None)]
    df = spark.createDataFrame(rows, "customers_affected double, outage_duration double")
    got = [r["high_impact"] for r in label_high_impact(df, Thresholds(100.0, 10.0)).collect()]
    assert got == [1, 0, 1, 1, 0, 0]


def test_month_normalization(spark):
    raw = ["7", "07", "7.0", " 7 ", "NA", "", "13", "0", "-1", "-1.5", "7.9", "-0.5", None, "1e1", "NaN"]
    df = spark.createDataFrame([(m,) for m in raw], "m string")
    got = [r[0] for r in df.select(normalize_month(F.col("m"))).collect()]
    assert got == ["7", "7", "7", "7", None, None, "13", "0", None, None, "7", "0", None, None, None]


def test_seasons(spark):
    df = spark.createDataFrame([(m,) for m in ["0", "3", "4", "9", "12", "13", None]], "m string")
    got = [r[0] for r in df.select(season(F.col("m"))).collect()]
    assert got == ["winter", "winter", "spring", "summer", "fall", None, None]


def test_derived_features(spark):
    cols = "demand_loss_mw double, total_customers double, res_sales double, total_sales double, res_price double, ind_price double, popden_urban double, popden_rural double, month string"
    df = spark.createDataFrame([(250.0, 2_500_000.0, 1.0, 0.0, 11.6, 6.7, 2200.0, 18.0, "7"), (1.0, 0.0, None, 2.0, None, 1.0, 1.0, 0.0, "12")], cols)
    rows = df.select(*[v.alias(k) for k, v in derived_columns().items()]).collect()
    assert abs(rows[0]["demand_per_1k_cust"] - 0.1) < 1e-12
    assert rows[0]["res_sales_share"] is None
    assert abs(rows[0]["price_spread_res_ind"] - 4.9) < 1e-9
    assert abs(rows[0]["urban_rural_density_ratio"] - 122.2222222) < 1e-6
    assert rows[0]["season"] == "summer"
    assert rows[1]["demand_per_1k_cust"] is None and rows[1]["urban_rural_density_ratio"] is None
    assert rows[1]["price_spread_res_ind"] is None and rows[1]["season"] == "fall"


def test_upsert_law(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/outage_events.parquet")
    ordered = events.withColumn("_i", F.monotonically_increasing_id())
    cut = ordered.approxQuantile("_i", [0.5], 0.0)[0]
    first = ordered.where(F.col("_i") <= cut).drop("_i")
    rest = ordered.where(F.col("_i") > cut).drop("_i")
    once = latest_versions(events)
    merged = merge_into_store(latest_versions(first), rest)
    again = merge_into_store(merged, events)
    assert once.count() == events.select("event_id").distinct().count()
    assert once.exceptAll(merged).count() == 0 and merged.exceptAll(once).count() == 0
    assert again.exceptAll(once).count() == 0
