"""Queries against their DuckDB reference SQL over the same tables."""

import math
import os

import duckdb
import pytest

from stormline.plans import event_queries as E
from stormline.plans import model_queries as Q
from stormline.plans import monitor_queries as MQ
from stormline.plans.drift_queries import drift_reference

TABLES = ("outage_events", "risk_requests", "outage_outcomes", "model_registry", "model_nodes")

CASES = [
    (E.curate_event_store, E.CURATE_EVENT_STORE_SQL),
    (E.normalize_month, E.NORMALIZE_MONTH_SQL),
    (E.impact_thresholds, E.IMPACT_THRESHOLDS_SQL),
    (E.label_high_impact, E.LABEL_HIGH_IMPACT_SQL),
    (E.label_summary, E.LABEL_SUMMARY_SQL),
    (E.label_absolute, E.LABEL_ABSOLUTE_SQL),
    (E.high_impact_by_region_season, E.HIGH_IMPACT_BY_REGION_SEASON_SQL),
    (E.derive_features, E.DERIVE_FEATURES_SQL),
    (E.class_weights, E.CLASS_WEIGHTS_SQL),
    (E.temporal_split, E.TEMPORAL_SPLIT_SQL),
    (E.impute_median, E.IMPUTE_MEDIAN_SQL),
    (drift_reference, E.DRIFT_REFERENCE_SQL),
    (Q.model_info, Q.MODEL_INFO_SQL),
    (Q.promotion_check, Q.PROMOTION_CHECK_SQL),
    (Q.acceptance_gates, Q.ACCEPTANCE_GATES_SQL),
    (MQ.merge_outcomes, MQ.MERGE_OUTCOMES_SQL),
    (MQ.volume_anomaly, MQ.VOLUME_ANOMALY_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, request, folder, query, sql):
    d = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(d, t + '.parquet')}')")
    got = query(spark, d)
    expected = con.execute(sql).fetchall()
    cols = [c[0] for c in con.description]
    assert got.columns == cols
    assert _rows(got.collect()) == _rows(expected)
