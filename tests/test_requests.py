import json
import math
import re

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stormline.sources import requests as R
from stormline.sources.requests import distinct_requests, typed_requests, with_validity
from stormline.spec import NON_NEGATIVE_FIELDS, PERCENT_FIELDS, REQUEST_NUMERIC_FIELDS, REQUEST_TEXT_FIELDS

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def brute_force(body, model_version, versions):
    """The request rules written directly with the json module."""
    codes, out = [], {}
    try:
        d = json.loads(body)
    except ValueError:
        d = None
    if not isinstance(d, dict):
        codes.append("body:malformed")
        d = {}
    for f in REQUEST_NUMERIC_FIELDS:
        x, v = d.get(f), None
        if isinstance(x, (int, float)) and not isinstance(x, bool):
            v = float(x)
        elif isinstance(x, str) and DECIMAL.match(x):
            v = float(x)
        if x is not None and v is None:
            codes.append(f"{f}:type")
        out[f.lower()] = v
    for f in REQUEST_TEXT_FIELDS:
        x = d.get(f)
        out[f.lower()] = x if isinstance(x, str) else None
        if x is not None and not isinstance(x, str):
            codes.append(f"{f}:type")
    x, m = d.get("MONTH"), None
    if isinstance(x, (int, float)) and not isinstance(x, bool) and float(x) == math.floor(x):
        m = str(int(x))
    elif isinstance(x, str) and re.match(r"^[+-]?[0-9]+$", x):
        m = str(int(x))
    if x is not None and m is None:
        codes.append("MONTH:type")
    out["month"] = m
    for f in NON_NEGATIVE_FIELDS:
        if out[f.lower()] is not None and out[f.lower()] < 0:
            codes.append(f"{f}:range")
    for f in PERCENT_FIELDS:
        if out[f.lower()] is not None and not 0 <= out[f.lower()] <= 100:
            codes.append(f"{f}:range")
    if m is not None and not 1 <= int(m) <= 12:
        codes.append("MONTH:range")
    if model_version is not None and model_version not in versions:
        codes.append("model_version:unknown")
    return sorted(set(codes)), out


# Request bodies below are made up for the test.
BODIES = [
    '{"ANOMALY_LEVEL": -0.3, "DEMAND_LOSS_MW": 250, "MONTH": 7, "NERC_REGION": "RFC"}',
    '{"TOTAL_SALES": "1,250,000", "POPULATION": "n/a", "MONTH": "July"}',
    '{"MONTH": 7.5, "POPPCT_URBAN": 101, "DEMAND_LOSS_MW": -1}',
    '{"MONTH": "07", "RES_PRICE": "12.5", "CLIMATE_REGION": 3}',
    '{"MONTH": 7.0, "PCT_LAND": null, "NOTES": "free text", "anomaly_level": 4}',
    '{"MONTH": 13}',
    '{"ANOMALY_LEVEL": 0.2, "COM_',
    "[1, 2, 3]",
    "",
    '{"MONTH": 0, "CUSTOMERS_AFFECTED": 5, "TOTAL_CUSTOMERS": true}',
    '{"POPULATION": 1e5, "TOTAL_SALES": "1e5", "RES_SALES": -2.5E-3, "COM_PRICE": {"a": 1}, "IND_PRICE": [1]}',
    '{"NERC_REGION": "R\\"FC", "CLIMATE_CATEGORY": "w\\u00e4rm", "MONTH": "-0"}',
]


def _check(spark, requests, versions):
    typed = with_validity(typed_requests(distinct_requests(requests)), versions)
    got = {r["request_id"]: r for r in typed.collect()}
    for r in requests.dropDuplicates(["request_id"]).collect():
        codes, values = brute_force(r["body"], r["model_version"], versions)
        g = got[r["request_id"]]
        assert list(g["violations"]) == codes, r["body"]
        assert g["valid"] == (not codes)
        for k, v in values.items():
            assert g[k] == v, (k, r["body"])


def test_made_up_bodies(spark):
    rows = [(i, "c", "api", None, ["1.0.0", None, "9.9.9"][i % 3], b) for i, b in enumerate(BODIES)]
    df = spark.createDataFrame(rows, "request_id bigint, client_id string, channel string, event_id bigint, model_version string, body string")
    df = df.selectExpr("request_id", "timestamp'2025-01-01 00:00:00' as sent_ts", "client_id", "channel", "event_id", "model_version", "body")
    _check(spark, df, ["1.0.0"])


# Made up: what a lenient parser would let pass, and one valid body that ends like them.
@pytest.mark.parametrize(
    "body, valid",
    [
        ("{'RES_PRICE': 5}", False),
        ('{"RES_PRICE": 5}] junk', False),
        ('{"RES_PRICE": 5}, junk', False),
        ('{"RES_PRICE": NaN}', False),
        ('{"A":1},{"B":2}', False),
        ("[1]", False),
        ('{"RES_PRICE": 5, "NOTES": "]}"}', True),
        (' {"RES_PRICE": 5} ', True),
        ('{"RES_PRICE": 5, "NOTES": %s}' % ("1" * 1200), True),
        ('{"RES_PRICE": 5, "NOTES": %s1%s}' % ("[" * 1200, "]" * 1200), True),
    ],
)
def test_only_json_objects_are_read(spark, body, valid):
    df = spark.createDataFrame([(1, "c", "api", None, None, body)], "request_id bigint, client_id string, channel string, event_id bigint, model_version string, body string")
    row = typed_requests(df.withColumn("sent_ts", F.current_timestamp())).first()
    assert list(row["body_violations"]) == ([] if valid else ["body:malformed"]) and row["res_price"] == (5.0 if valid else None)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_tables_match_brute_force(spark, folder, request):
    d = request.getfixturevalue(folder)
    versions = list(pd.read_parquet(f"{d}/model_registry.parquet")["version"])
    _check(spark, spark.read.parquet(f"{d}/risk_requests.parquet"), versions)


def test_plain_bodies_are_not_read_one_by_one(monkeypatch):
    """Bodies of known fields in their expected types make up most of a log; only the others need the slow reader."""
    # made up for the test
    plain = ['{"RES_PRICE":12.5,"MONTH":3,"NERC_REGION":"RFC"}', '{"RES_PRICE": null, "POPULATION": 7}']
    others = ['{"RES_PRICE":"12.5"}', '{"MONTH":3,"note":1}', "{}", "no json", None]
    twice = '{"MONTH":1,"MONTH":2}'
    read = []
    one_by_one = R.json_object
    monkeypatch.setattr(R, "json_object", lambda body: read.append(body) or one_by_one(body))

    def typed(bodies):
        keys = {c: [None] * len(bodies) for c in R.REQUEST_KEYS} | {"request_id": list(range(len(bodies)))}
        batch = pa.RecordBatch.from_pydict(keys | {"body": pa.array(bodies, pa.string())})
        return {row["request_id"]: row for part in R._typed_batches(iter([batch])) for row in part.to_pylist()}

    rows = typed(plain + others)
    assert read == others
    assert [rows[0][c] for c in ("res_price", "month", "nerc_region", "type_codes")] == [12.5, "3", "RFC", []]
    assert [rows[1][c] for c in ("res_price", "month", "population")] == [None, None, 7.0]
    assert rows[2]["res_price"] == 12.5 and rows[3]["month"] == "3" and rows[5]["type_codes"] == ["body:malformed"]
    # the last value of a field named twice counts, as in any other body
    assert [typed([plain[0], twice])[i]["month"] for i in (0, 1)] == ["3", "2"]
