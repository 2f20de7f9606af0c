"""Odd but valid inputs: each case once gave a wrong result. All rows are made up for the tests."""

import datetime
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from stormline.functions.cleaning import coerce_number
from stormline.functions.stats import chi2_sf
from stormline.operators import drift
from stormline.operators.monitor import late_arrivals
from stormline.session import input_stamp
from stormline.sources.requests import typed_requests
from stormline.sources.workbooks import workbook_rows


@pytest.mark.parametrize(
    ("body", "well_formed"),
    [
        (" " * 100 + '{"RES_PRICE": 5}', True),
        ('\n\t{"RES_PRICE": 5}\n', True),
        ('{"RES_PRICE": 5} trailing', False),
        ('{"RES_PRICE": 5}, {"RES_PRICE": 6}', False),
        ('[{"RES_PRICE": 5}]', False),
        ('{"RES_PRICE": 5', False),
        ("{}", True),
        ("", False),
    ],
)
def test_request_body_is_one_object(spark, body, well_formed):
    row = (1, datetime.datetime(2025, 1, 1), "c", "api", 1, None, body)
    requests = spark.createDataFrame([row], "request_id long, sent_ts timestamp, client_id string, channel string, event_id long, model_version string, body string")
    typed = typed_requests(requests).first()
    assert ("body:malformed" not in typed["body_violations"]) == well_formed
    assert typed["res_price"] == (5.0 if well_formed and "5" in body else None)


def test_export_cells_with_exponents(spark):
    cells = spark.createDataFrame([("1.2E7",), ("2.5E-2",), ("1,250",), ("7E",), ("oops",)], "cell string")
    assert [r[0] for r in cells.select(coerce_number(F.col("cell"))).collect()] == [1.2e7, 0.025, 1250.0, None, None]


def test_workbook_rows_without_numbers():
    book = io.BytesIO()
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    with zipfile.ZipFile(book, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {main}><sheetData><row><c><v>1</v></c></row><row r='5'><c><v>2</v></c></row><row><c><v>3</v></c></row></sheetData></worksheet>")
        rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
        z.writestr("xl/workbook.xml", f"<workbook {main} xmlns:r='{rel}'><sheets><sheet name='s' r:id='rId1'/></sheets></workbook>")
        package = "http://schemas.openxmlformats.org/package/2006/relationships"
        z.writestr("xl/_rels/workbook.xml.rels", f"<Relationships xmlns='{package}'><Relationship Id='rId1' Target='worksheets/sheet1.xml'/></Relationships>")
    assert [n for n, _ in workbook_rows(book.getvalue())] == [1, 5, 6]


def test_one_category_has_not_drifted():
    assert chi2_sf(0.0, 0) == 1.0


def test_feature_without_current_values_keeps_its_test(spark):
    prices = spark.createDataFrame([(float(k),) for k in range(20)] * 60, "res_price double")
    counts = drift.value_counts(prices, prices.limit(0), ["res_price"], [])
    table = drift.drift_table(counts, reference_rows=1200, numeric=["res_price"], categorical=[]).first()
    assert (table["test"], table["score"], table["drift_detected"]) == ("wasserstein", None, False)


def test_histogram_bucket_is_exact_at_its_edge(spark):
    values = [0.0, 0.3, 1.0] + [k / 10 for k in range(10)]
    column = spark.createDataFrame([(v,) for v in values], "f double")
    counts = {r["bucket"]: r["n_values"] for r in drift.histograms(drift.value_counts(column, column.limit(0), ["f"], [])).collect()}
    expected = {}
    for v in values:
        bucket = str(min(int(10 * (v - 0.0) / 1.0), 9))
        expected[bucket] = expected.get(bucket, 0) + 1
    assert counts == expected


def test_first_row_of_a_log_is_not_late(spark):
    rows = spark.createDataFrame([("a", 0, datetime.datetime(2025, 1, 1)), ("a", 1, datetime.datetime(2025, 1, 5))], "_file string, _row long, sent_ts timestamp")
    assert [r["n_late"] for r in late_arrivals(rows).orderBy("day").collect()] == [0, 0]


def test_replaced_nested_file_changes_the_stamp(spark, tmp_path):
    (tmp_path / "part=1").mkdir()
    file = tmp_path / "part=1" / "data.bin"
    file.write_bytes(b"old!")
    before = input_stamp(spark, [str(tmp_path)])
    file.write_bytes(b"new!")
    os.utime(file, (1, 1))
    assert input_stamp(spark, [str(tmp_path)]) != before
