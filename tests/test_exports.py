import csv
import re
from collections import Counter

import pandas as pd

from stormline.sources.exports import clean_export, column_profile, header_fields, lines_to_cells

# A messy export, made up for the test: preamble, spaced header, units row,
# quoted commas, missing tokens, an empty line and junk in a numeric field.
MESSY = """Major outage events,,,,,,,
Preamble 2,,,,,,,

Preamble 4,,,,,,,
,,,,,,,
OBS,YEAR, MONTH ,ANOMALY.LEVEL,NERC.REGION,CUSTOMERS.AFFECTED,OUTAGE.DURATION,EMPTY
,Year,,numeric,,,mins,
1,2011,7,-0.3,"FRCC, SERC","70,000",3060,
2,2014,NA,NA,RFC,NA,1,
,,,,,,,
3,2010,10,-1.5,MRO,NA,NA,
4,2012,12.0,0.1,WECC,250000,oops,"""


def _lines(spark, text, name="messy.csv"):
    rows = [(name, i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_messy_csv(spark):
    cells = lines_to_cells(_lines(spark, MESSY))
    rows = {r["obs"]: r for r in clean_export(cells).collect()}
    assert sorted(rows) == [1, 2, 4]
    assert rows[1]["customers_affected"] == 70000.0 and rows[1]["month"] == "7" and rows[1]["nerc_region"] == "FRCC, SERC"
    assert rows[2]["month"] is None and rows[2]["customers_affected"] is None
    assert rows[4]["month"] == "12" and rows[4]["outage_duration"] is None
    profile = {r["column_name"]: r for r in column_profile(cells).collect()}
    assert profile["empty"]["kept"] is False and profile["month"]["kept"] is True
    names = [r["raw_name"] for r in header_fields(cells).orderBy("position").collect()]
    assert names[2] == " MONTH "


def test_header_on_line_one(spark):
    text = "YEAR,MONTH,CUSTOMERS.AFFECTED,OUTAGE.DURATION\n2001,3,5,6"
    rows = clean_export(lines_to_cells(_lines(spark, text))).collect()
    assert len(rows) == 1 and rows[0]["year"] == 2001 and rows[0]["customers_affected"] == 5.0


TOKENS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "#N/A", "None"}
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def _brute_force(lines: pd.DataFrame):
    out = []
    for _, g in lines.groupby("file_name"):
        rows = {r.line_no: next(csv.reader([r.line])) if r.line else [] for r in g.itertuples()}
        first = [x.strip() for x in rows.get(1, [])]
        hl = 1 if all(k in first for k in ("YEAR", "MONTH", "CUSTOMERS.AFFECTED")) else 6
        names = [x.strip().lower().replace(".", "_") for x in rows.get(hl, [])]
        for ln in sorted(rows):
            if ln <= hl:
                continue
            cells = [None if c in TOKENS else c for c in rows[ln]]
            if all(c is None for c in cells):
                continue
            d = {}
            for i, n in enumerate(names):
                d.setdefault(n, cells[i] if i < len(cells) else None)
            if d.get("year") == "Year" or d.get("anomaly_level") == "numeric":
                continue

            def num(t):
                t = None if t is None else t.replace(",", "").strip(" ")
                return float(t) if t is not None and DECIMAL.match(t) else None

            ca, od = num(d.get("customers_affected")), num(d.get("outage_duration"))
            if ca is None and od is None:
                continue
            out.append((d.get("obs"), d.get("nerc_region"), ca, od, num(d.get("total_sales"))))
    return out


def test_odd_lines_match_brute_force(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/outage_export_lines.parquet")
    got = clean_export(lines_to_cells(lines.select("file_name", "line_no", "line"))).collect()
    expected = _brute_force(pd.read_parquet(f"{odd_dir}/outage_export_lines.parquet"))
    got_keys = Counter((str(r["obs"]) if r["obs"] is not None else None, r["nerc_region"], r["customers_affected"], r["outage_duration"], r["total_sales"]) for r in got)
    exp_keys = Counter((e[0].strip() if e[0] else None, e[1], e[2], e[3], e[4]) for e in expected)
    assert got_keys == exp_keys


def test_rows_may_end_before_the_last_column(spark):
    """A sheet row has no cells after its last value, so it can be shorter than the header."""
    header = ["YEAR", "MONTH", "CUSTOMERS.AFFECTED", "RES.PRICE", "POPULATION"]
    cells = spark.createDataFrame([("a.xlsx", 1, header), ("a.xlsx", 2, ["2011", "7", "500"]), ("a.xlsx", 3, ["2012", "8", "600", "9.5", "7"])], "file_name string, line_no int, cells array<string>")
    rows = clean_export(cells).orderBy("year").collect()
    assert [(r["year"], r["customers_affected"], r["res_price"], r["population"]) for r in rows] == [(2011, 500.0, None, None), (2012, 600.0, 9.5, 7.0)]
