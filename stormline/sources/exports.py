"""Raw outage exports (CSV lines or spreadsheet rows) to the clean event table.

Input is one row per physical line: (file_name, line_no, cells array<string>).
Per file the header is line 1 when its trimmed fields include YEAR, MONTH and
CUSTOMERS.AFFECTED, else line 6 (after a 5-line preamble). Columns are matched
by normalized name, never by position, so files may order them differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormline.functions.cleaning import coerce_number, normalize_month
from stormline.spec import HEADER_PROBE, MISSING_TOKENS, PREAMBLE_LINES

# Output columns of the clean table, in order, with their types.
TEXT_OUTPUT = ("postal_code", "nerc_region", "climate_region", "climate_category", "cause_category")
NUMERIC_OUTPUT = (
    "anomaly_level",
    "demand_loss_mw",
    "res_price",
    "com_price",
    "ind_price",
    "total_price",
    "total_sales",
    "total_customers",
    "pc_realgsp_state",
    "pc_realgsp_rel",
    "pc_realgsp_change",
    "util_realgsp",
    "util_contri",
    "population",
    "poppct_urban",
    "popden_urban",
    "popden_rural",
    "areapct_urban",
    "pct_land",
    "pct_water_tot",
    "customers_affected",
    "outage_duration",
    "res_sales",
)


OUTPUT_COLUMNS = ("obs", "year", "month", *TEXT_OUTPUT, *NUMERIC_OUTPUT)


def normalize_name(raw: Column) -> Column:
    """Header name: trimmed, lower-cased, each '.' replaced by '_'."""
    return F.replace(F.lower(F.trim(raw)), F.lit("."), F.lit("_"))


def csv_cells(lines: DataFrame, max_fields: int) -> DataFrame:
    """Split CSV lines (double-quote quoting) into cell arrays of up to ``max_fields`` fields."""
    schema = ", ".join(f"c{i} STRING" for i in range(max_fields))
    parsed = F.from_csv(
        F.col("line"),
        schema,
        {"quote": '"', "escape": '"', "nullValue": "\u0000", "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
    )
    cells = lines.select("file_name", "line_no", parsed.alias("_p"))
    return cells.select("file_name", "line_no", F.array(*[F.col(f"_p.c{i}") for i in range(max_fields)]).alias("cells"))


def max_header_fields(lines: DataFrame) -> int:
    """Upper bound of fields per line: the largest count of commas on any line, plus one."""
    n = lines.agg(F.max(F.length("line") - F.length(F.regexp_replace("line", ",", "")))).first()[0]
    return int(n or 0) + 1


def lines_to_cells(lines: DataFrame) -> DataFrame:
    return csv_cells(lines, max_header_fields(lines))


def headers(cells: DataFrame) -> DataFrame:
    """One row per file: header line number and raw header fields."""
    first = cells.where(F.col("line_no") == 1).select(
        "file_name", F.transform("cells", lambda c: F.trim(c)).alias("_trimmed"), F.col("cells").alias("_line1")
    )
    is_header = F.lit(True)
    for name in HEADER_PROBE:
        is_header = is_header & F.array_contains("_trimmed", name)
    probe = first.select("file_name", F.when(is_header, 1).otherwise(PREAMBLE_LINES + 1).alias("header_line"))
    hdr = cells.join(probe, "file_name").where(F.col("line_no") == F.col("header_line"))
    return hdr.select("file_name", "header_line", F.col("cells").alias("raw_names"))


def header_fields(cells: DataFrame) -> DataFrame:
    """One row per file and header field: position (1-based), raw_name and column_name."""
    hdr = headers(cells)
    return hdr.select("file_name", F.posexplode("raw_names").alias("pos", "raw_name")).where(
        F.col("raw_name").isNotNull()
    ).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("position"), "raw_name", normalize_name(F.col("raw_name")).alias("column_name")
    )


def _missing(c: Column) -> Column:
    return c.isNull() | c.isin(*MISSING_TOKENS)


def data_cells(cells: DataFrame) -> DataFrame:
    """Data lines with missing tokens as NULL, named by the file's normalized header.

    Keeps: file_name, line_no, names (normalized header), values (cells with
    missing tokens as NULL). Drops all-NULL lines and units rows.
    """
    named = headers(cells).select("file_name", "header_line", F.transform("raw_names", lambda n: normalize_name(n)).alias("names"))
    # Position of every output column in each file's header, computed once per file.
    hdr = named.select(
        "file_name",
        "header_line",
        "names",
        *[F.array_position("names", F.lit(c)).cast("int").alias(f"_pos_{c}") for c in OUTPUT_COLUMNS],
    )
    body = cells.join(hdr, "file_name").where(F.col("line_no") > F.col("header_line"))
    values = F.transform("cells", lambda c: F.when(~_missing(c), c))
    body = body.select("file_name", "line_no", "names", values.alias("values"), *[f"_pos_{c}" for c in OUTPUT_COLUMNS])
    body = body.where(F.exists("values", lambda v: v.isNotNull()))
    units = _cell("year").eqNullSafe(F.lit("Year")) | _cell("anomaly_level").eqNullSafe(F.lit("numeric"))
    return body.where(~F.coalesce(units, F.lit(False)))


def _cell(name: str) -> Column:
    """The data line's cell of output column ``name`` (NULL when the file lacks it or the line ends before it)."""
    pos = F.col(f"_pos_{name}")
    return F.when(pos > 0, F.try_element_at(F.col("values"), pos))


def column_profile(cells: DataFrame) -> DataFrame:
    """Per normalized column name: files whose header has it, non-NULL cells over all data lines, kept."""
    fields = header_fields(cells)
    n_files = fields.groupBy("column_name").agg(F.countDistinct("file_name").alias("n_files"))
    body = data_cells(cells)
    pairs = body.select(F.explode(F.arrays_zip("names", "values")).alias("z")).select(
        F.col("z.names").alias("column_name"), F.col("z.values").alias("value")
    )
    n_values = pairs.where(F.col("column_name").isNotNull()).groupBy("column_name").agg(F.count("value").alias("n_values"))
    return n_files.join(n_values, "column_name", "left").select(
        "column_name",
        F.col("n_files").cast("bigint"),
        F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"),
        (F.coalesce("n_values", F.lit(0)) > 0).alias("kept"),
    )


def clean_export(cells: DataFrame) -> DataFrame:
    """The clean event table of a set of export files (one row per remaining data line)."""
    body = data_cells(cells)
    exprs = [
        F.trim(_cell("obs")).try_cast("bigint").alias("obs"),
        F.trim(_cell("year")).try_cast("int").alias("year"),
        normalize_month(_cell("month")).alias("month"),
        *[_cell(c).alias(c) for c in TEXT_OUTPUT],
        *[coerce_number(_cell(c)).alias(c) for c in NUMERIC_OUTPUT],
    ]
    table = body.select(*exprs)
    table = table.where(F.col("customers_affected").isNotNull() | F.col("outage_duration").isNotNull())
    order = ["obs", "year", "month", *TEXT_OUTPUT, *[c for c in NUMERIC_OUTPUT if c not in ("customers_affected", "outage_duration", "res_sales")], "customers_affected", "outage_duration", "res_sales"]
    return table.select(*order)


def read_export_files(spark, path: str) -> DataFrame:
    """Export lines from CSV files on storage: (file_name, line_no, line).

    Each file is read whole (``wholetext``) so its lines keep their exact
    numbers; export files are small (a few thousand lines), and files are
    read in parallel across tasks.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"), F.col("value")
    )
    lines = files.select("file_name", F.posexplode(F.split(F.regexp_replace("value", "\r\n", "\n"), "\n")).alias("pos", "line"))
    # a trailing newline ends the last line; it does not start an empty one
    last = F.max("pos").over(Window.partitionBy("file_name"))
    return (
        lines.withColumn("_last", last)
        .where(~((F.col("pos") == F.col("_last")) & (F.col("line") == "")))
        .select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
    )
