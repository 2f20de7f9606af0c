"""Queries over raw CSV export lines: headers, column profile and the clean event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormline.sources import exports as X
from stormline.sources.tables import read_table


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "outage_export_lines").select("file_name", "line_no", "line")
    return X.lines_to_cells(lines)


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.header_fields(_cells(spark, tables_dir))


def drop_empty_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.column_profile(_cells(spark, tables_dir))


def load_outage_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.clean_export(_cells(spark, tables_dir))
