"""Event store upkeep: keep the latest ingested version of every event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(rows: DataFrame, key: str = "event_id", order: str = "ingested_ts") -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Rows equal in (key, order) must be identical, so exact copies collapse.
    ``max_by`` aggregates partially before the shuffle, so an event with very
    many versions is reduced map-side instead of landing whole on one task.
    The operation is a merge: applying it to (old result + new rows) equals
    applying it to all rows at once, and re-merging rows changes nothing.
    """
    columns = rows.columns
    picked = rows.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(order)).alias("_row"))
    return picked.select(*[F.col(f"_row.{c}").alias(c) for c in columns])


def merge_into_store(store: DataFrame, new_rows: DataFrame, key: str = "event_id", order: str = "ingested_ts") -> DataFrame:
    """Upsert new rows into a stored current-version table."""
    return latest_versions(store.unionByName(new_rows.select(*store.columns)), key, order)
