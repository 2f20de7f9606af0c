"""The shared inputs of the jobs, built from the tables of one data folder.

current events  -> latest ingested version of each outage event
cleaned events  -> current events with NaN as NULL, month normalized, rows
                   missing both outcomes dropped
labelled events -> cleaned events plus ``high_impact``
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stormline.functions.features import derived_columns
from stormline.operators.curate import latest_versions
from stormline.operators.labelling import Thresholds, clean_events, impact_thresholds, label_high_impact
from stormline.session import materialize, shared_table
from stormline.sources.tables import read_table, table_path


def current_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_versions(read_table(spark, tables_dir, "outage_events"))


def cleaned_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_events(current_events(spark, tables_dir))


def with_derived_features(df: DataFrame) -> DataFrame:
    """Append the four derived numeric features and the season."""
    return df.withColumns(derived_columns())


@dataclass
class Labelled:
    events: DataFrame
    thresholds: Thresholds


def labelled(spark: SparkSession, tables_dir: str) -> Labelled:
    """Labelled events with derived features, and the thresholds used.

    Written once per session (under the checkpoint folder) while the event
    table is unchanged, since most jobs start from it.
    """

    def build():
        # written once: the thresholds and the labels both read it
        cleaned = materialize(cleaned_events(spark, tables_dir), "cleaned-events")
        thresholds = impact_thresholds(cleaned)
        return with_derived_features(label_high_impact(cleaned, thresholds)), thresholds

    events, thresholds = shared_table(spark, "labelled-events", [table_path(tables_dir, "outage_events")], build)
    return Labelled(events, thresholds)


def labelled_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled events: cleaned current events plus ``high_impact`` (derived features included)."""
    return labelled(spark, tables_dir).events


def labelled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled events with derived features: the reference side of training and drift."""
    return labelled(spark, tables_dir).events
