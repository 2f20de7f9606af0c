"""Write-side jobs: the tables other teams read, written under an output root.

Each job writes Parquet tables (overwrite) and returns their paths, so a
scheduler can run it again after a failure and get the same result.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from stormline.operators.labelling import label_summary
from stormline.plans import datasets as D
from stormline.plans.model_queries import attributions
from stormline.plans.request_queries import checked_requests, quarantine, scored_requests
from stormline.sources.exports import clean_export, lines_to_cells, read_export_files


def prepare_dataset_job(spark: SparkSession, tables_dir: str, out_root: str) -> dict[str, str]:
    """Write the labelled training table and its label summary."""
    lab = D.labelled(spark, tables_dir)
    paths = {"labelled": os.path.join(out_root, "labelled_events"), "summary": os.path.join(out_root, "label_summary")}
    lab.events.write.mode("overwrite").parquet(paths["labelled"])
    label_summary(lab.events, lab.thresholds).write.mode("overwrite").parquet(paths["summary"])
    return paths


def validate_requests_job(spark: SparkSession, tables_dir: str, out_root: str) -> dict[str, str]:
    """Route rejected requests (with their violations) to quarantine and valid ones on."""
    checked = checked_requests(spark, tables_dir)
    paths = {"quarantine": os.path.join(out_root, "quarantine"), "valid": os.path.join(out_root, "valid_requests")}
    quarantine(checked).write.mode("overwrite").parquet(paths["quarantine"])
    checked.where(F.col("valid")).drop("violations", "valid").write.mode("overwrite").parquet(paths["valid"])
    return paths


def score_requests_job(spark: SparkSession, tables_dir: str, out_root: str) -> dict[str, str]:
    """Validate (quarantining rejects) and write the prediction table, partitioned by send day."""
    paths = validate_requests_job(spark, tables_dir, out_root)
    paths["predictions"] = os.path.join(out_root, "predictions")
    scored = scored_requests(spark, tables_dir).withColumn("day", F.to_date("sent_ts"))
    scored.select(
        "request_id", F.round("probability", 4).alias("probability"), "prediction", "risk_tier", "model_version", "day"
    ).write.mode("overwrite").partitionBy("day").parquet(paths["predictions"])
    return paths


def attributions_job(spark: SparkSession, tables_dir: str, out_root: str) -> str:
    """Write the attribution table of the active model over the labelled events."""
    path = os.path.join(out_root, "attributions")
    attributions(spark, tables_dir).write.mode("overwrite").parquet(path)
    return path


def load_export_files_job(spark: SparkSession, export_path: str, out_root: str) -> str:
    """Read CSV export files from storage and write the clean event table."""
    path = os.path.join(out_root, "clean_events")
    clean_export(lines_to_cells(read_export_files(spark, export_path))).write.mode("overwrite").parquet(path)
    return path
