"""Late outcome reports: the per-event outcome store and its use as live labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTCOME_COLUMNS = ("report_id", "reported_ts", "report_status", "customers_affected", "outage_duration")


def current_outcomes(reports: DataFrame) -> DataFrame:
    """One row per event: the report with the greatest reported_ts (then report_id), and the distinct report count.

    Exact copies count once; the result does not depend on arrival order or
    on how rows are split into batches, and replaying rows changes nothing.
    """
    chosen = F.max_by(F.struct(*[F.col(c) for c in OUTCOME_COLUMNS]), F.struct("reported_ts", "report_id"))
    return reports.groupBy("event_id").agg(chosen.alias("_r"), F.countDistinct("report_id").alias("n_reports")).select(
        "event_id", *[F.col(f"_r.{c}").alias(c) for c in OUTCOME_COLUMNS], "n_reports"
    )


def latest_requests_per_event(scored: DataFrame) -> DataFrame:
    """Per live event, its latest scored request (greatest sent_ts, then request_id)."""
    chosen = F.max_by(F.struct("request_id", "sent_ts", "probability", "model_version"), F.struct("sent_ts", "request_id"))
    return scored.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(chosen.alias("_q")).select(
        "event_id", "_q.request_id", "_q.sent_ts", "_q.probability", "_q.model_version"
    )
