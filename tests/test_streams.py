import os
import tempfile

from stormline.plans import monitor_queries as MQ
from stormline.plans import request_queries as RQ
from stormline.streaming import outcomes as OS
from stormline.streaming import requests as RS


def _split_table(spark, src_dir, name, parts, out_dir):
    """Copy a table into several files so the stream sees several batches."""
    df = spark.read.parquet(f"{src_dir}/{name}.parquet")
    folder = os.path.join(out_dir, f"{name}.parquet")
    df.repartition(parts).write.parquet(folder)
    return folder


def _tables(spark, src_dir, parts):
    out = tempfile.mkdtemp(prefix="run-")
    for name in ("risk_requests", "outage_outcomes"):
        _split_table(spark, src_dir, name, parts, out)
    for name in ("model_registry", "model_nodes", "outage_events"):
        spark.read.parquet(f"{src_dir}/{name}.parquet").write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def test_score_stream_equals_batch_and_survives_restart(spark, small_dir):
    tables = _tables(spark, small_dir, 4)
    root = tempfile.mkdtemp(prefix="run-")
    RS.run_request_stream(spark, tables, root)
    # a second start resumes from the checkpoint and must not add rows
    RS.run_request_stream(spark, tables, root)
    streamed = RS.predictions(spark, root)
    batch = RQ.score_requests(spark, small_dir)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_outcome_stream_equals_batch(spark, small_dir):
    tables = _tables(spark, small_dir, 3)
    root = tempfile.mkdtemp(prefix="run-")
    OS.run_outcome_stream(spark, tables, root)
    streamed = OS.outcome_store(spark, root)
    batch = MQ.merge_outcomes(spark, small_dir)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_replayed_batch_lands_once(spark, small_dir):
    from stormline.plans.model_queries import load_models

    models = load_models(spark, small_dir)
    versions = sorted(models.ensembles)
    paths = RS.IntakePaths(tempfile.mkdtemp(prefix="run-"))
    rows = spark.read.parquet(f"{small_dir}/risk_requests.parquet")
    first, second = rows.randomSplit([0.5, 0.5], seed=3)
    RS.process_batch(spark, first, 0, paths, models, versions)
    RS.process_batch(spark, first, 0, paths, models, versions)  # replay after a failure before commit
    RS.process_batch(spark, second.unionByName(first.limit(5)), 1, paths, models, versions)  # redelivered copies
    streamed = RS.predictions(spark, paths.root)
    batch = RQ.score_requests(spark, small_dir)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_outcome_store_compaction(spark, small_dir):
    tables = _tables(spark, small_dir, 3)
    root = tempfile.mkdtemp(prefix="run-")
    OS.run_outcome_stream(spark, tables, root)
    before = OS.outcome_store(spark, root)
    assert OS.compact_outcome_store(spark, root) is not None
    after = OS.outcome_store(spark, root)
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    # a batch after the snapshot still merges against the compacted state
    reports = spark.read.parquet(f"{small_dir}/outage_outcomes.parquet")
    OS.merge_batch(spark, reports.limit(20), 99, root)
    replayed = OS.outcome_store(spark, root)
    assert replayed.exceptAll(MQ.merge_outcomes(spark, small_dir)).count() == 0


def test_volume_stream_equals_batch_after_every_restart(spark, small_dir):
    """New files, redelivered requests among them, arrive between two runs; a third run finds nothing new."""
    from stormline.plans import stream_queries as SQ

    tables, root = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    first, second = spark.read.parquet(f"{small_dir}/risk_requests.parquet").randomSplit([0.6, 0.4], seed=5)
    folder = os.path.join(tables, "risk_requests.parquet")
    for rows in (first, second.unionByName(first.limit(50)), None):
        if rows is not None:
            rows.repartition(2).write.mode("append").parquet(folder)
        streamed = SQ.volume_anomaly_stream(spark, tables, root)
        batch = MQ.volume_anomaly(spark, tables)
        assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
