import os
import tempfile
from collections import Counter

from stormline.plans import jobs
from stormline.plans.export_queries import load_outage_export
from stormline.sources.exports import read_export_files


def test_export_files_on_storage(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/outage_export_lines.parquet").collect()
    folder = tempfile.mkdtemp(prefix="run-")
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    for name, rows in by_file.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write("\n".join(line for _, line in sorted(rows)) + "\n")
    read = read_export_files(spark, folder)
    assert Counter(map(tuple, read.collect())) == Counter((r["file_name"], r["line_no"], r["line"]) for r in lines)
    out = jobs.load_export_files_job(spark, folder, tempfile.mkdtemp(prefix="run-"))
    assert Counter(map(tuple, spark.read.parquet(out).collect())) == Counter(map(tuple, load_outage_export(spark, small_dir).collect()))


def test_request_jobs_route_every_request(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-")
    paths = jobs.score_requests_job(spark, small_dir, out)
    n_all = spark.read.parquet(f"{small_dir}/risk_requests.parquet").select("request_id").distinct().count()
    n_bad = spark.read.parquet(paths["quarantine"]).count()
    n_ok = spark.read.parquet(paths["valid"]).count()
    assert n_bad + n_ok == n_all and n_bad > 0
    assert spark.read.parquet(paths["predictions"]).count() == n_ok
