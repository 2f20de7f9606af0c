"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC instants, adaptive execution for runtime
# re-planning (partition coalescing, skew-join splitting), Arrow transfer, and
# stream state on disk instead of in executor memory.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(app_name: str = "stormline", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests, with the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    A cluster names it in ``spark.checkpoint.dir``. Only a local session may leave
    it unset and gets a temporary folder: on a cluster each executor would write
    to its own disk.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="stormline-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df, name: str):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage (and the plan) at a table every later step can reread,
    so a lost executor costs a re-read instead of a recomputation, and large
    compiled expressions are optimized once instead of inside every consumer.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


# Shared inputs written once per session and input state: (app id, name, input stamp) -> (path, extras).
_SHARED: dict[tuple, tuple[str, object]] = {}


def input_stamp(spark: SparkSession, paths: list[str]) -> tuple:
    """Path, size and modification time of every file under each input path, via the Hadoop file system."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        if not fs.exists(hp):
            out.append((p, None))
            continue
        files, found = fs.listFiles(hp, True), []
        while files.hasNext():
            file = files.next()
            found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
        out.append((p, *sorted(found)))
    return tuple(out)


def shared_table(spark: SparkSession, name: str, inputs: list[str], build):
    """A table several jobs share, written once per session while its inputs are unchanged.

    ``build`` returns (DataFrame, extras); the frame is written under the
    checkpoint folder and reread, ``extras`` (small driver-side values such as
    fitted thresholds) are kept beside it.
    """
    key = (spark.sparkContext.applicationId, name, input_stamp(spark, inputs))
    hit = _SHARED.get(key)
    if hit is None:
        df, extras = build()
        path = work_dir(spark, name)
        df.write.parquet(path)
        hit = (path, extras)
        _SHARED[key] = hit
    return spark.read.parquet(hit[0]), hit[1]


_MEMO: dict[tuple, object] = {}


def memo(spark: SparkSession, name: str, inputs: list[str], build):
    """A driver-side result (such as a fitted training run) computed once per session and input state."""
    key = (spark.sparkContext.applicationId, name, input_stamp(spark, inputs))
    if key not in _MEMO:
        _MEMO[key] = build()
    return _MEMO[key]


def remembered(spark: SparkSession, name: str, inputs: list[str]):
    """The result that ``memo`` keeps under this name and input state, or None."""
    return _MEMO.get((spark.sparkContext.applicationId, name, input_stamp(spark, inputs)))
