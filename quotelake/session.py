"""Session helpers: UTC time, scratch space for jobs that write files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from quotelake.sources.folders import make_until_exit

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Without it, one object with a repeated key makes Spark drop every value of its message.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "quotelake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session configured the way the jobs expect.

    The jobs rely on a UTC session clock, adaptive query execution (runtime
    re-planning, skew-join splitting and partition coalescing) and Arrow for
    the few pandas helpers.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        REPEATED_KEYS: "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        STATE_STORE_KEY: STATE_ON_DISK,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Make the session clock UTC, as bar buckets, folder names and ISO text are; let JSON values repeat keys."""
    spark.conf.set(REPEATED_KEYS, "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job scratch.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without either gets a fresh temporary folder;
    a cluster session without a shared folder is an error, because a
    machine-local folder is not visible to every executor.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) before running jobs that land files")
    root = tempfile.mkdtemp(prefix="quotelake-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job; it goes when the session ends."""
    return make_until_exit(spark, f"{checkpoint_root(spark)}/quotelake/{job}-{uuid.uuid4().hex[:12]}")


def write_once(spark: SparkSession, df, name: str):
    """Write a small derived table into a new job folder and read it back.

    Jobs that use one derived table (such as the run universes) in several
    branches read it from here instead of recomputing it per branch; the
    write also cuts the lineage, so a lost executor does not recompute it.
    """
    path = f"{job_folder(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.parquet(path)
