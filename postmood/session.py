"""Session helpers: building a session and locating shared work folders."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session settings every job relies on: UTC wall clock for all date logic,
# adaptive execution for partition coalescing and skewed-join splitting.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Scoring is bound by CPU, not bytes: a small input must still be spread
    # over all cores instead of being coalesced into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The JVM's full Unicode case mapping, as fast as ICU's is slow on
    # hundreds of millions of short tokens.
    "spark.sql.icu.caseMappings.enabled": "false",
    # No Python call-site capture on every column function: it costs
    # milliseconds per call while the scorer's plan is being built.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

#: Size of the batches in which documents go to Python workers.
ARROW_BATCH = "4m"


def build_session(app_name: str = "postmood", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All day, week and hour logic is defined on UTC wall-clock time."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def bound_arrow_batches(spark: SparkSession) -> None:
    """Hand rows to Python in Arrow batches of at most ``ARROW_BATCH`` bytes,
    unless the session has a size of its own.

    Every running task holds a batch several times over, in Spark's buffers and
    in its Python worker. Spark's default of 64 MB is more than whole documents
    leave room for beside the heap of an executor.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, ARROW_BATCH)


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and streaming checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a private temporary folder, which is then
    registered as its checkpoint folder.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="postmood-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"




def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system API."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def to_run_ts(value: str | dt.datetime | None):
    """A run timestamp as a literal column, whole seconds; ``None`` is now."""
    if value is None:
        return F.date_trunc("second", F.current_timestamp())
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp(F.lit(str(value)))


def logical_run_ts(frame: DataFrame, column: str) -> str:
    """The logical run time of a daily job over ``frame``.

    A scheduler runs the job for fetch day D at midnight (UTC) starting day
    D + 1, so the run time is the midnight after the latest ``column`` value.
    Only one scalar reaches the driver.
    """
    day = frame.agg(F.date_add(F.to_date(F.max(column)), 1).cast("string").alias("d")).first()["d"]
    return f"{day or '1970-01-01'} 00:00:00"
