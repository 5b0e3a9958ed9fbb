"""Session helpers: sensible defaults and the shared checkpoint folder."""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid

from py4j.protocol import Py4JError
from pyspark import SparkContext
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
PROCESS = uuid.uuid4().hex[:12]
_sessions: set[str] = set()


def is_local(master: str) -> bool:
    """True if driver and executors are one process, which a local cluster's are not."""
    return master.startswith("local") and not master.startswith("local-cluster")


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "clearway", checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs in this package.

    Adaptive execution re-plans joins from runtime sizes (a side is only
    broadcast when its measured size is under the threshold) and splits skewed
    shuffle partitions.  Timestamps are interpreted in UTC.  A local session
    gets 8 shuffle partitions unless told otherwise; a cluster keeps its own setting.
    """
    if shuffle_partitions is None and is_local(master):
        shuffle_partitions = 8
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system folder (it is a
    static setting, given when the session is built).  Only a local-mode
    session without it gets a private folder, created once and recorded as the
    context's checkpoint folder so that later calls agree.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark.sparkContext.master):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a shared folder for checkpoints")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clearway-ckpt-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, removed when the process ends.

    All of a process's folders lie in one folder of its own under the checkpoint root.
    """
    session = os.path.join(checkpoint_root(spark), f"clearway-{PROCESS}")
    if session not in _sessions:
        _sessions.add(session)
        atexit.register(_remove, session)
    return os.path.join(session, f"{purpose}-{uuid.uuid4().hex[:12]}")


def _remove(folder: str) -> None:
    """Delete a folder that this process made, if Spark's JVM is still there to do it."""
    jvm = SparkContext._jvm
    try:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(path, True)
    except (Py4JError, OSError, AttributeError):
        print(f"not removed: {folder}")


def materialize(df, purpose: str = "stage"):
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    Used where a result feeds several branches of one plan: the branches then
    scan the stored columns they need instead of recomputing the result, and
    the lineage is cut, so a lost executor costs a re-read rather than a
    recomputation.  (A reliable ``checkpoint()`` would compute the plan twice,
    once to count and once to save, and store rows that cannot be pruned.)
    """
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
