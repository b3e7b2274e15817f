"""Spark session set-up and the shared scratch location."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in the library is written for. Times are compared and
# bucketed as absolute instants, but UTC keeps printed values unambiguous.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Session windows: merge a hot editor's sessions inside each map task
    # before the shuffle, so one busy account does not ship every row.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (open windows, sessions) in RocksDB: off-heap and on
    # local disk, so many open keys do not pressure the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "editpulse",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the library's defaults.

    On a cluster leave ``master`` unset and let ``spark-submit`` decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Folder for checkpoints and intermediate tables that every executor sees.

    The cluster names it in ``spark.checkpoint.dir``. Only when that is unset,
    as in a local test run, a fresh folder under the system temp dir is made
    and recorded in the session so later calls agree.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get(_LOCAL_ROOT_KEY, None)
    if not root:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise RuntimeError(f"set spark.checkpoint.dir to a folder that all executors of {master} share")
        root = tempfile.mkdtemp(prefix="editpulse-")
        spark.conf.set(_LOCAL_ROOT_KEY, root)
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root.rstrip("/")


# Where a session without spark.checkpoint.dir remembers its local fallback.
_LOCAL_ROOT_KEY = "editpulse.local.root"


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under :func:`shared_root` for one run of a job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared root."""
    root = shared_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))


def checkpointed(df):
    """``df`` written to the shared checkpoint folder, with its lineage cut.

    The rows are persisted first: a reliable checkpoint otherwise computes
    the plan twice, once for the action and once more to write the files.
    """
    from pyspark import StorageLevel
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def sized_for(input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict:
    """Partition settings for an input of ``input_bytes``.

    Scans read ``target_partition_bytes`` per task; shuffles start with about
    one partition per target size of input, which AQE then coalesces to its
    advisory size, so reducers hold a few hundred megabytes and spill rarely.
    Pass the result as ``build_session(extra_conf=...)``.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
    }
