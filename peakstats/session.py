"""Session settings and the shared working folder used for checkpoints and staged tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution (partition coalescing and skew-join
# splitting), UTC wall clock, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (running winners, seen post ids) can outgrow executor memory; RocksDB
    # keeps it on local disk with changelog checkpoints to the shared folder.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def sizing_conf(input_bytes: int, target_partition_bytes: int = 128 << 20) -> dict:
    """Shuffle settings for an input of ``input_bytes``: start with about one shuffle
    partition per ``target_partition_bytes`` of input (at least 200) and let adaptive
    execution coalesce small ones, aiming at ``target_partition_bytes`` per task. For
    100 TB of input this starts near 800,000 partitions."""
    initial = max(200, int(input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(initial),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
    }


def build_session(app_name: str = "peakstats", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None,
                  input_bytes: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster leave ``master`` unset so that spark-submit decides. Give ``input_bytes``
    (the size of the tables a job reads) to size shuffles with ``sizing_conf``, or set
    ``shuffle_partitions`` directly.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if input_bytes:
        settings.update(sizing_conf(input_bytes))
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, staged tables and lineage cuts live below it. When the
    session names none, a local session (tests, a laptop) gets a fresh temporary folder,
    registered as the checkpoint folder so later calls agree on it; a cluster session
    must name a shared folder, since executors on other machines cannot see a local one.
    The setting is read through ``spark.conf`` first, which also works for Spark Connect
    sessions (they have no SparkContext).
    """
    folder = None
    try:
        folder = spark.conf.get("spark.checkpoint.dir")
    except Exception:
        folder = None
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        if not folder:
            raise RuntimeError("set spark.checkpoint.dir to a folder on the shared file system")
        return folder.rstrip("/")
    folder = folder or sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on the shared file system")
        folder = tempfile.mkdtemp(prefix="peakstats-")
        sc.setCheckpointDir(folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path below the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/peakstats/{purpose}-{uuid.uuid4().hex[:12]}"


def discard(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run has made itself and needs no longer."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
