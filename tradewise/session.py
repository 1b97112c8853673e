"""Session settings the reports are tuned for, and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every report relies on: zone-free timestamps are compared in UTC,
# adaptive execution re-plans joins and partition counts at run time and splits
# skewed join partitions (one customer and one product hold a large share of
# all rows).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    # Line copies are dropped on the header join's own partitioning, which
    # would otherwise stop adaptive execution from splitting a skewed invoice;
    # forcing it adds a shuffle only when such a partition is actually found.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming joins keep every header and line in state: RocksDB keeps it off-heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tradewise",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings.

    On a cluster leave ``master`` unset so spark-submit decides it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    It is read from ``spark.checkpoint.dir``. Only a local session may run
    without one: it then gets a fresh folder of its own, which is also set as
    the session's checkpoint folder. A cluster session without the setting is
    an error, because a machine-local folder is not visible to all executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tradewise-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared folder for one job run."""
    import uuid

    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write rows that several later steps read to the shared folder, and read them back.

    They are then made once, and a lost executor doesn't cost the work that led to them.
    """
    path = new_output_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)
