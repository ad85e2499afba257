"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time (the tracking clock is converted to
# timestamps), adaptive execution for skewed keys and runtime join choice, and the
# RocksDB state store that the stateful streaming processors require.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Commit only each batch's changes to the checkpoint, not a full state snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "fieldflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Iterative jobs write their per-round state below it, so it must be storage that
    every executor and the driver can reach. Raises if the session names none.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and spark.sparkContext.master.startswith("local"):
            # Local mode runs every task on this machine, so a fresh local folder is
            # shared storage; a cluster must name its own.
            root = tempfile.mkdtemp(prefix="fieldflow-checkpoints-")
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where a large intermediate result feeds several later steps: they read the
    written table instead of recomputing it from the source, and the lineage stops here,
    so a lost executor only costs the work after it. A Parquet table is written rather
    than an RDD checkpoint, which would compute ``df`` a second time. Its folder is new
    for every call and stays until the checkpoint folder is cleared.
    """
    folder = scratch_folder(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class RoundTable:
    """The state of a search that only needs its last round, so that earlier ones don't pile up.

    Rounds are written in turn to two folders of its own below the checkpoint folder, each in place
    of the last but one. What a round shuffled is removed from the executors once it is written.
    """

    CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folders = [scratch_folder(spark, "round"), scratch_folder(spark, "round")]

    def put(self, df: DataFrame) -> DataFrame:
        """Write ``df``, which may read the round before, and read it from there."""
        self.folders.reverse()
        before = self.spark.conf.get(self.CLEANUP, "false")
        self.spark.conf.set(self.CLEANUP, "true")
        try:
            df.write.mode("overwrite").parquet(self.folders[0])
        finally:
            self.spark.conf.set(self.CLEANUP, before)
        return self.spark.read.schema(df.schema).parquet(self.folders[0])
