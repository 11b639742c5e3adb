"""Session settings and the shared work folder of the jobs.

Streaming checkpoints, quarantine folders and staged merges live under the
folder the cluster names in ``spark.checkpoint.dir``. It must be a shared file
system (HDFS, an object store); a machine-local folder would not survive the
loss of an executor or of the driver host.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "tickwright", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs are written for: adaptive execution
    (coalescing and skew splitting), UTC session time and a RocksDB state store
    so that large streaming state spills to disk instead of the heap."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. A local session, whose
    executors are threads of one process, gets a scratch folder if it names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickwright-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS or an object store) before running the jobs"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tickwright/{name}/{uuid.uuid4().hex}"



def materialized(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder under the checkpoint
    root and read it back: later reads are columnar and pruned, the plan above
    it starts from files, and a lost executor never replays what produced it."""
    path = new_work_dir(df.sparkSession, f"materialized/{name}")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
