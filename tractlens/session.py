"""Spark session settings and the shared storage folder."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution (runtime broadcast decisions
# from measured sizes, partition coalescing toward a target size, skew
# splitting), scan splits of a size an executor core handles comfortably,
# streaming state on disk rather than in executor memory,
# UTC dates, and Arrow for the few grouped pandas steps. On a large cluster,
# set spark.sql.shuffle.partitions high (adaptive execution coalesces small
# ones) so that no shuffle partition outgrows executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tractlens", extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, named by ``spark.checkpoint.dir``.

    Jobs write their stored tables and streaming checkpoints below it. The
    setting is read from the session (or the context's checkpoint folder);
    the library never falls back to a machine-local folder.
    """
    # The configured folder, not the per-application subfolder Spark creates in
    # it, so that stored runs and stream checkpoints outlive the application.
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return folder.rstrip("/")


def new_run_id() -> str:
    """Sortable, unique name for one run's output."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df):
    """Store a table that many later steps read, and read it back.

    The rows are written once to the shared folder instead of being computed
    again for each use. Spark knows the size of the stored files, so it
    broadcasts small tables and leaves the large ones they meet in place.
    """
    path = f"{shared_folder(df.sparkSession)}/tables/{new_run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
