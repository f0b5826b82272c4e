"""Session helpers: a sensibly configured local session and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "quarry", driver_memory: str = "8g"
) -> SparkSession:
    """A session with adaptive execution on, UTC time and no web UI.

    On a cluster, pass the cluster's master and a shuffle partition count sized so that
    one partition of the largest shuffle fits comfortably in executor memory.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory). A local
    session that names none gets a fresh temporary folder; on a cluster an unset folder
    raises, because iterative jobs must cut lineage in storage every executor can reach.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="quarry-checkpoint-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str, **options: str):
    """Write ``df`` once as Parquet below the shared checkpoint folder and read it back.

    Cuts lineage like a reliable checkpoint, but computes the plan a single time and
    keeps the stage on storage every executor can reach, so a lost executor costs a
    re-read rather than a recomputation of all earlier stages. The table is removed when
    the application ends. ``options`` are passed on to the Parquet writer.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.options(**options).parquet(path)
    delete_on_exit(spark, path)
    return spark.read.parquet(path)


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Have Hadoop remove ``path``, which this run has just made, when the application ends."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
