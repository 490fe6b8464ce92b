"""Session helpers: the shared work folder and a session for local runs.

Jobs that cut lineage, keep streaming progress or stage intermediate tables
write under the folder the cluster names in ``spark.checkpoint.dir``. That
folder must be on shared storage (HDFS, S3, ...) so a lost executor's work can
be recovered by any other. Only a local-mode session without the setting gets
a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session without one gets a new temporary folder; a cluster
    session without one is a configuration error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        try:
            if not spark.sparkContext.getCheckpointDir():
                spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="tessera-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_CONF, root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used where one costly intermediate feeds several branches of a plan:
    Spark recomputes a shared subplan once per branch when the branches
    prune different columns, and a written intermediate also survives the
    loss of the executors that computed it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder for one run."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def local_session(cores: int = 8, app_name: str = "tessera") -> SparkSession:
    """A session for local runs and tests, with adaptive execution on."""
    shuffle = os.environ.get("TESSERA_SHUFFLE_PARTITIONS", str(cores))
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", shuffle)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    return builder.getOrCreate()
