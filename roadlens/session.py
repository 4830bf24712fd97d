"""Session settings, the shared work folder and lineage cuts.

Jobs that store tables (clean tables, quarantine, documents, stream state)
write them under one shared folder.  It is the checkpoint folder the cluster
names in ``spark.checkpoint.dir``; only when that is unset (local runs and
tests) does the library fall back to a folder under the SQL warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "roadlens",
                  shuffle_partitions: int = 8, driver_memory: str = "12g",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC clock, AQE on, no UI).

    ``driver_memory`` matters in local mode, where the driver runs the tasks.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def work_root(spark: SparkSession) -> str:
    """Shared folder for stored tables and checkpoints of this application."""
    base = _conf(spark, "spark.checkpoint.dir")
    if not base:
        warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
        base = f"{warehouse.rstrip('/')}/_roadlens"
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """Sets the RDD checkpoint folder from ``work_root`` when none is set yet.

    A session without a local SparkContext (a remote client) relies on the
    server's own setting and is left unchanged.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        return None
    current = sc.getCheckpointDir()
    if current:
        return current
    root = f"{work_root(spark)}/checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex[:16]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the shared folder, cutting the lineage.

    Unlike a local checkpoint it survives the loss of the executor that
    computed it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def read_parquet_if_present(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path`` (read with ``schema`` when given), or None
    when nothing has been stored there yet."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
