"""Building blocks shared by the streaming jobs.

Landing uses Spark's file sink, whose metadata log makes it exactly-once.
Sinks written from ``foreachBatch`` put each micro-batch in its own
``batch_id=<n>`` folder and only ever add files, never delete them; a batch
replayed after a failure can add the same rows again, so every reader of
such a table is insensitive to repeated identical rows (it keeps the newest
version per key, takes distinct rows or the latest snapshot).  Keyed history
is additionally partitioned by a hash bucket of the key, so a batch reads
back only the buckets it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadlens.session import read_parquet_if_present

# Hash buckets of keyed history tables.
STATE_BUCKETS = 64


def bucket_of(key: str | Column, buckets: int = STATE_BUCKETS) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k), F.lit(buckets)).cast("int")


def file_stream(spark: SparkSession, folder: str, file_glob: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of ``folder`` whose names match ``file_glob``, as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def write_batch_folder(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Adds one micro-batch's rows under ``batch_id=<n>`` (a replay may add
    them again).  An empty batch writes nothing."""
    if df.isEmpty():
        return
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table}/batch_id={batch_id}")


def read_latest_snapshot(spark: SparkSession, table: str) -> DataFrame | None:
    """The rows of the newest ``batch_id`` folder of a snapshot table, each once."""
    stored = read_parquet_if_present(spark, table)
    if stored is None:
        return None
    newest = stored.agg(F.max("batch_id").alias("batch_id"))
    return stored.join(newest, "batch_id").drop("batch_id").distinct()


def read_appended(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All batches of an appended table (empty when nothing was written yet)."""
    stored = read_parquet_if_present(spark, table, schema)
    if stored is None:
        return spark.createDataFrame([], schema)
    return stored.select(*schema.fieldNames())


def run_until_caught_up(*queries: StreamingQuery) -> None:
    """Waits for ``availableNow`` queries to finish and re-raises a failure."""
    for query in queries:
        query.awaitTermination()
        err = query.exception()
        if err is not None:
            raise err
