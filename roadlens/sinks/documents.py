"""Search-document destination: JSON Lines of ``{_index, _batch, _source}`` documents
with NULL fields kept.

``_batch`` says which documents a search store receives in one request: at most
``batch_size`` share a value.  Files keep the size that Spark gives them, so the
number of files doesn't grow with the number of batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def document_schema(source: T.StructType) -> T.StructType:
    return T.StructType([
        T.StructField("_index", T.StringType()),
        T.StructField("_batch", T.StringType()),
        T.StructField("_source", source),
    ])


def ensure_destination(spark: SparkSession, path: str, source: T.StructType) -> None:
    """Creates the typed destination only if it is absent."""
    spark.createDataFrame([], document_schema(source)).write.mode("ignore").json(path)


def as_documents(df: DataFrame, index: str, batch_size: int) -> DataFrame:
    """Each row wrapped as a document of ``index``, in batches of this load.

    Row ids are consecutive within a partition, so a range of ``batch_size`` ids
    holds at most that many rows, and needs no shuffle.
    """
    load = uuid.uuid4().hex[:12]
    number = F.floor(F.monotonically_increasing_id() / F.lit(batch_size)).cast("string")
    return df.select(F.lit(index).alias("_index"), F.concat(F.lit(f"{load}-"), number).alias("_batch"),
                     F.struct(*[F.col(c) for c in df.columns]).alias("_source"))


def write_documents(df: DataFrame, path: str, index: str, batch_size: int = 1000) -> None:
    """Appends rows as documents, at most ``batch_size`` per batch, NULL fields kept."""
    as_documents(df, index, batch_size).write.mode("append").option("ignoreNullFields", "false").json(path)


def read_documents(spark: SparkSession, path: str, source: T.StructType, index: str | None = None) -> DataFrame:
    """The stored documents' sources (of one index, when given), typed by ``source``."""
    docs = spark.read.schema(document_schema(source)).json(path)
    if index is not None:
        docs = docs.where(F.col("_index") == index)
    return docs.select("_source.*")
