"""Episodes of incidents, kept up to date as sightings stream in."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadlens.operators.episodes import daily_spans, episodes, sightings
from roadlens.session import read_parquet_if_present
from roadlens.sinks.buckets import bucket, buckets_in, open_tables

_TEXT, _TIME = T.StringType(), T.TimestampNTZType()
_SEEN = T.StructType().add("uuid", _TEXT).add("seen", _TIME).add("zone", _TEXT)
_SPANS = (T.StructType().add("uuid", _TEXT).add("date", T.DateType()).add("first_seen", _TIME).add("last_seen", _TIME)
          .add("sightings", T.LongType()).add("zones", T.ArrayType(_TEXT)))


def start_episodes(landed: DataFrame, root: str, checkpoint: str, buckets: int = 16, available_now: bool = True) -> StreamingQuery:
    """Keeps the sightings of landed alerts, and the spans of each day that they make up, in ``root``.

    Rows may come in any order, however late.  A batch reads and writes only the days
    that it has sightings of, in ``buckets`` parts by uuid, so its cost doesn't grow
    with the age of the stream.  Sightings are kept once each, so a batch that runs
    again changes nothing.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        spark, run = batch.sparkSession, f"{batch_id}-{uuid.uuid4().hex[:12]}"
        place = F.unix_date(F.to_date("seen")) * buckets + bucket(["uuid"], buckets)
        incoming = f"{root}/incoming/run={run}"
        sightings(batch).distinct().withColumn("bucket", place).write.parquet(incoming)
        new = read_parquet_if_present(spark, incoming, T.StructType([*_SEEN.fields, T.StructField("bucket", T.IntegerType())]))
        touched = buckets_in(new)
        if not touched:
            return
        tables = open_tables(spark, root)
        stored = tables.write(tables.read("sightings", _SEEN, touched).unionByName(new).distinct(), "sightings", run)
        tables.write(daily_spans(spark.read.schema(new.schema).parquet(stored), "bucket"), "spans", run)
        tables.commit(run, {"sightings": (touched, touched), "spans": (touched, touched)})

    writer = landed.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_episodes(spark: SparkSession, root: str) -> DataFrame:
    """All episodes so far; those that span midnight are joined here."""
    return episodes(open_tables(spark, root).read("spans", _SPANS).drop("bucket"))
