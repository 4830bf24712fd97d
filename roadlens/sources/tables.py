"""Readers for the landed tables and their flat projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.columns import first_vertex
from roadlens.schemas import ALERT_RAW_COLUMNS, JAM_RAW_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables (``<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def flatten_alerts(landed: DataFrame, *extra: str) -> DataFrame:
    """The ten flat alert fields, then ``extra`` columns; ``location.x`` is
    longitude, ``location.y`` latitude."""
    return landed.select(
        "uuid", "country", "city", "street", "type", "subtype",
        F.col("location.x").alias("longitude"),
        F.col("location.y").alias("latitude"),
        "pub_millis", "scraped_at", *extra,
    )


def flatten_jams(landed: DataFrame, *extra: str) -> DataFrame:
    """The twelve flat jam fields, then ``extra`` columns; a jam is located at
    its first polyline vertex."""
    v = first_vertex("line")
    return landed.select(
        "uuid", "severity", "country", "length", "speed", "city", "street", "type",
        v["x"].alias("longitude"), v["y"].alias("latitude"),
        "pub_millis", "scraped_at", *extra,
    )


def read_flat_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_alerts(read_table(spark, tables_dir, "alerts_landed")).select(ALERT_RAW_COLUMNS)


def read_flat_jams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_jams(read_table(spark, tables_dir, "jams_landed")).select(JAM_RAW_COLUMNS)
