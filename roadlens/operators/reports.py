"""The six incident and congestion reports over the clean tables.

Each is one grouping with map-side partial aggregation, so the shuffle
carries at most one row per key and map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _count_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def alerts_by_city_type(clean_alerts: DataFrame) -> DataFrame:
    return _count_by(clean_alerts, "city", "type")


def alerts_by_hour_block(clean_alerts: DataFrame) -> DataFrame:
    return _count_by(clean_alerts, "hour_block")


def alerts_by_city(clean_alerts: DataFrame) -> DataFrame:
    return _count_by(clean_alerts, "city")


def only_type(df: DataFrame, value: str = "accident") -> DataFrame:
    """Equality on the already lowercased type (no trimming)."""
    return df.where(F.col("type") == F.lit(value))


def accidents_by_city(clean_alerts: DataFrame) -> DataFrame:
    return _count_by(only_type(clean_alerts, "accident"), "city")


def alerts_by_street(clean_alerts: DataFrame) -> DataFrame:
    return _count_by(clean_alerts, "street")


def jams_by_city(clean_jams: DataFrame) -> DataFrame:
    return clean_jams.groupBy("city").agg(
        F.sum(F.col("length").cast("bigint")).alias("total_length"),
        F.count(F.lit(1)).alias("n"),
    )
