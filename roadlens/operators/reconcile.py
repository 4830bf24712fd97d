"""Comparison of CSV exports with the tables that they were made from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(stored: DataFrame, exported: DataFrame) -> DataFrame:
    """(dataset, uuid, stored_millis, exported_millis, status) of every uuid on either side.

    Both sides have the columns dataset, uuid and pub_millis.  They meet in one
    aggregation, so an incident that was sent thousands of times is one row per task
    before anything is shuffled.
    """
    def side(rows: DataFrame, is_stored: bool) -> DataFrame:
        millis, none = F.col("pub_millis"), F.lit(None).cast("bigint")
        return rows.where("uuid != ''").select(
            "dataset", "uuid", (millis if is_stored else none).alias("stored"), (none if is_stored else millis).alias("exported"),
            F.lit(is_stored).alias("is_stored"))

    found = side(stored, True).union(side(exported, False)).groupBy("dataset", "uuid").agg(
        F.max("stored").alias("stored_millis"), F.max("exported").alias("exported_millis"),
        F.max("is_stored").alias("is_stored"), F.min("is_stored").alias("only_stored"))
    status = (
        F.when(F.col("only_stored"), "not_exported").when(~F.col("is_stored"), "not_stored")
        .when(F.col("stored_millis").isNull() | F.col("exported_millis").isNull(), "unknown")
        .when(F.col("exported_millis") < F.col("stored_millis"), "outdated")
        .when(F.col("exported_millis") > F.col("stored_millis"), "newer").otherwise("same"))
    return found.select("dataset", "uuid", "stored_millis", "exported_millis", status.alias("status"))
