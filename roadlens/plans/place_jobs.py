"""Jobs over places: their names, and where accidents pile up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import cleaning, places
from roadlens.session import checkpointed
from roadlens.sources.tables import read_flat_alerts, read_table


def unify_place_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reported spelling of a city or street with the name to use for it."""
    alerts, jams = (read_table(spark, tables_dir, t).select("city", "street") for t in ("alerts_landed", "jams_landed"))
    return places.unify_place_names(alerts.union(jams), read_table(spark, tables_dir, "zones"))


def accident_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map cells around accidents, and how far their number exceeds chance."""
    accidents = cleaning.clean_alerts(read_flat_alerts(spark, tables_dir), per_day=True).where("type = 'accident'")
    return places.accident_hotspots(checkpointed(accidents), read_table(spark, tables_dir, "zones"))
