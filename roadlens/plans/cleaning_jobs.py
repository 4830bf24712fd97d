"""Jobs over the landed tables: validation, current state, cleaning and reports.

Each job takes a SparkSession and the folder holding the Parquet tables and
returns a DataFrame.  Jobs that must store their table write it once, under
a fresh folder of the shared work root, and return what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import cleaning, reports, validation
from roadlens.session import fresh_path
from roadlens.sinks.files import write_new
from roadlens.sources.tables import read_flat_alerts, read_flat_jams


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(spark, name)
    write_new(df, path)
    return spark.read.parquet(path)


def valid_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed alerts passing validation, flattened, repeats kept."""
    return validation.valid_alerts(read_flat_alerts(spark, tables_dir))


def valid_jams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed jams passing validation, flattened to their first vertex, repeats kept."""
    return validation.valid_jams(read_flat_jams(spark, tables_dir))


def latest_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest valid version of each alert uuid."""
    return cleaning.latest_alerts(read_flat_alerts(spark, tables_dir))


def latest_jams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest valid version of each jam uuid."""
    return cleaning.latest_jams(read_flat_jams(spark, tables_dir))


def clean_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean alert table, stored once (the write fails if the target exists)."""
    return _stored(spark, cleaning.clean_alerts(read_flat_alerts(spark, tables_dir)), "clean_alerts")


def clean_jams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean jam table, stored once (the write fails if the target exists)."""
    return _stored(spark, cleaning.clean_jams(read_flat_jams(spark, tables_dir)), "clean_jams")


def clean_alerts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean alerts merged only within one scrape date."""
    return cleaning.clean_alerts(read_flat_alerts(spark, tables_dir), per_day=True)


def clean_jams_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean jams merged only within one scrape date."""
    return cleaning.clean_jams(read_flat_jams(spark, tables_dir), per_day=True)


def rejected_alert_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed alert the cleaning would drop for bad values, with its reasons,
    stored in a quarantine table."""
    return _stored(spark, validation.rejected_alerts(read_flat_alerts(spark, tables_dir)),
                   "quarantine_alerts")


def rejected_jam_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed jam that jam validation would drop, with its reasons,
    stored in a quarantine table."""
    return _stored(spark, validation.rejected_jams(read_flat_jams(spark, tables_dir)),
                   "quarantine_jams")


def _clean_alerts_lazy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_alerts(read_flat_alerts(spark, tables_dir))


def alerts_by_city_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct incidents per city and type after cleaning and merging."""
    return reports.alerts_by_city_type(_clean_alerts_lazy(spark, tables_dir))


def alerts_by_hour_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean incidents per three-hour block of the day, days pooled."""
    return reports.alerts_by_hour_block(_clean_alerts_lazy(spark, tables_dir))


def alerts_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean incidents per city."""
    return reports.alerts_by_city(_clean_alerts_lazy(spark, tables_dir))


def accidents_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean accident incidents per city; cities without accidents are absent."""
    return reports.accidents_by_city(_clean_alerts_lazy(spark, tables_dir))


def alerts_by_street(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean incidents per street name, pooled across cities."""
    return reports.alerts_by_street(_clean_alerts_lazy(spark, tables_dir))


def jams_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total length and number of clean jams per city."""
    return reports.jams_by_city(cleaning.clean_jams(read_flat_jams(spark, tables_dir)))
