"""Ranked reports and the whole batch job: landed events to clean tables to reports."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import cleaning, reports
from roadlens.operators.ranking import rank_rows
from roadlens.session import fresh_path
from roadlens.sinks.files import write_new
from roadlens.sources.tables import read_flat_alerts, read_flat_jams


def ranked(report: DataFrame, by: str, name_col: str) -> DataFrame:
    """Report rows with their 1-based rank: ``by`` descending, then the name ascending."""
    return rank_rows(report, [F.desc(by), F.asc(name_col)])


def top_alert_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities ranked by number of clean incidents, most first."""
    clean = cleaning.clean_alerts(read_flat_alerts(spark, tables_dir))
    return ranked(reports.alerts_by_city(clean), "n", "city").select("rank", "city", "n")


def top_accident_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities ranked by number of clean accident incidents, most first."""
    clean = cleaning.clean_alerts(read_flat_alerts(spark, tables_dir))
    return ranked(reports.accidents_by_city(clean), "n", "city").select("rank", "city", "n")


def top_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streets ranked by number of clean incidents, most first."""
    clean = cleaning.clean_alerts(read_flat_alerts(spark, tables_dir))
    return ranked(reports.alerts_by_street(clean), "n", "street").select("rank", "street", "n")


def top_jam_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities ranked by total jam length, longest first."""
    clean = cleaning.clean_jams(read_flat_jams(spark, tables_dir))
    return ranked(reports.jams_by_city(clean), "total_length", "city").select("rank", "city", "total_length", "n")


@dataclass(frozen=True)
class PipelineOutput:
    clean_alerts: str
    clean_jams: str
    reports: str


_LONG_FORM = ["report", "city", "type", "street", "hour_block", "n", "total_length"]
_TYPES = {"city": "string", "type": "string", "street": "string", "hour_block": "int",
          "n": "bigint", "total_length": "bigint"}

# Report name, builder over the clean tables, and the column it is stored
# in descending order of (None: any order), with its name as tie-breaker.
REPORTS = {
    "city_type": (lambda a, j: reports.alerts_by_city_type(a), None),
    "hour_block": (lambda a, j: reports.alerts_by_hour_block(a), None),
    "city": (lambda a, j: reports.alerts_by_city(a), "n"),
    "accidents": (lambda a, j: reports.accidents_by_city(a), "n"),
    "street": (lambda a, j: reports.alerts_by_street(a), "n"),
    "jams": (lambda a, j: reports.jams_by_city(j), "total_length"),
}


def long_form(name: str, report: DataFrame, sort_by: str | None) -> DataFrame:
    """One report in the shared long layout, with the key it is stored in order of."""
    df = report.withColumn("report", F.lit(name))
    for c, t in _TYPES.items():
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(t))
    rank_key = F.col(sort_by) if sort_by else F.lit(0).cast("bigint")
    return df.select(*_LONG_FORM, rank_key.alias("_desc"))


def run_pipeline(spark: SparkSession, flat_alerts: DataFrame, flat_jams: DataFrame, root: str,
                 run_id: str | None = None) -> PipelineOutput:
    """Builds each clean table once and stores it, then writes the six reports,
    each to its own folder ``root/reports/report=<name>``, replacing what a
    previous run left there.

    The clean tables of a run go to ``root/clean/<run_id>`` (the write fails
    if they exist), and the reports are computed from the stored tables, so
    the cleaning runs once for all six.  The reports are written in one job,
    range-sorted so that the count reports are stored by count and the jam
    report by total length, descending, ties by name.
    """
    run_id = run_id or uuid.uuid4().hex[:16]
    alerts_path, jams_path = f"{root}/clean/{run_id}/alerts", f"{root}/clean/{run_id}/jams"
    write_new(cleaning.clean_alerts(flat_alerts), alerts_path)
    write_new(cleaning.clean_jams(flat_jams), jams_path)
    reports_path = f"{root}/reports"
    write_reports(spark.read.parquet(alerts_path), spark.read.parquet(jams_path), reports_path, "overwrite")
    return PipelineOutput(alerts_path, jams_path, reports_path)


def write_reports(alerts: DataFrame, jams: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Stores the six reports over the clean tables, each in its folder ``path/report=<name>``."""
    parts = [long_form(name, build(alerts, jams), sort_by) for name, (build, sort_by) in REPORTS.items()]
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    ordered = combined.orderBy(F.asc("report"), F.desc("_desc"), F.asc("city"), F.asc("street"),
                               F.asc("type"), F.asc("hour_block")).drop("_desc")
    ordered.write.mode(mode).partitionBy("report").parquet(path)


def reports_long_form(spark: SparkSession, output: PipelineOutput) -> DataFrame:
    """The stored reports as one table, one row per report row."""
    return read_reports(spark, output.reports)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """The reports of a folder as one table."""
    schema = ", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in _LONG_FORM)  # without events there are no files
    return spark.read.schema(schema).parquet(path).select(*_LONG_FORM)


def traffic_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch job over the landed tables, returned as the six reports in long form."""
    root = fresh_path(spark, "traffic_reports")
    output = run_pipeline(spark, read_flat_alerts(spark, tables_dir), read_flat_jams(spark, tables_dir), root)
    return reports_long_form(spark, output)
