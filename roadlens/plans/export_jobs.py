"""Jobs over CSV exports: flat exports, cleaning as originally run, documents."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.columns import render_scrape_time, strip_text
from roadlens.operators import cleaning, documents
from roadlens.operators.reconcile import reconcile
from roadlens.schemas import (
    ALERT_CLEAN_CSV_SCHEMA, ALERT_EXPORT_HEADER, ALERT_RAW_SCHEMA,
    JAM_CLEAN_CSV_SCHEMA, JAM_EXPORT_HEADER, JAM_RAW_SCHEMA,
)
from roadlens.session import fresh_path
from roadlens.sinks.documents import ensure_destination, read_documents, write_documents
from roadlens.sinks.files import read_csv, write_csv_new, write_new
from roadlens.sources.exports import load_status, raw_alerts_from_exports, raw_jams_from_exports
from roadlens.sources.tables import read_flat_alerts, read_flat_jams, read_table

log = logging.getLogger(__name__)


def export_csv(spark: SparkSession, flat: DataFrame, header: list[str], schema, name: str,
               limit: int | None = None) -> DataFrame:
    """Writes the flat rows as CSV with the export header and reads them back."""
    if limit is not None:
        flat = flat.limit(limit)
    path = fresh_path(spark, name)
    write_csv_new(flat.toDF(*header), path, header=True)
    return read_csv(spark, path, schema, header=True)


def export_alerts_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed alerts as the flat ten-field CSV the cleaning job reads."""
    return export_csv(spark, read_flat_alerts(spark, tables_dir), ALERT_EXPORT_HEADER,
                      ALERT_RAW_SCHEMA, "alerts_export")


def export_jams_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed jams as the flat twelve-field CSV, located at the first vertex."""
    return export_csv(spark, read_flat_jams(spark, tables_dir), JAM_EXPORT_HEADER,
                      JAM_RAW_SCHEMA, "jams_export")


# Rows per export dump, as the collection's export step caps it.
EXPORT_CAP = 5000


def capped_alert_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At most 5,000 flat alert rows, exported as one capped dump."""
    return export_csv(spark, read_flat_alerts(spark, tables_dir), ALERT_EXPORT_HEADER,
                      ALERT_RAW_SCHEMA, "alerts_export_capped", limit=EXPORT_CAP)


def _export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_lines")


def clean_alert_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert cleaning job run on the exported CSV files; stores the clean table."""
    clean = cleaning.clean_alerts(raw_alerts_from_exports(_export_lines(spark, tables_dir)))
    path = fresh_path(spark, "clean_alerts_from_exports")
    write_new(clean, path)
    return spark.read.parquet(path)


def clean_jam_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The jam cleaning job run on the exported CSV files; stores the clean table."""
    clean = cleaning.clean_jams(raw_jams_from_exports(_export_lines(spark, tables_dir)))
    path = fresh_path(spark, "clean_jams_from_exports")
    write_new(clean, path)
    return spark.read.parquet(path)


def _clean_csv_rows(spark: SparkSession, clean: DataFrame, schema, name: str) -> DataFrame:
    rows = clean.withColumn("scraped_ts", render_scrape_time("scraped_ts"))
    path = fresh_path(spark, name)
    write_csv_new(rows, path, header=False)
    return read_csv(spark, path, schema, header=False)


def clean_alerts_csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean alerts stored as headerless CSV with the rendered scrape time, read back."""
    return _clean_csv_rows(spark, cleaning.clean_alerts(read_flat_alerts(spark, tables_dir)),
                           ALERT_CLEAN_CSV_SCHEMA, "clean_alerts_csv")


def clean_jams_csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean jams stored as headerless CSV with the rendered scrape time, read back."""
    return _clean_csv_rows(spark, cleaning.clean_jams(read_flat_jams(spark, tables_dir)),
                           JAM_CLEAN_CSV_SCHEMA, "clean_jams_csv")


def dataset_load_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: kind, size, rows, header width and header check."""
    expected = {"alerts": ALERT_EXPORT_HEADER, "jams": JAM_EXPORT_HEADER}
    return load_status(_export_lines(spark, tables_dir), expected)


def load_documents(spark: SparkSession, docs: DataFrame, columns: list[str],
                   number_sources: dict[str, str], destination: str, index: str) -> DataFrame:
    """Loads typed documents of ``index`` into ``destination`` (created if
    absent), reports bad records and the loaded count, and returns the stored
    documents.  Both counts are taken while the tables are written."""
    typed = docs.select(*columns)
    ensure_destination(spark, destination, typed.schema)
    loaded, rejected = Observation(), Observation()
    n_rows = F.count(F.lit(1)).alias("n")
    write_new(documents.bad_records(docs, number_sources).observe(rejected, n_rows), f"{destination}_rejected")
    write_documents(typed.observe(loaded, n_rows), destination, index)
    log.info("documents loaded into %s: %d; records with unparsable numbers: %d",
             destination, loaded.get["n"], rejected.get["n"])
    return read_documents(spark, destination, typed.schema, index)


def load_alert_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw alert exports loaded as typed search documents."""
    docs = documents.alert_documents(_export_lines(spark, tables_dir))
    return load_documents(spark, docs, documents.ALERT_DOCUMENT_COLUMNS,
                          documents.ALERT_NUMBER_SOURCES, fresh_path(spark, "alert_documents"), "alerts")


def load_jam_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw jam exports loaded as typed search documents."""
    docs = documents.jam_documents(_export_lines(spark, tables_dir))
    return load_documents(spark, docs, documents.JAM_DOCUMENT_COLUMNS,
                          documents.JAM_NUMBER_SOURCES, fresh_path(spark, "jam_documents"), "jams")


def load_with_transform(spark: SparkSession, docs: DataFrame, transform: Callable[[DataFrame], DataFrame],
                        destination: str, index: str) -> DataFrame:
    """Loads documents through a caller-supplied conversion between read and write."""
    converted = docs.transform(transform)
    ensure_destination(spark, destination, converted.schema)
    write_documents(converted, destination, index)
    return read_documents(spark, destination, converted.schema, index)


def canonical_type(docs: DataFrame) -> DataFrame:
    """Example conversion: incident type trimmed and lowercased, as searches match it."""
    return docs.withColumn("type", F.lower(strip_text("type")))


def load_with_custom_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert exports loaded as documents through a caller conversion (here the
    canonical incident type)."""
    docs = documents.alert_documents(_export_lines(spark, tables_dir)).select(*documents.ALERT_DOCUMENT_COLUMNS)
    return load_with_transform(spark, docs, canonical_type, fresh_path(spark, "alert_documents_custom"), "alerts")


def reconcile_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents that the CSV exports lack, or hold in another version than the landed tables."""
    lines = _export_lines(spark, tables_dir)

    def side(alerts: DataFrame, jams: DataFrame) -> DataFrame:
        return alerts.select(F.lit("alerts").alias("dataset"), "uuid", "pub_millis").union(jams.select(F.lit("jams"), "uuid", "pub_millis"))

    return reconcile(side(read_table(spark, tables_dir, "alerts_landed"), read_table(spark, tables_dir, "jams_landed")),
                     side(raw_alerts_from_exports(lines), raw_jams_from_exports(lines)))
