"""Loading raw exports, clean tables and reports as documents, one destination each.

Each dataset is loaded on its own: what fails is reported, and the others go on.  A
load adds only documents whose key the destination lacks, so loading again adds none.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import cleaning, documents, reports
from roadlens.session import fresh_path
from roadlens.sinks.documents import ensure_destination, read_documents, write_documents
from roadlens.sinks.files import write_new
from roadlens.sources.exports import raw_alerts_from_exports, raw_jams_from_exports
from roadlens.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dataset:
    """What to load: ``build`` gives the rows, ``key`` tells documents apart (NULL being one value)."""

    name: str
    category: str
    key: tuple[str, ...]
    build: Callable[[], DataFrame]


def missing_documents(rows: DataFrame, stored: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row for each key of ``rows`` that ``stored`` lacks."""
    known = stored.select(*(F.col(k).alias(f"_{k}") for k in key))
    same = F.lit(True)
    for k in key:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return rows.dropDuplicates(list(key)).join(known, same, "left_anti")


def load_dataset(spark: SparkSession, dataset: Dataset, destination: str) -> tuple[int, int]:
    """Adds the documents that ``destination`` lacks; returns the dataset's rows and the documents there afterwards."""
    rows = dataset.build()
    ensure_destination(spark, destination, rows.schema)
    counted = Observation()
    known = read_documents(spark, destination, rows.schema)
    new = missing_documents(rows.observe(counted, F.count(F.lit(1)).alias("n")), known, dataset.key)
    write_documents(new, destination, dataset.name)
    return counted.get["n"], read_documents(spark, destination, rows.schema).count()


def load_datasets(spark: SparkSession, datasets: list[Dataset], root: str) -> DataFrame:
    """Loads every dataset into ``root/<name>`` and returns (dataset, category, row_count, document_count, loaded).

    A dataset that fails has no counts; its error is logged.
    """
    outcome = []
    for dataset in datasets:
        try:
            counts = load_dataset(spark, dataset, f"{root}/{dataset.name}")
        except Exception:  # whatever is wrong with one dataset must not keep the others from loading
            log.exception("dataset %s was not loaded", dataset.name)
            counts = None, None
        outcome.append((dataset.name, dataset.category, *counts, counts[0] is not None))
    return spark.createDataFrame(outcome, "dataset string, category string, row_count bigint, document_count bigint, loaded boolean")


def export_datasets(spark: SparkSession, lines: DataFrame, root: str) -> list[Dataset]:
    """The raw exports in ``lines``, the clean tables made from them and the six reports over those.

    A clean table is stored under ``root`` when it is first asked for, and its reports read it there.
    """
    stored: dict[str, DataFrame] = {}

    def clean(name: str) -> DataFrame:
        if name not in stored:
            rows = (cleaning.clean_alerts(raw_alerts_from_exports(lines)) if name == "clean_alerts"
                    else cleaning.clean_jams(raw_jams_from_exports(lines)))
            write_new(rows, f"{root}/{name}")
            stored[name] = spark.read.parquet(f"{root}/{name}")
        return stored[name]

    def report(build: Callable[[DataFrame], DataFrame], key: tuple[str, ...], table: str = "clean_alerts") -> Dataset:
        return Dataset(build.__name__, "aggregated", key, lambda: build(clean(table)))

    return [
        Dataset("alerts_export", "raw", ("uuid",), lambda: documents.alert_documents(lines).select(*documents.ALERT_DOCUMENT_COLUMNS)),
        Dataset("jams_export", "raw", ("uuid",), lambda: documents.jam_documents(lines).select(*documents.JAM_DOCUMENT_COLUMNS)),
        Dataset("clean_alerts", "processed", ("uuid",), lambda: clean("clean_alerts")),
        Dataset("clean_jams", "processed", ("uuid",), lambda: clean("clean_jams")),
        report(reports.alerts_by_city_type, ("city", "type")),
        report(reports.alerts_by_hour_block, ("hour_block",)),
        report(reports.alerts_by_city, ("city",)),
        report(reports.accidents_by_city, ("city",)),
        report(reports.alerts_by_street, ("street",)),
        report(reports.jams_by_city, ("city",), "clean_jams"),
    ]


def load_all_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads raw exports, clean tables and reports as documents and reports the outcome of each of the ten datasets."""
    root = fresh_path(spark, "datasets")
    datasets = export_datasets(spark, read_table(spark, tables_dir, "export_lines"), f"{root}/clean")
    return load_datasets(spark, datasets, f"{root}/documents")
