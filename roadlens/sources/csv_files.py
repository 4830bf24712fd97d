"""Readers for CSV files on storage: raw exports, header-named files, clean tables.

Whole folders are read (every part, not only the first), with explicit
schemas so that nothing is inferred and bad values become NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.schemas import (
    ALERT_CLEAN_CSV_SCHEMA, ALERT_RAW_SCHEMA, JAM_CLEAN_CSV_SCHEMA, JAM_RAW_SCHEMA,
)
from roadlens.sinks.files import read_csv

# A quote character that never occurs: with it, quotes are ordinary text.
_NO_QUOTE = "\u0000"


def _raw_reader(spark: SparkSession, schema, quoted: bool):
    quote = '"' if quoted else _NO_QUOTE
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("quote", quote)
        .option("escape", quote)
        .option("mode", "PERMISSIVE")
        .option("multiLine", str(quoted).lower())  # a quoted field may hold line breaks
        .option("lineSep", "\n")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )


def read_raw_alerts(spark: SparkSession, path: str, quoted: bool = True) -> DataFrame:
    """Flat alert exports read by position as the ten raw columns.

    The first line of each file is skipped as its header; a value that does
    not fit its column's type is NULL.  With ``quoted=False`` double quotes
    are plain text, so a comma inside a quoted street shifts the fields.
    """
    return _raw_reader(spark, ALERT_RAW_SCHEMA, quoted).csv(path)


def read_raw_jams(spark: SparkSession, path: str, quoted: bool = True) -> DataFrame:
    """Flat jam exports read by position as the twelve raw columns."""
    return _raw_reader(spark, JAM_RAW_SCHEMA, quoted).csv(path)


def read_header_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """A UTF-8, quote-aware CSV named by its header, every value as text.

    A quoted field may hold line breaks.  ``multi_line=False`` ends a record at every
    line break, which lets several tasks read one large file.
    """
    return (
        spark.read.option("header", "true").option("quote", '"').option("escape", '"')
        .option("encoding", "UTF-8").option("multiLine", str(multi_line).lower())
        .option("inferSchema", "false")
        .csv(path)
    )


def read_clean(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """A stored headerless clean table ('alerts': 16 columns, 'jams': 18),
    with the scrape time as text."""
    schema = {"alerts": ALERT_CLEAN_CSV_SCHEMA, "jams": JAM_CLEAN_CSV_SCHEMA}[kind]
    return read_csv(spark, path, schema, header=False)
