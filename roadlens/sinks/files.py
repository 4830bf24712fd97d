"""File sinks: new tables, appends and CSV with exact round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_new(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> None:
    """Stores a table that must not exist yet; fails if the target exists."""
    df.write.mode("errorifexists").format(fmt).options(**options).save(path)


def append(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
           **options: str) -> bool:
    """Appends a batch with no key check; an empty batch writes nothing.

    Returns whether anything was written.
    """
    if df.isEmpty():
        return False
    writer = df.write.mode("append").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return True


def write_csv_new(df: DataFrame, path: str, header: bool) -> None:
    """CSV that keeps text exactly: no trimming, quotes doubled, NULL as an empty field."""
    (
        df.write.mode("errorifexists")
        .option("header", str(header).lower())
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", '""')
        .csv(path)
    )


# Marker for NULL on read.  Unquoted empty fields become it, so they read as
# NULL while a quoted empty field ("") reads as the empty string.
# Longer than one character, so that no value of one stray character equals it.
_READ_NULL = "\u0000null\u0000"


def read_csv(spark, path: str, schema, header: bool) -> DataFrame:
    """Reads a whole CSV folder written by ``write_csv_new`` with an explicit schema."""
    return (
        spark.read.schema(schema)
        .option("nullValue", _READ_NULL)
        .option("emptyValue", "")
        .option("header", str(header).lower())
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("lineSep", "\n")  # else it is guessed from the first record
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
