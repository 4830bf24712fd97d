"""Combining collection batches and tidying their column names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenates batches by column name, keeping duplicates; a column missing
    from a batch is NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)


def clean_column_names(df: DataFrame) -> DataFrame:
    """Removes every '**' from the column names (export headers may wrap names in it)."""
    return df.toDF(*[c.replace("**", "") for c in df.columns])
