"""Metrics printed in the console logs of cache test runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.columns import INTEGER_PATTERN, parse_double, strip_text

# Output column, label printed before the value, and whether the value is an integer.
RUN_METRICS = [
    ("hits", "Hits: ", True),
    ("misses", "Misses: ", True),
    ("hit_pct", "Hit ratio: ", False),
]


def _first_line_with(label: str) -> Column:
    """Text of the run's earliest line containing ``label`` (case-sensitive)."""
    return F.min_by(F.col("line"), F.when(F.col("line").contains(label), F.col("line_no")))


def _value_after(line: Column, label: str, integer: bool) -> Column:
    text = strip_text(F.replace(F.substring_index(line, label, -1), F.lit("%"), F.lit("")))
    if integer:
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
    return parse_double(text)


def extract_metrics(run_logs: DataFrame) -> DataFrame:
    """One row per run with hits, misses and hit percentage, each taken from the
    first line carrying its label; NULL when absent or unparsable."""
    firsts = run_logs.groupBy("run_id").agg(
        *[_first_line_with(label).alias(f"_{name}") for name, label, _ in RUN_METRICS]
    )
    return firsts.select(
        "run_id",
        *[_value_after(F.col(f"_{name}"), label, integer).alias(name) for name, label, integer in RUN_METRICS],
    )
