"""Validation rules of the cleaning job, as filters and as rejection reasons.

The same rule list drives both: ``valid_*`` keeps the rows that break no
rule, and ``rejected_*`` lists, per broken row, every rule it breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.columns import (
    missing_text, parse_scrape_time, valid_latitude, valid_longitude,
)

ALERT_REQUIRED_TEXT = ["uuid", "country", "city", "street", "type", "subtype"]
JAM_REQUIRED_TEXT = ["uuid", "country", "city", "street", "type"]


def _text_rules(columns: list[str]) -> list[tuple[str, Column]]:
    return [(f"{c}_missing", missing_text(c)) for c in columns]


def _position_rules() -> list[tuple[str, Column]]:
    return [
        ("longitude_invalid", ~valid_longitude("longitude")),
        ("latitude_invalid", ~valid_latitude("latitude")),
    ]


def _jam_value_rules() -> list[tuple[str, Column]]:
    speed = F.col("speed")
    return [
        ("severity_invalid", F.col("severity").isNull() | (F.col("severity") == 0)),
        ("length_invalid", F.col("length").isNull() | (F.col("length") == 0)),
        ("speed_invalid", speed.isNull() | F.isnan(speed) | (speed <= 0)),
    ]


def alert_rules() -> list[tuple[str, Column]]:
    """Rules a flat alert must pass before de-duplication, in report order."""
    return (
        _text_rules(ALERT_REQUIRED_TEXT)
        + _position_rules()
        + [
            ("pub_millis_missing", F.col("pub_millis").isNull()),
            ("scraped_at_missing", F.col("scraped_at").isNull()),
        ]
    )


def jam_rules() -> list[tuple[str, Column]]:
    """Rules a flat jam must pass before de-duplication, in report order."""
    return (
        _text_rules(JAM_REQUIRED_TEXT)
        + _position_rules()
        + [
            ("pub_millis_missing", F.col("pub_millis").isNull()),
            ("scraped_at_missing", F.col("scraped_at").isNull()),
        ]
        + _jam_value_rules()
    )


# The time-shape rule is applied after de-duplication by the cleaning job,
# but a quarantine report lists it with the others.
def unparsable_time_rule() -> tuple[str, Column]:
    return (
        "scraped_at_unparsable",
        F.col("scraped_at").isNotNull() & parse_scrape_time("scraped_at").isNull(),
    )


def _passes(rules: list[tuple[str, Column]]) -> Column:
    cond = F.lit(True)
    for _, broken in rules:
        cond = cond & ~F.coalesce(broken, F.lit(True))
    return cond


def valid_alerts(flat: DataFrame) -> DataFrame:
    """Flat alerts that pass every validation rule; repeats kept."""
    return flat.where(_passes(alert_rules()))


def valid_jams(flat: DataFrame) -> DataFrame:
    """Flat jams that pass every validation rule; repeats kept."""
    return flat.where(_passes(jam_rules()))


def rejection_reasons(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the broken rules, in rule order."""
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules]))


def rejected_rows(flat: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Rows breaking at least one rule, each with the list of its reasons."""
    return (
        flat.withColumn("reasons", rejection_reasons(rules))
        .where(F.size("reasons") > 0)
    )


def rejected_alerts(flat: DataFrame) -> DataFrame:
    return rejected_rows(flat, alert_rules() + [unparsable_time_rule()])


def rejected_jams(flat: DataFrame) -> DataFrame:
    return rejected_rows(flat, jam_rules() + [unparsable_time_rule()])
