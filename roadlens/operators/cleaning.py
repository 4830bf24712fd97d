"""The cleaning flows for alerts and jams.

Both run the same four steps with different parameters:

1. validate (before anything else, so an invalid newer version never hides
   an older valid one);
2. keep the newest valid version of each uuid;
3. drop rows whose scrape time is malformed, lowercase the text fields and
   derive the time-of-day block, the map cell and normalised coordinates;
4. merge reports that share a type, a map cell and a block (plus the street
   for jams), keeping the newest.

Steps 2 and 4 are the only shuffles of the flow.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.columns import (
    grid_cell, hour_block, lat_norm, lon_norm, parse_scrape_time,
)
from roadlens.operators.dedup import latest_per_key, newest_first
from roadlens.operators.validation import valid_alerts, valid_jams
from roadlens.schemas import ALERT_CLEAN_COLUMNS, JAM_CLEAN_COLUMNS


@dataclass(frozen=True)
class CleaningSpec:
    """Parameters that distinguish the alert and jam cleaning flows."""

    lowercase: tuple[str, ...]
    # Tie-breakers after publication and scrape time, ascending, for step 2.
    version_ties: tuple[str, ...]
    hours_per_block: int
    grid_scale: int
    merge_key: tuple[str, ...]
    columns: tuple[str, ...]


ALERTS = CleaningSpec(
    lowercase=("country", "city", "street", "type", "subtype"),
    version_ties=("country", "city", "street", "type", "subtype", "longitude", "latitude"),
    hours_per_block=3,
    grid_scale=1000,
    merge_key=("type", "lat_grid", "lon_grid", "hour_block"),
    columns=tuple(ALERT_CLEAN_COLUMNS),
)

JAMS = CleaningSpec(
    lowercase=("country", "city", "street", "type"),
    version_ties=(
        "severity", "country", "length", "speed", "city", "street", "type",
        "longitude", "latitude",
    ),
    hours_per_block=6,
    grid_scale=100,
    merge_key=("type", "street", "lat_grid", "lon_grid", "hour_block"),
    columns=tuple(JAM_CLEAN_COLUMNS),
)


def latest_versions(valid: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Step 2: the newest valid version of each uuid."""
    return latest_per_key(valid, ["uuid"], newest_first(*spec.version_ties))


def normalize(latest: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Step 3: time-shape check, lowercasing and derived columns."""
    ts = parse_scrape_time("scraped_at")
    lowered = {c: F.lower(F.col(c)) for c in spec.lowercase}
    return (
        latest.withColumn("scraped_ts", ts)
        .where(F.col("scraped_ts").isNotNull())
        .withColumns(lowered)
        .withColumns({
            "lat_norm": lat_norm("latitude"),
            "lon_norm": lon_norm("longitude"),
            "hour_block": hour_block("scraped_ts", spec.hours_per_block),
            "lat_grid": grid_cell("latitude", spec.grid_scale),
            "lon_grid": grid_cell("longitude", spec.grid_scale),
        })
        .select(*spec.columns)
    )


def merge_nearby(normalized: DataFrame, spec: CleaningSpec, per_day: bool = False) -> DataFrame:
    """Step 4: one row per merge cell, the newest (ties by uuid) wins.

    With ``per_day`` the scrape date joins the key, so different days never
    collapse, and is returned as ``scrape_date``.
    """
    keys = list(spec.merge_key)
    df = normalized
    columns = list(spec.columns)
    if per_day:
        df = df.withColumn("scrape_date", F.to_date("scraped_ts"))
        keys.append("scrape_date")
        columns.append("scrape_date")
    # uuid is unique after step 2, so it settles every remaining tie.
    return latest_per_key(df, keys, newest_first("uuid")).select(*columns)


def clean(flat: DataFrame, spec: CleaningSpec, per_day: bool = False) -> DataFrame:
    valid = valid_alerts(flat) if spec is ALERTS else valid_jams(flat)
    return merge_nearby(normalize(latest_versions(valid, spec), spec), spec, per_day)


def clean_alerts(flat_alerts: DataFrame, per_day: bool = False) -> DataFrame:
    """Flat alerts to the 16-column clean alert table."""
    return clean(flat_alerts, ALERTS, per_day)


def clean_jams(flat_jams: DataFrame, per_day: bool = False) -> DataFrame:
    """Flat jams to the 18-column clean jam table."""
    return clean(flat_jams, JAMS, per_day)


def latest_alerts(flat_alerts: DataFrame) -> DataFrame:
    """Current state: newest valid version of each alert uuid, values unchanged."""
    return latest_versions(valid_alerts(flat_alerts), ALERTS)


def latest_jams(flat_jams: DataFrame) -> DataFrame:
    """Current state: newest valid version of each jam uuid, values unchanged."""
    return latest_versions(valid_jams(flat_jams), JAMS)
