"""The job after a collection run: clean tables and reports brought up to date.

Two tables are kept for alerts and two for jams, in buckets:

* ``versions``: the newest valid version of each uuid, by uuid;
* ``candidates``: the same versions normalised, by the cell and block they merge in.

A run compares its rows with the versions of the uuids it brings.  A version that
is replaced leaves its cell, which brings back the report it had displaced there;
the new version joins a cell.  Only the buckets of these uuids and cells are read
and written, so a run costs what it changes, not what has been collected so far.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.operators.cleaning import ALERTS, JAMS, CleaningSpec, latest_versions, merge_nearby, normalize
from roadlens.operators.dedup import newest_first
from roadlens.operators.validation import valid_alerts, valid_jams
from roadlens.plans.feed_jobs import LandingReport, land_payloads
from roadlens.plans.report_jobs import read_reports, write_reports
from roadlens.schemas import (
    ALERT_CLEAN_SCHEMA, ALERT_LANDED_SCHEMA, ALERT_RAW_SCHEMA, JAM_CLEAN_SCHEMA, JAM_LANDED_SCHEMA, JAM_RAW_SCHEMA,
)
from roadlens.session import fresh_path, read_parquet_if_present
from roadlens.sinks.buckets import Tables, bucket, buckets_in, open_tables
from roadlens.sources.tables import flatten_alerts, flatten_jams, read_flat_alerts, read_flat_jams, read_table

log = logging.getLogger(__name__)

#: Buckets of each table; at a hundred million incidents some 2 MB each.
BUCKETS = 4096


@dataclass(frozen=True)
class _Kind:
    spec: CleaningSpec
    raw: T.StructType
    clean: T.StructType


_KINDS = {"alerts": _Kind(ALERTS, ALERT_RAW_SCHEMA, ALERT_CLEAN_SCHEMA), "jams": _Kind(JAMS, JAM_RAW_SCHEMA, JAM_CLEAN_SCHEMA)}


def _update(tables: Tables, name: str, valid: DataFrame, run: str, buckets: int) -> dict[str, tuple[list[int], list[int]]]:
    """Writes the buckets that ``valid`` rows change: for each table, the changed ones and those of them with rows."""
    kind, spark = _KINDS[name], tables.spark
    versions, candidates, clean = f"{name}_versions", f"{name}_candidates", f"{name}_clean"
    scratch = f"{tables.root}/incoming/run={run}/{name}"
    latest_versions(valid, kind.spec).withColumn("bucket", bucket(["uuid"], buckets)).write.parquet(f"{scratch}_newest")
    newest = spark.read.parquet(f"{scratch}_newest")

    # stored versions go first among equals, so that a version seen again changes nothing
    known = tables.read(versions, kind.raw, buckets_in(newest)).withColumn("fresh", F.lit(False))
    order = Window.partitionBy("uuid").orderBy(*newest_first(*kind.spec.version_ties), "fresh")
    ranked = known.unionByName(newest.withColumn("fresh", F.lit(True))).withColumn("place", F.row_number().over(order))
    moves = ranked.withColumn("moved", F.max(F.col("fresh") & (F.col("place") == 1)).over(Window.partitionBy("uuid")))
    moves.write.parquet(f"{scratch}_moves")
    moves = spark.read.parquet(f"{scratch}_moves")
    moved = moves.where("moved and (place = 1 or not fresh)")
    touched = buckets_in(moved)
    if not touched:
        return {}
    tables.write(moves.where((F.col("place") == 1) & F.col("bucket").isin(touched)).select(*kind.raw.fieldNames(), "bucket"), versions, run)

    cell = bucket(kind.spec.merge_key, buckets)
    joining = normalize(moved.where("place = 1"), kind.spec).withColumn("bucket", cell)
    leaving = normalize(moved.where("place > 1"), kind.spec).withColumn("bucket", cell)
    cells = buckets_in(joining.select("bucket").union(leaving.select("bucket")))
    if not cells:
        return {versions: (touched, touched)}
    staying = tables.read(candidates, kind.clean, cells).join(leaving.select("uuid"), "uuid", "left_anti")
    path = tables.write(staying.unionByName(joining), candidates, run)
    rows = spark.read.schema(T.StructType([*kind.clean.fields, T.StructField("bucket", T.IntegerType())])).parquet(path)
    filled = buckets_in(rows)
    tables.write(merge_nearby(rows, kind.spec).withColumn("bucket", cell), clean, run)
    return {versions: (touched, touched), candidates: (cells, filled), clean: (cells, filled)}


def add_events(spark: SparkSession, root: str, alerts: DataFrame, jams: DataFrame, buckets: int = BUCKETS) -> str:
    """Takes flat alerts and jams into the clean tables and reports of ``root``.

    Returns the folder of the new reports.  Rows that were taken in before change
    nothing.  ``buckets`` must stay the same for a ``root``.
    """
    tables, run = open_tables(spark, root), uuid.uuid4().hex[:16]
    changed = _update(tables, "alerts", valid_alerts(alerts), run, buckets) | _update(tables, "jams", valid_jams(jams), run, buckets)
    tables = tables.commit(run, changed)
    log.info("update %d of %s: buckets changed: %s", tables.update, root, {t: len(c) for t, (c, _) in changed.items()})
    reports = f"{root}/reports/run={run}"
    write_reports(*clean_tables(tables), reports)
    return reports


def clean_tables(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """The clean alerts and jams as the last update left them."""
    return tuple(tables.read(f"{name}_clean", kind.clean).drop("bucket") for name, kind in _KINDS.items())


def process_run(spark: SparkSession, root: str, payloads: DataFrame, buckets: int = BUCKETS) -> tuple[LandingReport, str]:
    """Lands the replies of a collection run and brings the clean tables and reports of ``root`` up to date.

    The landed rows of each run are a partition of ``root/landed``.  Returns how many
    replies were landed and skipped, and the folder of the new reports.
    """
    run = uuid.uuid4().hex[:16]
    landed = {name: f"{root}/landed/{name}/run={run}" for name in _KINDS}
    report = land_payloads(payloads, landed["alerts"], landed["jams"])

    def rows(name: str, schema: T.StructType) -> DataFrame:
        found = read_parquet_if_present(spark, landed[name], schema)  # without events there is no folder
        return spark.createDataFrame([], schema) if found is None else found

    alerts, jams = flatten_alerts(rows("alerts", ALERT_LANDED_SCHEMA)), flatten_jams(rows("jams", JAM_LANDED_SCHEMA))
    return report, add_events(spark, root, alerts, jams, buckets)


def process_collection_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six reports after a collection run: its feed replies taken in on top of the landed tables."""
    root = fresh_path(spark, "collection")
    buckets = 16  # for a table folder that is read once, a few files are enough
    add_events(spark, root, read_flat_alerts(spark, tables_dir), read_flat_jams(spark, tables_dir), buckets)
    _, reports = process_run(spark, root, read_table(spark, tables_dir, "feed_payloads"), buckets)
    return read_reports(spark, reports)
