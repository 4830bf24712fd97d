"""Jobs whose exact rows are open, checked by the properties they promise, on the odd tables."""

from __future__ import annotations

import json

import duckdb
from pyspark.sql import functions as F

from roadlens.plans import export_jobs, profile_jobs

from .conftest import data_dir


def _odd() -> str:
    return str(data_dir() / "odd")


def test_capped_export_takes_existing_rows(spark):
    from collections import Counter

    from roadlens.sources.tables import read_flat_alerts

    from .helpers import multiset

    flat = read_flat_alerts(spark, _odd())
    capped = export_jobs.capped_alert_export(spark, _odd()).collect()
    assert len(capped) == min(5000, flat.count())
    have = multiset(flat.collect())
    assert not (Counter(multiset(capped)) - have)


def test_one_row_per_key(spark):
    distinct = profile_jobs.distinct_alerts_by_key(spark, _odd())
    groups = duckdb.connect().execute(f"SELECT count(DISTINCT uuid) + max(CASE WHEN uuid IS NULL THEN 1 ELSE 0 END) "
                        f"FROM '{_odd()}/alerts_landed.parquet'").fetchone()[0]
    assert distinct.count() == groups
    assert distinct.groupBy("uuid").count().where("count > 1").count() == 0
    for job, key in [(export_jobs.clean_alert_exports, ["type", "lat_grid", "lon_grid", "hour_block"]),
                     (export_jobs.clean_jam_exports, ["type", "street", "lat_grid", "lon_grid", "hour_block"])]:
        df = job(spark, _odd())
        assert df.groupBy(*key).count().where("count > 1").count() == 0


def test_estimates_within_bounds(spark):
    exact = dict(duckdb.connect().execute(
        f"SELECT 'alerts', count(DISTINCT uuid) FROM '{_odd()}/alerts_landed.parquet' "
        f"UNION ALL SELECT 'jams', count(DISTINCT uuid) FROM '{_odd()}/jams_landed.parquet'").fetchall())
    for row in profile_jobs.approx_duplicate_profile(spark, _odd()).collect():
        assert abs(row.unique_est - exact[row.dataset]) <= 0.02 * exact[row.dataset]
    by_city = profile_jobs.approx_distinct_incidents_by_city(spark, _odd()).collect()
    assert len({r.city_key for r in by_city}) == len(by_city)


def test_cache_entries_cover_the_current_state(spark):
    from roadlens.plans.cleaning_jobs import latest_alerts

    entries = profile_jobs.cache_entries(spark, _odd()).collect()
    state = {r.uuid: r for r in latest_alerts(spark, _odd()).collect()}
    assert {e.key for e in entries} == set(state)
    for e in entries[:200]:
        value = json.loads(e.value)
        assert set(value) == set(state[e.key].asDict())
        assert value["uuid"] == e.key and value["pub_millis"] == state[e.key].pub_millis


def test_document_loads_keep_every_record(spark):
    from roadlens.sources.exports import positional_records

    lines = spark.read.parquet(f"{_odd()}/export_lines.parquet")
    for job, prefix in [(export_jobs.load_alert_documents, "alerts_export_"),
                        (export_jobs.load_jam_documents, "jams_export_")]:
        records = positional_records(lines, prefix, ["uuid"]).count()
        assert job(spark, _odd()).count() == records
    custom = export_jobs.load_with_custom_transform(spark, _odd())
    assert custom.where(F.col("type") != F.lower(F.trim("type"))).count() == 0
