"""Cleaning flows: the two golden clean rows and hand-made edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roadlens.operators import cleaning, reports
from roadlens.schemas import ALERT_RAW_SCHEMA, JAM_RAW_SCHEMA


def _alerts(spark, rows):
    return spark.createDataFrame(rows, ALERT_RAW_SCHEMA)


def _jams(spark, rows):
    return spark.createDataFrame(rows, JAM_RAW_SCHEMA)


def test_golden_alert_row(spark):
    # A known-good clean row: its derived columns must come out exactly, without tolerance.
    raw = _alerts(spark, [(
        "3d3999e9-3fb9-4b5a-be85-1b792ffd1c64", "CI", "La Cisterna", "Las Gaviotas", "ACCIDENT",
        "ACCIDENT_MAJOR", -70.669085, -33.536796, 1745133786000, "2025-04-20T07:31:44.267582",
    )])
    (row,) = cleaning.clean_alerts(raw).collect()
    assert (row.country, row.city, row.street, row.type, row.subtype) == (
        "ci", "la cisterna", "las gaviotas", "accident", "accident_major")
    assert row.lat_norm == 0.31368446666666666
    assert row.lon_norm == 0.3036969861111111
    assert row.hour_block == 2
    assert (row.lat_grid, row.lon_grid) == (-33536, -70669)
    assert row.scraped_ts == dt.datetime(2025, 4, 20, 7, 31, 44, 267582)


def test_golden_jam_row(spark):
    # A known-good clean jam row, checked the same way.
    raw = _jams(spark, [(
        "1199116774", 5, "CI", 7786, 7.7444444444444445, "Pudahuel", "Ruta 68", "LARGE",
        -70.895333, -33.455734, 1745164806944, "2025-04-20T17:51:59.458118",
    )])
    (row,) = cleaning.clean_jams(raw).collect()
    assert row.lat_norm == 0.31413481111111113
    assert row.lon_norm == 0.30306851944444446
    assert row.hour_block == 2
    assert (row.lat_grid, row.lon_grid) == (-3345, -7089)
    assert (row.city, row.street, row.type) == ("pudahuel", "ruta 68", "large")


# Made-up alerts exercising each cleaning rule.
EDGE_ALERTS = [
    ("a1", "CI", "Santiago", "Alameda", "HAZARD", "POT_HOLE", -70.6501, -33.4401, 1000, "2025-04-20T07:00:00.000001"),
    ("a1", "CI", "Santiago", "Alameda", "HAZARD", "POT_HOLE", -70.6501, -33.4401, 2000, "2025-04-20T07:10:00.000001"),
    ("a1", "CI", "Santiago", "", "HAZARD", "POT_HOLE", -70.6501, -33.4401, 9000, "2025-04-20T07:20:00.000001"),
    ("a2", "CI", "Recoleta", "Dorsal", "hazard", "WORKS", -70.6509, -33.4409, 1500, "2025-04-21T08:59:59.999999"),
    ("a3", "CI", "SANTIAGO", "Alameda", "HAZARD", "POT_HOLE", -70.6501, -33.4401, 1200, "2025-04-20T09:00:00.000001"),
    ("a4", "CI", "ÑUÑOA", "Irarrázaval", "ACCIDENT", "MAJOR", -70.6005, -33.4555, 3000, "2025-04-20T02:00:00.000001"),
    ("a4", "CI", "ÑUÑOA", "Irarrázaval", "ACCIDENT", "MAJOR", -70.6005, -33.4555, 3000, "2025-04-20T23:00:00.000001"),
    ("a5", "CI", "Macul", "Quilín", "POLICE", "", -70.6, -33.49, 4000, "2025-04-20T07:00:00.000001"),
    ("a6", "CI", "Macul", "Quilín", "POLICE", "HIDING", 180.5, -33.49, 4000, "2025-04-20T07:00:00.000001"),
    ("a7", "CI", "Macul", "Quilín", "POLICE", "HIDING", 180.0, -90.0, 4000, "2025-04-20T07:00:00.000001"),
    ("a8", "CI", "Macul", "Quilín", "POLICE", "HIDING", -70.6, -33.49, None, "2025-04-20T07:00:00.000001"),
    ("a9", "CI", "Lampa", "Ruta 5, Norte", "JAM", "HEAVY", -70.7505, -33.3005, 5000, "2025-04-20T13:00:00.000001"),
    ("a10", "CI", "Buin", "Balmaceda", "JAM", "HEAVY", -70.7405, -33.7305, 6000, "2025-04-20T15:00:00"),
    ("a11", "CI", "Buin", "Balmaceda", "JAM", "HEAVY", -70.7455, -33.7355, 7000, "yesterday"),
    ("a12", "CI", "Buin", "Balmaceda", "JAM", "HEAVY", float("nan"), -33.7355, 7000, "2025-04-20T15:00:00"),
    (None, "CI", "Buin", "Balmaceda", "JAM", "HEAVY", -70.1, -33.1, 7000, "2025-04-20T15:00:00"),
]


def test_alert_edge_cases(spark):
    clean = cleaning.clean_alerts(_alerts(spark, EDGE_ALERTS))
    got = sorted((r.uuid, r.pub_millis, r.hour_block) for r in clean.collect())
    assert got == sorted([("a1", 2000, 2), ("a3", 1200, 3), ("a4", 3000, 7), ("a7", 4000, 2),
                          ("a9", 5000, 4), ("a10", 6000, 5)])
    acc = reports.accidents_by_city(clean).collect()
    assert [(r.city, r.n) for r in acc] == [("ñuñoa", 1)]


def test_cleaning_ignores_row_order_and_repeats(spark):
    raw = _alerts(spark, EDGE_ALERTS)
    once = sorted(cleaning.clean_alerts(raw).collect())
    shuffled = raw.unionByName(raw).unionByName(raw).repartition(7).orderBy(F.rand(3))
    assert sorted(cleaning.clean_alerts(shuffled).collect()) == once


def test_per_day_keeps_days_apart(spark):
    clean = cleaning.clean_alerts(_alerts(spark, EDGE_ALERTS), per_day=True)
    got = sorted((r.uuid, str(r.scrape_date)) for r in clean.collect())
    # a2 is on another day than a1, so it is no longer merged into it.
    assert ("a2", "2025-04-21") in got and ("a1", "2025-04-20") in got


# Made-up jams exercising each jam rule.
EDGE_JAMS = [
    ("101", 3, "CI", 500, 2.5, "Santiago", "Alameda", "MEDIUM", -70.651, -33.441, 1000, "2025-04-20T06:00:00.000001"),
    ("102", 4, "CI", 800, 1.5, "Santiago", "ALAMEDA", "MEDIUM", -70.659, -33.449, 2000, "2025-04-20T11:59:00.000001"),
    ("103", 2, "CI", 300, 4.0, "Santiago", "Matta", "MEDIUM", -70.651, -33.441, 1500, "2025-04-20T07:00:00.000001"),
    ("104", 0, "CI", 300, 4.0, "Macul", "Quilín", "SMALL", -70.601, -33.491, 1000, "2025-04-20T07:00:00.000001"),
    ("105", 2, "CI", 0, 4.0, "Macul", "Quilín", "SMALL", -70.601, -33.491, 1000, "2025-04-20T07:00:00.000001"),
    ("106", 5, "CI", 900, 0.0, "Macul", "Quilín", "LARGE", -70.601, -33.491, 1000, "2025-04-20T07:00:00.000001"),
    ("107", -1, "CI", -50, 1.0, "Maipú", "Pajaritos", "SMALL", -70.755, -33.515, 1000, "2025-04-20T18:00:00.000001"),
    ("108", 2, "CI", 300, float("nan"), "Macul", "Quilín", "SMALL", -70.601, -33.491, 1000, "2025-04-20T07:00:00.000001"),
]


def test_jam_edge_cases(spark):
    clean = cleaning.clean_jams(_jams(spark, EDGE_JAMS))
    assert sorted(r.uuid for r in clean.collect()) == ["102", "103", "107"]
    by_city = sorted((r.city, r.total_length, r.n) for r in reports.jams_by_city(clean).collect())
    assert by_city == [("maipú", -50, 1), ("santiago", 1100, 2)]


def test_report_totals_match_clean_count(spark, small_tables):
    from roadlens.sources.tables import read_flat_alerts

    clean = cleaning.clean_alerts(read_flat_alerts(spark, small_tables)).cache()
    total = clean.count()
    for report in (reports.alerts_by_city_type(clean), reports.alerts_by_hour_block(clean),
                   reports.alerts_by_city(clean), reports.alerts_by_street(clean)):
        assert report.agg(F.sum("n")).first()[0] == total
    accidents = {r.city: r.n for r in reports.accidents_by_city(clean).collect()}
    slice_ = {r.city: r.n for r in reports.alerts_by_city_type(clean).where("type = 'accident'").collect()}
    assert accidents == slice_
    clean.unpersist()


def test_max_struct_order_matches_window_order(spark, odd_tables):
    from roadlens.operators.dedup import newest_as_max
    from roadlens.operators.validation import valid_alerts, valid_jams
    from roadlens.sources.tables import read_flat_alerts, read_flat_jams

    cases = [
        (valid_alerts(read_flat_alerts(spark, odd_tables)), cleaning.ALERTS, ("longitude", "latitude"),
         ("country", "city", "street", "type", "subtype")),
        (valid_jams(read_flat_jams(spark, odd_tables)), cleaning.JAMS,
         ("severity", "length", "speed", "longitude", "latitude"), ("country", "city", "street", "type")),
    ]
    for valid, spec, numeric, text in cases:
        cols = valid.columns
        key = newest_as_max(numeric, text, spec.version_ties)
        by_max = valid.groupBy("uuid").agg(F.max(F.struct(key.alias("k"), F.struct(*cols).alias("row"))).alias("b"))
        got = sorted(tuple(r) for r in by_max.select("b.row.*").collect())
        want = sorted(tuple(r) for r in cleaning.latest_versions(valid, spec).select(*cols).collect())
        assert got == want
