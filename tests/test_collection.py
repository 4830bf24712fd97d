"""Clean tables and reports brought up to date run by run, on made-up alerts and jams."""

from __future__ import annotations

import random

import pytest

from roadlens.operators import cleaning
from roadlens.plans.collection_jobs import add_events, clean_tables, process_run
from roadlens.plans.report_jobs import read_reports, reports_long_form, run_pipeline
from roadlens.schemas import ALERT_RAW_SCHEMA, JAM_RAW_SCHEMA
from roadlens.sinks.buckets import open_tables

from .helpers import multiset


def alert(uuid: str, millis: int, cell: int = 0, city: str | None = "Lima", scraped_at: str = "2026-03-05T07:00:00") -> tuple:
    return uuid, "PE", city, "Main", "HAZARD", "HOLE", -70.0, 10 + cell / 1000 + 0.0005, millis, scraped_at


def alerts(spark, rows):
    return spark.createDataFrame(rows, ALERT_RAW_SCHEMA)


@pytest.fixture()
def no_jams(spark):
    return spark.createDataFrame([], JAM_RAW_SCHEMA)


def test_a_version_that_leaves_brings_back_what_it_displaced(spark, scratch, no_jams):
    add_events(spark, scratch, alerts(spark, [alert("a", 1, 5), alert("b", 2, 5), alert("c", 1, 9)]), no_jams, 64)
    before = open_tables(spark, scratch)
    assert {r.uuid for r in clean_tables(before)[0].collect()} == {"b", "c"}

    add_events(spark, scratch, alerts(spark, [alert("b", 3, 7)]), no_jams, 64)
    after = open_tables(spark, scratch)
    assert {(r.uuid, r.lat_grid) for r in clean_tables(after)[0].collect()} == {("a", 10005), ("b", 10007), ("c", 10009)}
    # one uuid moved between two cells: nothing else was read, computed or written
    changed = [table for (table, bucket), run in after.runs.items() if before.runs.get((table, bucket)) != run]
    assert sorted(set(changed)) == ["alerts_candidates", "alerts_clean", "alerts_versions"]
    assert changed.count("alerts_versions") == 1 and changed.count("alerts_candidates") <= 2

    # what is known, older or invalid changes nothing, and a malformed newer time takes the report off the map
    reports = add_events(spark, scratch, alerts(spark, [alert("b", 3, 7), alert("b", 1, 1), alert("c", 9, 1, city=None)]), no_jams, 64)
    assert open_tables(spark, scratch).runs == after.runs
    assert read_reports(spark, reports).where("report = 'city'").first().n == 3
    add_events(spark, scratch, alerts(spark, [alert("c", 4, 9, scraped_at="yesterday")]), no_jams, 64)
    assert {r.uuid for r in clean_tables(open_tables(spark, scratch))[0].collect()} == {"a", "b"}


def test_any_split_into_runs_gives_the_tables_of_one(spark, scratch):
    r = random.Random(1)
    times = ["2026-03-05T07:00:00", "2026-03-05T09:30:00.5", "2026-03-06T23:00:00", "soon", None]
    seen = [alert(f"u{r.randrange(25)}", r.randrange(5), r.randrange(6), r.choice(["Lima", "LIMA", "Cusco", ""]), r.choice(times)) for _ in range(150)]
    stuck = [(f"{r.randrange(20)}", r.choice([1, 2, 0]), "PE", r.choice([50, -3, 900]), r.choice([1.5, 3.0]), r.choice(["Lima", "Cusco"]),
              r.choice(["Main", "Side"]), "SMALL", -70.0, 10 + r.randrange(4) / 100 + 0.005, r.randrange(5), r.choice(times)) for _ in range(150)]
    for start in range(0, 150, 50):
        reports = add_events(spark, f"{scratch}/runs", alerts(spark, seen[start:start + 50]),
                             spark.createDataFrame(stuck[start:start + 50], JAM_RAW_SCHEMA), 8)
    all_alerts, all_jams = alerts(spark, seen), spark.createDataFrame(stuck, JAM_RAW_SCHEMA)
    found = clean_tables(open_tables(spark, f"{scratch}/runs"))
    assert multiset(found[0].collect()) == multiset(cleaning.clean_alerts(all_alerts).collect())
    assert multiset(found[1].collect()) == multiset(cleaning.clean_jams(all_jams).collect())
    whole = reports_long_form(spark, run_pipeline(spark, all_alerts, all_jams, f"{scratch}/whole"))
    assert multiset(read_reports(spark, reports).collect()) == multiset(whole.collect())


def test_an_update_that_stops_midway_is_not_seen(spark, scratch, no_jams, monkeypatch):
    add_events(spark, scratch, alerts(spark, [alert("a", 1)]), no_jams, 4)
    before = open_tables(spark, scratch)
    with monkeypatch.context() as broken:
        broken.setattr("roadlens.sinks.buckets.Tables.commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            add_events(spark, scratch, alerts(spark, [alert("a", 2, 3)]), no_jams, 4)
    assert open_tables(spark, scratch) == before
    add_events(spark, scratch, alerts(spark, [alert("a", 2, 3)]), no_jams, 4)
    assert clean_tables(open_tables(spark, scratch))[0].first().lat_grid == 10003


def test_replies_are_landed_once_more_but_counted_once(spark, scratch):
    body = ('{"alerts": [{"uuid": "a", "country": "PE", "city": "Lima", "street": "Main", "type": "ACCIDENT", "subtype": "MAJOR",'
            ' "location": {"x": -70, "y": 10}, "pubMillis": 5}]}')
    replies = spark.createDataFrame([("box", "2026-03-05T07:00:00", 200, body), ("box", "2026-03-05T07:00:00", 200, '{"alerts": ['),
                                     ("box", "2026-03-05T07:00:00", 500, None)], "zone string, scraped_at string, status int, body string")
    first, reports = process_run(spark, scratch, replies, 4)
    again, same = process_run(spark, scratch, replies, 4)
    assert (first.payloads, first.skipped) == (again.payloads, again.skipped) == (3, 2)
    assert multiset(read_reports(spark, reports).collect()) == multiset(read_reports(spark, same).collect())
    assert spark.read.parquet(f"{scratch}/landed/alerts").count() == 2
    none, nothing = process_run(spark, f"{scratch}/empty", replies.where("status = 500"), 4)
    assert not none.alerts_written and read_reports(spark, nothing).isEmpty()
