"""Past reports, the change log, place names, hotspots and export checks, on made-up rows."""

from __future__ import annotations

import random
from datetime import date

import pytest

from roadlens.operators import history, places
from roadlens.operators.reconcile import reconcile
from roadlens.plans import feed_jobs, history_jobs
from roadlens.schemas import ALERT_RAW_SCHEMA

ZONES = "zone string, north double, south double, west double, east double"


def sighting(uuid: str, day: int, millis: int, lat: float = 1.0, city: str = "Lima", time: str = "07:00:00") -> tuple:
    return uuid, "PE", city, "Main", "HAZARD", "HOLE", 2.0, lat, millis, f"2026-03-{day:02}T{time}"


def test_winners_of_a_full_cell_equal_a_replay_of_every_day(spark):
    r, n_days = random.Random(3), 11
    spans = []
    for k in range(300):
        start = r.randrange(n_days)
        spans.append((k % 3, f"u{k:03}", r.randrange(40), f"t{r.randrange(4)}", start, r.randrange(start + 1, n_days + 1)))
    spans = [s for s in spans if s[0] or s[4] > 2]  # one cell is empty at first
    spans += [(7, "gone", 5, "t", 2, 4), (7, "back", 1, "t", 8, n_days)]
    rows = spark.createDataFrame(spans, "cell int, uuid string, pub_millis long, scraped_at string, start int, end int")
    got = {(w.cell, day): w.uuid for w in history._winners(rows, ("cell",), n_days).collect() for day in range(w.start, w.end)}
    want = {}
    for cell in {s[0] for s in spans}:
        for day in range(n_days):
            there = sorted((s for s in spans if s[0] == cell and s[4] <= day < s[5]), key=lambda s: s[1])
            if there:
                want[cell, day] = max(there, key=lambda s: (s[2], s[3]))[1]
    assert got == want


def test_change_log_grows_by_new_days_only(spark, tmp_path):
    first = [sighting("a", 1, 10), sighting("a", 1, 10), sighting("a", 2, 10), sighting("b", 2, 5), sighting("b", 2, 4, city="Cusco")]
    later = [sighting("a", 4, 11), sighting("b", 4, 5, time="08:00:00"), sighting("b", 5, 3, city="Cusco"), sighting("c", 5, 1), sighting("bad", 5, 1, city="")]
    root = str(tmp_path / "log")

    def log(rows: list[tuple], to: str = root) -> set[tuple]:
        history_jobs.log_changes(spark, to, spark.createDataFrame(rows, ALERT_RAW_SCHEMA))
        return {(c.uuid, c.change_date.day, c.change, c.pub_millis) for c in history_jobs.read_changes(spark, to).collect()}

    assert log([], str(tmp_path / "none")) == set()
    start = {("a", 1, "new", 10), ("b", 2, "new", 5)}
    assert log(first) == start
    whole = start | {("a", 4, "updated", 11), ("c", 5, "new", 1)}
    assert log(later) == whole
    assert log(first + later) == whole  # logged days are closed
    assert log(first + later, str(tmp_path / "at_once")) == whole
    assert {(s.uuid, s.pub_millis, s.scraped_at[8:10]) for s in history_jobs.read_state(spark, root).collect()} == {
        ("a", 11, "04"), ("b", 5, "04"), ("c", 1, "05")}
    # what a run stored before it stopped doesn't count
    spark.createDataFrame([sighting("x", 9, 1)], ALERT_RAW_SCHEMA).write.parquet(f"{root}/state/run=stopped")
    history.incident_changes(history.with_scrape_date(spark.createDataFrame([sighting("x", 9, 1)], ALERT_RAW_SCHEMA))).write.partitionBy(
        "change_date").parquet(f"{root}/changes/run=stopped")
    assert log(later) == whole


def test_upsert_rewrites_only_the_buckets_of_its_alerts(spark, tmp_path):
    root = tmp_path / "state"

    def upsert(*rows: tuple) -> dict[str, int]:
        feed_jobs.upsert_alerts(spark, str(root), spark.createDataFrame(rows, ALERT_RAW_SCHEMA), buckets=32)
        return {s.uuid: s.pub_millis for s in feed_jobs.read_alert_state(spark, str(root)).collect()}

    whole = {f"u{k}": 10 for k in range(100)}
    assert upsert(*(sighting(u, 1, n) for u, n in whole.items())) == whole
    before = set(root.glob("state/run=*/bucket=*"))
    assert upsert(sighting("u3", 2, 11), sighting("u4", 2, 9), sighting("u5", 2, 99, city="")) == whole | {"u3": 11}
    assert len(before) > 20 and 0 < len(set(root.glob("state/run=*/bucket=*")) - before) <= 2
    assert upsert(sighting("u5", 2, 99, city="")) == whole | {"u3": 11}


def test_spellings_of_a_place_share_its_usual_name(spark):
    composed, split = "Maip\xfa", "Maipu" + chr(0x301)
    cities = [composed, split, split.upper(), "\tlima ", "LIMA", "LIMA", "Lima", None, " ", chr(0x2003), "Maipu"]
    rows = spark.createDataFrame([(c, "LIMA" if c else None) for c in cities], "city string, street string")
    boxes = spark.createDataFrame([("Lima", 0.0, 0.0, 0.0, 0.0), ("lima", 0.0, 0.0, 0.0, 0.0)], ZONES)
    got = {(r.field, r.spelling): (r.name, r.n) for r in places.unify_place_names(rows, boxes).collect()}
    assert got == {
        ("city", composed): (composed, 1), ("city", split): (composed, 1), ("city", split.upper()): (composed, 1), ("city", "Maipu"): ("Maipu", 1),
        ("city", "\tlima "): ("Lima", 1), ("city", "LIMA"): ("Lima", 2), ("city", "Lima"): ("Lima", 1), ("street", "LIMA"): ("LIMA", 10)}


def test_an_even_map_has_no_hotspots_and_an_edge_cell_fewer_neighbours(spark):
    def accidents(*cells: tuple[int, int]):
        rows = [(f"u{k}", "accident", lat / 100 + 0.005, lon / 100 + 0.005) for k, (lat, lon) in enumerate(cells)]
        return spark.createDataFrame(rows, "uuid string, type string, latitude double, longitude double")

    boxes = spark.createDataFrame([("all", 0.015, 0.0, 0.0, 0.025), ("again", 0.015, 0.0, 0.0, 0.025)], ZONES)  # 2 by 3 cells
    even = places.accident_hotspots(accidents(*((a, b) for a in range(2) for b in range(3))), boxes).collect()
    assert len(even) == 6 and {(r.accidents, r.z_score) for r in even} == {(1, None)}
    got = {(r.lat_grid, r.lon_grid): (r.accidents, r.nearby, r.z_score) for r in places.accident_hotspots(accidents((0, 0), (0, 0), (50, 50)), boxes).collect()}
    mean, deviation = 2 / 6, (4 / 6 - 4 / 36) ** 0.5
    z = (2 - mean * 4) / (deviation * ((6 * 4 - 16) / 5) ** 0.5)
    assert set(got) == {(0, 0), (0, 1), (1, 0), (1, 1)} and got[0, 0] == (2, 2, pytest.approx(z)) and got[0, 1] == (0, 2, None)


def test_exports_are_compared_by_newest_version(spark):
    columns = "dataset string, uuid string, pub_millis long"
    stored = [("alerts", "same", 3), ("alerts", "same", 1), ("alerts", "old", 5), ("alerts", "lost", 1), ("alerts", "vague", None), ("jams", "ahead", 1),
              ("alerts", None, 1), ("alerts", "", 1)]
    exported = [("alerts", "same", 3), ("alerts", "same", 2), ("alerts", "old", 4), ("alerts", "vague", 2), ("jams", "ahead", 2), ("jams", "old", None)]
    got = {tuple(r) for r in reconcile(spark.createDataFrame(stored, columns), spark.createDataFrame(exported, columns)).collect()}
    assert got == {
        ("alerts", "same", 3, 3, "same"), ("alerts", "old", 5, 4, "outdated"), ("alerts", "lost", 1, None, "not_exported"),
        ("alerts", "vague", None, 2, "unknown"), ("jams", "ahead", 1, 2, "newer"), ("jams", "old", None, None, "not_stored")}


def test_a_past_report_shows_the_version_of_its_time(spark):
    alerts = spark.createDataFrame([sighting("a", 1, 10), sighting("a", 3, 11, city="Cusco"), sighting("b", 2, 9)], ALERT_RAW_SCHEMA)
    jams = spark.createDataFrame([], "uuid string, severity int, country string, length int, speed double, city string, street string, type string,"
                                     " longitude double, latitude double, pub_millis long, scraped_at string")
    days = history.scrape_days(alerts, jams)
    got = {(r.as_of, r.city, r.n) for r in history.report_history(alerts, jams, days).where("report = 'city'").collect()}
    # both lie in one map cell, where the newer one stands for both
    assert got == {(date(2026, 3, 1), "lima", 1), (date(2026, 3, 2), "lima", 1), (date(2026, 3, 3), "cusco", 1)}
