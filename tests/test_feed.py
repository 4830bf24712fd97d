"""Feed replies: usable replies, typed fields, inventories and counts."""

from __future__ import annotations

import json

from roadlens.sources import feed

# Made-up feed replies covering the awkward shapes.
PAYLOADS = [
    (1, "Centro", "2026-03-02T08:00:00", 200, json.dumps({
        "alerts": [
            {"uuid": "u1", "country": "CI", "city": "Centro", "street": "Alameda", "type": "HAZARD",
             "subtype": "", "location": {"x": -70.6, "y": -33.4}, "pubMillis": 1772439342765, "reliability": 5},
            {"uuid": 7, "city": ["x"], "location": "here", "pubMillis": "12", "nThumbsUp": 3},
        ],
        "jams": [
            {"uuid": 1100000305, "severity": 3, "length": 120, "speed": 2.5, "line": [{"x": -70.6, "y": -33.4}, {"x": 1, "y": 2}]},
            {"uuid": "1100000306", "line": []},
        ],
    })),
    (2, "Centro", "2026-03-02T08:00:00", 200, json.dumps({"jams": []})),
    (3, "Norte", "2026-03-02T08:00:00", 429, json.dumps({"alerts": [{"uuid": "never"}]})),
    (4, "Norte", "2026-03-02T08:00:00", 200, '{"alerts": [{"uuid": "trunc'),
    (5, "Norte", "2026-03-02T08:00:00", None, None),
    (6, "Norte", "2026-03-02T08:00:00", 200, "[1, 2]"),
    (7, "Sur", "2026-03-02T08:00:00", 200, json.dumps({"alerts": [{"uuid": "u9"}], "jams": "none"})),
]
SCHEMA = "payload_id bigint, zone string, scraped_at string, status int, body string"


def test_alert_rows_typed_and_filtered(spark):
    alerts, jams = feed.parse_feed(spark.createDataFrame(PAYLOADS, SCHEMA))
    rows = sorted(alerts.collect(), key=lambda r: str(r.uuid))
    assert [r.uuid for r in rows] == [None, "u1", "u9"]
    wrong, good, _ = rows
    assert wrong.city is None and wrong.location is None and wrong.pub_millis is None
    assert good.subtype == "" and good.location.x == -70.6 and good.pub_millis == 1772439342765
    assert good.reliability == 5 and good.zone == "Centro"


def test_jam_rows_keep_polyline(spark):
    _, jams = feed.parse_feed(spark.createDataFrame(PAYLOADS, SCHEMA))
    rows = {r.uuid: r for r in jams.collect()}
    assert set(rows) == {"1100000305", "1100000306"}
    assert [(p.x, p.y) for p in rows["1100000305"].line] == [(-70.6, -33.4), (1.0, 2.0)]
    assert rows["1100000306"].line == []
    assert rows["1100000305"].speed == 2.5 and rows["1100000305"].length == 120


def test_field_inventory(spark):
    inv = {(r.array_name, r.field): r.n for r in feed.field_inventory(spark.createDataFrame(PAYLOADS, SCHEMA)).collect()}
    assert inv[("alerts", "uuid")] == 3
    assert inv[("alerts", "nThumbsUp")] == 1
    assert inv[("jams", "line")] == 2


def test_ingest_counts_include_silent_zones(spark):
    zones = spark.createDataFrame([("Centro", 0.0, 0.0, 0.0, 0.0), ("Norte", 0.0, 0.0, 0.0, 0.0),
                                   ("Sur", 0.0, 0.0, 0.0, 0.0), ("Este", 0.0, 0.0, 0.0, 0.0)],
                                  "zone string, north double, south double, west double, east double")
    got = {r.zone: (r.alerts, r.jams, r.total) for r in
           feed.ingest_counts(spark.createDataFrame(PAYLOADS, SCHEMA), zones).collect()}
    assert got == {"Centro": (2, 2, 4), "Norte": (0, 0, 0), "Sur": (1, 0, 1), "Este": (0, 0, 0), None: (3, 2, 5)}


def test_second_load_of_the_same_replies_appends_nothing(spark, small_tables, tmp_path):
    from roadlens.plans.feed_jobs import append_new_versions

    incoming = feed.parse_feed(spark.read.parquet(f"{small_tables}/feed_payloads.parquet"))[0]
    landed = f"{small_tables}/alerts_landed.parquet"
    target = str(tmp_path / "appended")
    first = append_new_versions(spark, incoming, landed, target).count()
    assert first > 0 and spark.read.parquet(target).count() == first
    assert append_new_versions(spark, incoming, landed, target).count() == 0
    assert spark.read.parquet(target).count() == first


def test_landing_reports_skipped_replies_and_writes_nothing_when_empty(spark, tmp_path):
    from roadlens.plans.feed_jobs import land_payloads

    payloads = spark.createDataFrame(PAYLOADS, SCHEMA)
    report = land_payloads(payloads, str(tmp_path / "alerts"), str(tmp_path / "jams"))
    # Replies 3 (429), 4 (truncated), 5 (no status) and 6 (a JSON array) are skipped.
    assert (report.payloads, report.skipped) == (7, 4)
    assert report.alerts_written and report.jams_written
    assert spark.read.parquet(str(tmp_path / "alerts")).count() == 3
    empty = land_payloads(payloads.where("payload_id = 3"), str(tmp_path / "a2"), str(tmp_path / "j2"))
    assert (empty.alerts_written, empty.jams_written) == (False, False)
    assert not (tmp_path / "a2").exists()


def test_applying_the_same_batch_twice_gives_the_same_state(spark, odd_tables):
    from roadlens.operators.cleaning import latest_alerts
    from roadlens.plans.feed_jobs import merge_incident_state
    from roadlens.sources.tables import flatten_alerts

    from .helpers import multiset

    state = latest_alerts(flatten_alerts(spark.read.parquet(f"{odd_tables}/alerts_landed.parquet")))
    incoming = flatten_alerts(feed.parse_feed(spark.read.parquet(f"{odd_tables}/feed_payloads.parquet"))[0])
    once = merge_incident_state(state, incoming).cache()
    twice = merge_incident_state(once, incoming)
    assert multiset(twice.collect()) == multiset(once.collect())
    assert once.groupBy("uuid").count().where("count > 1").count() == 0
    once.unpersist()


def test_versions_are_new_whether_or_not_they_are_broadcast(spark):
    from roadlens.plans.feed_jobs import not_yet_landed

    schema = "uuid string, pub_millis bigint, city string"
    incoming = spark.createDataFrame([("a", 1, "x"), ("a", 2, "x"), ("b", 1, "y"), ("b", 1, "y"), (None, 1, "z")], schema)
    landed = spark.createDataFrame([("a", 1, "x"), ("a", 1, "w"), ("c", 1, "v"), (None, 1, "z")], schema)
    for limit in (0, 100):
        got = [tuple(r) for r in not_yet_landed(incoming, landed, limit).collect()]
        assert sorted(got, key=str) == [("a", 2, "x"), ("b", 1, "y"), ("b", 1, "y"), (None, 1, "z")]


def test_reading_replies_leaves_the_session_as_it_was(spark):
    from roadlens.sources.feed import parse_payloads

    setting = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting)
    reply = spark.createDataFrame([(200, '{"a": 1, "a": 2}')], "status int, body string")
    for value in ("false", "true"):
        spark.conf.set(setting, value)
        parsed = parse_payloads(reply)
        assert spark.conf.get(setting) == value
        assert parsed.first().usable
    spark.conf.set(setting, before)
