"""Zones and request logs against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd

from roadlens.operators import requests as rq
from roadlens.operators import zones
from roadlens.operators.ranking import rank_rows
from pyspark.sql import functions as F

from .helpers import multiset

# Made-up collection boxes for the test.
ZONES = [
    ("Centro", -33.40, -33.50, -70.70, -70.60),
    ("Este", -33.40, -33.50, -70.60, -70.50),     # shares an edge with Centro
    ("Inner", -33.44, -33.46, -70.66, -70.64),    # inside Centro
    ("Far", -34.00, -34.10, -71.00, -70.90),
    ("Corner", -33.50, -33.60, -70.50, -70.40),   # touches Este at one corner
]
ZSCHEMA = "zone string, north double, south double, west double, east double"


def _inside(lat, lon, z):
    _, n, s, w, e = z
    return lat is not None and lon is not None and s <= lat <= n and w <= lon <= e


def test_assign_boxes_matches_nested_loop(spark):
    rng = random.Random(7)
    pts = [(i, rng.uniform(-33.65, -33.35), rng.uniform(-70.75, -70.35)) for i in range(400)]
    pts += [(1000, -33.45, -70.60), (1001, -33.5, -70.5), (1002, None, -70.6), (1003, -33.45, 500.0)]
    df = spark.createDataFrame(pts, "id int, latitude double, longitude double")
    got = sorted((r.id, r.box) for r in zones.assign_boxes(df, spark.createDataFrame(ZONES, ZSCHEMA)).collect())
    want = sorted((i, z[0]) for i, lat, lon in pts for z in ZONES if _inside(lat, lon, z))
    assert got == want
    assert (1000, "Centro") in got and (1000, "Este") in got


def test_overlapping_pairs(spark):
    got = {(r.zone_a, r.zone_b): r.overlap_area for r in
           zones.overlapping_pairs(spark.createDataFrame(ZONES, ZSCHEMA)).collect()}
    assert set(got) == {("Centro", "Este"), ("Centro", "Inner"), ("Corner", "Este")}
    assert got[("Centro", "Este")] == 0.0 and got[("Corner", "Este")] == 0.0
    assert abs(got[("Centro", "Inner")] - 0.02 * 0.02) < 1e-12


def _made_up_log(n=600, seed=11):
    rng = random.Random(seed)
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(n):
        run = f"r{rng.randint(0, 2)}"
        uuid = rng.choice(["k1", "k1", "k1", "k2", "k3", None, "K1"])
        hit = rng.choice([True, False, None])
        sent = base + dt.timedelta(seconds=rng.choice([0, 100, 4999, 5000, 5001, 9999, 10000, 20000]) + rng.randint(0, 3))
        rows.append((i, run, sent, "normal", "lru", 128, "alert", uuid, 200, hit, 1.0))
    rows.append(rows[5])  # a log row written twice
    return rows


LOG_SCHEMA = ("request_id bigint, run_id string, sent_at timestamp, workload string, policy string, "
              "size_mb int, kind string, uuid string, status_code int, hit boolean, latency_ms double")


import pytest


@pytest.mark.parametrize("hot_group_rows", [1_000_000, 0, 40])
def test_expected_hits_and_first_seen_match_replay(spark, hot_group_rows):
    # 0 sends every group through the parallel path, 40 splits them between both paths.
    rows = _made_up_log()
    log = rq.distinct_requests(spark.createDataFrame(rows, LOG_SCHEMA).repartition(5))
    got = {r.request_id: r.expected_hit for r in rq.expected_hits(log, hot_group_rows=hot_group_rows).collect()}
    emitted = {r.request_id for r in rq.first_seen(log, hot_group_rows=hot_group_rows).collect()}
    pdf = pd.DataFrame(rows, columns=[c.split()[0] for c in LOG_SCHEMA.split(", ")]).drop_duplicates()
    pdf = pdf.sort_values(["sent_at", "request_id"])
    want, fills, want_emitted, last = {}, {}, set(), {}
    for r in pdf.itertuples():
        if r.uuid is not None:
            f = last.get(r.uuid)
            if f is None or (r.sent_at - f).total_seconds() >= 5000:
                last[r.uuid] = r.sent_at
                want_emitted.add(r.request_id)
        if pd.isna(r.hit):
            want[r.request_id] = None
            continue
        if r.uuid is None:
            want[r.request_id] = False
            continue
        f = fills.get((r.run_id, r.uuid))
        if f is not None and (r.sent_at - f).total_seconds() < 5000:
            want[r.request_id] = True
        else:
            want[r.request_id] = False
            fills[(r.run_id, r.uuid)] = r.sent_at
    assert got == want
    assert emitted == want_emitted


def test_repeats_lookup_and_ratios(spark):
    rows = _made_up_log(200, seed=3)
    log = rq.distinct_requests(spark.createDataFrame(rows, LOG_SCHEMA))
    flags = {r.request_id: r.repeat for r in rq.flag_repeats(log).collect()}
    seen, want = set(), {}
    for r in sorted(set(rows), key=lambda r: (r[2], r[0])):
        key = (r[1], r[7])
        want[r[0]] = r[7] is not None and key in seen
        seen.add(key)
    assert flags == want
    failed_only = spark.createDataFrame([r[:9] + (None, 1.0) for r in rows[:5]], LOG_SCHEMA)
    (ratio,) = rq.hit_ratio(failed_only).collect()
    assert ratio.total == 0 and ratio.hit_pct is None


def test_lookup_routes_by_kind(spark):
    alerts = spark.createDataFrame([("k1", 5, "b", "C", "S", "T"), ("k1", 9, "a", "C2", "S", "T"),
                                    ("k1", None, "z", "C3", "S", "T")],
                                   "uuid string, pub_millis bigint, scraped_at string, city string, street string, type string")
    jams = alerts.where("false")
    reqs = spark.createDataFrame([(1, "alert", "k1"), (2, "jam", "k1"), (3, "Alertas", "k1"), (4, "alert", None),
                                  (5, "alert", "K1")], "request_id bigint, kind string, uuid string")
    got = {r.request_id: (r.found, r.event_city) for r in rq.lookup(reqs, {"alert": alerts, "jam": jams}).collect()}
    assert got == {1: (True, "C2"), 2: (False, None), 3: (False, None), 4: (False, None), 5: (False, None)}


def test_rank_rows_is_a_total_order_across_partitions(spark):
    rng = random.Random(5)
    data = [(f"s{i:04d}", rng.randint(1, 20)) for i in range(700)]
    df = spark.createDataFrame(data, "street string, n long").repartition(9)
    ranked = rank_rows(df, [F.desc("n"), F.asc("street")], partitions=6).collect()
    want = sorted(data, key=lambda t: (-t[1], t[0]))
    assert [(r.street, r.n) for r in ranked] == want
    assert [r["rank"] for r in ranked] == list(range(1, len(data) + 1))


def test_assign_boxes_without_broadcast_and_with_a_huge_box(spark):
    rng = random.Random(9)
    pts = [(i, rng.uniform(-60, 60), rng.uniform(-170, 170)) for i in range(300)]
    boxes = ZONES + [("World", 90.0, -90.0, -180.0, 180.0)]
    zdf = spark.createDataFrame(boxes, ZSCHEMA)
    # The world box alone covers 7200 x 3600 cells at the preferred grid, so the grid is coarsened.
    assert zones.grid_resolution(zdf) < zones.CELLS_PER_DEGREE
    df = spark.createDataFrame(pts, "id int, latitude double, longitude double")
    got = sorted((r.id, r.box) for r in zones.assign_boxes(df, zdf, broadcast_limit=0).collect())
    want = sorted((i, z[0]) for i, lat, lon in pts for z in boxes if _inside(lat, lon, z))
    assert got == want


def test_rank_rows_of_an_empty_report(spark):
    empty = spark.createDataFrame([], "city string, n long")
    assert rank_rows(empty, [F.desc("n"), F.asc("city")]).collect() == []


def test_replay_rejects_a_non_positive_ttl(spark):
    log = rq.distinct_requests(spark.createDataFrame(_made_up_log(), LOG_SCHEMA))
    with pytest.raises(ValueError):
        rq.expected_hits(log, ttl_seconds=0)


def test_replay_goes_on_across_batches_of_rows(spark):
    log = rq.distinct_requests(spark.createDataFrame(_made_up_log(), LOG_SCHEMA))
    want = rq.expected_hits(log).collect()
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "3")
    try:
        assert multiset(rq.expected_hits(log).collect()) == multiset(want)
    finally:
        spark.conf.set(setting, before)
