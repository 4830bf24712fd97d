"""Clusters over cell edges, jams around accidents and clipped lines, on made-up rows."""

from __future__ import annotations

import random
from datetime import date, datetime

import pytest

from roadlens.operators import incidents
from roadlens.operators.components import connected_components
from roadlens.operators.road_length import shares_inside

CLEAN = ("uuid string, city string, street string, type string, subtype string, longitude double, latitude double, pub_millis bigint,"
         " scraped_at string, scraped_ts timestamp_ntz, hour_block int, lat_grid int, lon_grid int, scrape_date date")


def report(uuid: str, lat: int, lon: int, kind: str = "hazard", block: int = 1, day: int = 5) -> tuple:
    return uuid, "lima", "main", kind, "hole", lon / 1000, lat / 1000, 7, "x", datetime(2026, 3, day, 4), block, lat, lon, date(2026, 3, day)


def test_long_chains_and_random_graphs_are_one_component_each(spark):
    r = random.Random(1)
    chain = [f"{k:04}" for k in range(400)]
    r.shuffle(chain)
    edges = list(zip(chain, chain[1:], strict=False)) + [("x1", "x1"), ("y1", "y2"), ("y2", "y1")]
    edges += [(f"z{r.randrange(300)}", f"z{r.randrange(300)}") for _ in range(170)]
    label = {n: n for e in edges for n in e}
    while any(label[a] != label[b] for a, b in edges):
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    got = connected_components(spark.createDataFrame(edges, "a string, b string")).collect()
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert {r.node: r.component for r in got} == {n: c for n, c in label.items() if n in linked} and len(got) == len(linked)


def test_a_chain_of_cells_is_one_incident(spark):
    rows = [report(f"a{k:03}", 100 + k, 50 - k // 2) for k in range(300)]
    rows += [report("other type", 101, 50, kind="police"), report("other block", 101, 50, block=2), report("other day", 101, 50, day=6)]
    rows += [report("far", 100, 53)]
    got = {r.uuid: r.reports for r in incidents.incident_clusters(spark.createDataFrame(rows, CLEAN)).collect()}
    assert got == {"a000": 300, "other type": 1, "other block": 1, "other day": 1, "far": 1}


def test_every_accident_of_a_full_cell_gets_all_its_jams(spark):
    accidents = [report(f"a{k}", 10_001 + k % 9, 20_005, kind="accident") for k in range(50)] + [report("alone", 10_051, 20_005, kind="accident")]
    jams = [(k, 10 if k else -4, 2.0 + k, date(2026, 3, 5), 0, 1000, 2000) for k in range(400)]
    jams = spark.createDataFrame(jams, "uuid long, length int, speed double, scrape_date date, hour_block int, lat_grid int, lon_grid int")
    got = {r.uuid: (r.jams, r.total_length, r.slowest_speed) for r in incidents.jams_at_accidents(spark.createDataFrame(accidents, CLEAN), jams).collect()}
    assert got == {f"a{k}": (400, 3986, 2.0) for k in range(50)} | {"alone": (0, 0, None)}


def test_lines_are_clipped_at_box_edges(spark):
    boxes = spark.createDataFrame([("one", 0.0, 1.0, 0.0, 1.0), ("next", 0.0, 1.0, 1.0, 2.0), ("wide", -90.0, 90.0, -180.0, 180.0)],
                                  "zone string, south double, north double, west double, east double")
    nan, inf = float("nan"), float("inf")
    lines = {
        "across": [(0.5, 0.5), (1.5, 0.5)], "corner": [(-0.5, 0.5), (0.5, 1.5)], "along an edge": [(1.0, 0.0), (1.0, 1.0)],
        "in and out": [(0.5, 0.5), (0.5, 2.5), (0.5, 0.5)], "a point": [(1.0, 1.0)], "standing": [(0.2, 0.2), (0.2, 0.2)],
        "bad points": [(nan, 0.0), (0.5, 0.5), (None, 0.5), (0.5, inf), (0.7, 0.5)], "no place": [(5e3, 0.5), (6e3, 0.5)],
        "far off": [(0.5, 0.5), (1e9, 0.5)], "none": [], "null": None,
    }
    rows = spark.createDataFrame([(n, 0.0, p) for n, p in lines.items()], "name string, latitude double, line array<struct<x: double, y: double>>")
    for limit in (1_000_000, 0):  # boxes sent to every task, or shuffled
        got = {(r.name, r.zone): r.share for r in shares_inside(rows, boxes, broadcast_limit=limit).collect()}
        far = got.pop(("far off", "one")), got.pop(("far off", "next")), got.pop(("far off", "wide"))
        assert far == pytest.approx((0.5e-9, 1e-9, 179.5e-9))
        assert got == pytest.approx({
            ("across", "one"): 0.5, ("across", "next"): 0.5, ("across", "wide"): 1, ("corner", "wide"): 1,
            ("along an edge", "one"): 1, ("along an edge", "next"): 1, ("along an edge", "wide"): 1, ("in and out", "one"): 0.25,
            ("in and out", "wide"): 1, ("a point", "one"): 1, ("a point", "next"): 1, ("a point", "wide"): 1, ("standing", "one"): 1,
            ("standing", "wide"): 1, ("bad points", "one"): 1, ("bad points", "wide"): 1})
