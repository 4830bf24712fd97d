"""Episodes from streamed sightings, and merged daily summaries against exact values."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta

from roadlens.operators import episodes as batch_episodes
from roadlens.operators.summaries import daily_summaries, merged, trailing
from roadlens.operators.validation import valid_jams
from roadlens.plans import stream_jobs
from roadlens.schemas import ALERT_LANDED_SCHEMA
from roadlens.sinks.buckets import open_tables
from roadlens.sources.tables import read_flat_jams
from roadlens.streaming import episodes
from roadlens.streaming.common import file_stream, run_until_caught_up

from .helpers import multiset
from .test_streaming import _forget_last_commit


def sighting(uuid: str, day: int, minute: int, zone: str = "a") -> tuple:
    """A made-up alert, seen on a day of March 2026."""
    return uuid, "PE", "Lima", "Main", "HAZARD", "HOLE", (-70.0, 10.0), 5, 3, zone, f"2026-03-{day:02}T{minute // 60:02}:{minute % 60:02}:00"


def test_late_sightings_join_episodes_and_cost_their_day_only(spark, tmp_path):
    landed, root = str(tmp_path / "landed"), str(tmp_path / "state")

    def arrive(rows: list[tuple]) -> list[tuple]:
        spark.createDataFrame(rows, ALERT_LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(landed)
        return follow()

    def follow() -> list[tuple]:
        stream = file_stream(spark, landed, "*.parquet", ALERT_LANDED_SCHEMA, 1)
        run_until_caught_up(episodes.start_episodes(stream, root, f"{root}/checkpoint", buckets=2))
        return sorted((r.uuid, r.episode, r.first_seen.strftime("%d %H:%M"), r.last_seen.strftime("%d %H:%M"), r.sightings, r.zones)
                      for r in episodes.read_episodes(spark, root).collect())

    # a gap of 5,000 seconds is 83 minutes and 20 seconds
    assert arrive([sighting("x", 5, 60), sighting("x", 5, 143), sighting("x", 5, 143, "b"), sighting("x", 5, 300), sighting("y", 5, 1430)]) == [
        ("x", 1, "05 01:00", "05 02:23", 2, 2), ("x", 2, "05 05:00", "05 05:00", 1, 1), ("y", 1, "05 23:50", "05 23:50", 1, 1)]
    before = open_tables(spark, root).runs
    assert arrive([sighting("y", 6, 30), sighting("y", 6, 30)])[-1] == ("y", 1, "05 23:50", "06 00:30", 2, 1)  # over midnight
    after = open_tables(spark, root).runs
    assert all(after[k] == run for k, run in before.items()) and len(after) == len(before) + 2
    joined = arrive([sighting("x", 5, 222, "c"), sighting("x", 5, 60)])
    assert joined == [("x", 1, "05 01:00", "05 05:00", 4, 3), ("y", 1, "05 23:50", "06 00:30", 2, 1)]
    _forget_last_commit(tmp_path / "state" / "checkpoint")
    assert follow() == joined


def test_batches_in_any_order_give_the_episodes_of_all_rows(spark, odd_tables, tmp_path):
    landed = spark.read.parquet(f"{odd_tables}/alerts_landed.parquet")
    landed.repartition(4).write.parquet(str(tmp_path / "alerts_landed.parquet"))
    stream = stream_jobs.table_stream(spark, str(tmp_path), "alerts_landed", max_files_per_trigger=1)
    run_until_caught_up(episodes.start_episodes(stream, str(tmp_path / "state"), str(tmp_path / "checkpoint"), buckets=1))
    whole = batch_episodes.episodes(batch_episodes.daily_spans(batch_episodes.sightings(landed)))
    assert multiset(episodes.read_episodes(spark, str(tmp_path / "state")).collect()) == multiset(whole.collect())


def test_merged_summaries_stay_within_their_bounds(spark, odd_tables):
    summaries = daily_summaries(read_flat_jams(spark, odd_tables)).persist()
    seen = defaultdict(list)
    rows = valid_jams(read_flat_jams(spark, odd_tables)).selectExpr("uuid", "lower(city) as city", "speed", "scraped_at", "try_cast(substring(scraped_at, 1, 10) as date) as day")
    for r in rows.where(r"scraped_at rlike '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:]{8}([.][0-9]{1,6})?\\z'").collect():
        seen[r.city, r.day].append((r.uuid, r.speed))
    got = {(r.city, r.date): r for r in trailing(summaries).collect()}
    assert got.keys() == seen.keys()
    for (city, day), r in got.items():
        week = [s for k in range(7) for s in seen.get((city, day - timedelta(days=k)), [])]
        speeds = [s for _, s in week]
        assert r.sightings == len(week) and r.speed_median <= r.speed_p95
        exact = len({u for u, _ in week})
        assert abs(r.jams_est - exact) <= 0.05 * exact
        for q, found in ((0.5, r.speed_median), (0.95, r.speed_p95)):
            assert found in speeds
            assert sum(s < found for s in speeds) <= (q + 0.02) * len(speeds) and sum(s <= found for s in speeds) >= (q - 0.02) * len(speeds)
    summaries.unpersist()


def test_sketches_of_many_values_stay_within_their_bounds(spark):
    r = random.Random(1)
    rows = [(str(k % 60_000), 1, "PE", 5, r.lognormvariate(2, 1), "Lima", "Main", "SMALL", -70.0, 10.0, 5, f"2026-03-{1 + k % 20:02}T07:00:00")
            for k in range(120_000)]
    columns = "uuid string, severity int, country string, length int, speed double, city string, street string, type string, longitude double, latitude double, pub_millis bigint, scraped_at string"
    found = merged(daily_summaries(spark.createDataFrame(rows, columns)), "city").first()
    speeds = sorted(row[4] for row in rows)
    assert found.sightings == len(rows) and abs(found.jams_est / 60_000 - 1) < 0.05
    assert speeds[int(0.48 * len(speeds))] <= found.speed_median <= speeds[int(0.52 * len(speeds))]
    assert speeds[int(0.93 * len(speeds))] <= found.speed_p95 <= speeds[int(0.97 * len(speeds))]
