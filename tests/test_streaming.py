"""Streaming jobs: exactly-once landing across restarts and order-independent state."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadlens.sources import feed
from roadlens.streaming import jobs
from roadlens.streaming.common import file_stream, run_until_caught_up

from .helpers import multiset


def _split_table(src: str, folder: str, stem: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{stem}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_landing_survives_restart(spark, small_tables, tmp_path):
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    src = f"{small_tables}/feed_payloads.parquet"
    staged = tmp_path / "staged"
    staged.mkdir()
    parts = _split_table(src, str(staged), "feed_payloads", 4)
    schema = spark.read.parquet(src).schema
    out = tmp_path / "out"

    def run_once():
        stream = file_stream(spark, str(incoming), "feed_payloads-*.parquet", schema, max_files_per_trigger=1)
        run_until_caught_up(*jobs.start_landing(stream, str(out / "alerts"), str(out / "jams"), str(out / "_cp")))

    for p in parts[:2]:
        os.link(p, incoming / os.path.basename(p))
    run_once()
    run_once()  # a restart with nothing new adds nothing
    for p in parts[2:]:
        os.link(p, incoming / os.path.basename(p))
    run_once()

    want_alerts, want_jams = feed.parse_feed(spark.read.parquet(src))
    got_alerts = jobs.read_landed_alerts(spark, str(out / "alerts"))
    got_jams = jobs.read_landed_jams(spark, str(out / "jams"))
    assert multiset(got_alerts.collect()) == multiset(want_alerts.collect())
    assert multiset(got_jams.collect()) == multiset(want_jams.collect())


def test_current_state_is_independent_of_arrival_order(spark, small_tables, tmp_path):
    from roadlens.operators.cleaning import latest_alerts
    from roadlens.sources.tables import flatten_alerts

    src = f"{small_tables}/alerts_landed.parquet"
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    # Newest rows first: later batches carry older versions that must not win.
    table = pq.read_table(src)
    order = sorted(range(table.num_rows), key=lambda i: -(table.column("pub_millis")[i].as_py() or 0))
    reordered = table.take(order)
    step = -(-reordered.num_rows // 3)
    for i in range(3):
        pq.write_table(reordered.slice(i * step, step), incoming / f"alerts-{i}.parquet")
    stream = file_stream(spark, str(incoming), "alerts-*.parquet", spark.read.parquet(src).schema, 1)
    state = tmp_path / "state"
    run_until_caught_up(jobs.start_current_state(stream, str(state), str(tmp_path / "_cp")))
    got = jobs.read_current_state(spark, str(state)).collect()
    want = latest_alerts(flatten_alerts(spark.read.parquet(src))).collect()
    assert multiset(got) == multiset(want)


def test_zone_counts_count_each_reply_once_across_restarts(spark, small_tables, tmp_path):
    src = f"{small_tables}/feed_payloads.parquet"
    staged, incoming = tmp_path / "staged", tmp_path / "incoming"
    staged.mkdir()
    incoming.mkdir()
    parts = _split_table(src, str(staged), "feed_payloads", 3)
    schema = spark.read.parquet(src).schema
    counts = str(tmp_path / "counts")

    def run_once():
        stream = file_stream(spark, str(incoming), "feed_payloads-*.parquet", schema, max_files_per_trigger=1)
        run_until_caught_up(jobs.start_zone_counts(stream, counts, str(tmp_path / "_cp")))

    os.link(parts[0], incoming / os.path.basename(parts[0]))
    run_once()
    for p in parts[1:]:
        os.link(p, incoming / os.path.basename(p))
    run_once()
    run_once()
    zones = spark.read.parquet(f"{small_tables}/zones.parquet")
    got = feed.zone_totals(jobs.read_zone_counts(spark, counts), zones).collect()
    want = feed.ingest_counts(spark.read.parquet(src), zones).collect()
    assert multiset(got) == multiset(want)


def test_first_seen_stream_is_independent_of_arrival_order(spark, small_tables, tmp_path):
    from roadlens.operators.requests import distinct_requests, first_seen

    src = f"{small_tables}/lookup_requests.parquet"
    table = pq.read_table(src)
    # Latest requests arrive first, so later batches hold earlier requests.
    order = sorted(range(table.num_rows), key=lambda i: -table.column("sent_at")[i].value)
    reordered = table.take(order)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    step = -(-reordered.num_rows // 3)
    for i in range(3):
        pq.write_table(reordered.slice(i * step, step), incoming / f"requests-{i}.parquet")
    stream = file_stream(spark, str(incoming), "requests-*.parquet", spark.read.parquet(src).schema, 1)
    run_until_caught_up(jobs.start_first_seen(stream, str(tmp_path / "seen"), str(tmp_path / "emitted"),
                                              str(tmp_path / "_cp")))
    schema = spark.read.parquet(src).select("request_id", "uuid", "sent_at").schema
    got = jobs.read_emitted(spark, str(tmp_path / "emitted"), schema).collect()
    want = first_seen(distinct_requests(spark.read.parquet(src))).collect()
    assert multiset(got) == multiset(want)


def test_first_seen_stream_resumes_after_restart(spark, small_tables, tmp_path):
    from roadlens.operators.requests import distinct_requests, first_seen

    src = f"{small_tables}/lookup_requests.parquet"
    staged, incoming = tmp_path / "staged", tmp_path / "incoming"
    staged.mkdir()
    incoming.mkdir()
    parts = _split_table(src, str(staged), "requests", 3)
    schema = spark.read.parquet(src).schema

    def run_once():
        stream = file_stream(spark, str(incoming), "requests-*.parquet", schema, max_files_per_trigger=1)
        run_until_caught_up(jobs.start_first_seen(stream, str(tmp_path / "seen"), str(tmp_path / "emitted"),
                                                  str(tmp_path / "_cp")))

    os.link(parts[2], incoming / os.path.basename(parts[2]))
    run_once()
    for p in parts[:2]:
        os.link(p, incoming / os.path.basename(p))
    run_once()
    run_once()
    out_schema = spark.read.parquet(src).select("request_id", "uuid", "sent_at").schema
    got = jobs.read_emitted(spark, str(tmp_path / "emitted"), out_schema).collect()
    want = first_seen(distinct_requests(spark.read.parquet(src))).collect()
    assert multiset(got) == multiset(want)


def test_first_seen_counts_a_request_logged_in_two_batches_once(spark, small_tables, tmp_path):
    from roadlens.operators.requests import distinct_requests, first_seen

    src = f"{small_tables}/lookup_requests.parquet"
    table = pq.read_table(src)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half + 50), incoming / "requests-0.parquet")
    pq.write_table(table.slice(half - 50), incoming / "requests-1.parquet")  # 100 rows logged again
    stream = file_stream(spark, str(incoming), "requests-*.parquet", spark.read.parquet(src).schema, 1)
    run_until_caught_up(jobs.start_first_seen(stream, str(tmp_path / "seen"), str(tmp_path / "emitted"),
                                              str(tmp_path / "_cp")))
    schema = spark.read.parquet(src).select("request_id", "uuid", "sent_at").schema
    got = jobs.read_emitted(spark, str(tmp_path / "emitted"), schema).collect()
    want = first_seen(distinct_requests(spark.read.parquet(src))).collect()
    assert multiset(got) == multiset(want)


def _forget_last_commit(checkpoint) -> None:
    """Makes the next start re-run the last micro-batch, as after a crash
    between writing its output and committing it."""
    commits = sorted((checkpoint / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last = commits[-1]
    last.unlink()
    checksum = last.with_name(f".{last.name}.crc")
    if checksum.exists():
        checksum.unlink()


def test_replayed_batches_change_no_stream_result(spark, small_tables, tmp_path):
    from roadlens.operators.cleaning import latest_alerts
    from roadlens.operators.requests import distinct_requests, first_seen
    from roadlens.sources.tables import flatten_alerts

    def staged(name, parts):
        src = f"{small_tables}/{name}.parquet"
        folder = tmp_path / f"in_{name}"
        folder.mkdir()
        _split_table(src, str(folder), name, parts)
        return src, folder

    src, folder = staged("alerts_landed", 2)
    cp = tmp_path / "cp_state"
    for _ in range(2):
        stream = file_stream(spark, str(folder), "alerts_landed-*.parquet", spark.read.parquet(src).schema, 1)
        run_until_caught_up(jobs.start_current_state(stream, str(tmp_path / "changes"), str(cp)))
        _forget_last_commit(cp)
    got = jobs.read_current_state(spark, str(tmp_path / "changes")).collect()
    assert multiset(got) == multiset(latest_alerts(flatten_alerts(spark.read.parquet(src))).collect())

    src, folder = staged("lookup_requests", 2)
    cp = tmp_path / "cp_seen"
    for _ in range(2):
        stream = file_stream(spark, str(folder), "lookup_requests-*.parquet", spark.read.parquet(src).schema, 1)
        run_until_caught_up(jobs.start_first_seen(stream, str(tmp_path / "seen"), str(tmp_path / "emitted"), str(cp)))
        _forget_last_commit(cp)
    schema = spark.read.parquet(src).select("request_id", "uuid", "sent_at").schema
    got = jobs.read_emitted(spark, str(tmp_path / "emitted"), schema).collect()
    assert multiset(got) == multiset(first_seen(distinct_requests(spark.read.parquet(src))).collect())

    src, folder = staged("feed_payloads", 2)
    cp = tmp_path / "cp_counts"
    for _ in range(2):
        stream = file_stream(spark, str(folder), "feed_payloads-*.parquet", spark.read.parquet(src).schema, 1)
        run_until_caught_up(jobs.start_zone_counts(stream, str(tmp_path / "counts"), str(cp)))
        _forget_last_commit(cp)
    zones = spark.read.parquet(f"{small_tables}/zones.parquet")
    got = feed.zone_totals(jobs.read_zone_counts(spark, str(tmp_path / "counts")), zones).collect()
    assert multiset(got) == multiset(feed.ingest_counts(spark.read.parquet(src), zones).collect())


def test_replayed_landing_batches_land_once(spark, small_tables, tmp_path):
    src = f"{small_tables}/feed_payloads.parquet"
    folder = tmp_path / "incoming"
    folder.mkdir()
    _split_table(src, str(folder), "feed_payloads", 2)
    out, cp = tmp_path / "out", tmp_path / "cp"
    for _ in range(2):
        stream = file_stream(spark, str(folder), "feed_payloads-*.parquet", spark.read.parquet(src).schema, 1)
        run_until_caught_up(*jobs.start_landing(stream, str(out / "alerts"), str(out / "jams"), str(cp)))
        _forget_last_commit(cp / "alerts")
        _forget_last_commit(cp / "jams")
    want_alerts, want_jams = feed.parse_feed(spark.read.parquet(src))
    assert multiset(jobs.read_landed_alerts(spark, str(out / "alerts")).collect()) == multiset(want_alerts.collect())
    assert multiset(jobs.read_landed_jams(spark, str(out / "jams")).collect()) == multiset(want_jams.collect())


def test_current_jam_state_stream(spark, small_tables, tmp_path):
    from roadlens.operators.cleaning import latest_jams
    from roadlens.sources.tables import flatten_jams

    src = f"{small_tables}/jams_landed.parquet"
    folder = tmp_path / "incoming"
    folder.mkdir()
    _split_table(src, str(folder), "jams_landed", 3)
    stream = file_stream(spark, str(folder), "jams_landed-*.parquet", spark.read.parquet(src).schema, 1)
    run_until_caught_up(jobs.start_current_state(stream, str(tmp_path / "changes"), str(tmp_path / "cp"), kind="jams"))
    got = jobs.read_current_state(spark, str(tmp_path / "changes"), kind="jams").collect()
    assert multiset(got) == multiset(latest_jams(flatten_jams(spark.read.parquet(src))).collect())


def test_first_seen_reads_no_stored_day_before_new_requests(spark, tmp_path):
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    schema = "request_id bigint, uuid string, sent_at timestamp"

    def arrive(name, *requests):
        rows = [(i, key, datetime(2026, 3, day, hour, tzinfo=timezone.utc)) for i, key, day, hour in requests]
        columns = dict(zip(["request_id", "uuid", "sent_at"], map(list, zip(*rows))))
        pq.write_table(pa.table(columns), incoming / f"{name}.parquet")
        stream = file_stream(spark, str(incoming), "*.parquet", spark.createDataFrame([], schema).schema)
        run_until_caught_up(jobs.start_first_seen(stream, str(tmp_path / "seen"), str(tmp_path / "emitted"),
                                                  str(tmp_path / "_cp")))

    arrive("first", (1, "a", 2, 10), (2, "b", 2, 10), (3, "a", 2, 11))
    for stored in (tmp_path / "seen").rglob("*.parquet"):
        stored.write_bytes(b"damaged for this test")
    arrive("second", (4, "a", 4, 10), (5, "a", 4, 11), (6, "a", 4, 12))
    got = jobs.read_emitted(spark, str(tmp_path / "emitted"), spark.createDataFrame([], schema).schema)
    assert sorted(r.request_id for r in got.collect()) == [1, 2, 4, 6]


def test_compacted_state_equals_the_newest_versions(spark, odd_tables, tmp_path, monkeypatch):
    from roadlens.operators.cleaning import latest_alerts
    from roadlens.sinks.buckets import Tables, open_tables
    from roadlens.sources.tables import flatten_alerts

    landed = spark.read.parquet(f"{odd_tables}/alerts_landed.parquet")
    source, state = str(tmp_path / "landed"), str(tmp_path / "state")
    want = multiset(latest_alerts(flatten_alerts(landed)).collect())
    landed.repartition(7).write.parquet(source)

    def follow():
        stream = file_stream(spark, source, "*.parquet", landed.schema, 1)
        run_until_caught_up(jobs.start_current_state(stream, state, str(tmp_path / "checkpoint"), batches_per_snapshot=2))

    with monkeypatch.context() as broken:  # the first compaction stops before its end
        broken.setattr(Tables, "commit", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            follow()
    before = jobs.read_current_state(spark, state)
    assert open_tables(spark, f"{state}/snapshots").update == 0 and before.count() > 0
    follow()
    snapshots = open_tables(spark, f"{state}/snapshots")
    assert snapshots.update == 3  # of seven batches, only the last is still read from the log
    assert multiset(jobs.read_current_state(spark, state).collect()) == want
    read = {f.split("/changes/")[1].split("/")[0] for f in jobs.read_current_state(spark, state).inputFiles() if "/changes/" in f}
    assert read == {"period=3"}
