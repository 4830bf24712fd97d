"""Tables stored as folders of files, and values that readers must not lose (all made up for the tests)."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadlens.functions.columns import epoch_millis_to_iso
from roadlens.operators.dedup import newest_as_max
from roadlens.operators.validation import rejected_alerts
from roadlens.plans import cleaning_jobs, feed_jobs, report_jobs, stream_jobs
from roadlens.sinks.files import read_csv, write_csv_new
from roadlens.sources import exports, feed
from roadlens.sources.csv_files import read_raw_alerts


@pytest.fixture(scope="module")
def folders(spark, small_tables, tmp_path_factory) -> str:
    out = str(tmp_path_factory.mktemp("folders"))
    for name in ("feed_payloads", "alerts_landed", "jams_landed", "zones"):
        spark.read.parquet(f"{small_tables}/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


def rows(df) -> Counter:
    return Counter(map(str, df.select(*sorted(df.columns)).collect()))


def test_streams_read_folders(spark, folders):
    assert rows(stream_jobs.stream_latest_alerts(spark, folders)) == rows(cleaning_jobs.latest_alerts(spark, folders))
    assert rows(stream_jobs.stream_latest_jams(spark, folders)) == rows(cleaning_jobs.latest_jams(spark, folders))
    assert rows(stream_jobs.stream_land_payloads(spark, folders)) == rows(feed_jobs.land_feed_payloads(spark, folders))
    assert rows(stream_jobs.stream_zone_counts(spark, folders)) == rows(feed_jobs.ingest_counts_by_zone(spark, folders))


def test_wide_exports_keep_their_last_fields(spark):
    header = ",".join([f"x{i}" for i in range(20)] + ["uuid"])
    lines = [("alerts_export_1.csv", 1, header), ("alerts_export_1.csv", 2, "," * 20 + "found")]
    found = exports.named_records(spark.createDataFrame(lines, "file_name string, line_no long, line string"), "alerts_export_", ["uuid"])
    assert found.first()["uuid"] == "found"


def test_reply_with_a_repeated_key_counts(spark):
    body = '{"alerts":[{"uuid":"a","uuid":"b"}],"jams":[]}'
    replies = spark.createDataFrame([("z", "2026-03-05T07:31:44", 200, body)], "zone string, scraped_at string, status int, body string")
    assert [r.uuid for r in feed.parse_feed(replies)[0].collect()] == ["b"]


@pytest.mark.parametrize("text", ["a\rb", "a\r\nb", "a\nb", "\u0000", 'a"b,c', ""])
@pytest.mark.parametrize("header", [True, False])
def test_csv_round_trip(spark, tmp_path, text, header):
    data = spark.createDataFrame([(text, 1), (None, 2)], "street string, n int").coalesce(1)
    write_csv_new(data, str(tmp_path / "t"), header)
    assert rows(read_csv(spark, str(tmp_path / "t"), data.schema, header)) == rows(data)


def test_raw_reader_keeps_line_breaks(spark, tmp_path):
    (tmp_path / "a.csv").write_text('h1,h2,h3,h4,h5,h6,h7,h8,h9,h10\nu,CL,c,"one\ntwo",T,S,1.0,2.0,3,2026\n', newline="")
    assert [r.street for r in read_raw_alerts(spark, str(tmp_path)).collect()] == ["one\ntwo"]


def test_impossible_dates_are_quarantined(spark):
    alert = spark.createDataFrame([("u", "CL", "c", "s", "T", "S", 1.0, 2.0, 3, "2026-13-05T07:31:44")],
                                  "uuid string, country string, city string, street string, type string, subtype string, "
                                  "longitude double, latitude double, pub_millis long, scraped_at string")
    assert rejected_alerts(alert).first()["reasons"] == ["scraped_at_unparsable"]


def test_extreme_numbers_stop_nothing(spark):
    times = spark.createDataFrame([(2**63 - 1,), (-2**63,), (253402300800000,), (1000,)], "ms long")
    assert [r.t for r in times.select(epoch_millis_to_iso("ms").alias("t")).collect()] == [None, None, None, "1970-01-01T00:00:01"]
    least = spark.createDataFrame([(1, "a", -2**31)], "pub_millis long, scraped_at string, severity int")
    assert least.select(F.max(newest_as_max(["severity"], [], ["severity"]))).first()[0]["k2"] == 2**31


def test_reports_without_events(spark, small_tables, tmp_path):
    alerts = report_jobs.read_flat_alerts(spark, small_tables).limit(0)
    jams = report_jobs.read_flat_jams(spark, small_tables).limit(0)
    assert report_jobs.reports_long_form(spark, report_jobs.run_pipeline(spark, alerts, jams, str(tmp_path))).count() == 0


def test_combined_batches_keep_every_row(spark, small_tables):
    got = {r.source: r["count"] for r in feed_jobs.combine_alert_batches(spark, small_tables).groupBy("source").count().collect()}
    assert got["landed"] == spark.read.parquet(f"{small_tables}/alerts_landed.parquet").count()
    assert got["feed"] == feed_jobs.land_feed_payloads(spark, small_tables).count()
    assert got["export"] > 0
