"""Column functions: time parsing and rendering, grid cells, text and numbers."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadlens.functions import columns as C


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


def test_scrape_time_shapes(spark):
    ok = ["2026-03-05T07:31:44.267582", "2026-03-05T07:31:44", "2026-03-05T07:31:44.2"]
    bad = ["yesterday", "05/03/2026 07:31:44", "2026", "", "2026-03-05 07:31:44", "2026-03-05T07:31:44.1234567",
           "2026-03-05T07:31:44\n"]
    for v in ok:
        assert _one(spark, C.parse_scrape_time, v) is not None, v
    for v in bad:
        assert _one(spark, C.parse_scrape_time, v) is None, v


def test_render_truncates_to_milliseconds(spark):
    ts = C.parse_scrape_time(F.col("v"))
    df = spark.createDataFrame([("2026-03-05T07:31:44.267982",), ("2026-03-05T07:31:44",)], "v string")
    got = [r[0] for r in df.select(C.render_scrape_time(ts)).collect()]
    assert got == ["2026-03-05T07:31:44.267-03:00", "2026-03-05T07:31:44.000-03:00"]


def test_grid_truncates_toward_zero(spark):
    assert _one(spark, lambda c: C.grid_cell(c, 1000), -33.536796, "v double") == -33536
    assert _one(spark, lambda c: C.grid_cell(c, 100), -70.895333, "v double") == -7089
    assert _one(spark, lambda c: C.grid_cell(c, 1000), 12.3456, "v double") == 12345


def test_epoch_to_iso(spark):
    assert _one(spark, C.epoch_millis_to_iso, 1745133786000, "v bigint") == "2025-04-20T07:23:06"
    assert _one(spark, C.epoch_millis_to_iso, 1745133786123, "v bigint") == "2025-04-20T07:23:06.123000"
    assert _one(spark, C.epoch_millis_to_iso, 0, "v bigint") is None
    assert _one(spark, C.epoch_millis_to_iso, None, "v bigint") is None


def test_strip_or_null(spark):
    assert _one(spark, C.strip_or_null, "") is None
    assert _one(spark, C.strip_or_null, "   ") == ""
    assert _one(spark, C.strip_or_null, "\t Alameda \t") == "Alameda"
    assert _one(spark, C.strip_or_null, None) is None


def test_number_parsing(spark):
    assert _one(spark, C.parse_long, " 12 ") == 12
    assert _one(spark, C.parse_long, "3.0") is None
    assert _one(spark, C.parse_long, "abc") is None
    assert _one(spark, C.parse_int, "99999999999") is None
    assert _one(spark, C.parse_double, " -70.5 ") == -70.5
    assert _one(spark, C.parse_double, "1e3") == 1000.0
    nan = _one(spark, C.parse_double, "NaN")
    assert nan != nan
    assert _one(spark, C.parse_double, "") is None
    assert _one(spark, C.parse_double, "1.2.3") is None


def test_rendering_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2026-04-05T00:30:00.123456", 1745133786123)], "v string, ms bigint")
    ts = C.parse_scrape_time(F.col("v"))
    exprs = [C.render_scrape_time(ts), C.epoch_millis_to_iso(F.col("ms")), C.hour_block(ts, 3)]
    before = df.select(*exprs).first()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        # A zone with daylight-saving changes, where local wall clocks skip or repeat hours.
        spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
        after = df.select(*exprs).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(before) == tuple(after) == ("2026-04-05T00:30:00.123-03:00", "2025-04-20T07:23:06.123000", 0)
