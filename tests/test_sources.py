"""CSV file readers, batch unions, column names and cache entry round trips."""

from __future__ import annotations

from collections import Counter

from roadlens.operators import batches, profile
from roadlens.schemas import ALERT_RAW_SCHEMA
from roadlens.sources.csv_files import read_header_csv, read_raw_alerts

# Made-up export: a header, a quoted street with a comma, an uncastable number, a repeated header.
EXPORT = (
    "uuid,country,city,street,type,subtype,location.x,location.y,pubMillis,scraped_at\n"
    'a9,CI,Lampa,"Ruta 5, Norte",JAM,HEAVY,-70.7505,-33.3005,5000,2025-04-20T13:00:00.000001\n'
    "a8,CI,Macul,Quilín,POLICE,HIDING,-70.6,-33.49,abc,2025-04-20T07:00:00.000001\n"
    "uuid,country,city,street,type,subtype,location.x,location.y,pubMillis,scraped_at\n"
)


def test_raw_alert_reader(spark, tmp_path):
    folder = tmp_path / "alerts"
    folder.mkdir()
    (folder / "part-1.csv").write_text(EXPORT, encoding="utf-8")
    (folder / "part-2.csv").write_text(EXPORT.splitlines()[0] + "\n", encoding="utf-8")
    rows = {r.uuid: r for r in read_raw_alerts(spark, str(folder)).collect()}
    assert rows["a9"].street == "Ruta 5, Norte" and rows["a9"].pub_millis == 5000
    assert rows["a8"].pub_millis is None and rows["a8"].longitude == -70.6
    assert rows["uuid"].longitude is None
    unquoted = {r.uuid: r for r in read_raw_alerts(spark, str(folder), quoted=False).collect()}
    assert unquoted["a9"].street == '"Ruta 5' and unquoted["a9"].type == ' Norte"'


def test_header_csv_and_column_names(spark, tmp_path):
    path = tmp_path / "docs.csv"
    path.write_text('**uuid**,city\nx1,"San ""Pedro"""\n', encoding="utf-8")
    df = batches.clean_column_names(read_header_csv(spark, str(path)))
    assert df.columns == ["uuid", "city"]
    assert [tuple(r) for r in df.collect()] == [("x1", 'San "Pedro"')]


def test_union_batches_keeps_repeats_and_missing_fields(spark):
    a = spark.createDataFrame([("u1", "x")], "uuid string, street string")
    b = spark.createDataFrame([("u1", 3)], "uuid string, n int")
    rows = Counter(tuple(r) for r in batches.union_batches(a, b, a).collect())
    assert rows == Counter([("u1", None, 3), ("u1", "x", None), ("u1", "x", None)])


def test_cache_entries_round_trip(spark):
    rows = [("u1", "CI", None, "Alameda", "HAZARD", "", -70.5, -33.4, 1000, "2026-03-05T07:31:44"),
            ("u2", "CI", "Ñuñoa", 'Ruta "5"', "JAM", "X", 1e-7, 0.0, 0, None)]
    state = spark.createDataFrame(rows, ALERT_RAW_SCHEMA)
    entries = profile.cache_entries(state)
    assert sorted(r.key for r in entries.collect()) == ["u1", "u2"]
    back = profile.decode_cache_entries(entries, ALERT_RAW_SCHEMA)
    assert Counter(tuple(r) for r in back.collect()) == Counter(rows)


def test_raw_jam_reader_and_clean_round_trip(spark, tmp_path):
    from roadlens.operators import cleaning
    from roadlens.sinks.files import write_csv_new
    from roadlens.sources.csv_files import read_clean, read_raw_jams

    folder = tmp_path / "jams"
    folder.mkdir()
    # Made-up jam export with a decimal severity and a NaN speed.
    (folder / "part-1.csv").write_text(
        "uuid,severity,country,length,speed,city,street,type,line.0.x,line.0.y,pubMillis,scraped_at\n"
        "101,3,CI,500,2.5,Santiago,Alameda,MEDIUM,-70.651,-33.441,1000,2025-04-20T06:00:00.000001\n"
        "102,3.0,CI,800,NaN,Santiago,Alameda,MEDIUM,-70.659,-33.449,2000,2025-04-20T11:59:00\n",
        encoding="utf-8",
    )
    raw = {r.uuid: r for r in read_raw_jams(spark, str(folder)).collect()}
    assert raw["101"].severity == 3 and raw["101"].speed == 2.5
    assert raw["102"].severity is None and raw["102"].speed != raw["102"].speed
    clean = cleaning.clean_jams(read_raw_jams(spark, str(folder)))
    out = str(tmp_path / "clean")
    from roadlens.functions.columns import render_scrape_time
    write_csv_new(clean.withColumn("scraped_ts", render_scrape_time("scraped_ts")), out, header=False)
    (row,) = read_clean(spark, out, "jams").collect()
    assert row.uuid == "101" and row.scraped_ts == "2025-04-20T06:00:00.000-03:00" and row.hour_block == 1


def test_reading_a_table_not_stored_yet(spark, tmp_path):
    from roadlens.session import read_parquet_if_present
    from roadlens.streaming.common import read_appended

    assert read_parquet_if_present(spark, str(tmp_path / "absent")) is None
    assert read_appended(spark, str(tmp_path / "absent"), ALERT_RAW_SCHEMA).count() == 0


def test_a_line_break_in_quotes_stays_in_its_record(spark, tmp_path):
    path = tmp_path / "named.csv"
    path.write_text('uuid,street\na,"Main\nStreet, ""old"""\nb,Side\n', encoding="utf-8")
    assert [tuple(r) for r in read_header_csv(spark, str(path)).collect()] == [("a", 'Main\nStreet, "old"'), ("b", "Side")]
