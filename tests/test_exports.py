"""CSV exports held as lines: parsing against Python's csv module, documents, load status."""

from __future__ import annotations

import csv
import io
from datetime import datetime, timezone

import pandas as pd
import pytest

from roadlens.operators import documents
from roadlens.sources.exports import load_status, raw_alerts_from_exports, raw_jams_from_exports

from .conftest import data_dir
from .helpers import multiset


def _records(lines: pd.DataFrame, prefix: str):
    for name, f in lines[lines.file_name.str.startswith(prefix)].groupby("file_name"):
        f = f.sort_values("line_no")
        texts = f.line.tolist()
        for text in texts[1:]:
            yield next(csv.reader(io.StringIO(text)))


def _num(text, integer):
    if text is None or text.strip() == "":
        return None
    try:
        return int(text) if integer else float(text)
    except ValueError:
        return None


def _field(rec, i):
    v = rec[i] if i < len(rec) else None
    return None if v == "" else v


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alert_exports_parse_like_csv_module(spark, folder):
    path = data_dir() / folder / "export_lines.parquet"
    lines = pd.read_parquet(path)
    want = []
    for rec in _records(lines, "alerts_export_"):
        f = [_field(rec, i) for i in range(10)]
        want.append((*f[:6], _num(f[6], False), _num(f[7], False), _num(f[8], True), f[9]))
    got = raw_alerts_from_exports(spark.read.parquet(str(path))).collect()
    assert multiset(got) == multiset(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jam_exports_parse_like_csv_module(spark, folder):
    path = data_dir() / folder / "export_lines.parquet"
    lines = pd.read_parquet(path)
    want = []
    for rec in _records(lines, "jams_export_"):
        f = [_field(rec, i) for i in range(12)]
        sev, length = _num(f[1], True), _num(f[3], True)
        want.append((f[0], sev, f[2], length, _num(f[4], False), f[5], f[6], f[7],
                     _num(f[8], False), _num(f[9], False), _num(f[10], True), f[11]))
    got = raw_jams_from_exports(spark.read.parquet(str(path))).collect()
    assert multiset(got) == multiset(want)


# Made-up export files: BOM and '**' in headers, a repeated header, quoted commas and quotes.
LINES = [
    ("alerts_export_1.csv", 1, "\ufeff**uuid**,country,city,street,type,subtype,location.x,location.y,pubMillis,scraped_at"),
    ("alerts_export_1.csv", 2, 'a1,CI, Santiago ,"Ruta 5, ""Norte""",HAZARD,,-70.5, -33.4 ,1745133786000,2026-03-05T07:31:44'),
    ("alerts_export_1.csv", 3, "uuid,country,city,street,type,subtype,location.x,location.y,pubMillis,scraped_at"),
    ("alerts_export_1.csv", 4, 'a2,CI,"  ",x,POLICE,P,abc,,3.0,'),
    ("jams_export_1.csv", 1, "uuid,severity,country,length,speed,city,street,type,line.0.x,line.0.y,pubMillis,scraped_at"),
    ("jams_export_1.csv", 2, "9,3.0,CI,12,NaN,Macul,Quilín,SMALL,-70.6,-33.49,0,2026-03-05T07:31:44"),
    ("other.csv", 1, "a,b"),
]
LINE_SCHEMA = "file_name string, line_no bigint, line string"


def test_alert_documents(spark):
    docs = documents.alert_documents(spark.createDataFrame(LINES, LINE_SCHEMA))
    rows = {r.uuid: r for r in docs.select(*documents.ALERT_DOCUMENT_COLUMNS).collect()}
    assert set(rows) == {"a1", "uuid", "a2"}
    a1 = rows["a1"]
    assert a1.city == "Santiago" and a1.street == 'Ruta 5, "Norte"' and a1.subtype is None
    assert (a1.longitude, a1.latitude) == (-70.5, -33.4)
    assert a1.published_at == datetime.fromtimestamp(1745133786, tz=timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")
    a2 = rows["a2"]
    assert a2.city == "" and a2.longitude is None and a2.pub_millis is None and a2.published_at is None
    bad = {r.line_no: r.problems for r in documents.bad_records(docs, documents.ALERT_NUMBER_SOURCES).collect()}
    assert bad == {3: ["location.x_unparsable", "location.y_unparsable", "pubMillis_unparsable"],
                   4: ["location.x_unparsable", "pubMillis_unparsable"]}


def test_jam_documents(spark):
    docs = documents.jam_documents(spark.createDataFrame(LINES, LINE_SCHEMA)).collect()
    (row,) = docs
    assert row.severity is None and row.length == 12.0 and row.speed != row.speed
    assert row.published_at is None


def test_load_status(spark):
    expected = {"alerts": ["uuid", "country", "city", "street", "type", "subtype",
                           "location.x", "location.y", "pubMillis", "scraped_at"],
                "jams": ["uuid", "severity", "country", "length", "speed", "city", "street", "type",
                         "line.0.x", "line.0.y", "pubMillis", "scraped_at"]}
    got = {r.file_name: r for r in load_status(spark.createDataFrame(LINES, LINE_SCHEMA), expected).collect()}
    a = got["alerts_export_1.csv"]
    assert (a.kind, a.data_rows, a.header_columns, a.header_ok) == ("alerts", 3, 10, True)
    assert a.size_bytes == sum(len(t.encode("utf-8")) + 1 for f, _, t in LINES if f == "alerts_export_1.csv")
    assert got["other.csv"].kind is None and got["other.csv"].header_ok is False
    assert got["jams_export_1.csv"].header_ok is True


def test_documents_keep_nulls_and_batches(spark, tmp_path):
    import json

    from roadlens.plans.export_jobs import load_documents

    docs = documents.alert_documents(spark.createDataFrame(LINES, LINE_SCHEMA))
    dest = str(tmp_path / "dest")
    stored = load_documents(spark, docs, documents.ALERT_DOCUMENT_COLUMNS,
                            documents.ALERT_NUMBER_SOURCES, dest, "alerts")
    assert stored.count() == 3
    lines = [json.loads(x) for f in sorted((tmp_path / "dest").glob("part-*.json")) for x in f.read_text().splitlines()]
    assert all(d["_index"] == "alerts" and set(d["_source"]) == set(documents.ALERT_DOCUMENT_COLUMNS) for d in lines)
    assert any(d["_source"]["subtype"] is None for d in lines)
    again = load_documents(spark, docs, documents.ALERT_DOCUMENT_COLUMNS,
                           documents.ALERT_NUMBER_SOURCES, str(tmp_path / "dest2"), "alerts")
    assert again.count() == 3


def test_documents_are_written_in_bounded_batches_but_few_files(spark, tmp_path):
    from roadlens.sinks.documents import read_documents, write_documents

    rows = spark.range(0, 5200, numPartitions=2).withColumnRenamed("id", "n")
    for _ in range(2):
        write_documents(rows, str(tmp_path / "dest"), "numbers")
    batches = spark.read.json(str(tmp_path / "dest")).groupBy("_batch").count().collect()
    assert max(b["count"] for b in batches) <= 1000 and sum(b["count"] for b in batches) == 10_400
    assert len(list((tmp_path / "dest").glob("part-*.json"))) == 4
    assert read_documents(spark, str(tmp_path / "dest"), rows.schema).distinct().count() == 5200


def test_export_lines_are_not_shuffled(spark):
    plan = raw_alerts_from_exports(spark.createDataFrame(LINES, LINE_SCHEMA))._jdf.queryExecution().toString()
    physical = plan[plan.index("== Physical Plan =="):]
    assert "BroadcastHashJoin" in physical and "hashpartitioning" not in physical
