"""Loading all datasets as documents, each on its own."""

from __future__ import annotations

from dataclasses import replace

from roadlens.plans import export_jobs, load_jobs
from roadlens.sources.tables import read_table


def test_ten_datasets_are_loaded_once(spark, odd_tables, scratch):
    lines = read_table(spark, odd_tables, "export_lines")
    first = load_jobs.load_datasets(spark, load_jobs.export_datasets(spark, lines, f"{scratch}/clean1"), f"{scratch}/documents").collect()
    again = load_jobs.load_datasets(spark, load_jobs.export_datasets(spark, lines, f"{scratch}/clean2"), f"{scratch}/documents").collect()
    assert first == again and len(first) == 10 and all(r.loaded for r in first)
    found = {r.dataset: (r.row_count, r.document_count) for r in first}
    for name, job in (("alerts_export", export_jobs.load_alert_documents), ("jams_export", export_jobs.load_jam_documents)):
        rows = job(spark, odd_tables)
        assert found[name] == (rows.count(), rows.select("uuid").distinct().count())
    assert found["clean_alerts"] == (export_jobs.clean_alert_exports(spark, odd_tables).count(),) * 2
    assert all(rows == documents for name, (rows, documents) in found.items() if not name.endswith("_export"))


def test_one_broken_dataset_keeps_no_other_from_loading(spark, odd_tables, scratch):
    datasets = load_jobs.export_datasets(spark, read_table(spark, odd_tables, "export_lines"), f"{scratch}/clean")
    datasets[1] = replace(datasets[1], build=lambda: spark.read.parquet(f"{scratch}/missing"))
    got = load_jobs.load_datasets(spark, datasets, f"{scratch}/documents").collect()
    assert [r.loaded for r in got] == [True, False] + [True] * 8
    assert got[1].row_count is None and got[1].document_count is None


def test_without_exports_all_datasets_are_empty(spark, scratch):
    lines = spark.createDataFrame([], "file_name string, line_no bigint, line string")
    got = load_jobs.load_datasets(spark, load_jobs.export_datasets(spark, lines, f"{scratch}/clean"), f"{scratch}/documents").collect()
    assert [(r.row_count, r.document_count, r.loaded) for r in got] == [(0, 0, True)] * 10
