"""The whole batch job: stored clean tables, report folders, order and reruns."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq

from roadlens.plans.report_jobs import reports_long_form, run_pipeline
from roadlens.sources.tables import read_flat_alerts, read_flat_jams

from .helpers import multiset


def _stored_rows(folder: str) -> list[dict]:
    rows = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*.parquet"))):
        rows.extend(pq.read_table(path).to_pylist())
    return rows


def test_reports_stored_in_order_and_rerun_is_identical(spark, small_tables, tmp_path):
    root = str(tmp_path / "job")
    alerts, jams = read_flat_alerts(spark, small_tables), read_flat_jams(spark, small_tables)
    first = run_pipeline(spark, alerts, jams, root)
    once = multiset(reports_long_form(spark, first).collect())
    for name, key, tie in [("city", "n", "city"), ("accidents", "n", "city"),
                           ("street", "n", "street"), ("jams", "total_length", "city")]:
        rows = _stored_rows(os.path.join(root, "reports", f"report={name}"))
        assert rows, name
        order = [(-r[key], r[tie]) for r in rows]
        assert order == sorted(order), name
    second = run_pipeline(spark, alerts, jams, root)
    assert second.clean_alerts != first.clean_alerts
    assert multiset(reports_long_form(spark, second).collect()) == once


def test_ranked_reports_come_back_in_rank_order(spark, small_tables):
    from roadlens.plans import report_jobs

    for job in (report_jobs.top_alert_cities, report_jobs.top_streets, report_jobs.top_jam_cities):
        ranks = [r["rank"] for r in job(spark, small_tables).collect()]
        assert ranks == list(range(1, len(ranks) + 1)), job.__name__
