"""Physical plans: the shuffles, pushdowns and partial limits the jobs rely on."""

from __future__ import annotations

from roadlens.operators import cleaning
from roadlens.sources.tables import read_flat_alerts, read_flat_jams


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_flows_shuffle_twice_without_python(spark, small_tables):
    for df in (cleaning.clean_alerts(read_flat_alerts(spark, small_tables)),
               cleaning.clean_jams(read_flat_jams(spark, small_tables))):
        plan = _plan(df)
        assert plan.count("Exchange hashpartitioning") == 2
        assert "Python" not in plan and "ArrowEval" not in plan


def test_newest_version_is_limited_before_the_shuffle(spark, small_tables):
    plan = _plan(cleaning.latest_alerts(read_flat_alerts(spark, small_tables)))
    # A partial top-1 per uuid runs in the map tasks, before the exchange.
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_landed_scan_prunes_columns(spark, small_tables):
    plan = _plan(read_flat_alerts(spark, small_tables).select("uuid"))
    assert "ReadSchema: struct<uuid:string>" in plan


def test_box_assignment_is_an_equi_join_on_the_cell(spark, small_tables):
    from roadlens.plans import zone_jobs

    plan = _plan(zone_jobs.assign_alert_zones(spark, small_tables))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_request_jobs_have_no_pairwise_joins(spark, small_tables):
    from roadlens.plans import request_jobs

    for job in (request_jobs.lookup_events, request_jobs.flag_known_keys, request_jobs.flag_repeat_requests):
        plan = _plan(job(spark, small_tables))
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, job.__name__
