"""Jobs over the key-lookup request log and the test-run console logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import requests as rq
from roadlens.operators.runlogs import extract_metrics
from roadlens.sources.tables import read_table


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.distinct_requests(read_table(spark, tables_dir, "lookup_requests"))


def hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cache hits and misses over the request log; failed requests count as neither."""
    return rq.hit_counts(_requests(spark, tables_dir))


def hit_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall cache hit percentage of the request log."""
    return rq.hit_ratio(_requests(spark, tables_dir))


def hit_ratio_by_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits, misses and hit percentage per cache policy and size."""
    return rq.hit_ratio_by_config(_requests(spark, tables_dir))


def hit_ratio_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: configuration, counts and unrounded hit percentage."""
    return rq.hit_ratio_by_run(_requests(spark, tables_dir))


def flag_repeat_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request marked as new or a repeat of an earlier one for its key in its run."""
    return rq.flag_repeats(_requests(spark, tables_dir)).select("request_id", "run_id", "uuid", "repeat")


def flag_known_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request marked by whether its uuid is a stored alert or jam key."""
    flagged = rq.flag_known(
        _requests(spark, tables_dir),
        read_table(spark, tables_dir, "alerts_landed"), read_table(spark, tables_dir, "jams_landed"),
    )
    return flagged.select("request_id", "uuid", "known")


def lookup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request answered with the newest stored event of its kind and uuid."""
    stores = {"alert": read_table(spark, tables_dir, "alerts_landed"),
              "jam": read_table(spark, tables_dir, "jams_landed")}
    return rq.lookup(_requests(spark, tables_dir), stores).select(
        "request_id", "kind", "uuid", "found",
        "event_pub_millis", "event_city", "event_street", "event_type",
    )


# Seconds a cache entry lives after it is filled.
CACHE_TTL_SECONDS = 5000


def expected_hits_with_ttl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run replayed against an unbounded cache with a 5,000 s expiry,
    next to the observed outcome."""
    return rq.expected_hits(_requests(spark, tables_dir), CACHE_TTL_SECONDS)


def extract_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits, misses and hit ratio pulled out of each test run's console log."""
    return extract_metrics(read_table(spark, tables_dir, "run_logs"))
