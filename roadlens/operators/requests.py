"""Key-lookup request logs: hit accounting, repeats, lookups and cache replay.

The log may hold a row twice (an identical copy); the operators expect one
row per request, which ``distinct_requests`` gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.dedup import latest_per_key
from roadlens.operators.expiry import HOT_GROUP_ROWS, replay_expiring_cache


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per request: a log row written twice is an identical copy, so one
    of each id stays, and columns that a job doesn't use are never shuffled."""
    return log.dropDuplicates(["request_id"])


def _pct(hits, total):
    return F.when(total > 0, F.lit(100) * hits / total)


def hit_counts(requests: DataFrame) -> DataFrame:
    """Requests per hit value; failed requests (NULL hit) are not counted."""
    return requests.where(F.col("hit").isNotNull()).groupBy("hit").agg(F.count(F.lit(1)).alias("n"))


def hit_ratio(requests: DataFrame) -> DataFrame:
    """One row: requests with an outcome and the unrounded hit percentage."""
    total = F.count("hit")
    return requests.agg(total.alias("total"), _pct(F.count_if(F.col("hit")), total).alias("hit_pct"))


def hit_ratio_by_config(requests: DataFrame) -> DataFrame:
    """Hits, misses and hit percentage (2 decimals, halves away from zero) per
    cache policy and size; failed requests left out."""
    hits, misses = F.count_if(F.col("hit")), F.count_if(~F.col("hit"))
    return (
        requests.where(F.col("hit").isNotNull())
        .groupBy("policy", "size_mb")
        .agg(hits.alias("hits"), misses.alias("misses"))
        .withColumn("hit_pct", F.round(_pct(F.col("hits"), F.col("hits") + F.col("misses")), 2))
    )


def hit_ratio_by_run(requests: DataFrame) -> DataFrame:
    """Per run: configuration, request, failure, hit and miss counts and hit percentage."""
    return (
        requests.groupBy("run_id")
        .agg(
            F.max("workload").alias("workload"), F.max("policy").alias("policy"),
            F.max("size_mb").alias("size_mb"),
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("hit").isNull()).alias("failed"),
            F.count_if(F.col("hit")).alias("hits"),
            F.count_if(~F.col("hit")).alias("misses"),
        )
        .withColumn("hit_pct", _pct(F.col("hits"), F.col("hits") + F.col("misses")))
    )


def flag_repeats(requests: DataFrame) -> DataFrame:
    """``repeat`` = an earlier request (by sent_at, then request_id) of the same
    run asked for the same uuid; a NULL uuid is never a repeat.

    The first request of each (run, uuid) comes from a min aggregate, which is
    combined map-side, so a hot key shuffles one row per map task; the flags
    then join back on request_id, a key with no skew.
    """
    firsts = (
        requests.where(F.col("uuid").isNotNull())
        .groupBy("run_id", "uuid")
        .agg(F.min(F.struct("sent_at", "request_id"))["request_id"].alias("request_id"))
        .withColumn("_first", F.lit(True))
        .select("request_id", "_first")
    )
    return (
        requests.join(firsts, "request_id", "left")
        .withColumn("repeat", F.col("uuid").isNotNull() & F.col("_first").isNull())
        .drop("_first")
    )


def flag_known(requests: DataFrame, *key_tables: DataFrame) -> DataFrame:
    """``known`` = the request's uuid is a key of any of ``key_tables`` (exact match)."""
    keys = key_tables[0].select("uuid")
    for t in key_tables[1:]:
        keys = keys.unionByName(t.select("uuid"))
    keys = keys.where(F.col("uuid").isNotNull()).distinct().withColumn("_known", F.lit(True))
    return (
        requests.join(keys, "uuid", "left")
        .withColumn("known", F.coalesce(F.col("_known"), F.lit(False)))
        .drop("_known")
    )


def _newest_event_order():
    return [
        F.desc_nulls_last("pub_millis"), F.desc_nulls_last("scraped_at"),
        F.asc_nulls_last("city"), F.asc_nulls_last("street"), F.asc_nulls_last("type"),
    ]


def lookup(requests: DataFrame, stores: dict[str, DataFrame]) -> DataFrame:
    """For each request, the newest stored event of its kind with its uuid.

    ``stores`` maps a kind ('alert', 'jam') to its table; any other kind,
    or a NULL kind or uuid, finds nothing.  Each store is first reduced to
    one event per uuid, so the join carries at most one match per request.
    """
    events = None
    for kind, table in stores.items():
        newest = latest_per_key(
            table.where(F.col("uuid").isNotNull()).select("uuid", "pub_millis", "scraped_at", "city", "street", "type"),
            ["uuid"], _newest_event_order(),
        ).withColumn("kind", F.lit(kind))
        events = newest if events is None else events.unionByName(newest)
    events = events.select(
        "kind", "uuid", F.lit(True).alias("_found"),
        F.col("pub_millis").alias("event_pub_millis"), F.col("city").alias("event_city"),
        F.col("street").alias("event_street"), F.col("type").alias("event_type"),
    )
    return (
        requests.join(events, ["kind", "uuid"], "left")
        .withColumn("found", F.coalesce(F.col("_found"), F.lit(False)))
        .drop("_found")
    )


def expected_hits(requests: DataFrame, ttl_seconds: int = 5000,
                  hot_group_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Expected outcome of each request under an expiring, unbounded cache per run.

    Failed requests (NULL hit) give NULL; a NULL uuid gives false.
    """
    active = F.col("hit").isNotNull() & F.col("uuid").isNotNull()
    base = requests.select("request_id", "run_id", "uuid", "sent_at", "hit", active.alias("_replays"))
    replayed = replay_expiring_cache(base, ["run_id", "uuid"], "sent_at", "request_id", "_replays",
                                     ttl_seconds, hot_group_rows)
    expected = F.when(F.col("hit").isNull(), F.lit(None).cast("boolean")).otherwise(F.col("_within"))
    return replayed.select(
        "request_id", "run_id", "uuid", expected.alias("expected_hit"), F.col("hit").alias("observed_hit"),
    )


def first_seen(requests: DataFrame, ttl_seconds: int = 5000, hot_group_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Requests emitted when no earlier emitted request for the same uuid lies
    less than ``ttl_seconds`` before them; repeats inside that window are
    suppressed and do not extend it.  NULL uuids are dropped."""
    base = requests.where(F.col("uuid").isNotNull()).select(
        "request_id", "uuid", "sent_at", F.lit(True).alias("_replays"),
    )
    replayed = replay_expiring_cache(base, ["uuid"], "sent_at", "request_id", "_replays", ttl_seconds,
                                     hot_group_rows)
    return replayed.where(~F.col("_within")).select("request_id", "uuid", "sent_at")
