"""Repeat profiles, row counts, key scans, cache entries and search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.columns import strip_text


def duplicate_profile(tables: dict[str, DataFrame], key: str = "uuid") -> DataFrame:
    """Per dataset: rows, distinct non-NULL keys and surplus rows (exact)."""
    out = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("unique_keys")).select(
            F.lit(name).alias("dataset"), "rows", "unique_keys",
            (F.col("rows") - F.col("unique_keys")).alias("duplicates"),
        )
        out = one if out is None else out.unionByName(one)
    return out


# HLL sketch sizes (log2 of the register count).  2^16 registers give a
# relative standard error near 0.4%, 2^14 near 0.8%.
PROFILE_LG_K = 16
GROUP_LG_K = 14


def distinct_estimate(key: str, lg_k: int) -> Column:
    """Estimated distinct non-NULL values of ``key`` from a mergeable HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(key), lg_k)).cast("double")


def approx_duplicate_profile(tables: dict[str, DataFrame], key: str = "uuid",
                             lg_k: int = PROFILE_LG_K) -> DataFrame:
    """Per dataset: exact rows, estimated distinct keys and estimated surplus."""
    out = None
    for name, df in tables.items():
        one = df.agg(
            F.count(F.lit(1)).alias("rows"),
            distinct_estimate(key, lg_k).alias("unique_est"),
        ).select(
            F.lit(name).alias("dataset"), "rows", "unique_est",
            (F.col("rows") - F.col("unique_est")).alias("duplicates_est"),
        )
        out = one if out is None else out.unionByName(one)
    return out


def approx_distinct_by(df: DataFrame, group: str, key: str, lg_k: int = GROUP_LG_K) -> DataFrame:
    """Estimated distinct ``key`` values per ``group`` value."""
    return df.groupBy(group).agg(distinct_estimate(key, lg_k).alias("uuids_est"))


def distinct_by_key(df: DataFrame, key: str = "uuid") -> DataFrame:
    """One row per key value (NULL is one group); the survivor is any one row."""
    return df.dropDuplicates([key])


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table."""
    out = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n")
        out = one if out is None else out.unionByName(one)
    return out


def cache_entries(state: DataFrame, key: str = "uuid") -> DataFrame:
    """Key and JSON value (every column, NULLs written as null) per row."""
    value = F.to_json(F.struct(*[F.col(c) for c in state.columns]), {"ignoreNullFields": "false"})
    return state.select(F.col(key).alias("key"), value.alias("value"))




def search_events(docs: DataFrame, term: str, types: list[str], start_ms: int, end_ms: int) -> DataFrame:
    """Rows whose lowercased street holds ``term`` as a whole token, whose
    trimmed, lowercased type is in ``types`` and whose publish time is in
    ``[start_ms, end_ms)``.  NULL in a tested column means no match."""
    token = rf"(?U)(^|[^\p{{L}}\p{{Nd}}]){_escape(term.lower())}($|[^\p{{L}}\p{{Nd}}])"
    return docs.where(
        F.lower(F.col("street")).rlike(token)
        & F.lower(strip_text("type")).isin(types)
        & (F.col("pub_millis") >= start_ms) & (F.col("pub_millis") < end_ms)
    )


def _escape(text: str) -> str:
    return "".join(f"\\{c}" if not c.isalnum() else c for c in text)


def _wall_micros(name: str) -> Column:
    """Microseconds of a zone-less time, read as UTC so that clock changes of the session's zone don't count."""
    return F.unix_micros(F.concat(F.col(name).cast("string"), F.lit("Z")).cast("timestamp"))


def incident_lifetimes(valid_with_zone: DataFrame, scraped_ts: Column) -> DataFrame:
    """Per uuid of validated sightings: first and last well-formed scrape time,
    seconds between them, sightings, distinct boxes and distinct versions.

    One grouping by uuid; the distinct counts are planned as a two-level
    aggregation, so a uuid re-sent in every run is combined map-side.
    """
    seen = valid_with_zone.withColumn("_ts", scraped_ts)
    return seen.groupBy("uuid").agg(
        F.min("_ts").alias("first_seen"),
        F.max("_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("sightings"),
        F.count_distinct("zone").alias("boxes"),
        F.count_distinct("pub_millis").alias("versions"),
    ).withColumn(
        "lifetime_s",
        (_wall_micros("last_seen") - _wall_micros("first_seen"))
        / F.lit(1_000_000.0),
    )


def decode_cache_entries(entries: DataFrame, schema) -> DataFrame:
    """Cache entries (key, JSON value) back to rows of ``schema``."""
    return entries.select(F.from_json("value", schema).alias("row")).select("row.*")
