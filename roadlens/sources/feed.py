"""Feed replies to landed alert and jam rows.

A reply body is parsed once into a VARIANT.  Only replies with status 200
whose body is a JSON object count; each element of its ``alerts`` and
``jams`` arrays becomes one row, stamped with the queried box and the scrape
time.  Each field is read with a type check: a missing key, or a value of
the wrong JSON type, gives NULL for that field only and never loses the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER = "BIGINT"


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def field(v: Column, name: str) -> Column:
    """The VARIANT value of one top-level key of an object (NULL if absent)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def as_string(v: Column) -> Column:
    return F.when(_kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def as_long(v: Column) -> Column:
    return F.when(_kind(v) == _INTEGER, F.try_variant_get(v, "$", "bigint"))


def as_int(v: Column) -> Column:
    return F.when(_kind(v) == _INTEGER, F.try_variant_get(v, "$", "int"))


def as_double(v: Column) -> Column:
    k = _kind(v)
    numeric = k.isin(_INTEGER, "DOUBLE", "FLOAT") | k.startswith("DECIMAL(")
    return F.when(numeric, F.try_variant_get(v, "$", "double"))


def as_key_text(v: Column) -> Column:
    """A JSON string copied, or a JSON integer written in plain decimal digits."""
    k = _kind(v)
    integral = (k == _INTEGER) | k.rlike(r"^DECIMAL\([0-9]+,0\)$")
    return F.when((k == "STRING") | integral, F.try_variant_get(v, "$", "string"))


def is_object(v: Column) -> Column:
    return F.coalesce(_kind(v).startswith("OBJECT"), F.lit(False))


def as_point(v: Column) -> Column:
    """``{x, y}`` object to a struct of doubles; NULL when not an object."""
    return F.when(
        is_object(v),
        F.struct(as_double(field(v, "x")).alias("x"), as_double(field(v, "y")).alias("y")),
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Adds ``doc`` (parsed body) and ``usable`` (status 200 and a JSON object body).

    Where an object names a key twice, the last value counts.  The setting for that is
    read when the column is added, so the session gets its own value back at once.
    """
    conf, setting = payloads.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        payloads = payloads.withColumn("doc", F.try_parse_json("body"))
    finally:
        conf.set(setting, before)
    doc = F.col("doc")
    # A body that parses and whose first non-blank character is '{' is an object.
    usable = (
        (F.col("status") == 200)
        & doc.isNotNull()
        & F.coalesce(F.col("body").rlike(r"^\s*\{"), F.lit(False))
    )
    return payloads.withColumn("usable", F.coalesce(usable, F.lit(False)))


def array_elements(doc: Column, name: str) -> Column:
    """Elements of a top-level array as VARIANTs; NULL when absent or not an array."""
    return F.try_variant_get(doc, f"$.{name}", "array<variant>")


def _elements(parsed: DataFrame, name: str) -> DataFrame:
    return (
        parsed.where("usable")
        .select("zone", "scraped_at", F.explode(array_elements(F.col("doc"), name)).alias("e"))
    )


def alert_rows(parsed: DataFrame, thumbs_up: bool = False) -> DataFrame:
    """One landed alert row per element of ``alerts`` in a usable reply, with its thumbs up on demand."""
    e = F.col("e")
    return _elements(parsed, "alerts").select(
        *[as_string(field(e, c)).alias(c) for c in ("uuid", "country", "city", "street", "type", "subtype")],
        as_point(field(e, "location")).alias("location"),
        as_long(field(e, "pubMillis")).alias("pub_millis"),
        as_int(field(e, "reliability")).alias("reliability"),
        *[as_int(field(e, "nThumbsUp")).alias("thumbs_up")] * thumbs_up,
        "zone", "scraped_at",
    )


def jam_rows(parsed: DataFrame) -> DataFrame:
    """One landed jam row per element of ``jams`` in a usable reply, with its polyline."""
    e = F.col("e")
    line = F.transform(F.try_variant_get(e, "$.line", "array<variant>"), as_point)
    return _elements(parsed, "jams").select(
        as_key_text(field(e, "uuid")).alias("uuid"),
        as_int(field(e, "severity")).alias("severity"),
        as_string(field(e, "country")).alias("country"),
        as_int(field(e, "length")).alias("length"),
        as_double(field(e, "speed")).alias("speed"),
        as_string(field(e, "city")).alias("city"),
        as_string(field(e, "street")).alias("street"),
        as_string(field(e, "type")).alias("type"),
        line.alias("line"),
        as_long(field(e, "pubMillis")).alias("pub_millis"),
        "zone", "scraped_at",
    )


def parse_feed(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Feed replies to (alerts, jams) landed rows."""
    parsed = parse_payloads(payloads)
    return alert_rows(parsed), jam_rows(parsed)


def field_inventory(payloads: DataFrame) -> DataFrame:
    """How many objects of each array carry each top-level key."""
    parsed = parse_payloads(payloads).where("usable")
    arrays = F.array(
        F.struct(F.lit("alerts").alias("array_name"), array_elements(F.col("doc"), "alerts").alias("items")),
        F.struct(F.lit("jams").alias("array_name"), array_elements(F.col("doc"), "jams").alias("items")),
    )
    per_array = parsed.select(F.inline(arrays))
    objects = (
        per_array.select("array_name", F.explode("items").alias("e"))
        .where(is_object(F.col("e")))
    )
    keys = objects.select(
        "array_name",
        F.explode(F.map_keys(F.try_variant_get("e", "$", "map<string,variant>"))).alias("field"),
    )
    return keys.groupBy("array_name", "field").agg(F.count(F.lit(1)).alias("n"))


def payload_counts(payloads: DataFrame) -> DataFrame:
    """Per reply: number of alert and jam elements (0 unless usable)."""
    parsed = parse_payloads(payloads)

    def count(name: str) -> Column:
        n = F.coalesce(F.array_size(array_elements(F.col("doc"), name)), F.lit(0))
        return F.when(F.col("usable"), n).otherwise(F.lit(0)).cast("bigint")

    return parsed.select("payload_id", "zone", count("alerts").alias("alerts"), count("jams").alias("jams"))


def ingest_counts(payloads: DataFrame, zones: DataFrame) -> DataFrame:
    """Alerts and jams received per box (every box of ``zones``) plus an overall
    row with a NULL zone; repeats are counted."""
    per_zone = payload_counts(payloads).groupBy("zone").agg(
        F.sum("alerts").alias("alerts"), F.sum("jams").alias("jams"),
    )
    return zone_totals(per_zone, zones)


def zone_totals(per_zone: DataFrame, zones: DataFrame) -> DataFrame:
    """Per-box sums completed with zero rows for silent boxes and an overall row."""
    boxes = zones.select("zone").distinct()
    filled = (
        boxes.join(per_zone, "zone", "left")
        .select("zone", F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts"),
                F.coalesce("jams", F.lit(0)).cast("bigint").alias("jams"))
    )
    overall = per_zone.agg(
        F.coalesce(F.sum("alerts"), F.lit(0)).cast("bigint").alias("alerts"),
        F.coalesce(F.sum("jams"), F.lit(0)).cast("bigint").alias("jams"),
    ).select(F.lit(None).cast("string").alias("zone"), "alerts", "jams")
    return filled.unionByName(overall).withColumn("total", F.col("alerts") + F.col("jams"))
