"""Column lists and schemas of the flat and clean relations."""

from __future__ import annotations

from pyspark.sql import types as T

# Flat alert and jam relations, as exported and as read by the cleaning job.
ALERT_RAW_COLUMNS = [
    "uuid", "country", "city", "street", "type", "subtype",
    "longitude", "latitude", "pub_millis", "scraped_at",
]
JAM_RAW_COLUMNS = [
    "uuid", "severity", "country", "length", "speed", "city", "street", "type",
    "longitude", "latitude", "pub_millis", "scraped_at",
]

ALERT_RAW_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("subtype", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("pub_millis", T.LongType()),
    T.StructField("scraped_at", T.StringType()),
])

JAM_RAW_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("severity", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("length", T.IntegerType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("city", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("pub_millis", T.LongType()),
    T.StructField("scraped_at", T.StringType()),
])

_DERIVED = [
    T.StructField("lat_norm", T.DoubleType()),
    T.StructField("lon_norm", T.DoubleType()),
]
_TIME_AND_CELL = [
    T.StructField("hour_block", T.IntegerType()),
    T.StructField("lat_grid", T.IntegerType()),
    T.StructField("lon_grid", T.IntegerType()),
]


def _clean_schema(raw: T.StructType, ts_type: T.DataType) -> T.StructType:
    fields = []
    for f in raw.fields:
        fields.append(f)
        if f.name == "latitude":
            fields.extend(_DERIVED)
    fields.append(T.StructField("scraped_ts", ts_type))
    fields.extend(_TIME_AND_CELL)
    return T.StructType(fields)


ALERT_CLEAN_SCHEMA = _clean_schema(ALERT_RAW_SCHEMA, T.TimestampNTZType())
JAM_CLEAN_SCHEMA = _clean_schema(JAM_RAW_SCHEMA, T.TimestampNTZType())
# The stored CSV form of the clean tables carries the scrape time as text.
ALERT_CLEAN_CSV_SCHEMA = _clean_schema(ALERT_RAW_SCHEMA, T.StringType())
JAM_CLEAN_CSV_SCHEMA = _clean_schema(JAM_RAW_SCHEMA, T.StringType())

ALERT_CLEAN_COLUMNS = ALERT_CLEAN_SCHEMA.fieldNames()
JAM_CLEAN_COLUMNS = JAM_CLEAN_SCHEMA.fieldNames()

# Header lines of the CSV exports of landed alerts and jams.
ALERT_EXPORT_HEADER = [
    "uuid", "country", "city", "street", "type", "subtype",
    "location.x", "location.y", "pubMillis", "scraped_at",
]
JAM_EXPORT_HEADER = [
    "uuid", "severity", "country", "length", "speed", "city", "street", "type",
    "line.0.x", "line.0.y", "pubMillis", "scraped_at",
]

# Nested landed documents, as appended by the collector.
LOCATION_TYPE = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
ALERT_LANDED_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("subtype", T.StringType()),
    T.StructField("location", LOCATION_TYPE),
    T.StructField("pub_millis", T.LongType()),
    T.StructField("reliability", T.IntegerType()),
    T.StructField("zone", T.StringType()),
    T.StructField("scraped_at", T.StringType()),
])
JAM_LANDED_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("severity", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("length", T.IntegerType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("city", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("line", T.ArrayType(LOCATION_TYPE)),
    T.StructField("pub_millis", T.LongType()),
    T.StructField("zone", T.StringType()),
    T.StructField("scraped_at", T.StringType()),
])
