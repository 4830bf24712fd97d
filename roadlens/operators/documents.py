"""Typed search documents from the raw CSV exports.

Numbers are parsed strictly (an integer field rejects '3.0'), other text is
stripped of surrounding white space with the empty string as NULL, and a
readable UTC publish time is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.columns import epoch_millis_to_iso, parse_double, parse_int, parse_long, strip_or_null
from roadlens.schemas import ALERT_EXPORT_HEADER, JAM_EXPORT_HEADER
from roadlens.sources.exports import ALERT_EXPORT_PREFIX, JAM_EXPORT_PREFIX, named_records


def alert_documents(lines: DataFrame) -> DataFrame:
    r = named_records(lines, ALERT_EXPORT_PREFIX, ALERT_EXPORT_HEADER)
    docs = r.select(
        *[strip_or_null(c).alias(c) for c in ("uuid", "country", "city", "street", "type", "subtype")],
        parse_double(F.col("`location.x`")).alias("longitude"),
        parse_double(F.col("`location.y`")).alias("latitude"),
        parse_long("pubMillis").alias("pub_millis"),
        strip_or_null("scraped_at").alias("scraped_at"),
        # Raw numeric text, kept to report records whose numbers do not parse.
        F.struct(F.col("`location.x`").alias("location.x"), F.col("`location.y`").alias("location.y"),
                 F.col("pubMillis")).alias("_raw"),
        "file_name", "line_no",
    )
    return docs.withColumn("published_at", epoch_millis_to_iso("pub_millis"))


def jam_documents(lines: DataFrame) -> DataFrame:
    r = named_records(lines, JAM_EXPORT_PREFIX, JAM_EXPORT_HEADER)
    docs = r.select(
        strip_or_null("uuid").alias("uuid"),
        parse_int("severity").alias("severity"),
        strip_or_null("country").alias("country"),
        parse_double("length").alias("length"),
        parse_double("speed").alias("speed"),
        *[strip_or_null(c).alias(c) for c in ("city", "street", "type")],
        parse_double(F.col("`line.0.x`")).alias("longitude"),
        parse_double(F.col("`line.0.y`")).alias("latitude"),
        parse_long("pubMillis").alias("pub_millis"),
        strip_or_null("scraped_at").alias("scraped_at"),
        F.struct(F.col("severity"), F.col("length"), F.col("speed"),
                 F.col("`line.0.x`").alias("line.0.x"), F.col("`line.0.y`").alias("line.0.y"),
                 F.col("pubMillis")).alias("_raw"),
        "file_name", "line_no",
    )
    return docs.withColumn("published_at", epoch_millis_to_iso("pub_millis"))


ALERT_DOCUMENT_COLUMNS = [
    "uuid", "country", "city", "street", "type", "subtype", "longitude", "latitude",
    "pub_millis", "scraped_at", "published_at",
]
JAM_DOCUMENT_COLUMNS = [
    "uuid", "severity", "country", "length", "speed", "city", "street", "type",
    "longitude", "latitude", "pub_millis", "scraped_at", "published_at",
]

# Typed field and the raw header name it is parsed from, per document kind.
ALERT_NUMBER_SOURCES = {"longitude": "location.x", "latitude": "location.y", "pub_millis": "pubMillis"}
JAM_NUMBER_SOURCES = {
    "severity": "severity", "length": "length", "speed": "speed",
    "longitude": "line.0.x", "latitude": "line.0.y", "pub_millis": "pubMillis",
}


def bad_records(docs: DataFrame, sources: dict[str, str]) -> DataFrame:
    """Records with a non-empty numeric field that did not parse, with the field names."""
    problems = F.array_compact(F.array(*[
        F.when(F.col(f"_raw.`{raw}`").isNotNull() & F.col(typed).isNull(), F.lit(f"{raw}_unparsable"))
        for typed, raw in sources.items()
    ], F.when((F.col("pub_millis") != 0) & F.col("published_at").isNull(), F.lit("pubMillis_out_of_range"))))
    return (
        docs.withColumn("problems", problems).where(F.size("problems") > 0)
        .select("file_name", "line_no", "problems")
    )
