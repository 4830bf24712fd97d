"""CSV exports held as a table of text lines (file name, line number, line).

The first line of every file is its header; every later line is a record,
even one that repeats the header.  Records are split with Spark's own CSV
parser (``from_csv``): commas inside double quotes do not split, quotes are
removed and a doubled quote stands for one quote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.columns import parse_double, parse_int, parse_long
from roadlens.session import checkpointed

ALERT_EXPORT_PREFIX = "alerts_export_"
JAM_EXPORT_PREFIX = "jams_export_"
# Most files whose names and header positions (some 100 bytes each) are sent whole to every task.
BROADCAST_FILES = 500_000

_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}
BOM = "\ufeff"


def export_files(lines: DataFrame, prefix: str) -> DataFrame:
    return lines.where(F.col("file_name").startswith(prefix))


def headers(lines: DataFrame) -> DataFrame:
    """The header line (smallest line number) of each file."""
    return lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        F.min_by("line", "line_no").alias("header"),
    )


def parsed_fields(line: Column, width: int) -> Column:
    """The first ``width`` CSV fields of one line as a struct of text columns ``f0``, ``f1``, ...

    Select it into its own column before reading fields, so the parse runs
    once per line instead of once per field.
    """
    return F.from_csv(line, ", ".join(f"f{i} string" for i in range(width)), _CSV_OPTIONS)


def field_array(parsed: Column, width: int) -> Column:
    """The parsed fields as an array of text; an empty field becomes NULL."""
    return F.array(*[F.nullif(parsed[f"f{i}"], F.lit("")) for i in range(width)])


def header_names(header: Column) -> Column:
    """Header names: split on commas, every '**' and a leading byte-order mark removed."""
    text = F.regexp_replace(F.replace(header, F.lit("**"), F.lit("")), f"^{BOM}", "")
    return F.split(text, ",", -1)


def file_table(files: DataFrame, **from_header: Column) -> DataFrame:
    """Per file its header's line number and what ``from_header`` takes from the column ``header``.

    Stored once: its readers need its size, and the lines are not read again for it.
    """
    per_file = headers(files)
    return checkpointed(per_file.select("file_name", "header_no", *[c.alias(n) for n, c in from_header.items()]))


def _split(files: DataFrame, per_file: DataFrame, width: int, broadcast_files: int = BROADCAST_FILES) -> DataFrame:
    """Data lines with their fields parsed once, as the array column ``_fields``,
    and the other columns of their row in ``per_file``.

    Up to ``broadcast_files`` files, that table goes to every task and the
    text of the lines is not shuffled.  The parsed array comes
    out of a generator on purpose: filters of later steps (validation)
    cannot be pushed below a generator, so they read the parsed fields
    instead of re-running the CSV parse once per reference.
    """
    extra = per_file.columns[2:]
    if per_file.count() <= broadcast_files:
        per_file = F.broadcast(per_file)
    records = files.join(per_file, "file_name").where(F.col("line_no") > F.col("header_no"))
    fields = field_array(parsed_fields(F.col("line"), width), width)
    return records.select(
        "file_name", "line_no", *extra,
        F.inline(F.array(F.struct(fields.alias("_fields")))),
    )


def positional_records(lines: DataFrame, prefix: str, columns: list[str]) -> DataFrame:
    """Records of the matching files, fields taken by position as ``columns`` (text)."""
    files = export_files(lines, prefix)
    split = _split(files, file_table(files), len(columns))
    return split.select(*[F.get("_fields", i).alias(c) for i, c in enumerate(columns)])


def named_records(lines: DataFrame, prefix: str, names: list[str]) -> DataFrame:
    """Records of the matching files, fields matched to their file's header names.

    Output columns are ``names`` as text (NULL when the header lacks a name).
    The position of each name is looked up once per file, in the header table.
    """
    hdr = header_names(F.col("header"))
    positions = {f"_pos{i}": (F.array_position(hdr, n) - 1).cast("int") for i, n in enumerate(names)}
    files = export_files(lines, prefix)
    per_file = file_table(files, **positions)
    # one number: how far to the right the widest header has any of the names
    last = per_file.agg(F.max(F.greatest(*positions, F.lit(0)))).first()[0]
    split = _split(files, per_file, (last or 0) + 1)
    return split.select(
        "file_name", "line_no",
        *[F.get("_fields", F.col(f"_pos{i}")).alias(n) for i, n in enumerate(names)],
    )


def raw_alerts_from_exports(lines: DataFrame) -> DataFrame:
    """Flat alert relation of the alert exports, typed like the cleaning job reads it."""
    cols = ["uuid", "country", "city", "street", "type", "subtype",
            "longitude", "latitude", "pub_millis", "scraped_at"]
    r = positional_records(lines, ALERT_EXPORT_PREFIX, cols)
    return r.select(
        "uuid", "country", "city", "street", "type", "subtype",
        parse_double("longitude").alias("longitude"),
        parse_double("latitude").alias("latitude"),
        parse_long("pub_millis").alias("pub_millis"),
        "scraped_at",
    )


def raw_jams_from_exports(lines: DataFrame) -> DataFrame:
    """Flat jam relation of the jam exports, typed like the cleaning job reads it."""
    cols = ["uuid", "severity", "country", "length", "speed", "city", "street", "type",
            "longitude", "latitude", "pub_millis", "scraped_at"]
    r = positional_records(lines, JAM_EXPORT_PREFIX, cols)
    return r.select(
        "uuid",
        parse_int("severity").alias("severity"),
        "country",
        parse_int("length").alias("length"),
        parse_double("speed").alias("speed"),
        "city", "street", "type",
        parse_double("longitude").alias("longitude"),
        parse_double("latitude").alias("latitude"),
        parse_long("pub_millis").alias("pub_millis"),
        "scraped_at",
    )


def load_status(lines: DataFrame, expected: dict[str, list[str]]) -> DataFrame:
    """Per file: kind, size in bytes, data rows, header width and header check.

    ``expected`` maps a kind to its file-name prefix's expected header; the
    kind is the key whose ``<kind>_export_`` prefix the file name starts with.
    """
    kind = F.lit(None).cast("string")
    for k in reversed(list(expected)):
        kind = F.when(F.col("file_name").startswith(f"{k}_export_"), F.lit(k)).otherwise(kind)
    per_file = lines.groupBy("file_name").agg(
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("size_bytes"),
        (F.count(F.lit(1)) - 1).cast("bigint").alias("data_rows"),
        F.min_by("line", "line_no").alias("header"),
    )
    names = header_names(F.col("header"))
    ok = F.lit(False)
    for k, cols in expected.items():
        ok = F.when(F.col("kind") == k, names == F.array(*[F.lit(c) for c in cols])).otherwise(ok)
    return (
        per_file.withColumn("kind", kind)
        .select(
            "file_name", "kind", "size_bytes", "data_rows",
            F.size(F.split("header", ",", -1)).cast("int").alias("header_columns"),
            F.coalesce(ok, F.lit(False)).alias("header_ok"),
        )
    )
