"""Column expressions shared by the cleaning, export and document jobs.

Every helper returns a built-in Spark ``Column`` so that it stays inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A scrape time is accepted only in this shape: ISO date and time with an
# optional fraction of one to six digits and no zone.  The collector writes
# ``2026-03-05T07:31:44.267582`` or, on a whole second, no fraction at all.
SCRAPE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# Integer and decimal text accepted by the CSV readers (surrounding blanks allowed).
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"
DECIMAL_PATTERN = (
    r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
    r"|^\s*[+-]?(?i:nan|inf|infinity)\s*\z"
)

# White space removed by ``strip_or_null``: Unicode white space plus the
# four ASCII separator controls that text strippers usually treat as blank.
_BLANK = r"[\s\x1c-\x1f]"
_STRIP_PATTERN = rf"(?U)^{_BLANK}+|{_BLANK}+\z"

# The collector's wall clock runs at this fixed offset from UTC.
COLLECTOR_UTC_OFFSET = "-03:00"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_text(c: str | Column) -> Column:
    """True when a text value is NULL or the empty string (blanks are not missing)."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def in_range(c: str | Column, low: float, high: float) -> Column:
    """Inclusive range test that is false for NULL and NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (c >= F.lit(low)) & (c <= F.lit(high))


def valid_longitude(c: str | Column = "longitude") -> Column:
    return in_range(c, -180.0, 180.0)


def valid_latitude(c: str | Column = "latitude") -> Column:
    return in_range(c, -90.0, 90.0)


def well_formed_scrape_time(c: str | Column = "scraped_at") -> Column:
    """True when the text has the collector's ISO shape (NULL gives false)."""
    return F.coalesce(col(c).rlike(SCRAPE_TIME_PATTERN), F.lit(False))


def parse_scrape_time(c: str | Column = "scraped_at") -> Column:
    """Zone-less wall-clock time of a well-formed scrape time, else NULL."""
    c = col(c)
    return F.when(well_formed_scrape_time(c), c.try_cast("timestamp_ntz"))


def hour_block(ts: str | Column, hours: int) -> Column:
    """Hour of the day divided by ``hours`` (integer division)."""
    return F.floor(F.hour(col(ts)) / F.lit(hours)).cast("int")


def grid_cell(coord: str | Column, scale: int) -> Column:
    """Coordinate times ``scale`` truncated toward zero, as the merge cell."""
    return (col(coord) * F.lit(float(scale))).cast("int")


def lat_norm(lat: str | Column = "latitude") -> Column:
    return (col(lat) + F.lit(90)) / F.lit(180.0)


def lon_norm(lon: str | Column = "longitude") -> Column:
    return (col(lon) + F.lit(180)) / F.lit(360.0)


def _iso_parts(ts_ntz: Column) -> tuple[Column, Column]:
    """Whole-second ISO text and fraction digits of a zone-less timestamp.

    Built from the timestamp's text form, which for TIMESTAMP_NTZ involves
    no time zone, so the result does not depend on the session's zone.
    """
    text = ts_ntz.cast("string")
    whole = F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8))
    frac = F.coalesce(F.regexp_extract(text, r"\.([0-9]+)$", 1), F.lit(""))
    return whole, frac


def render_scrape_time(ts: str | Column, offset: str = COLLECTOR_UTC_OFFSET) -> Column:
    """Wall-clock time with milliseconds (truncated) and a fixed UTC offset."""
    whole, frac = _iso_parts(col(ts))
    return F.concat(whole, F.lit("."), F.rpad(frac, 3, "0"), F.lit(offset))


# Epoch milliseconds of the first and last moment that four year digits can tell.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def epoch_millis_to_iso(ms: str | Column) -> Column:
    """UTC time of epoch milliseconds as ISO text with six fraction digits,
    or none on a whole second; NULL for NULL, 0 and times outside the years 1 to 9999."""
    ms = col(ms)
    ms = F.when(ms.between(FIRST_MILLIS, LAST_MILLIS), ms)
    ts = F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    whole, frac = _iso_parts(ts)
    text = F.when(F.pmod(ms, F.lit(1000)) == 0, whole).otherwise(F.concat(whole, F.lit("."), F.rpad(frac, 6, "0")))
    return F.when(ms.isNotNull() & (ms != 0), text)


def strip_or_null(c: str | Column) -> Column:
    """Empty text becomes NULL; anything else loses surrounding white space."""
    c = col(c)
    return F.when(c != F.lit(""), F.regexp_replace(c, _STRIP_PATTERN, ""))


def strip_text(c: str | Column) -> Column:
    """Surrounding white space removed (NULL stays NULL)."""
    return F.regexp_replace(col(c), _STRIP_PATTERN, "")


def parse_long(c: str | Column) -> Column:
    """Integer text to BIGINT; NULL for empty, decimal ('3.0') or junk text."""
    c = col(c)
    return F.when(c.rlike(INTEGER_PATTERN), F.trim(c).try_cast("bigint"))


def parse_int(c: str | Column) -> Column:
    c = col(c)
    return F.when(c.rlike(INTEGER_PATTERN), F.trim(c).try_cast("int"))


def parse_double(c: str | Column) -> Column:
    """Decimal text to DOUBLE ('NaN' and infinities included); else NULL."""
    c = col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast("double"))


def first_vertex(line: str | Column = "line") -> Column:
    """First element of a polyline, NULL for a NULL or empty array."""
    return F.get(col(line), 0)
