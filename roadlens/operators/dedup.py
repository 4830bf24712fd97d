"""Newest row per key.

Written as ``row_number() == 1`` over a key window so that Catalyst plans a
partial ``WindowGroupLimit`` before the shuffle: every map task keeps only
its best row per key, which bounds what a hot key (one incident re-sent in
every collection run) sends through the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """First row of each key group under ``order``; other columns are kept."""
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__rank_in_key"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def newest_first(*tie_breakers: str) -> list[Column]:
    """Newest publication first, then the later scrape, then ascending tie-breakers."""
    return [F.desc("pub_millis"), F.desc("scraped_at")] + [F.asc(c) for c in tie_breakers]


def descending_text(c: str | Column) -> Column:
    """A text key that sorts in the reverse order of ``c`` (code-point order).

    The UTF-8 bytes as hex, each digit mirrored (0<->F), then a terminator
    above every digit, so that a prefix sorts after its extensions.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.translate(F.hex(c), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("Z"))


def newest_as_max(numeric: Sequence[str], text: Sequence[str], tie_breakers: Sequence[str]) -> Column:
    """A struct whose maximum is the row ``newest_first(*tie_breakers)`` puts first.

    ``max`` of it is an ordinary aggregate, so it can run map-side and in a
    streaming state store; ascending tie-breakers are negated (numbers) or
    order-reversed (text).
    """
    fields = [F.col("pub_millis").alias("k0"), F.col("scraped_at").alias("k1")]
    for i, c in enumerate(tie_breakers, start=2):
        if c in numeric:
            key = -(F.col(c) + F.lit(0).cast("bigint"))  # the smallest int has no negative int
        elif c in text:
            key = descending_text(c)
        else:
            raise ValueError(f"unknown tie-breaker type: {c}")
        fields.append(key.alias(f"k{i}"))
    return F.struct(*fields)
