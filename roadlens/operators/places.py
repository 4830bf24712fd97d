"""Names of places, and places where accidents pile up."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roadlens.functions.columns import grid_cell
from roadlens.operators.cleaning import JAMS
from roadlens.operators.reports import only_type
from roadlens.operators.zones import assign_boxes

#: All characters that Unicode counts as white space.
WHITE_SPACE = "".join(map(chr, (
    *range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))


@F.pandas_udf(StringType())
def tidy(values: pd.Series) -> pd.Series:
    """Composed form without surrounding white space."""
    return values.map(lambda v: unicodedata.normalize("NFC", v).strip(WHITE_SPACE), na_action="ignore")


def unify_place_names(places: DataFrame, zones: DataFrame) -> DataFrame:
    """(field, spelling, name, n): the name to use for each spelling of a city or street.

    Spellings that differ only in case, surrounding white space or the coding of
    accents name one place.  A city goes by the name of the collection box that is
    called so, any other place by its most frequent tidy form.  Rows are counted per
    spelling first, so everything after that sees each spelling once.
    """
    fields = F.array(*(F.struct(F.lit(c).alias("field"), F.col(c).alias("spelling")) for c in ("city", "street")))
    counts = places.select(F.explode(fields).alias("f")).select("f.*").where("spelling is not null").groupBy("field", "spelling").agg(
        F.count("*").alias("n"))
    spellings = counts.withColumn("tidy", tidy("spelling")).where("tidy != ''").withColumn("place", F.lower("tidy"))
    forms = spellings.groupBy("field", "place", "tidy").agg(F.sum("n").alias("n"))
    usual = forms.groupBy("field", "place").agg(F.min_by("tidy", F.struct(-F.col("n"), "tidy")).alias("usual"))
    boxes = zones.select(F.lit("city").alias("field"), F.lower(tidy("zone")).alias("place"), "zone").groupBy("field", "place").agg(
        F.min("zone").alias("box"))
    return spellings.join(usual.join(boxes, ["field", "place"], "left"), ["field", "place"]).select(
        "field", "spelling", F.coalesce("box", "usual").alias("name"), "n")


def accident_hotspots(clean_alerts: DataFrame, zones: DataFrame) -> DataFrame:
    """How far the accidents in and next to each map cell exceed chance (the Getis-Ord statistic).

    ``clean_alerts`` are cleaned per day.  The map spans all collection boxes; its
    empty cells count for the mean and deviation but are never built.
    """
    inside = assign_boxes(only_type(clean_alerts, "accident").select("uuid", "latitude", "longitude"), zones).dropDuplicates(["uuid"])
    scale = JAMS.grid_scale
    cells = inside.groupBy(grid_cell("latitude", scale).alias("lat_grid"), grid_cell("longitude", scale).alias("lon_grid")).agg(
        F.count("*").alias("x"))
    area = zones.agg(*(f(grid_cell(edge, scale)).alias(edge) for f, edge in (
        (F.min, "south"), (F.max, "north"), (F.min, "west"), (F.max, "east"))))
    totals = cells.agg(F.sum("x").alias("all"), F.sum(F.col("x") * F.col("x")).alias("squares"))
    whole = area.crossJoin(totals).withColumn(  # both are single rows
        "cells", (F.col("north") - F.col("south") + 1).cast("bigint") * (F.col("east") - F.col("west") + 1))

    steps = F.array(*(F.struct(F.lit(a).alias("lat"), F.lit(b).alias("lon")) for a in (-1, 0, 1) for b in (-1, 0, 1)))
    at_home = (F.col("step.lat") == 0) & (F.col("step.lon") == 0)
    around = cells.withColumn("step", F.explode(steps)).groupBy(
        (F.col("lat_grid") + F.col("step.lat")).alias("lat_grid"), (F.col("lon_grid") + F.col("step.lon")).alias("lon_grid")).agg(
        F.sum(F.when(at_home, F.col("x")).otherwise(0)).alias("accidents"), F.sum("x").alias("nearby"))
    on_map = around.crossJoin(F.broadcast(whole)).where("lat_grid between south and north and lon_grid between west and east")

    def reach(at: str, low: str, high: str) -> Column:
        return F.least(F.col(at) + 1, F.col(high)) - F.greatest(F.col(at) - 1, F.col(low)) + 1

    n, w = F.col("cells").cast("double"), F.col("w").cast("double")
    wide = "decimal(19,0)"
    # n squared times the variance, in whole numbers, so that an even map has exactly none
    spread = F.col("cells").cast(wide) * F.col("squares").cast(wide) - F.col("all").cast(wide) * F.col("all").cast(wide)
    divisor = F.sqrt(spread.cast("double")) / n * F.sqrt((n * w - w * w) / F.nullif(n - 1, F.lit(0.0)))
    return on_map.withColumn("w", reach("lat_grid", "south", "north") * reach("lon_grid", "west", "east")).select(
        "lat_grid", "lon_grid", "accidents", "nearby", ((F.col("nearby") - F.col("all") / n * w) / F.nullif(divisor, F.lit(0.0))).alias("z_score"))
