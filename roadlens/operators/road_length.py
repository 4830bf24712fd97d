"""How much of a polyline lies inside each box.

Lines and boxes meet in the cells of several grids, each twice as coarse as the one
before.  A line uses the finest grid in which it touches at most two cells each way,
however long it is, and a box is listed in all grids.  So lines are never tested
against boxes far away, and a stray point makes no line touch thousands of cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.operators.zones import BROADCAST_LIMIT, grid_resolution

#: Beyond this, coordinates are no places, and no box needs them.
_FAR = 360.0


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))


def _segments(points: Column) -> Column:
    """Start, run and rise of the straight parts between the points; a single point is a part of length 0."""
    def part(k: Column) -> Column:
        a, b = F.get(points, k), F.coalesce(F.get(points, k + 1), F.get(points, k))
        return F.struct(a["x"].alias("x"), a["y"].alias("y"), (b["x"] - a["x"]).alias("dx"), (b["y"] - a["y"]).alias("dy"))

    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(points) - 2, F.lit(0))), part)


def _inside(s: Column) -> Column:
    """The part of a segment between 0 and 1 that lies in the row's box, edges included; NULL if none of it does."""
    def within(start: Column, change: Column, low: Column, high: Column) -> tuple[Column, Column]:
        one, other = (low - start) / F.nullif(change, F.lit(0.0)), (high - start) / F.nullif(change, F.lit(0.0))
        level = start.between(low, high)  # for a segment that doesn't change this way
        return (F.when(change != 0, F.least(one, other)).when(level, 0.0).otherwise(2.0),
                F.when(change != 0, F.greatest(one, other)).when(level, 1.0).otherwise(-1.0))

    west, east = within(s["x"], s["dx"], F.col("west"), F.col("east"))
    south, north = within(s["y"], s["dy"], F.col("south"), F.col("north"))
    start, end = F.greatest(west, south, F.lit(0.0)), F.least(east, north, F.lit(1.0))
    return F.when(end >= start, end - start)


def _cells(low: Column, high: Column, size: Column) -> Column:
    return F.explode(F.sequence(F.floor(low / size).cast("long"), F.floor(high / size).cast("long")))


def shares_inside(lines: DataFrame, zones: DataFrame, line: str = "line", latitude: str = "latitude",
                  broadcast_limit: int = BROADCAST_LIMIT) -> DataFrame:
    """The columns of ``lines`` with ``zone`` and ``share``, the part of the line inside that box, where above 0.

    Distances are those of a plane in which x shrinks with the cosine of ``latitude``.
    Points without finite coordinates are skipped.  A line without length has share 1
    in each box that contains it.
    """
    finest = 1 / grid_resolution(zones)
    grids = range(16)  # the coarsest is wider than all coordinates
    points = F.filter(line, lambda p: p.isNotNull() & _finite(p["x"]) & _finite(p["y"]))
    found = lines.withColumn("_points", points).where(F.size("_points") > 0)
    found = found.withColumn("_parts", _segments(F.col("_points")))

    def reach(axis: str, pick) -> Column:
        return F.greatest(F.least(pick(F.transform("_points", lambda p: p[axis])), F.lit(_FAR)), F.lit(-_FAR))

    found = found.withColumns({"_w": reach("x", F.array_min), "_e": reach("x", F.array_max), "_s": reach("y", F.array_min), "_n": reach("y", F.array_max)})
    wide = F.greatest(F.col("_e") - F.col("_w"), F.col("_n") - F.col("_s"))
    grid = F.greatest(F.ceil(F.log2(F.greatest(wide / finest, F.lit(1.0)))), F.lit(0)).cast("int")
    size = F.pow(F.lit(2.0), F.col("_grid")) * finest
    found = found.withColumn("_grid", grid).withColumn("_row", _cells(F.col("_s"), F.col("_n"), size)).withColumn(
        "_column", _cells(F.col("_w"), F.col("_e"), size))

    boxes = zones.select("zone", "south", "north", "west", "east").withColumnRenamed("zone", "_zone").withColumn(
        "_grid", F.explode(F.array(*map(F.lit, grids))))
    boxes = boxes.withColumn("_row", _cells(F.col("south"), F.col("north"), size)).withColumn("_column", _cells(F.col("west"), F.col("east"), size))
    if boxes.count() <= broadcast_limit:
        boxes = F.broadcast(boxes)
    met = found.join(boxes, ["_grid", "_row", "_column"])
    # a line and a box that share several cells meet in the first of them
    first = (F.col("_row") == F.floor(F.greatest("_s", "south") / size)) & (F.col("_column") == F.floor(F.greatest("_w", "west") / size))

    scale = F.cos(F.radians(latitude))

    def distance(s: Column) -> Column:
        return F.sqrt(F.pow(s["dx"] * scale, 2) + F.pow(s["dy"], 2))

    def total(of) -> Column:
        return F.aggregate("_parts", F.lit(0.0), lambda done, s: done + of(s))

    whole, touched = total(distance), F.exists("_parts", lambda s: _inside(s).isNotNull())
    share = F.when(whole > 0, total(lambda s: distance(s) * F.coalesce(_inside(s), F.lit(0.0))) / whole).when(touched, 1.0)
    return met.where(first).withColumn("share", share).where("share > 0").select(*lines.columns, F.col("_zone").alias("zone"), "share")
