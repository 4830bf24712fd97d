"""Placing points in collection boxes, and box overlaps.

A point lies in every box with ``south <= latitude <= north`` and
``west <= longitude <= east`` (edges inclusive).  Instead of testing every
point against every box, both sides are keyed by a grid cell: a box is
listed once per cell it touches, a point has one cell, and an equi-join on
the cell finds the candidate boxes, which the exact range test then
confirms.  Cells come from ``floor(coordinate * cells_per_degree)``, which is
monotonic, so a point inside a box always has a cell inside the box's cell
range, whatever the rounding.

The cell table is broadcast only when its row count, measured first, is
below ``broadcast_limit``; beyond that the join shuffles on the cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cells per degree of the matching grid (0.05 degree cells, about 5.5 km).
CELLS_PER_DEGREE = 20
# Largest box-cell table sent whole to every task.
BROADCAST_LIMIT = 1_000_000
# Largest box-cell table built at all: the grid is coarsened until the boxes
# cover at most this many cells, so one huge box cannot explode the table.
MAX_BOX_CELLS = 2_000_000


def grid_resolution(zones: DataFrame, preferred: int = CELLS_PER_DEGREE, max_cells: int = MAX_BOX_CELLS) -> int:
    """Cells per degree: ``preferred``, halved until the boxes cover few enough cells.

    One aggregate row (the summed cell extents) reaches the driver.
    """
    extents = zones.agg(
        F.sum(F.col("north") - F.col("south")).alias("lat"),
        F.sum(F.col("east") - F.col("west")).alias("lon"),
        F.sum((F.col("north") - F.col("south")) * (F.col("east") - F.col("west"))).alias("area"),
        F.count(F.lit(1)).alias("boxes"),
    ).first()
    if not extents or not extents["boxes"]:
        return preferred
    cpd = preferred
    while cpd > 1:
        # Cells of a box: (lat * cpd + 2) * (lon * cpd + 2), summed over boxes (an upper bound).
        cells = (extents["area"] * cpd * cpd + 2 * cpd * (extents["lat"] + extents["lon"])
                 + 4 * extents["boxes"])
        if cells <= max_cells:
            break
        cpd //= 2
    return max(cpd, 1)


def _cell(coord: Column, cells_per_degree: int) -> Column:
    return F.floor(coord * F.lit(float(cells_per_degree))).cast("long")


def box_cells(zones: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """One row per (box, grid cell the box touches)."""
    return (
        zones.select(
            "zone", "south", "north", "west", "east",
            F.sequence(_cell(F.col("south"), cells_per_degree), _cell(F.col("north"), cells_per_degree)).alias("_lat_cells"),
            F.sequence(_cell(F.col("west"), cells_per_degree), _cell(F.col("east"), cells_per_degree)).alias("_lon_cells"),
        )
        .withColumn("_lat_cell", F.explode("_lat_cells"))
        .withColumn("_lon_cell", F.explode("_lon_cells"))
        .drop("_lat_cells", "_lon_cells")
    )


def _inside(lat: Column, lon: Column) -> Column:
    return (
        (lat >= F.col("south")) & (lat <= F.col("north"))
        & (lon >= F.col("west")) & (lon <= F.col("east"))
    )


def assign_boxes(points: DataFrame, zones: DataFrame, lat: str = "latitude", lon: str = "longitude",
                 box_name: str = "box", cells_per_degree: int | None = None,
                 broadcast_limit: int = BROADCAST_LIMIT) -> DataFrame:
    """One row per (point row, containing box); points with a NULL coordinate or
    in no box give nothing.  ``box_name`` holds the containing box's name."""
    cells_per_degree = cells_per_degree or grid_resolution(zones)
    cells = box_cells(zones.select("zone", "south", "north", "west", "east"), cells_per_degree)
    cells = cells.withColumnRenamed("zone", "__box")
    if cells.count() <= broadcast_limit:
        cells = F.broadcast(cells)
    keyed = (
        points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
        .withColumn("_lat_cell", _cell(F.col(lat), cells_per_degree))
        .withColumn("_lon_cell", _cell(F.col(lon), cells_per_degree))
    )
    joined = keyed.join(cells, ["_lat_cell", "_lon_cell"]).where(_inside(F.col(lat), F.col(lon)))
    return joined.drop("_lat_cell", "_lon_cell", "south", "north", "west", "east").withColumnRenamed("__box", box_name)


def overlapping_pairs(zones: DataFrame, cells_per_degree: int | None = None) -> DataFrame:
    """Unordered pairs of different boxes whose closed rectangles intersect
    (touching included), with ``zone_a < zone_b`` and the overlap area in
    square degrees (0 when they only touch).

    Boxes meet only if they share a grid cell, so pairs are found by joining
    the box-cell table with itself on the cell; a pair sharing several cells
    is reduced to one row.
    """
    z = zones.select("zone", "south", "north", "west", "east")
    cells_per_degree = cells_per_degree or grid_resolution(z)
    cells = box_cells(z, cells_per_degree).select("zone", "_lat_cell", "_lon_cell")
    a = cells.select(F.col("zone").alias("zone_a"), "_lat_cell", "_lon_cell")
    b = cells.select(F.col("zone").alias("zone_b"), "_lat_cell", "_lon_cell")
    candidates = (
        a.join(b, ["_lat_cell", "_lon_cell"])
        .where(F.col("zone_a") < F.col("zone_b"))
        .select("zone_a", "zone_b").distinct()
    )
    za = z.select([F.col(c).alias(f"{c}_a") for c in z.columns])
    zb = z.select([F.col(c).alias(f"{c}_b") for c in z.columns])
    pairs = candidates.join(za, "zone_a").join(zb, "zone_b")
    lat_overlap = F.least("north_a", "north_b") - F.greatest("south_a", "south_b")
    lon_overlap = F.least("east_a", "east_b") - F.greatest("west_a", "west_b")
    return (
        pairs.where((lat_overlap >= 0) & (lon_overlap >= 0))
        .select("zone_a", "zone_b", (lat_overlap * lon_overlap).alias("overlap_area"))
    )
