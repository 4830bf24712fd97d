"""Dense 1-based positions of rows under a total order, computed in parallel.

A window with no partition key would pull the whole table through one task.
Instead the rows are range-partitioned and sorted on the order, each row
gets its position inside its partition, and a small table of per-partition
row counts (one row per partition, so its size is bounded by the partition
count, not the data) turns that into a global position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.session import checkpointed

_LOW_BITS = (1 << 33) - 1


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "rank",
              partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = position of each row under ``order`` (which must be total).

    The result is ordered by ``name`` inside and across partitions.
    """
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges, which keeps them in order.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    # monotonically_increasing_id() = partition index << 33 | position in partition.
    # Checkpointing pins the range bounds and row placement, so the per-partition
    # counts and the positions come from the same materialised partitions.
    placed = checkpointed(
        ranged.sortWithinPartitions(*order)
        .withColumn("__row_id", F.monotonically_increasing_id())
    )
    part = F.shiftright("__row_id", 33)
    counts = (
        placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
        .withColumn(
            "__offset",
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select("__part", F.coalesce("__offset", F.lit(0)).alias("__offset"))
    )
    ranked = (
        placed.join(F.broadcast(counts), part == F.col("__part"))
        .withColumn(name, (F.col("__offset") + F.col("__row_id").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("int"))
        .drop("__row_id", "__part", "__offset")
    )
    return ranked.sortWithinPartitions(name)
