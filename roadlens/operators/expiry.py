"""Replay of a cache whose entries expire a fixed time after they are filled.

Within a group (a run and key, or a key), requests are taken in time order.
A request is a hit when the group's last fill lies less than the TTL before
it; otherwise it fills the entry.  A hit does not refresh the entry, so the
fills are the chain ``f0 = first request``, ``f(k+1) = next(f(k))``, where
``next(i)`` is the first request at or after ``t(i) + TTL``.

Requests that take no part (failed ones, those without a key) are set aside
first, so however many there are, they never meet in one task.  Two exact
ways compute the rest:

* groups of ordinary size are hash-partitioned, sorted and replayed in one
  streaming pass per partition (``mapInPandas``, state carried across Arrow
  batches), which jumps from one fill to the next by binary search;
* groups above ``hot_group_rows`` requests (a key holding a large share of
  all requests) are never sent to one task.  ``next`` comes from an as-of
  lookup over range-partitioned requests, and chain membership from pointer
  doubling: ``log2(chain length)`` rounds of joins on request ids, which
  spread evenly whatever the group sizes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.session import checkpointed

# Requests above which a group takes the parallel path.
HOT_GROUP_ROWS = 1_000_000


def _starts_group(pdf: pd.DataFrame, keys: Sequence[str], previous: pd.DataFrame | None) -> np.ndarray:
    """Whether each row's keys differ from those of the row before it (``previous``: that of the first row)."""
    rows = pdf[list(keys)] if previous is None else pd.concat([previous, pdf[list(keys)]])
    starts = np.zeros(len(rows), dtype=bool)
    for k in keys:
        value, missing = rows[k].to_numpy(), rows[k].isna().to_numpy()
        starts[1:] |= (value[1:] != value[:-1]) & ~(missing[1:] & missing[:-1])
    if previous is not None:
        return starts[1:]
    starts[0] = True
    return starts


def _replay_partition(keys: Sequence[str], ttl_us: int):
    """Sequential replay of one sorted partition, streaming over its Arrow batches."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        previous = None
        expires = 0  # when the entry of the group at hand runs out
        for pdf in batches:
            if pdf.empty:
                continue
            ts = pdf["_ts"].to_numpy(dtype=np.int64)
            heads = np.flatnonzero(_starts_group(pdf, keys, previous)).tolist()
            fills = np.zeros(len(pdf), dtype=bool)
            if not heads or heads[0] > 0:  # the first rows go on with the group of the last batch
                heads.insert(0, 0)
                at = int(ts[: heads[1] if len(heads) > 1 else len(ts)].searchsorted(expires))
            else:
                at = 0
            for start, end in zip(heads, [*heads[1:], len(ts)]):
                at = max(at, start)
                while at < end:
                    fills[at] = True
                    expires = int(ts[at]) + ttl_us
                    at = end if ts[end - 1] < expires else at + int(ts[at:end].searchsorted(expires))
            previous = pdf[list(keys)].tail(1)
            out = pdf.drop(columns="_ts")
            out["_within"] = ~fills
            yield out

    return run


def _sequential(prepared: DataFrame, keys: Sequence[str], tie: str, ttl_us: int) -> DataFrame:
    ordered = prepared.repartition(*keys).sortWithinPartitions(*keys, "_ts", tie)
    schema = T.StructType(
        [f for f in ordered.schema.fields if f.name != "_ts"] + [T.StructField("_within", T.BooleanType(), False)]
    )
    return ordered.mapInPandas(_replay_partition(list(keys), ttl_us), schema)


def _next_fill_candidates(nodes: DataFrame, keys: list[str], ttl_us: int, partitions: int) -> DataFrame:
    """(keys, id, nxt): the first node at or after ``_ts + ttl`` in (time, id) order.

    Nodes and probes (each node's time plus the TTL) are range-partitioned on
    (keys, time, kind, id), so a large group spreads over many partitions.
    Each partition piece resolves its probes from its own nodes; a probe left
    over at the end of a piece takes the first node of the next piece of the
    same group that has one (a window over at most one row per partition).
    """
    targets = nodes.select(*keys, F.col("_ts").alias("t"), F.lit(1).alias("kind"), F.col("_id").alias("id"))
    probes = nodes.select(*keys, (F.col("_ts") + F.lit(ttl_us)).alias("t"), F.lit(0).alias("kind"),
                          F.col("_id").alias("id"))
    order = [*keys, "t", "kind", "id"]
    placed = checkpointed(
        targets.unionByName(probes).repartitionByRange(partitions, *order)
        .withColumn("piece", F.spark_partition_id())
    )
    target = F.when(F.col("kind") == 1, F.struct("t", "id"))
    # The nearest later node is the latest node seen in reverse order: a running
    # frame, evaluated in one pass (a frame reaching forward would be re-evaluated per row).
    in_piece = placed.withColumn(
        "found",
        F.last(target, ignorenulls=True).over(
            Window.partitionBy(*keys, "piece").orderBy(F.desc("t"), F.desc("kind"), F.desc("id"))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    ).where(F.col("kind") == 0)
    firsts = placed.where(F.col("kind") == 1).groupBy(*keys, "piece").agg(F.min(F.struct("t", "id")).alias("first"))
    pieces = placed.select(*keys, "piece").distinct().join(firsts, [*keys, "piece"], "left")
    later = pieces.withColumn(
        "later",
        F.last("first", ignorenulls=True).over(
            Window.partitionBy(*keys).orderBy(F.desc("piece")).rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select(*keys, "piece", "later")
    resolved = in_piece.join(later, [*keys, "piece"], "left")
    return resolved.select(
        *keys, F.col("id").alias("_id"), F.coalesce(F.col("found"), F.col("later"))["id"].alias("nxt"),
    )


def _chain_members(nodes: DataFrame, keys: list[str], ttl_us: int, partitions: int) -> DataFrame:
    """(keys, _id) of the fills: the chain from each group's first node along ``next``."""
    jumps = [checkpointed(_next_fill_candidates(nodes, keys, ttl_us, partitions))]
    # jumps[k] maps a node to the node 2**k fills later.
    while jumps[-1].where(F.col("nxt").isNotNull()).limit(1).count() > 0:
        a, b = jumps[-1].alias("a"), jumps[-1].alias("b")
        cond = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys] + [F.col("a.nxt") == F.col("b._id")]
        doubled = a.join(b, cond, "left").select(*[F.col(f"a.{k}") for k in keys], F.col("a._id"),
                                                 F.col("b.nxt").alias("nxt"))
        jumps.append(checkpointed(doubled))
    heads = nodes.groupBy(*keys).agg(F.min(F.struct("_ts", "_id"))["_id"].alias("_id"))
    members = checkpointed(heads)
    for jump in jumps[:-1] if len(jumps) > 1 else jumps:
        reached = members.join(jump, [*keys, "_id"]).where(F.col("nxt").isNotNull()).select(
            *keys, F.col("nxt").alias("_id"))
        members = checkpointed(members.unionByName(reached).distinct())
    return members


def _parallel(prepared: DataFrame, keys: Sequence[str], tie: str, ttl_us: int) -> DataFrame:
    keys = list(keys)
    partitions = int(prepared.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    base = checkpointed(prepared.withColumn("_id", F.col(tie)))
    fills = _chain_members(base.select(*keys, "_ts", "_id"), keys, ttl_us, partitions).withColumn("_fill", F.lit(True))
    cond = [base[k].eqNullSafe(fills[k]) for k in keys] + [base["_id"] == fills["_id"]]
    joined = base.join(fills, cond, "left").select(base["*"], fills["_fill"])
    return joined.select(*[c for c in prepared.columns if c != "_ts"], F.col("_fill").isNull().alias("_within"))


def replay_expiring_cache(df: DataFrame, keys: Sequence[str], ts: str, tie: str, active: str,
                          ttl_seconds: int, hot_group_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Adds ``_within``: the row is a hit of an unbounded cache whose entries
    expire ``ttl_seconds`` after filling, replayed per ``keys`` group in
    (``ts``, ``tie``) order.  ``tie`` must be unique within a group.  Rows
    where ``active`` is false or NULL neither hit nor fill (``_within`` false)."""
    if ttl_seconds <= 0:
        # Each fill must lie strictly later than the one before, or the chain would not advance.
        raise ValueError("ttl_seconds must be positive")
    ttl_us = ttl_seconds * 1_000_000
    takes_part = F.coalesce(F.col(active), F.lit(False))
    idle = df.where(~takes_part).withColumn("_within", F.lit(False))
    prepared = df.where(takes_part).withColumn("_ts", F.unix_micros(F.col(ts).cast("timestamp")))
    sizes = prepared.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    hot = sizes.where(F.col("_n") > hot_group_rows).select(*keys)
    if hot.isEmpty():
        return _sequential(prepared, keys, tie, ttl_us).unionByName(idle)
    # Null-safe semi and anti joins on the group keys split the rows by path.
    cond = [prepared[k].eqNullSafe(hot[k]) for k in keys]
    cold_rows = prepared.join(hot, cond, "left_anti")
    hot_rows = prepared.join(hot, cond, "left_semi")
    replayed = _sequential(cold_rows, keys, tie, ttl_us).unionByName(_parallel(hot_rows, keys, tie, ttl_us))
    return replayed.unionByName(idle)
