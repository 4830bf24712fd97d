"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

1. A text is the list of its four-word shingles, repeats included.  A bit of its
   fingerprint is 1 if it is set in over half of the shingles' hashes.
2. Each fingerprint is looked up once, however many documents have it.
3. Fingerprints are cut into more blocks of bits than the radius, so two within
   the radius agree on all but ``radius`` blocks.  Those that agree on one choice
   of such blocks form a shard.  With more fingerprints, finer blocks keep the
   shards small.
4. Each shard is a BK-tree, sent where the shard's fingerprints are looked up.  It
   returns only as many links as it takes to connect what it links.  A shard with
   over ``SHARD`` fingerprints is dealt out in parts, a tree for each two of them.

The result is exact: no link within the radius is lost.

Defined results: null, empty and blank texts have the fingerprint zero and are
linked like others; rows without an id are left out; of rows that repeat an id,
each has its own fingerprint and group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm import bk_trees
from roadlens.llm.common import stored
from roadlens.llm.components import connected_components

SEED = 42
#: Fingerprints from which one more block of bits pays off.
MANY = 4_000_000
#: Fingerprints of a shard that one task looks up together.
SHARD = 1 << 16
#: Fingerprints whose trees a task grows at once.
GROWN = 1 << 18


def fingerprint(text: str | None, width: int = 4) -> int:
    """SimHash of the ``width``-word shingles; a text of fewer words is one shingle."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    width = min(width, len(words))
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends.tolist()]
    hashes = [xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, (ends[width - 1:] - 1).tolist(), strict=False)]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = np.array(hashes[at:at + (1 << 16)], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, width) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.record_batch({"id": batch.column("id"), "fingerprint": pa.array(found.view(np.int64))})
    return run


def _block_masks(radius: int, spare: int) -> list[int]:
    """Masks of 64 bits such that any two values within ``radius`` agree under one of them."""
    cuts = np.linspace(0, 64, radius + spare + 1).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(blocks, spare)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]  # as signed numbers


def _searched(radius: int):
    keys = ["choice", "bits", "first", "second"]

    def links(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts)
        columns = [rows.column(k).to_numpy() for k in keys]
        shard = np.cumsum(np.r_[False, np.any([c[1:] != c[:-1] for c in columns], axis=0)])
        values = rows.column("fingerprint").to_numpy()
        label = bk_trees.linked(bk_trees.planted(values.view(np.uint64), shard), radius)
        led = label != np.arange(len(label))
        return pa.record_batch({"a": pa.array(values[led]), "b": pa.array(values[label[led]])})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            size += batch.num_rows
            if size >= GROWN:  # whole shards only: the last one may go on in the next batch
                same = np.all([batch.column(k).to_numpy() == batch.column(k)[-1].as_py() for k in keys], axis=0)
                cut = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
                if cut:
                    yield links([*held[:-1], batch.slice(0, cut)])
                    held, size = [batch.slice(cut)], batch.num_rows - cut
        if held:
            yield links(held)
    return run


def near_fingerprints(fingerprints: DataFrame, radius: int = 4, shard: int = SHARD, many: int = MANY) -> DataFrame:
    """(a, b) links that connect all of the distinct ``fingerprints`` within ``radius`` bits of each other."""
    masks = _block_masks(radius, 1 if fingerprints.count() < many else 2)
    choices = F.array(*(F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(masks)))
    entries = fingerprints.select("fingerprint", F.inline(choices))
    long = entries.groupBy("choice", "bits").agg(F.count("*").alias("n")).where(F.col("n") > shard)
    parts = F.coalesce(F.ceil(F.col("n") / (shard / 2)), F.lit(1)).cast("int")
    dealt = entries.join(long, ["choice", "bits"], "left").withColumn("own", F.pmod(F.xxhash64("fingerprint"), parts)).withColumn(
        "other", F.explode(F.sequence(F.lit(0), parts - 1))).where("own != other or n is null")
    keys = ["choice", "bits", "first", "second"]
    dealt = dealt.select("choice", "bits", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "fingerprint")
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_searched(radius), "a long, b long")


def simhash_groups(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", radius: int = 4, width: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents are linked if their fingerprints differ in at most ``radius`` bits;
    a component is named by the smallest id that can be reached over links.
    """
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("id is not null")
    found = stored(rows.mapInArrow(_fingerprints(width), "id long, fingerprint long"), "fingerprints")
    distinct = stored(found.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct_fingerprints")
    groups = connected_components(near_fingerprints(distinct.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(groups, "fingerprint", "left").select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    names = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return found.join(named, "fingerprint").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
