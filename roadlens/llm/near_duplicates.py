"""Near-duplicate documents by bottom-k sketches from one hash function.

1. A text is the set of its word shingles, hashed once.  Its sketch is the
   ``SKETCH`` smallest hashes.  Texts with equal sets form a class, which one
   member stands for from here on, however many copies there are.
2. Inverted lists lead from the ``LISTED`` smallest values to the texts that
   retain them.  Similar texts share most of these values.  Of a list with over
   ``LONG_LIST`` entries (say, a sentence that a third of the corpus quotes, or
   thousands of versions of one text), each text is first compared with the most
   central one only, which links most versions.  What is linked by then needs no
   comparing with each other.  The others are compared in blocks of similar size,
   once for all lists with the same central text.  Texts of long lists are listed
   by twice as many values; one with two thirds of them outside long lists leaves
   those, since a partner can't lack so many and meets it in a short list.
3. Within a list, the smallest values of the union of two sketches estimate
   their similarity.  Texts without a partner that could reach the threshold
   leave, and a pair is looked at only in the first list that has both.
4. For the texts left, full sets are compared and links found.  Each block
   returns just enough of its links to connect what they connect.

A pair at the threshold escapes all lists with a chance of about 1 in 10^6, also
where one text is the other, a widely copied one, with text of its own added.
There is no cap on group sizes, partners or candidates.

Defined results: null, empty and blank texts have no shingles and stand alone;
rows that repeat a document id are one document, linked if any of its texts is;
rows without an id are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.common import few_at_once, grouped, split_by_ids, stored
from roadlens.llm.components import connected_components
from roadlens.llm.shingles import shingle_set

SKETCH = 48
LISTED = 12
LONG_LIST = 100
#: The same for texts that stand in a long list.
LISTED_IF_CROWDED = 24
#: Texts of a long list that are compared with each other at once.
BLOCK = 256
#: Marks groups of a central text and those compared with it.
HUB = -1
#: How far an estimate may lie below the threshold: five standard deviations.
MARGIN = 5 * (0.85 * 0.15 / SKETCH) ** 0.5


def _sketched(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_at_once(batches):
            sets = [shingle_set(t, width) for t in batch.column("text").to_pylist()]
            signs = [(int(s.sum()) ^ len(s) << 40) & 2**63 - 1 if len(s) else None for s in sets]
            yield pa.record_batch({
                "id": batch.column("id"), "n": pa.array([len(s) for s in sets], pa.int64()), "sign": pa.array(signs, pa.int64()),
                "sketch": pa.array([s[:SKETCH].astype("<u8").tobytes() for s in sets], pa.binary())})
    return sketch


def _incidence(sets: list[np.ndarray]) -> np.ndarray:
    """One row for each set, one column for each value that at least two of them have."""
    values, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    columns = np.cumsum(shared) - 1
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    keep = shared[place]
    out = np.zeros((len(sets), int(shared.sum())), np.float32)
    out[rows[keep], columns[place[keep]]] = 1
    return out


def _sides(group: pa.Table) -> np.ndarray:
    """Which pairs of a group belong to it: with two blocks, those across them."""
    first, second = group.column("first")[0].as_py(), group.column("second")[0].as_py()
    own = group.column("own").to_numpy()
    return np.ones((len(own), len(own)), bool) if first == second else own[:, None] != own[None, :]


def _hopeful(least: float):
    """Texts of a list that have a partner there whose estimated similarity may reach ``least``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, ["value", "first", "second"]):
            if len(group) < 2:
                continue
            sizes = group.column("n").to_numpy().astype(float)
            near = np.minimum(sizes[:, None], sizes) >= least * np.maximum(sizes[:, None], sizes)
            near &= _sides(group)
            np.fill_diagonal(near, False)
            if near.any():
                near &= _may_reach(group, least, near)
            kept = near.any(1)
            if kept.any():
                yield group.select(["value", "first", "second", "own", "id", "n"]).filter(pa.array(kept)).combine_chunks().to_batches()[0]
    return run


def _may_reach(group: pa.Table, least: float, wanted: np.ndarray) -> np.ndarray:
    sketches = [np.frombuffer(s, "<u8") for s in group.column("sketch").to_pylist()]
    lists = [np.array(v, np.int64) for v in group.column("lists").to_pylist()]
    value = group.column("value")[0].as_py()
    out = np.zeros(wanted.shape, bool)
    for a, b in zip(*np.nonzero(np.triu(wanted | wanted.T)), strict=True) if len(group) < 12 else ():
        both = np.sort(np.concatenate([sketches[a], sketches[b]]))
        twice = both[1:][both[1:] == both[:-1]]
        union = np.unique(both)[:SKETCH]
        first = np.intersect1d(lists[a], lists[b], assume_unique=True)[0] == value
        out[a, b] = out[b, a] = first and np.count_nonzero(twice <= union[-1]) >= (least - MARGIN) * len(union)
    if len(group) < 12:
        return out
    # all pairs at once: shared values over those of the union's sketch, which holds at most SKETCH values
    common = (m := _incidence(sketches)) @ m.T
    below = (m := _incidence([v[v < value] for v in lists])) @ m.T
    sizes = np.array([len(s) for s in sketches], float)
    union = np.minimum(sizes[:, None] + sizes - common, SKETCH)
    return (below == 0) & (common >= (least - MARGIN) * union)


def _linked(least_percent: int):
    """Links of each block, confirmed on full sets; only a spanning forest is returned."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, ["value", "first", "second"]):
            if len(group) < 2:
                continue
            sets = [np.frombuffer(s, "<u8") for s in group.column("members").to_pylist()]
            sizes = np.array([len(s) for s in sets], np.int64)
            common = (m := _incidence(sets)) @ m.T
            common = np.rint(common).astype(np.int64)
            links = 100 * common >= least_percent * (sizes[:, None] + sizes - common)
            ids = group.column("id").to_numpy()
            todo, edges = np.ones(len(ids), bool), []
            while todo.any():  # breadth first from a text not reached yet
                front = [int(np.argmax(todo))]
                todo[front] = False
                while front:
                    at = front.pop()
                    found = np.flatnonzero(links[at] & todo)
                    todo[found] = False
                    front += found.tolist()
                    edges += [(ids[at], ids[k]) for k in found]
            if edges:
                a, b = zip(*edges, strict=True)
                yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def near_duplicates(documents: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    least_percent: int = 80, width: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept, n_rows) of every document.

    Two documents are linked if their sets have ``least_percent`` per cent of
    their union in common.  A component is named by its smallest id, whose
    document is the one to keep.
    """
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("id is not null")
    sketched = stored(rows.mapInArrow(_sketched(width), "id long, n long, sign long, sketch binary"), "shingle_sketches")
    classes = stored(sketched.where("n > 0").groupBy("n", "sign", "sketch").agg(F.min("id").alias("id")), "shingle_classes")

    edges = _links_between_classes(rows, classes, least_percent, width)
    # copies, and the texts of an id that has several, hang on to their class
    copies = sketched.where("n > 0").join(classes.withColumnRenamed("id", "head"), ["n", "sign", "sketch"]).where("id != head")
    components = connected_components(edges.union(copies.select("id", "head")))
    out = sketched.groupBy("id").agg(F.max("n").alias("n_shingles"), F.count("*").alias("n_rows")).join(
        components.withColumnRenamed("node", "id"), "id", "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept"), "n_rows")


def _links_between_classes(rows: DataFrame, classes: DataFrame, least_percent: int, width: int) -> DataFrame:
    entries = _list_entries(classes)
    long = entries.where(F.col("length") > LONG_LIST)
    crowded = stored(long.groupBy("id").agg(
        F.count("*").alias("long"), F.max("n").alias("n"), F.max("listed").alias("listed"), F.sum("length").alias("weight")), "crowded_texts")

    # short lists as they are, and each text of long ones with the most central text of its lists
    weighed = long.select("value", "id").join(crowded.select("id", "weight"), "id")
    central = stored(weighed.groupBy("value").agg(F.max(F.struct("weight", F.col("id").alias("hub"))).alias("central")), "central_texts")
    led = weighed.select("value", "id").join(central, "value").groupBy("id").agg(F.max("central").alias("central"))
    led = led.select("id", F.col("central.hub").alias("value")).where("id != value")
    sizes = led.groupBy("value").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    led = led.join(sizes, "value").select("value", F.pmod(F.xxhash64("id"), "blocks").alias("second"), "id")
    hub, none = F.lit(HUB).cast("long"), F.lit(0).cast("long")
    around = led.select("value", hub.alias("first"), "second", F.col("second").alias("own"), "id").union(
        led.groupBy("value", "second").agg(hub.alias("own")).select("value", hub, "second", "own", F.col("value")))
    short = entries.where(F.col("length") <= LONG_LIST).select("value", none, none, none, "id")
    edges = stored(_confirmed(around.union(short), rows, classes, least_percent, width), "near_links")

    # texts that long lists can do without: more of their values lie outside than a partner can lack
    outside = F.col("listed") - F.col("long")
    enough = (F.when(F.col("n") <= LISTED, outside > F.col("n") * (100 - least_percent) / least_percent)
              .when(F.col("listed") <= LISTED, outside >= LISTED - 1).otherwise(3 * outside >= 2 * F.col("listed")))
    needed = crowded.where(~enough).select("id", "n")
    groups = connected_components(edges).withColumnRenamed("node", "id")
    families = long.select("value", "id").join(needed, "id").join(central, "value").select(F.col("central.hub").alias("value"), "id", "n").distinct()
    members = families.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    return edges.union(_confirmed(_dealt(stored(members, "list_members"), least_percent), rows, classes, least_percent, width))


def _list_entries(classes: DataFrame) -> DataFrame:
    """(value, id, n, listed, length) of all lists with several texts; texts of long lists are listed by more values."""
    def values(first: int, end: int):
        @F.arrow_udf("array<long>")
        def part(sketches: pa.Array) -> pa.Array:
            return pa.array([np.frombuffer(s[8 * first:8 * end], "<i8") for s in sketches.to_pylist()], pa.list_(pa.int64()))
        return F.explode(part("sketch")).alias("value")

    entries = stored(classes.select("id", "n", values(0, LISTED)), "list_entries")
    long = entries.groupBy("value").agg(F.count("*").alias("length")).where(F.col("length") > LONG_LIST)
    crowded = stored(entries.join(long, "value", "left_semi").select("id").distinct(), "crowded_texts")
    more = classes.join(crowded, "id", "left_semi").select("id", "n", values(LISTED, LISTED_IF_CROWDED))
    listed = F.least("n", F.lit(LISTED))
    entries = entries.join(crowded.withColumn("crowded", F.lit(True)), "id", "left").select("id", "n", "value", F.when(
        F.col("crowded"), F.least("n", F.lit(LISTED_IF_CROWDED))).otherwise(listed).alias("listed"))
    entries = stored(entries.union(more.select("id", "n", "value", F.least("n", F.lit(LISTED_IF_CROWDED)))), "list_entries")
    lengths = entries.groupBy("value").agg(F.count("*").alias("length")).where("length > 1")
    return stored(entries.join(lengths, "value"), "list_entries")  # most values stand in one text only


def _dealt(members: DataFrame, least_percent: int) -> DataFrame:
    """Blocks of texts to compare, from (value, id, n, component) of the texts around each central one.

    The largest component is linked already, so its texts meet only the others.
    Linked texts are of similar size, so a block meets those of its own band of
    sizes and of the two beside it.
    """
    sizes = members.groupBy("value", "component").agg(F.count("*").alias("size")).groupBy("value").agg(
        F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("all")).where(F.col("all") > F.col("main.size"))
    band = F.floor(F.log(F.col("n").cast("double")) / (1.001 * math.log(100 / least_percent)))
    placed = members.join(sizes, "value").select("value", "id", band.alias("band"), (F.col("component") == F.col("main.component")).alias("linked"))
    blocks = stored(placed.groupBy("value", "band", "linked").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "list_blocks")
    others = blocks.select("value", F.col("band").alias("near"), F.col("linked").alias("other_linked"), F.col("blocks").alias("other_blocks"))
    met = blocks.withColumn("near", F.explode(F.sequence(F.col("band") - 1, F.col("band") + 1))).join(
        others, ["value", "near"]).where("not (linked and other_linked)")

    def name(band: str, linked: str, place: Column) -> Column:
        return F.shiftleft(2 * F.col(band) + F.col(linked).cast("long"), 40) + place

    dealt = placed.join(met, ["value", "band", "linked"]).withColumn("place", F.explode(F.sequence(F.lit(0).cast("long"), F.col("other_blocks") - 1)))
    dealt = dealt.withColumns({"own": name("band", "linked", F.pmod(F.xxhash64("id"), "blocks")), "other": name("near", "other_linked", F.col("place"))})
    return dealt.select("value", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "own", "id")


def _confirmed(dealt: DataFrame, rows: DataFrame, classes: DataFrame, least_percent: int, width: int) -> DataFrame:
    """Links among the texts of each group (value, first, second), first by sketches, then on full sets."""
    dealt = stored(dealt, "list_entries")
    lists = dealt.where(F.col("first") != HUB).groupBy("id").agg(F.collect_set("value").alias("lists"))  # at most LISTED values
    keys = ["value", "first", "second"]
    listed_texts = dealt.join(classes.select("id", "n", "sketch"), "id").join(lists, "id", "left").withColumn(
        "lists", F.when(F.col("first") == HUB, F.array("value")).otherwise(F.col("lists")))
    hopeful = stored(
        listed_texts.select(*keys, "own", "id", "n", "sketch", "lists").repartition(*keys).sortWithinPartitions(*keys)
        .mapInArrow(_hopeful(least_percent / 100), "value long, first long, second long, own long, id long, n long"), "list_partners")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_at_once(batches):
            sets = [shingle_set(t, width) for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"id": batch.column("id"), "size": pa.array([len(s) for s in sets], pa.int64()),
                                   "members": pa.array([s.astype("<u8").tobytes() for s in sets], pa.binary())})

    wanted = stored(hopeful.select("id").distinct(), "wanted_texts")
    maybe, _ = split_by_ids(rows, wanted, "id")
    sets = maybe.join(wanted, "id", "left_semi").mapInArrow(members, "id long, size long, members binary")
    sets = stored(sets, "shingle_sets")
    full = hopeful.join(sets.withColumnRenamed("size", "n"), ["id", "n"])
    return full.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_linked(least_percent), "a long, b long")
