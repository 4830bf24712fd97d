"""Cheapest repair of the turn structure of conversations, by a parallel Viterbi search.

A sound conversation may open with a system turn, then alternates between user
and assistant and ends with the assistant; an empty one is sound too.  Edits and
what they cost: keep a turn (0), give it the role user or assistant (2), delete it
(3), insert an empty user or assistant turn (2).  Blank turns and those that repeat
an earlier one of the conversation must go.  A turn that ends in mid-sentence and
stays costs 1 more.  Of equally cheap repairs, the one whose edits spell the first
word in the alphabet is taken: D(elete), I(nsert), K(eep), R(erole).

1. Turns are sorted over all tasks and numbered, so one conversation may span many.
   Equal rows travel as one row with a count.
2. A conversation is cut into chunks of a bounded number of turns.  For the four
   states that a repair can be in, the search computes what the rest of the
   conversation costs, from the end of each chunk to its start.  All chunks do so at
   once, from a guess of the costs at their end.
3. A chunk whose guess differs from what the next chunk found, by more than a
   constant for all states, runs again.  Costs soon depend on the turns at hand only,
   so few chunks run more than twice.
4. Each chunk is then traced forward by its costs, taking the first letter that is
   still cheapest.  In long conversations, the state in which a chunk starts follows
   from where each state leads through the chunks before.

Defined results: turns without a number come first; turns with equal numbers go by
role, then text; a null role or text is a single space; a null conversation id is a
conversation of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.llm.common import stored

#: Turns of a conversation that one search runs over: 2 to this power.
CHUNK_BITS = 16

# States of a repair: nothing yet, after the system turn, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
_AFTER_INSERT = (USER, USER, ASSISTANT, USER)
_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_ROLE = {USER: "user", ASSISTANT: "assistant"}
#: What is left to pay in each state after the last turn.
_END = [0, 4, 2, 0]
_DELETE, _INSERT, _REROLE = 3, 2, 2
_NEVER = 1 << 30
#: Place of turns inserted behind the last one.
_LAST = (1 << 63) - 1

_BLANKS = r"\x20\x09-\x0D"


def _options(kind: str, state: int, after: list[int]) -> tuple[int, int, int]:
    """Cost from ``state`` on if the turn is deleted, kept or given another role."""
    cut = kind.isupper()
    kept = _KEPT.get((state, kind.lower()))
    return (_DELETE + after[state], _NEVER if kept is None else cut + after[kept], _REROLE + cut + after[_AFTER_INSERT[state]])


def _costs(kinds: str, end: list[int]) -> list[list[int]]:
    """Costs in each state before every turn, and after the last."""
    out = [end]
    for kind in reversed(kinds):
        now = [min(_options(kind, state, out[-1])) for state in range(4)]
        for _ in range(2):  # up to two insertions before the turn
            now = [min(c, _INSERT + now[_AFTER_INSERT[state]]) for state, c in enumerate(now)]
        out.append(now)
    return out[::-1]


def _relative(costs: list[int]) -> list[int]:
    least = min(costs)
    return [c - least for c in costs]


def _trace(kinds: str, costs: list[list[int]], state: int, last: bool) -> tuple[list[tuple[int, int, str, str | None]], int]:
    """The cheapest edits but 'keep' as (turn, order, letter, role), and the state after them."""
    edits = []
    for at, kind in enumerate(kinds):
        inserted = 0
        while True:
            deleted, kept, _ = _options(kind, state, costs[at + 1])
            cost, following = costs[at][state], _AFTER_INSERT[state]
            if deleted == cost:
                edits.append((at, 0, "D", None))
            elif _INSERT + costs[at][following] == cost:
                edits.append((at, inserted - 2, "I", _ROLE[following]))
                inserted, state = inserted + 1, following
                continue
            elif kept == cost:
                state = _KEPT[state, kind.lower()]
            else:
                edits.append((at, 0, "R", _ROLE[following]))
                state = following
            break
    while last and _END[state]:
        state = _AFTER_INSERT[state]
        edits.append((-1, len(edits), "I", _ROLE[state]))
    return edits, state


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _start_costs(kinds: pa.Array, end: pa.Array) -> pa.Array:
    """Relative costs at the start of chunks, from those at their end."""
    return pa.array([_relative(_costs(k, e)[0]) for k, e in zip(kinds.to_pylist(), end.to_pylist(), strict=True)], pa.list_(pa.int32()))


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _leads_to(kinds: pa.Array, end: pa.Array) -> pa.Array:
    """The state at the end of chunks for each state at their start."""
    found = []
    for k, e in zip(kinds.to_pylist(), end.to_pylist(), strict=True):
        costs = _costs(k, e)
        found.append([_trace(k, costs, state, False)[1] for state in range(4)])
    return pa.array(found, pa.list_(pa.int32()))


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _states(leads: pa.Array) -> pa.Array:
    """The state at the start of each chunk of conversations."""
    found = []
    for chunks in leads.to_pylist():
        states = [START]
        for lead in chunks[:-1]:
            states.append(lead[states[-1]])
        found.append(states)
    return pa.array(found, pa.list_(pa.int32()))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, places, found = [], [], []
        columns = [batch.column(c).to_pylist() for c in ("kinds", "places", "costs", "state", "last")]
        for row, (kinds, at, end, state, last) in enumerate(zip(*columns, strict=True)):
            edits, _ = _trace(kinds, _costs(kinds, end), state, last)
            rows += [row] * len(edits)
            places += [at[e[0]] if e[0] >= 0 else _LAST for e in edits]
            found += edits
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv").take(pa.array(rows, pa.int64())), pa.array(places, pa.int64()), pa.array([e[1] for e in found], pa.int32()),
             pa.array([e[2] for e in found], pa.string()), pa.array([e[3] for e in found], pa.string())],
            ["conv", "place", "step", "edit", "new_role"])


@dataclass(frozen=True)
class Repair:
    """``turns``: every turn with its ``edit`` (inserted ones included) in order of (place, step), and how many
    equal copies of it were deleted; ``report``: faults, cost and edits of each conversation."""

    turns: DataFrame
    report: DataFrame


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                         chunk_bits: int = CHUNK_BITS) -> Repair:
    """The cheapest repair of every conversation."""
    rows = turns.select(F.col(conv_id).alias("conv"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    rows = rows.groupBy("conv", "turn", "role", "text").agg(F.count("*").alias("n"))
    rows = rows.repartitionByRange("conv", "turn", "role", F.substring("text", 1, 64)).sortWithinPartitions("conv", "turn", "role", "text")
    rows = stored(rows.withColumns({
        "place": F.monotonically_increasing_id(), "digest": F.sha2("text", 256), "blank": ~F.col("text").rlike(f"[^{_BLANKS}]"),
        "cut": ~F.col("text").rlike(rf"[.!?][{_BLANKS}]*\z")}), "conversation_turns")

    first = rows.groupBy("conv", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("cut"), "truncated")
    marked = stored(rows.join(first, "place", "left").select(
        "conv", "turn", "place", "n", F.substring("role", 1, 1).alias("initial"), fault.alias("fault")), "conversation_faults")
    must_go = F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False))
    edits = stored(_search(marked.where(~must_go), chunk_bits), "conversation_edits")

    changed = edits.where("edit != 'I'").select("place", "edit", "new_role")
    own = marked.join(changed, "place", "left").withColumn("edit", F.when(must_go, "D").otherwise(F.coalesce("edit", F.lit("K"))))
    whole = stored(own.select("conv", "place", F.lit(0).alias("step"), "turn", "n", "initial", "fault", "edit", "new_role").unionByName(
        edits.where("edit = 'I'").withColumn("n", F.lit(1)), allowMissingColumns=True), "conversation_repairs")
    named = whole.join(rows.select("place", "role", "text"), "place", "left").select(
        F.col("conv").alias(conv_id), "place", "step", "turn", F.coalesce("new_role", "role").alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"), "edit", (F.col("n") - 1).alias("copies"))
    return Repair(named, _report(whole, chunk_bits).withColumnRenamed("conv", conv_id))


def _search(free: DataFrame, chunk_bits: int) -> DataFrame:
    """Edits of the turns that may stay, from costs that all chunks agree on."""
    kind = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    kind = F.when(F.col("fault") == "truncated", F.upper(kind)).otherwise(kind)
    chunks = free.groupBy("conv", F.shiftright("place", chunk_bits).alias("chunk")).agg(
        F.array_sort(F.collect_list(F.struct("place", kind.alias("kind")))).alias("turns"))
    end = F.array(*map(F.lit, _END))
    chunks = stored(chunks.select("conv", "chunk", F.col("turns.place").alias("places"), F.array_join("turns.kind", "").alias("kinds")).withColumn(
        "id", F.get("places", F.lit(0))), "conversation_chunks")
    order = Window.partitionBy("conv").orderBy("chunk")
    alone = F.lead("id").over(order).isNull() & F.lag("id").over(order).isNull()
    chain = chunks.select("conv", "chunk", "id").withColumns({"alone": alone, "last": F.lead("id").over(order).isNull()})
    chain = stored(chain.drop("conv", "chunk").join(chunks, "id"), "conversation_chunks")

    several = chain.where("not alone").select("conv", "id", "chunk", "last", "kinds")
    costs = stored(several.select("conv", "id", "chunk", "kinds", end.alias("costs")).withColumn("start", _start_costs("kinds", "costs")), "chunk_costs")
    while True:
        found = F.coalesce(F.lead("start").over(order), end)
        told = costs.select("id", "costs", found.alias("found")).where("costs != found").select("id", "found")
        stale = stored(told, "stale_chunks")
        if stale.isEmpty():
            break
        again = costs.join(stale, "id").select("conv", "id", "chunk", "kinds", F.col("found").alias("costs"))
        costs = stored(costs.join(stale, "id", "left_anti").unionByName(again.withColumn("start", _start_costs("kinds", "costs"))), "chunk_costs")

    leads = costs.select("conv", F.struct("chunk", "id", _leads_to("kinds", "costs").alias("lead")).alias("c")).groupBy("conv").agg(
        F.array_sort(F.collect_list("c")).alias("c"))  # a few numbers for each chunk
    states = leads.select(F.inline(F.arrays_zip(F.col("c.id").alias("id"), _states("c.lead").alias("state"))))
    traced = chain.join(costs.select("id", "costs").join(states, "id"), "id", "left").select(
        "conv", "kinds", "places", F.coalesce("costs", end).alias("costs"), F.coalesce("state", F.lit(START)).alias("state"), "last")
    conv = free.schema["conv"].dataType.simpleString()
    return traced.mapInArrow(_edited, f"conv {conv}, place long, step int, edit string, new_role string")


def _report(whole: DataFrame, chunk_bits: int) -> DataFrame:
    """One row for each conversation, put together from chunks of its turns."""
    def copies(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    fault, edit, repeated = F.col("fault"), F.col("edit"), F.col("n") - 1
    price = F.when(edit == "D", _DELETE).when(edit == "I", _INSERT).when(edit == "R", _REROLE).otherwise(0)
    price = price + F.when((edit != "D") & (fault == "truncated"), 1).otherwise(0) + _DELETE * repeated
    counts = whole.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"),
        copies(fault == "blank").alias("blank"),
        (copies(fault == "duplicate") + F.sum(F.when(F.coalesce(fault, F.lit("")).isin("blank", "duplicate"), 0).otherwise(repeated))).alias("duplicate"),
        F.count_if(fault == "truncated").alias("truncated"), F.sum(price).alias("cost"))

    chunk = F.shiftright("place", chunk_bits).alias("chunk")
    within = Window.partitionBy("conv", "chunk").orderBy("place")
    said = whole.where(edit != "I").select("conv", chunk, "place", "n", "initial").withColumn("before", F.lag("initial").over(within))

    def clash(a: str, b: str) -> Column:
        return F.coalesce(~F.concat(a, b).isin("su", "ua", "au"), F.lit(False)).cast("long")

    edges = said.groupBy("conv", "chunk").agg(
        F.sum(clash("before", "initial") + F.col("n") - 1).alias("illegal"),
        F.min_by("initial", "place").alias("first"), F.max_by("initial", "place").alias("final"))
    edges = edges.withColumn("before", F.lag("final").over(Window.partitionBy("conv").orderBy("chunk")))
    illegal = edges.groupBy("conv").agg(F.sum(F.col("illegal") + clash("before", "first")).alias("illegal"))

    letters = F.concat("edit", F.repeat(F.lit("D"), repeated.cast("int")))
    audit = whole.groupBy("conv", chunk).agg(F.array_sort(F.collect_list(F.struct("place", "step", letters.alias("letters")))).alias("edits"))
    audit = audit.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("chunk", F.array_join("edits.letters", "").alias("letters")))).alias("edits"))
    audit = audit.select("conv", F.array_join("edits.letters", "").alias("audit"))

    for more in (illegal, audit):
        counts = counts.join(more.withColumnRenamed("conv", "same"), F.col("conv").eqNullSafe(F.col("same")), "left").drop("same")
    return counts.withColumn("illegal", F.coalesce("illegal", F.lit(0)))


def line_digests(lines: DataFrame, key: str, order: list[str], line: str) -> DataFrame:
    """(key, sha256) of the lines of each key in order, joined by line breaks.

    A digest needs its lines one after the other, so one task reads all lines of a
    key, but it holds only some of them at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            ended = []
            for at, (k, text) in enumerate(zip(batch.column(key).to_pylist(), batch.column("line").to_pylist(), strict=True)):
                if digest is None or k != current:
                    if digest is not None:
                        ended.append((current, digest.hexdigest()))
                    current, digest = k, hashlib.sha256(text.encode())
                else:
                    digest.update(b"\n" + text.encode())
            if ended:
                yield _digests(ended, batch.schema.field(key))
            field = batch.schema.field(key)
        if digest is not None:
            yield _digests([(current, digest.hexdigest())], field)

    def _digests(found: list[tuple], field: pa.Field) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], field.type), pa.array([d for _, d in found])], [key, "sha256"])

    rows = lines.select(key, *order, F.col(line).alias("line")).repartition(key).sortWithinPartitions(key, *order)
    return rows.mapInArrow(run, f"{key} {lines.schema[key].dataType.simpleString()}, sha256 string")
