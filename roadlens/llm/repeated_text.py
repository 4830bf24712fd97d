"""Removes byte strings that an earlier document has as well.

Any ``LENGTH``-byte string holds a seed: the place with the smallest hash of
``SEED`` bytes.  Equal strings have equal seeds, so only surroundings of one
seed need comparing: the bytes of all strings whose seed it is.

1. Seeds are gathered by hash, packed into binary rows.  Equal surroundings are
   one string to what follows; the smallest document stands for all, and the
   others are covered whole.  That is settled within a task first, so that a
   passage in every document reaches the exchange once for each task.
2. Where surroundings of one seed differ, as at the edges of a passage or
   around a changed word, their texts are compared as suffixes: each task sorts
   shards of them, merges the shards' Burrows-Wheeler transforms by refining
   how they interleave, and takes from the merged intervals the smallest
   document that has each string.
3. Covered strings are joined to runs of bytes, which leave the text.

Defined results: null counts as empty; texts below ``LENGTH`` bytes lose
nothing; rows that repeat an id are judged one by one, and only by rows with
smaller ids; rows without an id stay as they are and cover nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.bwt_merge import END, merged_intervals
from roadlens.llm.common import few_at_once, grouped, stored
from roadlens.llm.shingles import mixed

LENGTH = 50
SEED = 20
#: Bytes of text handled at once, and the most that one group of seeds stands for on average.
CHUNK = 1 << 18
GROUP = 1 << 23
#: Bytes of surroundings merged at once, and of one shard.
MERGE, SHARD = 1 << 18, 1 << 16
#: Seeds keep 48 bits of their hash: a chance match only brings two more surroundings together.
HASH_SHIFT = 16
#: Seeds that a task holds before it packs them.
HELD = 500_000


def _powers(base: int) -> np.ndarray:
    """Powers of ``base`` modulo 2^64."""
    out = np.full(CHUNK + 4 * LENGTH, base, np.uint64)
    out[0] = 1
    return out.cumprod(dtype=np.uint64)


_MULTIPLIER = 0x9E3779B97F4A7C15
_POWERS, _INVERSE = _powers(_MULTIPLIER), _powers(pow(_MULTIPLIER, -1, 2**64))
_CODES = mixed(np.arange(1, 257, dtype=np.uint64))

SEEDS = np.dtype([("hash", "<u8"), ("around", "<u8"), ("id", "<i8"), ("text", "<u4"), ("start", "<u4"), ("n", "u1")])


def seeds(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, hash of the surroundings, first string, strings) of each seed of at most ``CHUNK`` strings."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[text] * _POWERS[:len(text)], dtype=np.uint64)])
    grams = mixed((sums[SEED:] - sums[:-SEED]) * _INVERSE[:len(text) - SEED + 1])
    least = (grams & np.uint64(0xFFFFFFFFFF000000)) | np.arange(len(grams), dtype=np.uint64)
    wide = LENGTH - SEED + 1
    step = 1
    while 2 * step <= wide:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    least = np.minimum(least[:len(text) - LENGTH + 1], least[wide - step:])
    at = (least & np.uint64(0xFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    n = np.diff(np.append(first, len(at)))
    around = mixed((sums[first + n + LENGTH - 1] - sums[first]) * _INVERSE[first]) ^ (at[first] - first).astype(np.uint64)
    return grams[at[first]] >> np.uint64(HASH_SHIFT), around, first, n


def _packed(found: np.ndarray, groups: int) -> Iterator[pa.RecordBatch]:
    """One row for each group of seeds; seeds with equal surroundings leave all but the first document."""
    found = found[np.lexsort((found["id"], found["around"], found["hash"]))]
    same = np.append(False, (found["hash"][1:] == found["hash"][:-1]) & (found["around"][1:] == found["around"][:-1]))
    heads = np.flatnonzero(~same)
    head = heads[np.cumsum(~same) - 1] if len(found) else heads
    covered = found["id"] > found["id"][head]
    done, rest = found[covered], found[~covered]
    yield from _rows(done, -1 - np.abs(done["id"]) % groups)  # by document, as a passage may be in most of them
    yield from _rows(rest, (rest["hash"] % np.uint64(groups)).astype(np.int64))


def _planes(values: np.ndarray) -> bytes:
    """The lowest bytes of all values, then the next ones: the upper ones are mostly zero and compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def _values(planes: bytes, kind: np.dtype) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(kind.itemsize, -1).T).view(kind).ravel()


def _rows(found: np.ndarray, group: np.ndarray) -> Iterator[pa.RecordBatch]:
    order = np.argsort(group, kind="stable")
    found, group = found[order], group[order]
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(found)]
    if len(found):
        parts = [[_planes(found[name][a:b]) for a, b in zip(cuts, cuts[1:], strict=False)] for name in SEEDS.names]
        yield pa.RecordBatch.from_arrays([pa.array(group[cuts[:-1]], pa.int64()), *(pa.array(p, pa.binary()) for p in parts)],
                                         ["group", *SEEDS.names])


def _unpacked(batch: pa.RecordBatch) -> np.ndarray:
    columns = [np.concatenate([np.zeros(0, SEEDS[name]), *(_values(p, SEEDS[name]) for p in batch.column(name).to_pylist())])
               for name in SEEDS.names]
    out = np.empty(len(columns[0]), SEEDS)
    for name, column in zip(SEEDS.names, columns, strict=True):
        out[name] = column
    return out


PACKED = "group long, " + ", ".join(f"`{n}` binary" for n in SEEDS.names)


def text_code(text: bytes | pa.Buffer) -> int:
    """Tells rows of one id apart."""
    return xxhash.xxh32_intdigest(text)


def _no_code(text: bytes | pa.Buffer) -> int:
    """For texts whose ids are all different: codes would be a sixth of what is exchanged."""
    return 0


def _coded(code_of: Callable[[bytes | pa.Buffer], int]):
    """(id, code, text) with texts compressed, as they are exchanged twice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in few_at_once(batches):
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"id": batch.column("id"), "code": pa.array(map(code_of, texts), pa.int64()),
                                   "text": pa.array(map(pack, texts), pa.binary())})
    return run


def _find_seeds(groups: int, code_of: Callable[[bytes | pa.Buffer], int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for id_, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                raw = text.as_buffer() or b""  # not a copy of all texts at once
                whole, code = np.frombuffer(raw, np.uint8), code_of(raw)
                for at in range(0, len(whole) - LENGTH + 1, CHUNK):
                    hashes, around, first, n = seeds(whole[at:at + CHUNK + LENGTH - 1])
                    part = np.empty(len(first), SEEDS)
                    for name, value in zip(SEEDS.names, (hashes, around, id_, code, first + at, n), strict=True):
                        part[name] = value
                    held.append(part)
                    size += len(part)
                if size > HELD:
                    full, held, size = np.concatenate(held), [], 0
                    yield from _packed(full, groups)
        if held:
            yield from _packed(np.concatenate(held), groups)
    return run


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Covers equal surroundings (group -1), and passes on (group 0) one of each where a seed has several."""
    for table in grouped(batches, ["group"]):
        found = _unpacked(table.combine_chunks().to_batches()[0])
        if table.column("group")[0].as_py() < 0:
            yield from _rows(found, np.full(len(found), -1))
            continue
        found = found[np.lexsort((found["id"], found["around"], found["hash"]))]
        seed = np.append(True, found["hash"][1:] != found["hash"][:-1])
        text = seed | np.append(True, found["around"][1:] != found["around"][:-1])
        head = np.flatnonzero(text)[np.cumsum(text) - 1]
        covered = found["id"] > found["id"][head]
        yield from _rows(found[covered], np.full(int(covered.sum()), -1))
        kinds = np.bincount(np.cumsum(seed) - 1, text)
        open_ = ~covered & (kinds[np.cumsum(seed) - 1] > 1)
        yield from _rows(found[open_], np.zeros(int(open_.sum()), np.int64))


def _per_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text, starts, ns, hashes) of each text in a packed row."""
    for batch in batches:
        found = _unpacked(batch)
        if not len(found):
            continue
        found = found[np.lexsort((found["start"], found["text"], found["id"]))]
        cuts = np.flatnonzero(np.append(True, (found["id"][1:] != found["id"][:-1]) | (found["text"][1:] != found["text"][:-1])))
        ends = np.append(cuts[1:], len(found))
        pick = lambda name, kind: pa.array([found[name][a:b].astype(kind) for a, b in zip(cuts, ends, strict=True)])
        yield pa.RecordBatch.from_arrays([pa.array(found["id"][cuts]), pa.array(found["text"][cuts].astype(np.int64)),
                                          pick("start", np.int64), pick("n", np.int64), pick("hash", np.int64)],
                                         ["id", "code", "starts", "ns", "hashes"])


PER_TEXT = "id long, code long, starts array<long>, ns array<long>, hashes array<long>"


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Covered strings among surroundings that arrive ordered by seed."""
    held, size = [], 0
    for group in grouped(batches, ["hash"]):
        held.append(group)
        size += sum(map(len, group.column("bytes").to_pylist()))
        if size >= MERGE:
            yield from _merged(pa.concat_tables(held))
            held, size = [], 0
    if held:
        yield from _merged(pa.concat_tables(held))


def _merged(table: pa.Table) -> Iterator[pa.RecordBatch]:
    texts = table.column("bytes").to_pylist()
    sizes = np.array([len(t) + 1 for t in texts])
    whole = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)
    ends = np.cumsum(sizes)
    cuts = np.searchsorted(ends, np.arange(1, 256) * max(SHARD, len(whole) // 250)) + 1
    cuts = ends[np.unique(np.minimum(cuts, len(ends))) - 1]
    shards = [s for s in np.split(whole, cuts) if len(s)]
    places, interval = merged_intervals(shards, LENGTH)
    string = np.repeat(np.arange(len(texts)), sizes)[places]
    ids = table.column("id").to_numpy()[string]
    least = np.full(int(interval.max(initial=0)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, interval, ids)
    hit = ids > least[interval]
    places, string = places[hit], string[hit]
    start = table.column("start").to_numpy()[string] + places - (ends - sizes)[string]
    found = np.zeros(len(start), SEEDS)
    found["id"], found["text"] = table.column("id").to_numpy()[string], table.column("code").to_numpy()[string]
    found["start"], found["n"] = start, 1
    yield from _rows(found, np.full(len(found), -1))


def remove_repeats(documents: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, spans, kept) of every document; ``kept`` holds the bytes left."""
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    named = rows.where("id is not null")
    code_of = _no_code if named.groupBy("id").count().where("count > 1").isEmpty() else text_code
    found = named.mapInArrow(_find_seeds(-(-total // GROUP) or 1, code_of), PACKED)
    settled = stored(found.repartition("group").sortWithinPartitions("group").mapInArrow(_settle, PACKED), "repeat_seeds")
    coded = rows.mapInArrow(_coded(code_of), "id long, code long, text binary")
    asked = settled.where("group = 0").mapInArrow(_per_text, PER_TEXT).groupBy("id", "code").agg(
        *(F.flatten(F.collect_list(c)).alias(c) for c in ("starts", "ns", "hashes")))  # at most the seeds of one text

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_at_once(batches):
            found = []
            for row in batch.to_pylist():
                raw = zstandard.decompress(row["text"])
                found += [(h, row["id"], row["code"], a, raw[a:a + n + LENGTH - 1])
                          for h, a, n in zip(row["hashes"], row["starts"], row["ns"], strict=True)]
            columns = zip(*found, strict=True) if found else [[]] * 5
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["hash", "id", "code", "start", "bytes"])

    around = coded.join(asked, ["id", "code"]).mapInArrow(surroundings, "hash long, id long, code long, start long, bytes binary")
    compared = around.repartition("hash").sortWithinPartitions("hash").mapInArrow(_compare, PACKED)
    covered = settled.where("group = -1").union(compared).mapInArrow(_per_text, PER_TEXT)
    covered = stored(covered.select("id", "code", "starts", "ns"), "repeat_strings").groupBy("id", "code").agg(
        *(F.flatten(F.collect_list(c)).alias(c) for c in ("starts", "ns")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_at_once(batches):
            out = []
            for row in batch.to_pylist():
                raw = zstandard.decompress(row["text"])
                edge = np.zeros(len(raw) + 1, np.int64)
                if row["starts"]:
                    starts = np.array(row["starts"])
                    np.add.at(edge, starts, 1)
                    np.add.at(edge, starts + np.array(row["ns"]) + LENGTH - 1, -1)
                gone = np.cumsum(edge)[:-1] > 0
                turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).reshape(-1, 2)
                out.append({"doc_id": row["id"], "n_bytes": len(raw), "n_removed": int(gone.sum()), "n_spans": len(turns),
                            "spans": [{"start": a, "end": b} for a, b in turns.tolist()],
                            "kept": np.frombuffer(raw, np.uint8)[~gone].tobytes()})
            yield pa.RecordBatch.from_pylist(out, RESULT)

    return coded.join(covered, ["id", "code"], "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, spans array<struct<start:long,end:long>>, kept binary")


RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])
