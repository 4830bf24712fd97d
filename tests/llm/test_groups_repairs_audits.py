"""SimHash groups, conversation repair and the filter audit against brute force.

All texts and turns are made up for the tests, the damaged ones on purpose.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict
from itertools import permutations
from pathlib import Path

import numpy as np
import pytest
import xxhash

from roadlens.llm import bk_trees, conversation_repair, filter_audit, simhash
from roadlens.streaming.common import file_stream

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, source string, id string, n long, part long, fingerprint string"


def groups(linked: np.ndarray) -> list[int]:
    """The first member of the group of each row of a table of links."""
    first = [-1] * len(linked)
    for k in range(len(linked)):
        todo = [k] if first[k] < 0 else []
        while todo:
            at = todo.pop()
            if first[at] < 0:
                first[at] = k
                todo += np.flatnonzero(linked[at]).tolist()
    return first


def near_values(r: random.Random, n: int) -> np.ndarray:
    """Random values, most of them a few bits from another one."""
    values = [0]
    for _ in range(n):
        start = r.choice(values) if r.random() < 0.7 else r.getrandbits(64)
        values.append(start ^ sum(1 << b for b in r.sample(range(64), r.randrange(7))))
    return np.unique(np.array(values, np.uint64))


def links(values: np.ndarray, radius: int) -> np.ndarray:
    return np.bitwise_count(values[:, None] ^ values) <= radius


def test_trees_link_all_within_the_radius():
    r = random.Random(1)
    for radius in (0, 2, 4):
        parts = [r.sample(near.tolist(), len(near)) for near in (near_values(r, n) for n in (0, 1, 3, 150))]
        values = np.array(sum(parts, []), np.uint64)
        trees = np.repeat(range(4), [len(p) for p in parts])
        want = groups(links(values, radius) & (trees[:, None] == trees))
        assert bk_trees.linked(bk_trees.planted(values, trees), radius).tolist() == want
    assert not len(bk_trees.linked(bk_trees.planted(values[:0], trees[:0]), 4))


@pytest.mark.parametrize(("shard", "many"), [(1 << 16, 1 << 20), (16, 1 << 20), (16, 0)])
def test_shards_lose_no_link(spark, shard, many):
    values = near_values(random.Random(2), 250)
    rows = spark.createDataFrame([(v,) for v in values.view(np.int64).tolist()], "fingerprint long")
    found = simhash.near_fingerprints(rows, 4, shard, many).collect()
    place = {v: k for k, v in enumerate(values.view(np.int64).tolist())}
    linked = np.eye(len(values), dtype=bool)
    for a, b in found:
        linked[place[a], place[b]] = linked[place[b], place[a]] = True
    assert groups(linked) == groups(links(values, 4))


def made_up_texts() -> list[str | None]:
    r = random.Random(3)
    words = ["".join(r.choice("aeioulmnrst") for _ in range(r.randrange(2, 8))) for _ in range(500)]
    plain = [" ".join(r.choices(words, k=r.randrange(1, 400))) for _ in range(40)]
    changed = [f"{t} {r.choice(words)}" for t in plain[:20]]
    odd = [None, "", " \n\t", "One", "one", "a b c", "A\tB\x0bC", "Ünï \U0001f600 \x1c \xa0x " * 30, " ".join(words * 300), "same " * 50]
    return plain + changed + plain[:5] + odd


def brute_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    rows = [(3 * k + 1, t, None, "x", 1, 2, "y") for k, t in enumerate(made_up_texts())]
    random.Random(4).shuffle(rows)
    documents = spark.createDataFrame([*rows, (None, "one", "s", "x", 1, 2, "y")], DOCUMENTS).repartition(3)
    ordered = sorted((i, brute_fingerprint(t)) for i, t, *_ in rows)
    first = groups(links(np.array([f for _, f in ordered], np.uint64), 4))
    want = {(i, f"{f:016x}", ordered[k][0]) for (i, f), k in zip(ordered, first, strict=True)}
    got = simhash.simhash_groups(documents).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(rows)
    assert simhash.simhash_groups(documents.limit(0)).isEmpty()


def cheapest_repair(turns: list[tuple]) -> tuple:
    """Faults, cost, edits and lines of one conversation, by trying edits in order of cost, then letters."""
    seen, faults = set(), []
    for _, role, text in turns:
        last = WORD.findall(text)[-1][-1] if WORD.search(text) else ""
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    todo, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, state, lines = heapq.heappop(todo)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in ("", "a"):
            break
        given = [(after[state, role[0]], role) for role in ("user", "assistant") if (state, role[0]) in after]
        todo_next = [(cost + 2, edits + "I", at, s, (*lines, f"{role}:")) for s, role in given]
        if at < len(turns):
            todo_next.append((cost + 3, edits + "D", at + 1, state, lines))
            if faults[at] not in ("blank", "duplicate"):
                _, role, text = turns[at]
                cut = faults[at] == "truncated"
                todo_next += [(cost + cut + 2, edits + "R", at + 1, s, (*lines, f"{new}:{text}")) for s, new in given]
                if (state, role[:1]) in after:
                    todo_next.append((cost + cut, edits + "K", at + 1, after[state, role[:1]], (*lines, f"{role}:{text}")))
        for entry in todo_next:
            heapq.heappush(todo, entry)
    clashes = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    numbers = [t for t, *_ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    count = Counter(faults)
    return gaps, count["blank"], count["duplicate"], count["truncated"], clashes, cost, edits, "\n".join(lines)


def made_up_turns() -> list[tuple]:
    r = random.Random(5)
    rows = []
    for conv in [*range(60), None]:
        for turn in range(r.choice([1, 2, 5, 9, 40])):
            role = r.choice(["user", "assistant", ["assistant", "user"][turn % 2], "system", "tool", "", None])
            text = r.choice(["Yes.", "No", " \t", None, "Well!  ", f"Turn {turn}.", f"turn {turn}", "", "Why? \x0b"])
            rows += [(conv, r.choice([turn, turn, turn, turn + 3, None]), role, text, "x", 1)] * r.choice([1, 1, 1, 3])
    return rows


@pytest.mark.parametrize("chunk_bits", [0, 2, 16])
def test_conversations_get_their_cheapest_repair(spark, chunk_bits):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string, n long").repartition(3)
    repair = conversation_repair.repair_conversations(turns, chunk_bits=chunk_bits)
    lines = repair.turns.where("edit != 'D'").selectExpr("*", "concat(role, ':', text) as line")
    digests = {r[0]: r[1] for r in conversation_repair.line_digests(lines, "conv_id", ["place", "step"], "line").collect()}
    by_conversation = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        by_conversation[conv].append((turn, " " if role is None else role, " " if text is None else text))
    got = {r.conv_id: r for r in repair.report.collect()}
    assert got.keys() == by_conversation.keys()
    for conv, said in by_conversation.items():
        *want, text = cheapest_repair(sorted(said, key=lambda t: (t[0] is not None, t[0] or 0, *t[1:])))
        r = got[conv]
        assert [r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit] == want
        assert digests.get(conv, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(text.encode()).hexdigest()


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    repair = conversation_repair.repair_conversations(turns)
    assert repair.report.isEmpty() and repair.turns.isEmpty()


def brute_audit(documents: list[tuple], labels: dict[int, tuple]) -> dict:
    first = {}
    for i, text, _ in documents:
        first[text or ""] = min(i, first.get(text or "", i))
    failed = defaultdict(list)
    for i, text, part in documents:
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": re.search(r"[#$%&*|]", text), "E": first[text] < i}
        failed[part or ""].append(({f for f, x in fails.items() if x}, *labels.get(i, (0, 0))))
    report = {}
    for part, found in failed.items():
        removed_by = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = found
            for step, f in enumerate(order):
                removed = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                removed_by[f] += len(removed)
                failing = [d for d in found if f in d[0]]
                report[part, order, step + 1] = (len(left), len(removed), len(failing) - len(removed), sum(d[0] == {f} for d in failing),
                                                 sum(d[1] == 1 for d in removed), sum(d[2] == 1 for d in removed))
        for (p, order, step), row in list(report.items()):
            if p == part:
                report[p, order, step] = (*row[:6], removed_by[order[step - 1]])
    return report


def test_audit_follows_arriving_files(spark, tmp_path):
    texts = [*made_up_texts(), "Costs $5", "ALL CAPS", "AND & more"]
    r = random.Random(6)
    documents = [(k, r.choice(texts), r.choice(["a", "b", None])) for k in range(240)]
    labels = {k: (r.randrange(2), r.randrange(2)) for k in range(0, 240, 3)}
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] * 2, "doc_id long, quality int, toxic int")
    tables, folder = tmp_path / "documents", str(tmp_path / "audit")
    schema = "doc_id long, text string, source string, id string, n long, part long, fingerprint string"

    def arrive(rows: list[tuple]) -> dict:
        spark.createDataFrame([(*d, "x", 1, 2, "y") for d in rows], schema).coalesce(1).write.mode("append").parquet(str(tables))
        return follow()

    def follow() -> dict:
        stream = file_stream(spark, str(tables), "*.parquet", spark.read.parquet(str(tables)).schema, 1)
        filter_audit.follow(stream, marks, folder)
        report = filter_audit.filter_orders(filter_audit.failure_counts(spark, folder)).select(
            "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
        return {tuple(row)[:3]: tuple(row)[3:] for row in report.collect()}

    assert arrive([]) == {}
    for end, start in ((240, 150), (150, 60), (60, 0)):  # smaller ids arrive later and take their texts over
        got = arrive(documents[start:end])
        assert got == brute_audit(documents[start:], labels)
    last = max(Path(folder, "checkpoint", "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last.unlink()  # as if the last batch had been stopped before its end
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    assert follow() == got
