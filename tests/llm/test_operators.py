"""Corpus operators against brute force, round trips and held-out labels, on rows made up for the tests."""

from __future__ import annotations

import json
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from roadlens.llm import (
    byte_bpe, host_quality, licenses, mixing, near_duplicates, repeated_text, secret_scan, tool_calls, top_matches, toxicity,
)
from roadlens.llm.bwt_merge import merged_intervals
from roadlens.llm.shingles import shingle_set

DOCUMENTS = "doc_id long, text string, source string, hash long, id string, n long"


def prose(r: random.Random, n: int) -> str:
    return " ".join("".join(r.choice("aeioulmnrst") for _ in range(r.randrange(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Plain, copied, changed, null, empty, blank, short, very long and repeated texts; some ids repeat or are null."""
    r = random.Random(5)
    plain = [prose(r, r.randrange(5, 120)) for _ in range(40)]
    passage = prose(r, 15)
    long = prose(r, 30_000)
    changed = [" ".join(w if r.random() > 0.02 else "changed" for w in plain[k].split()) for k in range(20)]
    rows = plain + changed + plain[:5] + [f"{prose(r, 20)} {passage} {prose(r, 20)}" for _ in range(8)]
    rows += [None, "", " \n\t", "one", "Ünï \U0001f600 " * 30, long, "start " + long, "a" * 300, "a" * 120]
    found: list[tuple[int | None, str | None]] = list(enumerate(rows))
    r.shuffle(found)
    return [*found, found[0], found[1], (None, plain[3]), (None, None)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts with columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, None if k % 9 == 0 else f"s{k % 3}", k, "x", 1) for k, (i, t) in enumerate(texts)], DOCUMENTS).repartition(3)


@pytest.mark.parametrize("ids_repeat", [True, False])
def test_repeated_strings_leave(documents, texts, ids_repeat):
    if not ids_repeat:
        documents = documents.dropDuplicates(["doc_id"]).localCheckpoint()
        texts = [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()]
    first: dict[bytes, int] = {}
    for i, t in texts:
        b = (t or "").encode()
        for k in range(len(b) - 49 if i is not None else 0):
            first[b[k:k + 50]] = min(first.get(b[k:k + 50], i), i)
    want = Counter()
    for i, t in texts:
        b = (t or "").encode()
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 49 if i is not None else 0):
            if first[b[k:k + 50]] < i:
                gone[k:k + 50] = True
        want[i, len(b), int(gone.sum()), np.frombuffer(b, np.uint8)[~gone].tobytes()] += 1
    got = repeated_text.remove_repeats(documents).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in got) == want
    assert all(r.n_removed == sum(s.end - s.start for s in r.spans) and r.n_spans == len(r.spans) for r in got)


def test_merged_transforms_give_equal_prefixes():
    r = random.Random(3)
    for _ in range(50):
        shards = [np.frombuffer(b"".join(bytes(r.choice(b"ab") for _ in range(r.randrange(12))) + b"\xff" for _ in range(4)), np.uint8) for _ in range(3)]
        whole = np.concatenate(shards).tobytes()
        groups: dict[int, set[bytes]] = {}
        for place, interval in zip(*merged_intervals(shards, 4), strict=True):
            suffix = whole[place:whole.index(b"\xff", place)]
            if len(suffix) >= 4:
                groups.setdefault(int(interval), set()).add(suffix[:4])
        assert all(len(g) == 1 for g in groups.values())
        assert len(set().union(*groups.values())) == len(groups)


def test_merge_carries_only_strings_of_full_length():
    shard = np.frombuffer(b"abcdef\xffab\xffbcdef\xff", np.uint8)
    places, interval = merged_intervals([shard[:10], shard[10:]], 4)
    assert places.tolist() == [0, 1, 10, 2, 11] and interval.tolist() == [0, 1, 1, 2, 2]


def test_texts_are_sketched_few_at_once():
    batch = pa.record_batch({"id": pa.array(range(2500)), "text": pa.array([f"one two three four five {k}" for k in range(2500)])})
    sketched = list(near_duplicates._sketched(5)(iter([batch])))
    assert max(b.num_rows for b in sketched) <= 1000
    assert [i for b in sketched for i in b.column("id").to_pylist()] == list(range(2500))


def linked_groups(sets: list[tuple[int, set]]) -> dict[int, int]:
    """Smallest id reachable over pairs that share 85 per cent, by comparing all of them."""
    label = {i: i for i, _ in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets:
            for b, y in sets:
                if x and y and 100 * len(x & y) >= 85 * len(x | y) and label[a] < label[b]:
                    label[b] = label[a]
                    changed = True
    return label


@pytest.mark.parametrize("long_list", [100, 3])
def test_near_duplicates_equal_all_pairs(documents, texts, monkeypatch, long_list):
    monkeypatch.setattr(near_duplicates, "LONG_LIST", long_list)
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    sets = [(i, set(shingle_set(t).tolist())) for i, t in texts if i is not None]
    label = linked_groups(sets)
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(documents, least_percent=85).collect()}
    assert {i: r.component_id for i, r in got.items()} == label
    assert {i for i, r in got.items() if r.kept} == {i for i, c in label.items() if i == c}
    assert all(got[i].n_shingles == len(s) for i, s in sets)


def test_versions_of_a_widely_copied_text_keep_all_their_links(spark, monkeypatch):
    """Made-up versions with changed words, cut ends and additions of their own, beside texts that only quote a passage."""
    monkeypatch.setattr(near_duplicates, "LONG_LIST", 20)
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    r = random.Random(11)
    words = prose(r, 160).split()
    versions = [" ".join(w if r.random() > rate else prose(r, 1) for w in words) for rate in (0.005, 0.01, 0.02, 0.03) for _ in range(30)]
    versions += [" ".join(words) + " " + prose(r, n) for n in range(12, 36)] + [" ".join(words[:-n]) for n in range(12, 36)]
    versions += [f"{prose(r, n)} {' '.join(words[:40])} {prose(r, n)}" for n in range(1, 60)]
    r.shuffle(versions)
    sets = [(i, set(shingle_set(t).tolist())) for i, t in enumerate(versions)]
    documents = spark.createDataFrame(list(enumerate(versions)), "doc_id long, text string")
    got = near_duplicates.near_duplicates(documents, least_percent=85).collect()
    assert {x.doc_id: x.component_id for x in got} == linked_groups(sets)


def test_byte_bpe_equals_tiktoken_and_comes_back(spark, documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(spark, path)
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={}, mergeable_ranks=byte_bpe.parse_ranks(ranks.value))
    got = documents.select("text", byte_bpe.token_ids(F.col("text"), ranks).alias("ids")).select(
        "text", "ids", byte_bpe.decoded_bytes(F.col("ids"), ranks).alias("back")).collect()
    assert len(got) == len(texts)
    for r in got:
        assert np.frombuffer(r.ids, "<u4").tolist() == reference.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()


def test_toxicity_learns_pairs_of_words(spark):
    """Made-up label: an insult counts only next to a mention of a group."""
    r = random.Random(1)
    rows = []
    for k in range(1200):
        insult, group = k % 4 in (1, 3), k % 4 in (2, 3)
        words = [*prose(r, 20).split(), *["dreadful"] * insult, *["islanders"] * group]
        r.shuffle(words)
        rows.append((k, " ".join(words), int(insult and group)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.fit(data.drop("toxic"), data.where("doc_id % 5 != 0").select("doc_id", "toxic"))
    scored = data.where("doc_id % 5 = 0").withColumn("score", toxicity.score(F.col("text"), machine)).collect()
    assert all((x.score >= 0.5) == (x.toxic == 1) for x in scored)
    odd = spark.createDataFrame([(None,), ("",)], "text string").select(toxicity.score(F.col("text"), machine).alias("s")).collect()
    assert all(0 <= x.s < 0.5 for x in odd)
    assert toxicity.fit(data, data.limit(0).select("doc_id", "toxic")).bias < 0


def test_secret_spans_equal_plain_search(spark):
    """Made-up secrets."""
    keyword = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    texts = ["token: token: abcdefgh", "\U0001f600password=ab12cd34 é secret:'zzzzzz", "AKIAAB AKIA" + "A" * 16, None, "",
             "key " + "0123456789abcdef" * 3 + " x", "a" * 70, 'password=ab API_KEY = "abcdef12" ' * 30, "antheotherandtheotherandthe" * 2]
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), keep=("doc_id", "text"))
    for r in found.withColumn("clean", secret_scan.redact(F.col("text"), F.col("secret_spans"))).collect():
        t, want = r.text or "", []
        want += [(m.start(), 0, "assign", m.end()) for m in keyword.finditer(t) if len(m[2]) >= 6]
        want += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 20]
        want += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 24]
        assert [tuple(s) for s in r.secret_spans] == sorted(want)
        assert (r.clean == r.text) == (not want)


def test_random_tokens_are_told_from_words(spark):
    r = random.Random(2)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    rows = [(k, "x " + "".join(r.choice(letters) for _ in range(64))) for k in range(60)]
    rows += [(k, "x " + "".join(r.choice(["the", "and", "ing", "tion", "er"]) for _ in range(20))) for k in range(60, 120)]
    got = {x.doc_id: len(x.secret_spans) for x in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(got[k] for k in range(60)) >= 50
    assert not any(got[k] for k in range(60, 120))


def test_randomness_tests_reject_few_random_strings_and_most_words(spark):
    """Made-up keys: the chance that the tests give is met by that share of random strings, in each encoding."""
    r, least = random.Random(1), 0.1
    alphabets = {"hex": "0123456789abcdef", "one case": secret_scan.ONE_CASE, "base 64": secret_scan.BASE_64}
    rows = [(name, "".join(r.choices(alphabet, k=n))) for name, alphabet in alphabets.items() for n in (20, 32, 48) for _ in range(500)]
    rows += [("words", "-".join(r.choices("internal reports show different values for every country".split(), k=5))) for _ in range(300)]
    chars = F.filter(F.split("token", ""), lambda x: x != "")
    chance = F.exp(secret_scan.looks_random(chars))
    got = spark.createDataFrame(rows, "kind string, token string").groupBy("kind").agg(F.avg((chance < least).cast("int")).alias("share")).collect()
    shares = {x.kind: x.share for x in got}
    assert shares.pop("words") > 0.95 and all(abs(x - least) < 0.03 for x in shares.values()) and len(shares) == 3


def test_few_random_keys_are_found_among_many_ordinary_tokens(spark):
    """Made-up keys, some behind a name or a path, and made-up paths, names and numbered titles."""
    r = random.Random(6)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    rows = [(k, ["", "SERVICE_KEY=", "hooks/incoming/"][k % 3] + "".join(r.choice(letters) for _ in range(r.randrange(32, 41)))) for k in range(9)]
    for k in range(9, 6000):
        words = prose(r, 9).split()
        rows.append((k, ["/".join(words), "".join(w.title() for w in words), "_".join(words).upper(), f"2026/03/{k}/" + "-".join(words)][k % 4]))
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {x.doc_id for x in found.where("size(secret_spans) > 0").collect()} == set(range(9))


def test_quality_measures_equal_plain_counts(documents, texts):
    def plain(t):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if x.strip(" \t\n\v\f\r")]
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in t or ""), len(lines) - len(set(lines)), len(repeated)

    got = host_quality.judge(documents).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == Counter(
        (i, *plain(t)) for i, t in texts)
    assert all(not (r.kept and r.base_failed) for r in got)


def test_hosts_with_a_bad_record_are_held_to_all_rules(spark):
    r = random.Random(4)
    rows = [(k, prose(r, 80) if k % 50 == 0 else prose(r, 60) + " #" * 20, "bad") for k in range(200)]
    rows += [(k, prose(r, 60) + " #" * (20 if k == 200 else 0), f"good{k % 5}") for k in range(200, 400)]
    kept = {x.doc_id for x in host_quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect() if x.kept}
    assert kept == {k for k in range(200) if k % 50 == 0} | set(range(200, 400))


def test_tool_calls_are_linked_checked_and_ordered(spark):
    """Made-up chat turns."""
    turns = [
        (1, 0, "hello"), (1, 1, '{"call":"b","name":"find","arguments":{"q":"x","n":2},"after":["a","none"]}'),
        (1, 2, '{"name":"find","call":"a","arguments":{"n":"two"}}'), (1, 3, '{"result":"b","content":{"z":1,"a":2}}'),
        (1, 4, '{"result":"b","content":"late"}'), (1, 5, '{"call":"c","name":"other","arguments":{},"after":["d"]}'),
        (1, 6, '{"call":"d","name":"find","arguments":{"q":"y"},"after":["c"]}'), (2, 0, '{"call":"a","name":"find","arguments":{"q":"z","odd":1}}'),
        (2, 1, "{broken"), (2, 2, None), (None, 0, '{"call":"a","name":"find"}'),
    ]
    tools = spark.createDataFrame([("find", "q", "string", True), ("find", "n", "integer", False)], "tool string, parameter string, type string, required boolean")
    got = {(r.conv_id, r.call): r for r in tool_calls.link_tool_calls(
        spark.createDataFrame(turns, "conv_id long, turn long, text string"), tools).collect()}
    assert {k: (r.step, r.result_turn, r.problems) for k, r in got.items()} == {
        (1, "a"): (0, None, ["missing q", "n is not of type integer"]), (1, "b"): (1, 3, []),
        (1, "c"): (None, None, ["unknown tool"]), (1, "d"): (None, None, []), (2, "a"): (0, None, ["unknown odd"])}
    message = got[1, "b"].message
    assert message == json.dumps(json.loads(message), sort_keys=True, separators=(",", ":"))
    assert json.loads(message)["content"] == {"a": 2, "z": 1}


def test_unreadable_tool_calls_are_reported(spark):
    """Made-up turns: a call cut short, one that names a key twice, a readable one, and messages that are no calls."""
    turns = [(1, 0, '{"call":"a","name":"find","arguments":{"q":'), (1, 1, ' {"call":"b","call":"c","name":"find"}'), (1, 2, '{"call":"d","name":"find"}'),
             (1, 3, "{broken"), (1, 4, 'say "call"'), (1, 5, None), (None, 0, '{"call":"e"')]
    tools = spark.createDataFrame([("find", None, None, None)], "tool string, parameter string, type string, required boolean")
    linked = tool_calls.link_tool_calls(spark.createDataFrame(turns, "conv_id long, turn long, text string"), tools)
    assert {(r.conv_id, r.turn, r.call, tuple(r.problems)) for r in linked.collect()} == {
        (1, 0, None, ("unreadable",)), (1, 1, None, ("unreadable",)), (1, 2, "d", ())}


def test_licences_come_from_the_text_or_the_nearest_directory(spark):
    files = [("a/LICENSE", licenses.TEMPLATES["MIT"]), ("a/b/one.txt", "some text"), ("a/b/c/COPYING", "x\n" + licenses.TEMPLATES["GPL-3.0"]),
             ("a/b/c/d/two.txt", None), ("a/b/c/three.txt", "words\n" + licenses.TEMPLATES["Apache-2.0"] + "\nmore " * 50), ("four.txt", ""), (None, "text")]
    got = {r.path: (r.license, r.inherited_from) for r in licenses.find_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", None), "a/b/one.txt": ("MIT", "a"), "a/b/c/COPYING": ("GPL-3.0", None),
                   "a/b/c/d/two.txt": ("GPL-3.0", "a/b/c"), "a/b/c/three.txt": ("Apache-2.0", None), "four.txt": (None, None), None: (None, None)}


def test_usual_headers_and_versions_of_licences_are_told_apart(spark):
    gnu = ("/* This program is free software; you can redistribute it and/or\n * modify it under the terms of the {} as\n"
           " * published by the Free Software Foundation; either version {}\n * of the License, or (at your option) any later version. */\ncode")
    bsd = ("Copyright A. All rights reserved.\n\nRedistribution and use in source and binary forms, with or without\nmodification, "
           "are permitted provided that the following conditions are met:\n")
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation "
           'files (the "Software"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy')
    texts = {gnu.format("GNU General Public License", 2): "GPL-2.0", gnu.format("GNU General Public License", 3): "GPL-3.0",
             gnu.format("GNU Lesser General Public License", 3): "LGPL-3.0", gnu.format("GNU General Public License", 4): None,
             bsd: "BSD-2-Clause", bsd + "Neither the name of A nor": "BSD-3-Clause", mit: "MIT", "the License": None,
             "# SPDX-License-Identifier: MIT\ncode": "MIT", "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991": "GPL-2.0"}
    files = spark.createDataFrame([(str(k), t) for k, t in enumerate(texts)], "path string, text string")
    got = {int(r.path): r.license for r in licenses.find_licenses(files).collect()}
    assert got == dict(enumerate(texts.values()))


def test_best_matches_equal_all_scores(spark, monkeypatch):
    monkeypatch.setattr(top_matches, "PIVOTS", 7)
    monkeypatch.setattr(top_matches, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(0)
    rows = [(k, (rng.normal(size=6) * (1 + k % 3)).tolist() if k % 4 else [0.5] * 6, "x") for k in range(200)]
    rows += [(200, None, "x"), (201, [0.1, None], "x"), (202, [float("nan")] * 6, "x"), (203, [1.0], "x")]
    got = top_matches.top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>, cell string"), F.col("vec_id") % 10 == 0, 5)
    v = {k: [int(np.floor(256 * x)) for x in e] for k, e, _ in rows if e and all(x is not None and np.isfinite(x) for x in e)}
    want = {(q, n + 1, i, s) for q in v if q % 10 == 0 for n, (s, i) in enumerate(
        sorted(((sum(a * b for a, b in zip(v[q], v[i], strict=False)), i) for i in v if i != q), key=lambda p: (-p[0], p[1]))[:5])}
    assert {tuple(r) for r in got.collect()} == want


def test_mix_keeps_all_documents_and_its_limits(documents, texts):
    got = mixing.mix_sources(documents, most_epochs=2.0).collect()
    assert {r.hash for r in got if r.epoch == 0} == set(range(len(texts)))
    assert max(Counter(r.hash for r in got).values()) <= 2
    half = mixing.mix_sources(documents, most_epochs=2.0, budget_tokens=500).select(mixing.estimated_tokens(F.col("text")).alias("n")).collect()
    assert 0 < sum(r.n for r in half) <= 500


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string, path string")
    for result in (repeated_text.remove_repeats(none), near_duplicates.near_duplicates(none), secret_scan.find_secrets(none),
                   host_quality.judge(none), licenses.find_licenses(none), mixing.mix_sources(none)):
        assert result.count() == 0
    assert top_matches.top_matches(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


