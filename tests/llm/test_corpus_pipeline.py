"""The stages that prepare documents for training, and the filter that spares their texts a shuffle."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from roadlens.llm import common

SCHEMA = "doc_id long, text string"


@pytest.fixture()
def without_broadcasts(spark):
    """As with more ids than a broadcast takes."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("most_words", [common.FILTER_WORDS, 2])
def test_split_by_ids_passes_on_all_rows(spark, monkeypatch, most_words):
    monkeypatch.setattr(common, "FILTER_WORDS", most_words)
    rows = spark.createDataFrame([(k, str(k)) for k in [*range(-2_000, 2_000), 7, 7, None]], "doc_id int, text string")
    ids = spark.range(0, 2_000, 7).toDF("doc_id")
    maybe, others = (part.collect() for part in common.split_by_ids(rows, ids, "doc_id"))
    assert sorted(map(repr, maybe + others)) == sorted(map(repr, rows.collect()))
    assert not {r.doc_id for r in others} & set(range(0, 2_000, 7))
    assert most_words == 2 or len(maybe) < 286 + 2 + 0.1 * 4_000
    nothing, everything = common.split_by_ids(rows, ids.limit(0), "doc_id")
    assert (nothing.count(), everything.count()) == (0, 4_003)


def test_near_copies_leave_without_a_shuffle_of_all_texts(spark, without_broadcasts, capsys):
    r = random.Random(3)
    texts = [" ".join(str(r.randrange(10_000)) for _ in range(40)) for _ in range(60)]
    rows = list(enumerate(texts + texts[:20])) + [(5, texts[5]), (30, texts[30]), (65, texts[5])]
    left = corpus_pipeline.without_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(map(tuple, left.collect())) == list(enumerate(texts))
    single = corpus_pipeline.without_near_duplicates(spark, spark.createDataFrame(rows[:80], SCHEMA), "")
    capsys.readouterr()
    single.explain()
    shuffled = [part for part in capsys.readouterr().out.split("Exchange hashpartitioning(doc_id")[1:] if "text#" in part]
    assert shuffled and all("Subquery" in part.split("Scan")[0] for part in shuffled)
