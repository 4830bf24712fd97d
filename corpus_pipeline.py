"""Prepares the documents of a table folder for training a language model.

``STAGES`` lists the stages in order.  Each takes (spark, docs, tables_dir) and
returns what the next one works on; ``run`` stores the result of every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import byte_bpe, mixing, near_duplicates, secret_scan, toxicity
from roadlens.llm.common import split_by_ids, stored
from roadlens.llm.queries import RANK_FILE

#: How often the mix repeats a small source at most.
MOST_EPOCHS = 1.5


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    machine = toxicity.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(toxicity.score(F.col("text"), machine) < 0.5)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, and of each id."""
    found = stored(near_duplicates.near_duplicates(docs).select("doc_id", "kept", "n_rows"), "near_duplicates")
    listed = found.where("not kept or n_rows > 1").select("doc_id")
    maybe, single = split_by_ids(docs, listed, "doc_id")
    single = single.unionByName(maybe.join(listed, "doc_id", "left_anti"))
    repeated = found.where("kept and n_rows > 1").select("doc_id")
    if not repeated.isEmpty():
        single = single.unionByName(maybe.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return single.select(docs.columns)


def with_secrets_removed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    found = secret_scan.find_secrets(docs, keep=tuple(docs.columns))
    clean = found.withColumn("text", secret_scan.redact(F.col("text"), F.col("secret_spans")))
    n_chars = F.when(F.size("secret_spans") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return clean.withColumn("n_chars", n_chars).select(docs.columns)


def in_mixed_order(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents in the order of reading, small sources repeated within limits."""
    mixed = mixing.mix_sources(docs, most_epochs=MOST_EPOCHS)
    return mixed.repartitionByRange("place").sortWithinPartitions("place").select(docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packed token ids of every document."""
    ranks = byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    ids = docs.select("doc_id", "lang", "source", byte_bpe.token_ids(F.col("text"), ranks).alias("token_ids"))
    return ids.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("secrets", with_secrets_removed),
    ("source mix", in_mixed_order),
    ("byte-level BPE", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``tables_dir``, storing each result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "pipeline_" + name.replace(" ", "_"))
    return docs
