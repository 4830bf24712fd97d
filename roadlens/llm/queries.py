"""The corpus operators applied to the tables of a folder, one function for each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import (
    byte_bpe, conversation_repair, filter_audit, host_quality, mixing, near_duplicates, secret_scan, simhash, top_matches, toxicity,
)
from roadlens.llm import repeated_text as repeated_text_removal
from roadlens.plans.stream_jobs import table_stream
from roadlens.session import fresh_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Micro-batches in which the filter audit reads a table that is complete already.
AUDIT_BATCHES = 4


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from learning."""
    documents, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    machine = toxicity.fit(documents, labels.where(~held_out))
    scored = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                              toxicity.score(F.col("text"), machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    ranks = byte_bpe.read_ranks(spark, path)
    ids = table(spark, tables_dir, "documents").select("doc_id", byte_bpe.token_ids(F.col("text"), ranks).alias("ids"))
    decoded = ids.select("doc_id", "ids", byte_bpe.decoded_bytes(F.col("ids"), ranks).alias("decoded"))
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def host_quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, hosts being the sources."""
    return host_quality.judge(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms and all spans."""
    found = secret_scan.find_secrets(table(spark, tables_dir, "documents"))
    known = F.filter("secret_spans", lambda s: s["kind"] != secret_scan.RANDOM)
    counts = [F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind, *_ in secret_scan.KINDS]
    return found.select("doc_id", *counts, F.sha2(secret_scan.span_list(known), 256).alias("base_sha256"),
                        secret_scan.span_list(F.col("secret_spans")).alias("spans"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 per cent of their shingles."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), least_percent=85)


def best_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    return top_matches.top_matches(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in mixed order, small sources up to four times."""
    documents = table(spark, tables_dir, "documents").select(
        "doc_id", "source", mixing.estimated_tokens(F.col("text")).alias("n_tokens"))
    return mixing.mix_sources(documents, "source", tokens=F.col("n_tokens"))


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings of earlier ones."""
    return repeated_text_removal.remove_repeats(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each quality filter removes in every order, for each source."""
    files = len(table(spark, tables_dir, "documents").inputFiles())
    documents = table_stream(spark, tables_dir, "documents", max_files_per_trigger=-(-files // AUDIT_BATCHES))
    folder = fresh_path(spark, "filter_audit")
    filter_audit.follow(documents, table(spark, tables_dir, "labels"), folder)
    return filter_audit.filter_orders(filter_audit.failure_counts(spark, folder)).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def fingerprint_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most four bits."""
    return simhash.simhash_groups(table(spark, tables_dir, "documents"))


def conversation_repairs(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, cheapest edits and digest of the repaired turns for each of ``conv_ids``, also without turns."""
    repair = conversation_repair.repair_conversations(turns)
    lines = repair.turns.where("edit != 'D'").withColumn("line", F.concat("role", F.lit(":"), "text"))
    digests = conversation_repair.line_digests(lines, "conv_id", ["place", "step"], "line").withColumnRenamed("conv_id", "digest_id")
    report = repair.report.withColumnRenamed("conv_id", "report_id")
    joined = conv_ids.select("conv_id").distinct().join(report, F.col("conv_id").eqNullSafe(F.col("report_id")), "left").join(
        digests, F.col("conv_id").eqNullSafe(F.col("digest_id")), "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return joined.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
