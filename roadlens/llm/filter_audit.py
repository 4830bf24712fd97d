"""What each quality filter removes, in every order of applying them, kept up to date as files arrive.

A document fails any of five filters, named by letters:

* A: fewer than 200 words;
* B: fewer than half of its words are different;
* C: over 2 per cent of its characters are capital letters A-Z;
* D: it holds one of ``#$%&*|``;
* E: a document with a smaller id has the same text.

``follow`` reads documents as a stream, in as many micro-batches as its source
deals them out.  A table keyed by the digest of the text holds the smallest id
seen with each text.  A new document first counts as a copy.  When a batch brings
a smaller id for a text, that document stops being one, and the document that held
the text before is taken back from the counters of its part and counted as a copy.
What is kept for each part is how many documents fail exactly which filters, so
all orders follow from it without another look at the documents.

Every batch adds to append-only tables under its own number and reads only what
earlier batches wrote, so a batch that runs again after a failure changes nothing.

Defined results: a null text is an empty one and a null part the part ``''``;
documents without labels count as neither good nor toxic, and of repeated labels
any mark counts; a document without an id comes after those with one; of rows that
repeat an id and a text, one counts as the original; no documents give no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.common import stored
from roadlens.session import read_parquet_if_present

FILTERS = "ABCDE"
COPY = "E"
LEAST_WORDS = 200
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = frozenset("#$%&*|")

_HEAD = "struct<unnamed: boolean, id: long, part: string, failed: string, good: boolean, toxic: boolean>"
_HEADS = f"digest binary, head {_HEAD}, before {_HEAD}, batch_id int"
_COUNTS = "part string, failed string, good boolean, toxic boolean, n long, batch_id int"


def failed_filters(text: str) -> str:
    """Letters of the filters that a text fails by itself."""
    data = text.encode()
    words = data.split()  # at ASCII white space
    failed = "A" if len(words) < LEAST_WORDS else ""
    if 100 * len(set(words)) < 50 * len(words):
        failed += "B"
    if 100 * (len(data) - len(data.translate(None, _CAPITALS))) > 2 * len(text):
        failed += "C"
    return failed if _SYMBOLS.isdisjoint(text) else failed + "D"


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        yield pa.record_batch({
            "id": batch.column("id"), "part": batch.column("part"), "failed": pa.array(map(failed_filters, texts), pa.string()),
            "digest": pa.array([hashlib.sha256(t.encode()).digest() for t in texts], pa.binary())})


def _marks(labels: DataFrame) -> DataFrame:
    """Ids with a mark; the others need no join partner."""
    good, toxic = F.coalesce(F.col("quality") == 1, F.lit(False)), F.coalesce(F.col("toxic") == 1, F.lit(False))
    return labels.select(F.col("doc_id").alias("id"), good.alias("good"), toxic.alias("toxic")).where("good or toxic").groupBy("id").agg(
        F.max("good").alias("good"), F.max("toxic").alias("toxic"))


def _signed(document: str, sign: int, copy: bool) -> Column:
    """A document added to (or taken from) the counter of its part and failures."""
    failed = F.concat(f"{document}.failed", F.lit(COPY)) if copy else F.col(f"{document}.failed")
    return F.struct(F.col(f"{document}.part").alias("part"), failed.alias("failed"), F.col(f"{document}.good").alias("good"),
                    F.col(f"{document}.toxic").alias("toxic"), F.lit(sign).cast("long").alias("n"))


def follow(documents: DataFrame, labels: DataFrame, folder: str, text: str = "text", doc_id: str = "doc_id", part: str = "source") -> None:
    """Brings the counters in ``folder`` up to date with a stream of documents.

    Runs until all files there now are counted; a later call with the same
    folder counts only files that came since.
    """
    marks_path = stored(_marks(labels), "audit_marks").inputFiles()

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marks = spark.read.schema("id long, good boolean, toxic boolean").parquet(*marks_path)
        judged = batch.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(part, F.lit("")).alias("part"), F.col(text).alias("text"))
        judged = judged.mapInArrow(_judged, "id long, part string, failed string, digest binary").join(marks, "id", "left")
        kinds = ["part", "failed", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")]
        texts = stored(judged.groupBy("digest", *kinds).agg(
            F.count("*").alias("n"), F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id")).alias("least")), "audit_texts")

        heads = texts.groupBy("digest").agg(F.min(F.struct("least.unnamed", "least.id", "part", "failed", "good", "toxic")).alias("head"))
        known = read_parquet_if_present(spark, f"{folder}/heads", _HEADS)
        if known is None:
            changed = heads.withColumn("before", F.lit(None).cast(_HEAD))
        else:
            earlier = known.where(F.col("batch_id") < batch_id).select("digest", "head").join(heads.select("digest"), "digest", "left_semi")
            changed = heads.join(earlier.groupBy("digest").agg(F.min("head").alias("before")), "digest", "left").where("before is null or head < before")
        changed.write.mode("append").parquet(f"{folder}/heads/batch_id={batch_id}")

        changed = spark.read.schema(_HEADS).parquet(f"{folder}/heads/batch_id={batch_id}").distinct()
        moved = changed.select(F.explode(F.array(_signed("head", 1, False), _signed("head", -1, True))).alias("c")).union(
            changed.where("before is not null").select(F.explode(F.array(_signed("before", -1, False), _signed("before", 1, True)))))
        copies = texts.select("part", F.concat("failed", F.lit(COPY)).alias("failed"), "good", "toxic", "n")
        copies.union(moved.select("c.*")).groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n")).where("n != 0").write.mode(
            "append").parquet(f"{folder}/counts/batch_id={batch_id}")

    query = documents.writeStream.foreachBatch(step).option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()


def failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(part, failed, n, n_good, n_toxic): documents that fail exactly the filters ``failed``."""
    counts = read_parquet_if_present(spark, f"{folder}/counts", _COUNTS)
    if counts is None:
        counts = spark.createDataFrame([], _COUNTS)
    return counts.distinct().groupBy("part", "failed").agg(  # a batch that ran twice wrote the same rows twice
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("n_good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("n_toxic")).where("n > 0")


def filter_orders(counts: DataFrame) -> DataFrame:
    """Every order of the filters, step by step, for each part.

    Of the documents of the part: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail its filter, but were removed before), ``unique_fails`` (fail
    no other filter), good and toxic ones lost in it, and ``shapley``, what its
    filter removes summed over all orders.
    """
    orders = F.array(*(F.lit("".join(p)) for p in permutations(FILTERS)))
    steps = counts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    steps = steps.withColumns({"filter": F.expr("substring(filter_order, step, 1)"), "before": F.expr("substring(filter_order, 1, step - 1)")})
    steps = steps.withColumns({"fails": F.expr("contains(failed, filter)"), "gone": F.expr("translate(before, failed, '') != before")})

    def total(condition: str, n: str = "n") -> Column:
        return F.sum(F.when(F.expr(condition), F.col(n)).otherwise(0))

    report = steps.groupBy("part", "filter_order", "step", "filter").agg(
        total("not gone and not fails").alias("kept"), total("not gone and fails").alias("removed"),
        total("gone and fails").alias("redundant"), total("failed = filter").alias("unique_fails"),
        total("not gone and fails", "n_good").alias("good_lost"), total("not gone and fails", "n_toxic").alias("toxic_lost"))
    shapley = report.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return report.join(shapley, ["part", "filter"]).drop("filter")
