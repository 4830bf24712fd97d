"""Quality rules on documents, backed by the record of the host they came from.

Every text is measured once.  Failed rules are counted by host and the rates
shrunk towards those of all hosts with a beta prior fitted to the hosts, so a
host of few documents isn't judged by one of them.  Where a host's rate stays
high, its documents have to pass every rule; elsewhere only the base rules
count.  All of it is DataFrame work; only the narrow measures are shuffled.

Defined results: a null text counts as empty and fails the base rules; a null
host is a host of its own; repeated rows are measured row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.common import stored

#: Characters that separate words.
SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"

#: Repeated windows of a text up to which each is looked up by itself.
LOOKED_UP = 64

#: Base rules: a document failing one is dropped.
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Further rules, which count for the record of the host.
MOST_SYMBOLS_PER_WORD = 0.1
MOST_DUPLICATE_LINES_PER_WORD = 0.02
WORD_CHARS = (3.0, 12.0)
#: Shrunken rate of failing documents from which on a host isn't trusted.
HOST_LIMIT = 0.5


def measure(documents: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id", "source")) -> DataFrame:
    """The columns ``keep`` and, of each whole text:

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line) and n_repeat_words (words that lie
    in a window of three words found more than once in the text).
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(F.col("_text"), "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = documents.select(*(F.col(c).alias(f"_{k}") for k, c in enumerate(keep)), body.alias("_text")).select(
        *(f"_{k}" for k in range(len(keep))),
        F.array_remove(F.split(F.col("_text"), SPACE + "+", -1), "").alias("_words"),
        F.length(F.regexp_replace("_text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        lines.alias("_lines"),
    )
    n = F.size("_words")
    windows = words.withColumn("_windows", F.when(n >= 3, F.transform(
        F.sequence(F.lit(0), n - 3),
        lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)))))
    return windows.select(
        *(F.col(f"_{k}").alias(c) for k, c in enumerate(keep)),
        n.cast("long").alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_words_in_repeats(F.col("_windows")), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def _words_in_repeats(windows: Column) -> Column:
    """Number of words covered by windows whose hash occurs more than once.

    The few hashes that repeat in most texts are looked up directly; where
    there are many, places are sorted by hash instead, which stays fast in
    texts that consist of repeats.  Both give the same places.
    """
    def once(value: Column, use) -> Column:
        """``use`` of a value that is computed only once."""
        return F.get(F.transform(F.array(value), use), F.lit(0))

    def again(ordered: Column) -> Column:
        return F.array_distinct(F.filter(ordered, lambda h, i: h == F.get(ordered, i + 1)))

    def by_lookup(hashes: Column) -> Column:
        return F.filter(F.transform(windows, lambda h, i: F.when(F.array_contains(hashes, h), i)), F.isnotnull)

    def by_order(placed: Column) -> Column:
        return F.sort_array(F.transform(
            F.filter(placed, lambda x, i: (x["h"] == F.get(placed, i + 1)["h"]) | ((i > 0) & (x["h"] == F.get(placed, i - 1)["h"]))),
            lambda x: x["at"]))

    def covered(places: Column) -> Column:
        """A window adds three words, or fewer where it overlaps the one before."""
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(places, start, lambda done, at: F.struct(
            at.alias("last"), (done["n"] + F.least(F.lit(3), at - done["last"])).alias("n")))["n"]

    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return once(once(F.sort_array(windows), again), lambda hashes: F.when(F.size(hashes) == 0, 0)
                .when(F.size(hashes) <= LOOKED_UP, covered(by_lookup(hashes))).otherwise(covered(once(placed, by_order))))


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def rule_failed() -> Column:
    """Whether a document fails any rule, base rules included."""
    per_word = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    return (base_failed() | (F.col("n_symbols") > MOST_SYMBOLS_PER_WORD * F.col("n_words"))
            | (F.col("n_dup_lines") > MOST_DUPLICATE_LINES_PER_WORD * F.col("n_words"))
            | ~per_word.between(*WORD_CHARS))


def host_rates(measured: DataFrame, host: str) -> DataFrame:
    """Per host: documents, failing ones and the shrunken rate.

    The prior's mean and spread come from the hosts' own rates by the method
    of moments, less the spread that counting alone would give.
    """
    hosts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n_documents"), F.count_if("any_failed").alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_documents")
    prior = hosts.agg(
        (F.sum("n_failed") / F.sum("n_documents")).alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"),
        F.avg(1 / F.col("n_documents")).alias("per_host"))
    mean, noise = F.col("mean"), F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("spread") - noise * F.col("per_host"), noise / 1000, F.lit(1e-9))
    prior = prior.select("mean", F.greatest(noise / between - 1, F.lit(1.0)).alias("weight"))
    return hosts.join(F.broadcast(prior)).select(  # the prior is a single row
        "host", "n_documents", "n_failed",
        ((F.col("n_failed") + mean * F.col("weight")) / (F.col("n_documents") + F.col("weight"))).alias("host_rate"))


def judge(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", host: str = "source") -> DataFrame:
    """Measures and verdict of every document, with its host's record."""
    measured = measure(documents, text, (doc_id, host))
    # read twice below, so it is stored rather than computed again
    measured = stored(
        measured.withColumns({"base_failed": base_failed(), "any_failed": rule_failed()}), "quality_measures")
    hosts = host_rates(measured, host)
    joined = measured.join(hosts, measured[host].eqNullSafe(hosts["host"]), "left")
    return joined.drop(hosts["host"]).withColumn(
        "kept", ~F.col("base_failed") & ~(F.col("any_failed") & (F.col("host_rate") >= HOST_LIMIT)))
