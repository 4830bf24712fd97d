"""Mixing sources by temperature into one order of reading.

The share of a source is its share of tokens raised to an exponent between 0
(all sources alike) and 1 (as they come).  The exponent is the smallest that
keeps the entropy of the shares at the target or below and repeats no source
more than ``most_epochs`` times; it is found by halving.  The budget defaults to
the least that uses every document of every source at least once.

Each source is then read in epochs.  An epoch is a permutation of its documents,
made of blocks of a bounded number of documents, and ends where the budget of
the source does.  ``place`` orders all sources together, evenly mixed.

Defined results: a null source is a source of its own; null and empty texts have
one token; repeated rows are separate documents; an empty table stays empty.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.common import stored

#: Documents of a source in one block of a permutation, on average.
BLOCK_DOCUMENTS = 2_000


def estimated_tokens(text: Column) -> Column:
    """Tokens of a text at four bytes each."""
    return F.greatest(F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4), F.lit(1)).cast("long")


def _exponent(shares: DataFrame, most_epochs: float, target_entropy: float | None) -> float:
    """The smallest exponent within both limits; each trial is one small aggregation over the sources."""
    def within(exponent: float) -> bool:
        power = F.pow("share", F.lit(exponent))
        total, mixed, longest = shares.agg(
            F.sum(power), F.sum(power * F.log(power)), F.max(F.pow("share", F.lit(exponent - 1)))).first()
        entropy = math.log(total) - mixed / total
        least = shares.agg(F.min(F.pow("share", F.lit(exponent - 1)))).first()[0]
        return longest / least <= most_epochs and (target_entropy is None or entropy <= target_entropy)

    low, high = 0.0, 1.0
    if within(low):
        return low
    for _ in range(12):
        middle = (low + high) / 2
        low, high = (low, middle) if within(middle) else (middle, high)
    return high


def mix_sources(documents: DataFrame, text: str = "text", source: str = "source", most_epochs: float = 4.0,
                target_entropy: float | None = None, budget_tokens: int | None = None, tokens: Column | None = None) -> DataFrame:
    """The documents in the mix, some more than once, with (epoch, place) and all their own columns.

    ``tokens`` counts the tokens of a row (by default an estimate from the text).
    """
    names = [f"_{k}" for k in range(len(documents.columns))]
    rows = documents.withColumn("_tokens", estimated_tokens(F.col(text)) if tokens is None else tokens)
    rows = rows.toDF(*names, "_tokens").withColumn("_row", F.xxhash64(*names))
    host = names[documents.columns.index(source)]
    # everything is planned on these narrow rows; the documents themselves are dealt out once, by the finished plan
    narrow = stored(rows.select(F.col(host).alias("_source"), "_row", "_tokens"), "mix_rows")
    sources = stored(narrow.groupBy("_source").agg(F.sum("_tokens").alias("_size"), F.count("*").alias("_count")), "mix_sources")
    total = sources.agg(F.sum("_size")).first()[0]
    if not total:
        return documents.withColumns({"epoch": F.lit(0), "place": F.lit(0.0)})
    shares = sources.withColumn("share", F.col("_size") / total)
    exponent = _exponent(shares, most_epochs, target_entropy)
    weight = F.pow("share", F.lit(exponent))
    whole, least = shares.agg(F.sum(weight), F.max(F.col("_size") / weight)).first()
    unit = least if budget_tokens is None else budget_tokens / whole  # tokens for each unit of weight
    plan = shares.select(F.col("_source").alias("_s"), "_size", (weight * unit).alias("_budget"),
                         F.ceil(F.col("_count") / BLOCK_DOCUMENTS).alias("_blocks"))

    def dealt(rows: DataFrame, source: str) -> DataFrame:
        """Every epoch of the rows, with the block and the order in it that their hash gives them."""
        # rounding must not begin an epoch that has nothing to give
        epochs = F.greatest(F.ceil(F.col("_budget") / F.col("_size") - 1e-9), F.lit(1)).cast("int")
        rows = rows.join(plan, F.col(source).eqNullSafe(F.col("_s"))).withColumn("_epoch", F.explode(F.sequence(F.lit(0), epochs - 1)))
        return rows.withColumn("_order", F.xxhash64("_row", "_epoch")).withColumn("_block", F.pmod("_order", "_blocks"))

    block = ["_s", "_epoch", "_block"]
    blocks = dealt(narrow, "_source").groupBy(*block, "_size", "_budget").agg(F.sum("_tokens").alias("_filled"))
    before = F.sum("_filled").over(Window.partitionBy("_s", "_epoch").orderBy("_block")) - F.col("_filled")
    left = F.col("_budget") * (1 + 1e-9) - F.col("_epoch") * F.col("_size") - F.col("_before")
    blocks = stored(blocks.withColumn("_before", before).withColumn("_left", left).where("_left > 0").select(
        *(F.col(c).alias(f"{c}_of") for c in block), "_filled", "_before", "_left"), "mix_blocks")

    def in_blocks(rows: DataFrame, blocks: DataFrame) -> DataFrame:
        return rows.join(blocks, F.col("_s").eqNullSafe(F.col("_s_of")) & (F.col("_epoch") == F.col("_epoch_of")) & (F.col("_block") == F.col("_block_of")))

    # the budget of a source ends within one of its blocks, which gives its first documents only
    running = F.sum("_tokens").over(Window.partitionBy(*block).orderBy("_order"))
    last = in_blocks(dealt(narrow, "_source"), blocks.where("_left < _filled")).withColumn("_running", running)
    last = last.groupBy(*block).agg(F.max(F.when(F.col("_running") <= F.col("_left"), F.col("_order"))).alias("_end")).select(
        *(F.col(c).alias(f"{c}_end") for c in block), "_end")
    ends = blocks.join(last, F.col("_s_of").eqNullSafe(F.col("_s_end")) & (F.col("_epoch_of") == F.col("_epoch_end")) & (
        F.col("_block_of") == F.col("_block_end")), "left")
    ends = stored(ends.where("_left >= _filled or _end is not null").drop("_s_end", "_epoch_end", "_block_end"), "mix_plan")

    placed = in_blocks(dealt(rows, host), ends).where("_end is null or _order <= _end")
    within = F.col("_order") / F.lit(2.0 ** 64) + 0.5  # hashes are spread evenly, so this is a document's part of its block
    place = (F.col("_epoch") * F.col("_size") + F.col("_before") + within * F.least("_filled", "_left")) / F.col("_budget")
    return placed.select(*(F.col(n).alias(c) for n, c in zip(names, documents.columns, strict=True)),
                         F.col("_epoch").alias("epoch"), F.least(place, F.lit(1.0)).alias("place"))
