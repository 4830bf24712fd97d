"""What several operators need: stored tables, small batches, lookups that spare most texts a shuffle, and the groups of a sorted partition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import fresh_path


#: Texts that a worker unpacks at once.
TEXTS = 1_000
#: Words of 64 bits that a filter of ids has at most (4 MB), however many ids there are.
FILTER_WORDS = 2**19


def few_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a worker holds fewer unpacked texts."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            yield batch.slice(at, TEXTS)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new Parquet table of the shared work folder and read again.

    What reads it later doesn't compute it again, also not after the loss of an
    executor, and knows its real size when it picks a join.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_by_ids(rows: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be among ``ids``, and all others, whose key is not.

    A join with more ids than fit a broadcast shuffles every row with its text.
    This filter has about 16 bits for each id and is sent to all tasks, so that
    only the first part (the wanted rows and some 6% of the others) needs the join.
    """
    words = min(ids.count() // 4 + 1, FILTER_WORDS)
    slot = F.pmod(F.xxhash64(F.col(key).cast(ids.schema[key].dataType)), F.lit(64 * words))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    word = F.shiftright(slot, 6)
    set_bits = ids.groupBy(word.alias("id")).agg(F.bit_or(bit).alias("bits"))
    filled = rows.sparkSession.range(words).join(set_bits, "id", "left").select(
        F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")).alias("word"))
    bits = stored(filled.agg(F.sort_array(F.collect_list("word"))["bits"].alias("bits")), "id_filter")
    # as a subquery: Spark would move the join that follows ahead of one with this single row
    found = F.get(bits.scalar(), word.cast("int")).bitwiseAND(bit) != 0
    return rows.where(found), rows.where(~found)


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key, from batches sorted by the keys."""
    rest = None
    for batch in batches:
        part = pa.Table.from_batches([batch])
        part = part if rest is None else pa.concat_tables([rest, part])
        if not len(part):
            continue
        columns = [part.column(k).to_numpy() for k in keys]
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        start = 0
        for cut in cuts.tolist():
            yield part.slice(start, cut - start)
            start = cut
        rest = part.slice(start)
    if rest is not None and len(rest):
        yield rest
