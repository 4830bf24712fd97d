"""Tables kept up to date by rewriting only the buckets that change.

A row's bucket is a hash of its key.  An update writes the changed buckets of a
table as a whole under its own run, and then one small list that says which run
holds each bucket now.  Readers follow the newest list, so they see either all of
an update or nothing of it, and what earlier runs wrote stays as it is.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.session import read_parquet_if_present

_LIST = "table string, bucket int, run string, update int"


def bucket(keys: Iterable[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def buckets_in(rows: DataFrame) -> list[int]:
    """The buckets of a stored table's rows: at most as many numbers as there are buckets."""
    return sorted(r.bucket for r in rows.select("bucket").distinct().collect())


@dataclass(frozen=True)
class Tables:
    """Which run holds each bucket of the tables in ``root``, after ``update`` updates."""

    spark: SparkSession
    root: str
    update: int = 0
    runs: dict[tuple[str, int], str] = field(default_factory=dict)

    def read(self, table: str, schema: T.StructType, buckets: Iterable[int] | None = None) -> DataFrame:
        """The rows of a table, or of some of its buckets, with their ``bucket``."""
        wanted = None if buckets is None else set(buckets)
        paths = [f"{self.root}/{table}/run={run}/bucket={b}" for (t, b), run in sorted(self.runs.items())
                 if t == table and (wanted is None or b in wanted)]
        schema = T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}/").parquet(*paths).select(*schema.fieldNames())

    def write(self, rows: DataFrame, table: str, run: str) -> str:
        """Stores rows with their ``bucket`` under ``run``; they count once ``commit`` lists them."""
        path = f"{self.root}/{table}/run={run}"
        rows.repartition("bucket").write.mode("errorifexists").partitionBy("bucket").parquet(path)
        return path

    def commit(self, run: str, changed: dict[str, tuple[list[int], list[int]]]) -> Tables:
        """Lists the buckets of an update: for each table those that changed, and those of them that still hold rows."""
        runs = {k: r for k, r in self.runs.items() if k[1] not in changed.get(k[0], ((), ()))[0]}
        runs |= {(table, b): run for table, (_, filled) in changed.items() for b in filled}
        rows = [(table, b, r) for (table, b), r in runs.items()] or [("", -1, run)]  # an empty list would leave no trace
        listing = self.spark.createDataFrame(rows, "table string, bucket int, run string").coalesce(1)
        listing.write.mode("errorifexists").parquet(f"{self.root}/updates/update={self.update + 1}")
        return Tables(self.spark, self.root, self.update + 1, runs)


def open_tables(spark: SparkSession, root: str) -> Tables:
    """The tables in ``root`` as the last finished update left them."""
    lists = read_parquet_if_present(spark, f"{root}/updates", T.StructType.fromDDL(_LIST))
    last = None if lists is None else lists.agg(F.max("update")).first()[0]
    if last is None:
        return Tables(spark, root)
    rows = lists.where(F.col("update") == last).collect()  # one for each bucket
    return Tables(spark, root, last, {(r.table, r.bucket): r.run for r in rows if r.bucket >= 0})
