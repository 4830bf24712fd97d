"""Exact top-k search by inner product, as a Voronoi join.

Some rows serve as pivots.  Every vector belongs to the cell of its nearest
pivot, and a cell is summed up by the largest distance from its pivot.  The
scores of a query with the pivots give a score that its k best reach at least;
no vector of a cell can score above the pivot's score plus the query's length
times the cell's radius.  A query is therefore sent only to cells that may hold
one of its k best, solved there by matrix products, and the partial results are
merged.  Large cells are dealt out in blocks.

Vectors are compared as integers, floor(256 * x).  Defined results: vectors that
are null or hold null or non-finite components take no part; a shorter vector
counts as filled up with zeros; rows that repeat an id are compared one by one,
but never with a query of that id; ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.common import stored

PIVOTS = 256
BLOCK_ROWS = 4_096


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row of ``width`` numbers for each list."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; in floating point, which is faster, where that is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2**53 else a @ b.T


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` rows with the highest scores for each query."""
    whole = F.transform(vector, lambda x: F.floor(256 * x.cast("double")))
    sound = F.col(vector).isNotNull() & F.col(vec_id).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(vectors.where(sound).select(
        F.col(vec_id).alias("id"), whole.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asked")), "search_vectors")
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0
    picked = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    pivots = np.array([[*r.v, *[0] * (width - len(r.v))] for r in picked], np.int64).reshape(len(picked), width)
    pivot_ids = np.array([r.id for r in picked], np.int64)

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column("v"), width).astype(float)
            squares = (v ** 2).sum(1)[:, None] + (pivots.astype(float) ** 2).sum(1) - 2 * v @ pivots.T.astype(float)
            cell = squares.argmin(1) if len(pivots) else np.zeros(0, int)
            away = np.sqrt(np.maximum(squares[np.arange(len(v)), cell], 0))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("v"), pa.array(cell, pa.int32()), pa.array(away)],
                                             ["id", "v", "cell", "away"])

    celled = stored(rows.select("id", "v").mapInArrow(to_cells, "id long, v array<long>, cell int, away double"), "search_cells")
    cells = {r.cell: r for r in celled.groupBy("cell").agg(F.max("away").alias("radius"), F.count("*").alias("n")).collect()}
    radius = np.array([cells[c].radius if c in cells else -1.0 for c in range(len(pivots))])
    blocks = [-(-cells[c].n // BLOCK_ROWS) if c in cells else 0 for c in range(len(pivots))]

    def to_visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query with each block of the cells that may hold one of its best."""
        for batch in batches:
            v, ids = _matrix(batch.column("v"), width), batch.column("id").to_numpy()
            scores = _scores(v, pivots).astype(float)
            others = np.where(ids[:, None] == pivot_ids, -np.inf, scores)
            reached = np.sort(others, 1)[:, -k] if others.shape[1] >= k else np.full(len(v), -np.inf)
            bound = scores + np.sqrt((v.astype(float) ** 2).sum(1))[:, None] * radius
            query, cell = np.nonzero((bound * (1 + 1e-9) + 1 >= reached[:, None]) & (radius >= 0))
            times = np.array(blocks)[cell]
            query, cell = np.repeat(query, times), np.repeat(cell, times)
            block = np.arange(len(cell)) - np.repeat(np.cumsum(times) - times, times)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell, pa.int32()), pa.array(block, pa.int32()), pa.array(ids[query]), batch.column("v").take(pa.array(query))],
                ["cell", "block", "id", "v"])

    def solve(data: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if len(data) and len(queries):
            order = np.argsort(data.column("id").to_numpy(), kind="stable")
            ids, asked = data.column("id").to_numpy()[order], queries.column("id").to_numpy()
            v, q = _matrix(data.column("v"), width)[order], _matrix(queries.column("v"), width)
            for at in range(0, len(q), 512):
                scores = _scores(q[at:at + 512], v)
                own = asked[at:at + 512, None] == ids
                lowest = np.iinfo(np.int64).min
                scores[own] = lowest
                best = np.argsort(-scores, 1, kind="stable")[:, :k] if len(ids) <= 4 * k else _best(scores, k)
                found = np.take_along_axis(scores, best, 1)
                row, column = np.nonzero(found > lowest)
                out.append(pa.table({"query_id": asked[at + row], "vec_id": ids[best[row, column]], "score": found[row, column]}))
        return pa.concat_tables(out) if out else pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})

    queries = rows.where("asked").select("id", "v").distinct().mapInArrow(to_visit, "cell int, block int, id long, v array<long>")
    several = F.get(F.array(*(F.lit(b) for b in blocks or [1])), F.col("cell"))
    data = celled.select("cell", F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), several).cast("int").alias("block"), "id", "v")
    partial = data.groupBy("cell", "block").cogroup(queries.groupBy("cell", "block")).applyInArrow(
        solve, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return partial.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k highest scores of each row, ties to the left."""
    least = np.partition(scores, -k, 1)[:, -k, None]
    # all above the k-th score, then as many of its ties as are needed, from the left
    above, tied = scores > least, scores == least
    chosen = above | (tied & (np.cumsum(tied, 1) <= k - above.sum(1, keepdims=True)))
    columns = np.nonzero(chosen)[1].reshape(len(scores), k)
    return columns
