"""Exact top-k search: the vectors with the highest integer inner products.

An inner product is the sum of the products over ``SLICES`` slices of the
dimensions, so the search can go by uniform thresholds, in three phases:

1. Every block of rows lists, for each query and slice, the rows with the
   highest scores in that slice, and gives their whole scores. The k-th best
   of all lists is a safe cutoff: at least k rows reach it.
2. Each query carries its cutoff to all blocks. A row whose score reaches the
   cutoff reaches its even share of it in one slice at least, so the rows that
   do in any slice are sufficient.
3. Their remaining slices are resolved, and the exact scores ranked.

Rows and queries meet in blocks of bounded size, spread over all tasks. A block
returns k rows for a query at most, also where thousands of vectors are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 4
ROWS_IN_BLOCK = 4096
QUERIES_IN_BLOCK = 1024

#: Queries that are scored against a block at once.
STEP = 128

FOUND = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.

    Leaves out vectors that are null or hold a null or a number that is not finite.
    """
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col(vector_column).isNotNull() & finite).select(
        F.col(id_column).cast("long").alias("vec_id"), whole.alias("vector"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each vector; shorter ones end in zeros."""
    rows = column.combine_chunks()
    sizes = rows.value_lengths().to_numpy(zero_copy_only=False)
    values = rows.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(rows), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _distinct(table: pa.Table) -> pa.Table:
    """One row for each identifier."""
    _, first = np.unique(table.column("vec_id").to_numpy(), return_index=True)
    return table.take(pa.array(first))


def _scores(queries: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """The inner products over each slice of the dimensions."""
    width = queries.shape[1]
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(1, width)
    kind = np.float64 if largest < 2**52 else np.int64  # floats are exact up to there, and faster
    cuts = np.linspace(0, width, SLICES + 1).astype(int)
    return [(queries[:, a:b].astype(kind) @ rows[:, a:b].T.astype(kind)).astype(np.int64) for a, b in zip(cuts, cuts[1:])]


def _search(k: int, queries: pa.Table, rows: pa.Table) -> Iterator[pa.Table]:
    """The best rows of a block for each query of a block.

    With a ``cutoff``, rows that reach it; without, the rows on the slices' lists.
    """
    if not len(queries) or not len(rows):
        return
    queries, rows = _distinct(queries), _distinct(rows)
    sizes = [t.column("vector").combine_chunks().value_lengths().to_numpy(zero_copy_only=False) for t in (queries, rows)]
    width = int(max(s.max(initial=0) for s in sizes))
    q, r = _matrix(queries.column("vector"), width), _matrix(rows.column("vector"), width)
    q_ids, r_ids = queries.column("vec_id").to_numpy(), rows.column("vec_id").to_numpy()
    cutoffs = queries.column("cutoff").to_numpy() if "cutoff" in queries.column_names else None
    found = []
    for at in range(0, len(q), STEP):
        slices = _scores(q[at:at + STEP], r)
        own = q_ids[at:at + STEP, None] == r_ids
        listed = np.zeros(own.shape, bool)
        for part in slices:
            if cutoffs is None:
                best = np.argpartition(np.where(own, np.iinfo(np.int64).min, part), -min(k, len(r)), axis=1)
                np.put_along_axis(listed, best[:, -min(k, len(r)):], True, axis=1)
            else:
                listed |= part >= -(-cutoffs[at:at + STEP, None] // SLICES)
        i, j = np.nonzero(listed & ~own)
        score = np.sum([part[i, j] for part in slices], axis=0, dtype=np.int64)
        if cutoffs is not None:
            enough = score >= cutoffs[at + i]
            i, j, score = i[enough], j[enough], score[enough]
        order = np.lexsort((r_ids[j], -score, i))
        i, j, score = i[order], j[order], score[order]
        first = np.searchsorted(i, i)
        top = np.arange(len(i)) - first < k
        found.append((q_ids[at + i[top]], r_ids[j[top]], score[top]))
    yield pa.table([np.concatenate(c) for c in zip(*found)], names=["query_id", "vec_id", "score"])


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024,
          id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each query, the ``k`` other vectors with the highest inner products.

    Returns ``query_id, rank, vec_id, score``; of equal scores the smaller
    identifier comes first. Products are of components times ``scale``, rounded
    down. Vectors with nulls or without finite values take no part, a shorter
    vector counts as ending in zeros, and rows that repeat an identifier count
    once. Without rows or queries the result is empty.
    """
    rows = integer_vectors(vectors, id_column, vector_column, scale)
    asked = integer_vectors(queries, id_column, vector_column, scale)
    row_blocks = 1 + vectors.count() // ROWS_IN_BLOCK
    query_blocks = 1 + queries.count() // QUERIES_IN_BLOCK

    def each(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    block = ["row_block", "query_block"]
    rows = rows.withColumn("row_block", F.pmod(F.xxhash64("vec_id"), F.lit(row_blocks)).cast("int"))
    rows = rows.withColumn("query_block", each(query_blocks)).groupBy(*block)

    def meet(asked: DataFrame) -> DataFrame:
        asked = asked.withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int"))
        asked = asked.withColumn("row_block", each(row_blocks)).groupBy(*block)
        return asked.cogroup(rows).applyInArrow(
            lambda q, r: pa.concat_tables(_search(k, q, r)) if len(q) and len(r) else EMPTY, FOUND)

    cutoffs = _ranked(meet(asked), k).where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    with_cutoff = asked.join(cutoffs, "vec_id", "left").fillna({"cutoff": -(2**62)})
    return _ranked(meet(with_cutoff), k).select("query_id", "rank", "vec_id", "score")


EMPTY = pa.table([pa.array([], pa.int64())] * 3, names=["query_id", "vec_id", "score"])
