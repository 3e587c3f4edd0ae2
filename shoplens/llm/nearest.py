"""Approximate nearest neighbours by counting collisions of random projections.

A block of vectors is sorted once along each of many random directions, and every
sorted array is cut into equal pieces.  For a query, a window centred on its own
projection is laid over each array; a vector collides with the query where the
window holds it.  The closer a vector, the more windows hold it, so only vectors
with enough collisions are verified by their exact inner product.

The windows start narrow.  The best vectors verified so far bound the distance of
the last neighbour that is wanted, and the windows are widened in proportion to
this bound (the arrays are never built again), until a vector at that distance
would reach the threshold almost surely.

The largest inner product is turned into the smallest distance by one more
component, which brings all vectors to the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.common import parts, saved

DIRECTIONS = 128
# A window reaches this many times the distance to either side, which holds a
# vector at that distance in 87% of the directions; 106 of 128 are then reached
# by about nine vectors in ten at the very edge, and by nearly all closer ones.
REACH = 1.5
COLLISIONS = 106
PIECES = 256
VECTORS_AT_ONCE = 16_384
NUMBERS_AT_ONCE = 2_000_000  # components of all queries sent to the tasks at once, 16 MB
FIRST, SECOND = 100, 500     # vectors verified to bound the distance in a first block


class Block:
    """Vectors of equal length with their places along random directions."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float,
                 directions: np.ndarray):
        self.ids, self.vectors, self.longest = ids, vectors, longest
        n = len(ids)
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
        projected = directions @ np.column_stack([vectors, rest]).T
        order = np.argsort(projected, axis=1)
        pieces = (np.arange(n) * PIECES // n).astype(np.uint8)
        self.place = np.empty(projected.shape, np.uint8)
        np.put_along_axis(self.place, order, pieces[None, :], 1)
        # The lowest projection in each piece but the first.
        first = np.minimum((np.arange(1, PIECES) * n + PIECES - 1) // PIECES, n - 1)
        self.edges = np.take_along_axis(projected, order[:, first], 1)

    def collisions(self, centre: np.ndarray, reach: float) -> np.ndarray:
        """In how many directions each vector lies within ``reach`` of ``centre``."""
        low = (self.edges < (centre - reach)[:, None]).sum(1).astype(np.uint8)
        high = (self.edges <= (centre + reach)[:, None]).sum(1).astype(np.uint8)
        return (self.place - low[:, None] <= (high - low)[:, None]).sum(0, dtype=np.uint8)

    def reach(self, query: np.ndarray, score: float) -> float:
        """Half the width of windows for vectors with an inner product of ``score``
        or more; the query is taken as long as the longest vector."""
        cosine = score / (np.linalg.norm(query) * self.longest)
        return self.longest * (REACH * np.sqrt(max(2 - 2 * cosine, 0)) + 1e-4)

    def nearest(self, query_id: int, query: np.ndarray, centre: np.ndarray, k: int,
                best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (ids, scores) of earlier blocks, improved by this block's vectors."""
        ids, scores = best
        bound = scores[-1] if len(ids) == k else -np.inf
        close = np.empty(0, np.int64)
        if np.isinf(bound) and len(self.ids) > max(SECOND, k + 1):
            reach = self.longest
            for few in (max(FIRST, k + 1), max(SECOND, k + 1)):
                found = self.collisions(centre, reach)
                likely = np.argpartition(found, len(found) - few)[-few:]
                close = np.union1d(close, likely)
                # One more than wanted, as the query may be among them.
                bound = np.sort(self.vectors[close] @ query)[-k - 1]
                reach = self.reach(query, bound)
        if np.isinf(bound):
            close = np.arange(len(self.ids))
        else:
            found = self.collisions(centre, self.reach(query, bound))
            close = np.union1d(close, np.flatnonzero(found >= COLLISIONS))
        exact = self.vectors[close] @ query
        close, exact = close[exact >= bound], exact[exact >= bound]
        other = self.ids[close] != query_id
        ids = np.append(ids, self.ids[close][other])
        scores = np.append(scores, exact[other])
        order = np.lexsort((ids, -scores))[:k]
        return ids[order], scores[order]


def _usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """One vector of doubles for each id: ``(id, v)``."""
    rows = df.select(df[id_col].cast("bigint").alias("id"),
                     df[vector_col].cast("array<double>").alias("v"))
    finite = "forall(v, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    return (rows.where("id is not null").where(finite).where("exists(v, x -> x <> 0)")
                .groupBy("id").agg(F.min("v").alias("v")))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows of a matrix, filled up with zeros."""
    matrix = np.zeros((len(column), width))
    lengths = column.value_lengths().to_numpy()
    matrix[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return matrix


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product found for every query,
    nearest first: ``(query_id, rank, vec_id, score)``.

    A query never finds its own id; ties go to the smaller id.  Vectors that are
    null, all zero or hold null or non-finite components take no part, nor do
    null ids.  Of rows with the same id, the smallest vector counts; a shorter
    vector counts as if zeros followed.  Other columns are ignored.

    All queries meet all vectors, in blocks: some queries at a time are sent to
    every task, which keeps the best ``k`` of its own vectors for each."""
    vectors = saved(_usable(vectors, id_col, vector_col), "vectors")
    queries = saved(_usable(queries, id_col, vector_col), "query-vectors")
    shape = vectors.unionByName(queries).agg(
        F.max(F.size("v")), F.max(F.expr("sqrt(aggregate(v, 0D, (s, x) -> s + x * x))"))).first()
    width, longest = shape[0] or 1, shape[1] or 1.0
    directions = np.random.default_rng(0).standard_normal((DIRECTIONS, width + 1))

    def found_by(table: pa.Table) -> DataFrame:
        column = table["v"].combine_chunks()
        sent = vectors.sparkSession.sparkContext.broadcast(
            (table["id"].to_numpy(), _matrix(column, width)))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, wanted = sent.value
            as_long = wanted * (longest / np.linalg.norm(wanted, axis=1))[:, None]
            centres = as_long @ directions[:, :width].T
            best = [(np.empty(0, np.int64), np.empty(0))] * len(ids)

            def add(rows: list[pa.RecordBatch]) -> None:
                held = pa.Table.from_batches(rows).combine_chunks()
                for start in range(0, held.num_rows, VECTORS_AT_ONCE):
                    some = held.slice(start, VECTORS_AT_ONCE).combine_chunks()
                    block = Block(some["id"].to_numpy(),
                                  _matrix(some["v"].combine_chunks(), width), longest, directions)
                    for i, query_id in enumerate(ids):
                        best[i] = block.nearest(query_id, wanted[i], centres[i], k, best[i])

            rows: list[pa.RecordBatch] = []
            for batch in batches:
                rows.append(batch)
                if sum(b.num_rows for b in rows) >= VECTORS_AT_ONCE:
                    add(rows)
                    rows = []
            if rows:
                add(rows)
            for i, (close, scores) in enumerate(best):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(close), ids[i])), pa.array(close), pa.array(scores)],
                    ["query_id", "vec_id", "score"])

        return vectors.mapInArrow(run, "query_id bigint, vec_id bigint, score double")

    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = None
    for table, _ in parts(queries, ["id"], max(NUMBERS_AT_ONCE // width, 1)):
        ranked = (found_by(table).withColumn("rank", F.row_number().over(nearest))
                                 .where(F.col("rank") <= k))
        # Written at once, so that only one part's queries are held at a time.
        part = saved(ranked.select("query_id", "rank", "vec_id", "score"), "neighbours")
        found = part if found is None else found.unionByName(part)
    return found
