"""Exact nearest neighbours of a query set, by a block matrix join.

Queries and candidates are cut into blocks, and every pair of blocks is one tile.  Within
a tile all distances are estimated from vectors rounded to 8-bit integers.  The rounding
errors are known, so each estimate has an upper and a lower bound.  A candidate whose
lower bound exceeds the k-th smallest upper bound can't be among the k nearest; the
distances of the others are computed again from the original vectors in double precision.
A heap keeps each query's k nearest of a tile, and Spark's top-k merges the tiles.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.shared import stored
from sluice.sources.tables import read_table

#: Vectors of a tile's two sides.  Each side is sent once for every block of the other.
QUERY_BLOCK = 16384
CANDIDATE_BLOCK = 16384
#: Queries and candidates whose estimates are held at once.
STRIP = 1024
#: Room for rounding in the bounds' own arithmetic, relative to the vectors' lengths.
SLACK = 1e-5


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has only finite components and isn't zero; repeated rows count once."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    nonzero = F.exists("vector", lambda x: x != 0)
    return vectors.where(F.col("id").isNotNull() & F.coalesce(finite & nonzero, F.lit(False))).dropDuplicates()


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as the rows of a double matrix."""
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks]).reshape(
        len(column), -1
    ).astype(np.float64)


def _rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers (held as floats, whose products are exact), each row's scale and its error's length."""
    scale = np.abs(x).max(axis=1) / 127
    scale = np.maximum(scale, np.finfo(np.float64).tiny)
    whole = np.rint(x / scale[:, None])
    return whole.astype(np.float32), scale, np.linalg.norm(x - whole * scale[:, None], axis=1)


def nearest_in_tile(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> list[list[tuple[float, int]]]:
    """For each query its k nearest of ``vectors`` as (distance, id), nearest first."""
    q8, q_scale, q_error = _rounded(queries)
    q_length = np.linalg.norm(queries, axis=1)
    best: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    for start in range(0, len(ids), STRIP):
        own_ids, x = ids[start : start + STRIP], vectors[start : start + STRIP]
        x8, x_scale, x_error = _rounded(x)
        x_length = np.linalg.norm(x, axis=1)
        product = (q8 @ x8.T) * q_scale[:, None] * x_scale
        error = q_length[:, None] * x_error + q_error[:, None] * (x_length + x_error)
        squares = q_length[:, None] ** 2 + x_length**2
        middle, error = squares - 2 * product, 2 * error + SLACK * squares
        other = own_ids != query_ids[:, None]
        upper = np.where(other, middle + error, np.inf)
        limit = np.partition(upper, k - 1, axis=1)[:, k - 1] if len(own_ids) > k else np.full(len(query_ids), np.inf)
        worst = np.array([b[-1][0] ** 2 * (1 + SLACK) if len(b) == k else np.inf for b in best])
        near = other & (middle - error <= np.minimum(limit, worst)[:, None])
        for i in np.flatnonzero(near.any(axis=1)):
            at = np.flatnonzero(near[i])
            exact = np.sqrt(((x[at] - queries[i]) ** 2).sum(axis=1))
            best[i] = heapq.nsmallest(k, [*best[i], *zip(exact.tolist(), own_ids[at].tolist(), strict=True)])
    return best


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest ``vectors`` of each query by Euclidean distance.

    Both tables have id and vector; other columns are ignored.  Returns query_id, rank
    (from 1), id and distance; ties go to the smaller id, and a query never finds its own
    id.  Null or zero vectors and those with null or non-finite components take no part,
    on either side; vectors of different lengths aren't compared.  A query without
    candidates has no row.
    """
    found = stored(usable(vectors.select("id", "vector")), "vectors")
    asked = stored(usable(queries.select("id", "vector")), "query-vectors")
    columns, rows = max(1, -(-found.count() // CANDIDATE_BLOCK)), max(1, -(-asked.count() // QUERY_BLOCK))

    def tiles(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        own_block = F.pmod(F.monotonically_increasing_id(), F.lit(own_blocks)).cast("int")
        return df.select("id", "vector", F.size("vector").alias("length"), own_block.alias(own)).withColumn(other, every)

    def tile(asked: pa.Table, found: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if asked.num_rows and found.num_rows:
            ids, found_ids = (t["id"].to_numpy() for t in (asked, found))
            queries, vectors = _matrix(asked["vector"]), _matrix(found["vector"])
            for start in range(0, len(ids), STRIP):
                strip = slice(start, start + STRIP)
                best = nearest_in_tile(ids[strip], queries[strip], found_ids, vectors, k)
                out += [(q, i, d) for q, near in zip(ids[strip].tolist(), best, strict=True) for d, i in near]
        query, near, distance = zip(*out, strict=True) if out else ((), (), ())
        return pa.table(
            {"query_id": pa.array(query, pa.int64()), "id": pa.array(near, pa.int64()), "distance": pa.array(distance, pa.float64())}
        )

    key = ["length", "row", "column"]
    left = tiles(asked, "row", rows, "column", columns).groupBy(*key)
    right = tiles(found, "column", columns, "row", rows).groupBy(*key)
    partial = left.cogroup(right).applyInArrow(tile, "query_id long, id long, distance double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return partial.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one (ids divisible by 100)."""
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest(vectors.where("id % 100 = 0"), vectors, k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))
