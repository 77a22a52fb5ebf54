"""Exact nearest vectors by inner product with vector-approximation files.

Vectors are stored in blocks, each with a one-byte cell per component.  A query first scans
the cells alone, which bound its score with every vector from both sides.  It then reads exact
vectors from the highest upper bound down and stops when no unread one can still be among
the best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.sources.tables import read_table

BLOCK = 4096
#: Queries sent to all tasks at once: at most about 16 MB for vectors of 64 components.
QUERIES_AT_ONCE = 32_768
_CELLS = 256
_READ_AT_ONCE = 64


def _blocks(vectors: DataFrame) -> DataFrame:
    """Blocks of ``vectors (vec_id, v)``: ids, exact vectors, cells, and each component's lowest value and cell width."""

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                sizes = part.column(1).value_lengths().to_numpy()
                for size in np.unique(sizes):
                    own = pa.array(np.flatnonzero(sizes == size))
                    exact = part.column(1).take(own).flatten().to_numpy().reshape(len(own), size)
                    low = exact.min(axis=0)
                    width = (exact.max(axis=0).astype(float) - low) // _CELLS + 1
                    cells = ((exact - low.astype(float)) // width).astype(np.uint8)
                    parts = (part.column(0).take(own).to_numpy(), exact, cells, low.astype(float), width)
                    yield pa.RecordBatch.from_arrays([pa.array([int(size)]), *(pa.array([p.tobytes()]) for p in parts)],
                                                     ["size", "ids", "exact", "cells", "low", "width"])

    return vectors.mapInArrow(store, "size bigint, ids binary, exact binary, cells binary, low binary, width binary")


def best_in_block(query: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], ids: np.ndarray, exact: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best of a block, given lower and upper bounds of all scores."""
    lower, upper = bounds
    open_rows = np.flatnonzero(upper >= np.partition(lower, len(lower) - k)[len(lower) - k]) if len(lower) > k else np.arange(len(lower))
    order = open_rows[np.argsort(-upper[open_rows], kind="stable")]
    scores = np.zeros(0, np.int64)
    for at in range(0, len(order), _READ_AT_ONCE):
        if len(scores) >= k and np.partition(scores, len(scores) - k)[len(scores) - k] > upper[order[at]]:
            break
        scores = np.append(scores, exact[order[at:at + _READ_AT_ONCE]] @ query)
    read = order[:len(scores)]
    best = np.lexsort((ids[read], -scores))[:k]
    return ids[read[best]], scores[best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors but the one of its own id.

    Both tables are ``(vec_id, v)`` with integer vectors whose products fit 64 bits; a vector
    is compared with those of its own length.  Returns ``(query_id, rank, vec_id, score)``,
    ranks from 1, equal scores in order of ``vec_id``.  Every row is a candidate, so a repeated vector
    takes a rank for each of its rows; a query whose id repeats is asked once, with the least of its
    vectors.  Rows without a vector take no part.  Queries go to all tasks in batches of
    bounded size, and each batch reads the vectors once, without moving them.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                size = row["size"]
                load = lambda name, kind: np.frombuffer(row[name], kind)
                ids, exact = load("ids", np.int64), load("exact", np.int64).reshape(-1, size)
                low, width = load("low", float), load("width", float)
                cells = low + load("cells", np.uint8).reshape(-1, size) * width
                asked, wanted = load("q_ids", np.int64), load("q_exact", np.int64).reshape(-1, size)
                found = []
                for at in range(0, len(asked), 256):
                    some = wanted[at:at + 256].astype(float)
                    base = some @ cells.T
                    slack = 1e-9 * (np.abs(some) @ np.abs(cells).T + 1)  # far above the rounding of either product
                    lower = base + (np.minimum(some, 0) @ width)[:, None] - slack
                    upper = base + (np.maximum(some, 0) @ width)[:, None] + slack
                    for i, query_id in enumerate(asked[at:at + 256]):
                        other = ids != query_id
                        near, scores = best_in_block(wanted[at + i], (lower[i][other], upper[i][other]), ids[other],
                                                     exact[other] if not other.all() else exact, k)
                        found.append((np.full(len(near), query_id), near, scores))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                                 ["query_id", "vec_id", "score"])

    vectors = vectors.select("vec_id", "v").where("vec_id IS NOT NULL AND v IS NOT NULL")
    queries = queries.where("vec_id IS NOT NULL AND v IS NOT NULL").groupBy("vec_id").agg(F.min("v").alias("v"))
    stored, count = _blocks(vectors), queries.count()
    batches, hits = max(1, math.ceil(count / QUERIES_AT_ONCE)), None
    for number in range(batches):
        some = _blocks(queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(batches)) == number).repartition(1)).select(
            F.col("size").alias("q_size"), F.col("ids").alias("q_ids"), F.col("exact").alias("q_exact"))
        met = stored.join(F.broadcast(some), stored["size"] == some["q_size"]).mapInArrow(
            search, "query_id bigint, vec_id bigint, score bigint")
        hits = met if hits is None else hits.union(met)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str, every: int = 100, k: int = 10, scale: int = 1024) -> DataFrame:
    """The nearest embeddings of every hundredth one, on components scaled to integers."""
    usable = "NOT coalesce(exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity')), true)"
    vectors = read_table(spark, folder, "embeddings").where(usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))
    return top_k(vectors, vectors.where(F.col("vec_id") % every == 0), k)
