"""Near-duplicate vectors: random-hyperplane hashing, exact cosines, connected components.

The side of a random hyperplane on which a vector lies is one bit of its signature.  Vectors
that agree in a whole signature of one of several tables are compared exactly.  The number of
bits follows the number of vectors, so that buckets stay small, and the number of tables
follows the bits, so that a pair just at the threshold is missed with a fixed small chance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.components import connected_components
from salescope.llm.groups import compare_in_blocks, local_roots, matching_groups
from salescope.session import ensure_checkpoint_dir
from salescope.sources.tables import read_table

THRESHOLD = 0.98
#: Chance of missing a pair exactly at the threshold; closer pairs are missed less often.
MISSED = 1e-4
_SEED = 20


def signature_shape(vectors: int, threshold: float, missed: float = MISSED) -> tuple[int, int]:
    """Bits of a signature and number of tables for so many vectors."""
    bits = min(48, max(6, math.ceil(math.log2(max(vectors, 1) / 8 + 1))))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(missed) / math.log1p(-agree)))


def usable(vector: str) -> str:
    """SQL condition: ``vector`` has a direction, and neither nulls nor non-finite components."""
    return (f"NOT coalesce(exists({vector}, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity')), true) "
            f"AND exists({vector}, x -> x <> 0)")


def _unit(data: np.ndarray) -> np.ndarray:
    """Rows of equal-length binary float64 vectors, scaled to length 1."""
    rows = np.frombuffer(b"".join(data), np.float64).reshape(len(data), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def near_vectors(classes: DataFrame, threshold: float = THRESHOLD, missed: float = MISSED) -> DataFrame:
    """Links among distinct vectors ``classes (rep, label, copies, embedding)`` with equal labels.

    Returns ``(a, b, links)``: rows by ``a`` sum up, in ``links``, the copies of all vectors
    linked to it, each counted once however many tables find it, and ``b`` connects it to
    their components.
    """
    bits, tables = signature_shape(classes.count(), threshold, missed)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                reps, labels, copies = (part.column(i).to_numpy() for i in range(3))
                lists = part.column(3)
                sizes = lists.value_lengths().to_numpy()
                for size in np.unique(sizes):
                    own = np.flatnonzero(sizes == size)
                    vectors = lists.take(pa.array(own)).flatten().to_numpy().astype(np.float64).reshape(len(own), size)
                    if size not in planes:
                        planes[size] = np.random.default_rng([_SEED, size]).standard_normal((size, bits * tables))
                    sides = (vectors / np.abs(vectors).max(axis=1, keepdims=True) @ planes[size] > 0)
                    signs = sides.reshape(len(own), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))
                    data, marks = [v.tobytes() for v in vectors], [s.tobytes() for s in signs]
                    for table in range(tables):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(labels[own]), pa.array(np.full(len(own), size, np.int64)),
                             pa.array(np.full(len(own), table, np.int64)), pa.array(signs[:, table]), pa.array(reps[own]),
                             pa.array(copies[own]), pa.array(data, pa.binary()), pa.array(marks, pa.binary())],
                            ["label", "size", "table", "sign", "rep", "copies", "vector", "signs"])

    def compare(columns: dict[str, np.ndarray], starts: np.ndarray) -> pa.Table:
        reps, copies, side, table = (columns[c] for c in ("rep", "copies", "side", "table"))
        found = []
        for size in np.unique(columns["size"][starts[:-1]]):
            groups = np.flatnonzero(columns["size"][starts[:-1]] == size)
            own = np.concatenate([np.arange(starts[g], starts[g + 1]) for g in groups])
            unit = _unit(columns["vector"][own])
            signs = np.frombuffer(b"".join(columns["signs"][own]), np.int64).reshape(len(own), tables)
            edges = np.concatenate([[0], np.cumsum(np.diff(starts)[groups])])
            close = lambda i, j: np.einsum("ij,ij->i", unit[i], unit[j]) >= threshold - 1e-9
            for first, end in zip(*matching_groups(edges, close)):
                at = own[first:end]
                linked = unit[first:end] @ unit[first:end].T >= threshold
                np.fill_diagonal(linked, False)
                roots = local_roots(linked)
                if side[at].any():  # two blocks meet: pairs within each are counted elsewhere
                    linked &= side[at][:, None] != side[at][None, :]
                for earlier in range(table[at[0]]):
                    mark = signs[first:end, earlier]
                    linked &= mark[:, None] != mark[None, :]
                links = linked @ copies[at]
                told = np.flatnonzero((links > 0) | (roots != np.arange(len(at))))
                found.append((reps[at[told]], reps[at[roots[told]]], links[told]))
        a, b, links = (np.concatenate(x) for x in zip(*found)) if found else ([], [], [])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "links": pa.array(links, pa.int64())})

    dealt = classes.select("rep", F.col("label").cast("bigint"), "copies", "embedding").mapInArrow(
        deal, "label bigint, size bigint, table bigint, sign bigint, rep bigint, copies bigint, vector binary, signs binary")
    dealt = dealt.withColumn("bucket", F.xxhash64("label", "size", "table", "sign"))
    return compare_in_blocks(dealt, "bucket", "rep", compare, "a bigint, b bigint, links bigint", block_rows=1024)


def vector_groups(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors (vec_id, embedding, label)``.

    Two vectors are linked if their labels are equal and their cosine is at least ``threshold``.
    Vectors without a label or a direction, or with nulls or non-finite components, and vectors of different lengths, are never
    linked.  Equal vectors are compared with the others once and count as often as they occur.
    Rows that repeat an id are vectors like any others, each with a row of its own in the result.  Other columns
    are ignored.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    comparable = f"label IS NOT NULL AND {usable('embedding')}"
    valid = vectors.where(comparable).select("vec_id", "label", "embedding")
    classes = valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies")).withColumn(
        "rep", F.monotonically_increasing_id()).checkpoint()
    links = near_vectors(classes, threshold).checkpoint()
    counts = links.groupBy("a").agg(F.sum("links").alias("links"))
    reach = connected_components(links.select("a", "b"))
    least = (reach.join(classes.select("rep", "least"), reach["node"] == classes["rep"]).groupBy(F.col("component").alias("_root"))
             .agg(F.min("least").alias("_component")))
    reach = reach.join(least, reach["component"] == least["_root"]).select("node", "_component")
    named = (classes.join(counts, classes["rep"] == counts["a"], "left").join(reach, classes["rep"] == reach["node"], "left")
             .select(F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"),
                     F.coalesce("_component", "least").alias("_component")))
    linked = valid.join(named, (valid["label"] == named["_label"]) & (valid["embedding"] == named["_embedding"])).select(
        "vec_id", F.col("_links").cast("bigint").alias("n_links"), F.col("_component").alias("component_id"))
    alone = vectors.where(f"NOT ({comparable})").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vector_groups(read_table(spark, folder, "embeddings"))
