"""Comparing the rows of a group with each other, in blocks of bounded size.

Near-duplicate search deals rows into buckets and compares rows only within a bucket.  One
bucket may hold a large share of all rows, so a bucket above ``block_rows`` is cut into
blocks by a hash of the row, and each pair of blocks becomes a task group of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_in_blocks(rows: DataFrame, key: str, row_id: str,
                      compare: Callable[[dict[str, np.ndarray], np.ndarray], pa.Table],
                      schema: str, needs: str | None = None, block_rows: int = 2048) -> DataFrame:
    """Apply ``compare`` to every pair of blocks of every group of ``key``; see the two steps below."""
    return compare_pairs(block_pairs(rows, key, row_id, needs, block_rows), compare, schema)


def block_pairs(rows: DataFrame, key: str, row_id: str, needs: str | None = None, block_rows: int = 2048) -> DataFrame:
    """Replace ``key`` by ``pair``: each row once for every pair of blocks that its block is in.

    Column ``side`` is 0 and 1 for the two blocks of a pair, and 0 throughout when a block
    meets itself.  ``needs`` names a boolean column of which a group must have a true value to
    be worth comparing.  Groups of one row are left out.
    """
    wanted = F.count("*") > 1
    if needs:
        wanted = wanted & F.bool_or(needs)
    sizes = (rows.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_n"), wanted.alias("_wanted"))
             .where("_wanted").select("_key", F.ceil(F.col("_n") / block_rows).alias("_blocks")))
    # one row for each group: merged, as building it for a broadcast would fill the driver's memory
    return (rows.join(sizes.hint("merge"), rows[key] == sizes["_key"])
            .withColumn("_own", F.pmod(F.xxhash64(row_id), F.col("_blocks")))
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)))
            .withColumn("_low", F.least("_own", "_other")).withColumn("_high", F.greatest("_own", "_other"))
            .withColumn("side", F.when(F.col("_own") == F.col("_low"), 0).otherwise(1))
            .withColumn("pair", F.xxhash64("_key", "_low", "_high"))
            .drop("_key", "_blocks", "_own", "_other", "_low", "_high", key))


def compare_pairs(rows: DataFrame, compare: Callable[[dict[str, np.ndarray], np.ndarray], pa.Table],
                  schema: str) -> DataFrame:
    """Bring the rows of each ``pair`` together and apply ``compare``.

    ``compare`` gets the columns of several whole groups in a row and the start of each group,
    with the end of the last.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, starts in whole_groups(batches, "pair"):
            yield from compare(columns, starts).to_batches()

    return rows.repartition("pair").sortWithinPartitions("pair").mapInArrow(run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray]]:
    """Regroup sorted record batches so that no group of ``key`` is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            held.append(batch.slice(0, cut))
            yield _columns(held, key)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield _columns(held, key)


def _columns(held: list[pa.RecordBatch], key: str) -> tuple[dict[str, np.ndarray], np.ndarray]:
    table = pa.Table.from_batches(held).combine_chunks()
    columns = {name: table.column(name).to_numpy() for name in table.column_names}
    keys = columns[key]
    starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
    return columns, starts


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix, the first member of each row's connected component."""
    roots = np.full(len(linked), -1)
    for first in range(len(linked)):
        if roots[first] < 0:
            frontier = np.array([first])
            while len(frontier):
                roots[frontier] = first
                frontier = np.flatnonzero(linked[frontier].any(axis=0) & (roots < 0))
    return roots


def matching_groups(starts: np.ndarray, close: Callable[[np.ndarray, np.ndarray], np.ndarray],
                    small: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the groups worth a full comparison.

    These are all groups above ``small`` rows and the small ones with a close pair.
    ``close`` tells for the rows of two index arrays which pairs are close.
    """
    sizes = np.diff(starts)
    hit = sizes > small
    group = np.repeat(np.arange(len(sizes)), sizes)
    few = np.flatnonzero(~hit[group])
    for step in range(1, small):
        few = few[few + step < len(group)]
        few = few[group[few] == group[few + step]]
        hit[group[few[close(few, few + step)]]] = True
    return starts[:-1][hit], starts[1:][hit]
