"""Join helpers that keep big tables from moving.

Broadcasting a side avoids shuffling the other side at all, but it is only safe for a
side whose size is known to be small.  Spark knows the size of stored tables and broadcasts
small ones without being told.  For sides it cannot judge, :func:`bounded_broadcast` proves
the bound with a cheap ``limit(n + 1).count()`` before adding the hint; beyond the bound the
DataFrame is returned unchanged, so Catalyst plans a shuffle join and AQE can still split
skewed partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest side, in rows and in bytes, broadcast to every executor by the helpers in this package.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20


def fits(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows and ``max_bytes`` bytes.

    The table is looked at afresh on every call, since it may have grown since the last one;
    no more than ``max_rows`` + 1 rows are read.
    """
    texts = [f.name for f in df.schema.fields if f.dataType.typeName() in ("string", "binary")]
    size = F.lit(8 * len(df.columns))
    for name in texts:
        size = size + F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0))
    rows, found = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(size)).first()
    return rows <= max_rows and (found or 0) <= max_bytes


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` is small (see :func:`fits`), else ``df`` itself."""
    return F.broadcast(df) if fits(df, max_rows) else df


def keep_known(df: DataFrame, catalogue: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` exists in ``catalogue`` as it is when the query runs.

    Spark broadcasts a catalogue whose files are small, so the rows of ``df`` do not move.
    """
    return df.join(catalogue.select(column), column, "left_semi")
