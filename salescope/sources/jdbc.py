"""Parallel reads of a relational table or query result over JDBC.

The read is split into ``num_partitions`` ranges of a numeric key, one query per range,
so that every executor pulls its own slice.  When the bounds are not given they are
fetched first with one pushed-down ``min``/``max`` query, so the whole table never
passes through one connection or the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict | None = None) -> tuple:
    """``(lower, upper)`` of ``key`` in ``table``, computed by the database."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).collect()[0]
    return row[0], row[1]


def read_jdbc_table(spark: SparkSession, url: str, table: str, key: str, num_partitions: int = 8,
                    lower: int | None = None, upper: int | None = None,
                    properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` (a table name or ``(query) alias``) in ``num_partitions`` key ranges.

    Rows outside ``[lower, upper]`` are still read (by the first and last slice), so no
    row is lost whatever the bounds; every row is read exactly once.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if lower is None or upper is None:
        lo, hi = key_bounds(spark, url, table, key, props)
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    if lower is None or upper is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(lower), upperBound=int(upper) + 1,
                           numPartitions=max(1, num_partitions), properties=props)
