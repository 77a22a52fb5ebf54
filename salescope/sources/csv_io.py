"""Comma-separated text exports of staging rows, and their strict re-import.

The export is a folder of part files, each with a header line naming the 12 columns,
ISO dates, decimals with all their scale digits and empty fields for nulls.  Each export
goes to a new version folder of its table and is then published, so a newer export
replaces an older one for readers without anything being deleted.

The import binds columns by header name, never by position: the header must name
exactly the expected columns, every part file must carry the same header, and every
value is cast strictly, so a value that does not fit its column fails the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.schema import STAGED_COLUMNS, STAGED_SCHEMA
from salescope.sources import snapshot


class HeaderMismatch(ValueError):
    """A file's header does not name exactly the expected columns."""


def write_csv_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new published comma-separated version under ``root``."""
    version = snapshot.new_snapshot(root)
    (df.write.mode("errorifexists")
     .option("header", True).option("dateFormat", "yyyy-MM-dd")
     .option("nullValue", "").option("emptyValue", "")
     .csv(f"{version}/data"))
    snapshot.publish(df.sparkSession, root, version)
    return f"{version}/data"


def current_csv(spark: SparkSession, root: str) -> str | None:
    current = snapshot.current_snapshot(spark, root)
    return f"{current}/data" if current else None


def read_staged_csv(spark: SparkSession, path: str, schema: T.StructType = STAGED_SCHEMA) -> DataFrame:
    """Read comma-separated staging rows with header into ``schema``, binding by name.

    The column names come from the header (Spark reads one line for that); the rows are
    then read as text with ``enforceSchema`` off, which makes Spark check the header of
    every part file against those names and fail on any file that differs.  Raises
    :class:`HeaderMismatch` when the header does not name exactly the schema's columns.
    A value that does not fit its column exactly, such as a third decimal where the
    column has two, fails the job that reads the rows.
    """
    expected = [f.name for f in schema.fields]
    header = spark.read.option("header", True).option("inferSchema", False).csv(path).columns
    if sorted(header) != sorted(expected):
        raise HeaderMismatch(f"header {header} does not name the columns {expected}")
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    rows = (spark.read.schema(text_schema).option("header", True).option("enforceSchema", False)
            .option("mode", "FAILFAST").csv(path))
    return rows.select(*[_strictly(f.name, f.dataType) for f in schema.fields])


def _strictly(column: str, data_type: T.DataType) -> Column:
    """``column`` as ``data_type``; text that is not exactly such a value fails the job."""
    text = F.col(column)
    if isinstance(data_type, T.DecimalType):
        form = rf"^-?[0-9]+(\.[0-9]{{1,{data_type.scale}}})?\z" if data_type.scale else r"^-?[0-9]+\z"
    elif isinstance(data_type, T.DateType):
        form = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    else:
        form = r"^-?[0-9]+\z"
    value = F.when(text.rlike(form), text.try_cast(data_type))
    wrong = F.concat(F.lit(f"{column} is not {data_type.simpleString()}: "), text)
    return F.when(text.isNull() | value.isNotNull(), value).otherwise(F.raise_error(wrong).cast(data_type)).alias(column)


def write_clean_csv_of(staged: DataFrame, root: str) -> str:
    return write_csv_version(staged.select(*STAGED_COLUMNS), root)
