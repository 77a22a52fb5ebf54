"""Reading delivered extract files stored as lines.

Extracts arrive as ``;``-separated text files whose first line is a header naming the 12
fields; the field order differs between files, so every data line is bound to the header
of its own file by name.  Lines are stored one per row (``line_id, file_name, line_no,
text``), which lets Spark split even a single huge file across many tasks.

The header table has one row per file.  It is stored once, so Spark knows its size and
broadcasts it if it is small, and the lines themselves are not shuffled; a large one becomes
a shuffle join, in which AQE splits the partition of a file that holds a large share of all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions.extract_text import clean_field, parse_field, strip_one_cr
from salescope.schema import EXTRACT_HEADER, STAGED_TYPES
from salescope.session import run_dir

FIELD_COUNT = len(EXTRACT_HEADER)
#: Staging columns in the order of ``perm`` and ``texts``.
EXTRACT_COLUMNS = tuple(column for _, column in EXTRACT_HEADER)


def text_of(column: str) -> Column:
    """The trimmed, missing-as-null text of a staging column, from ``texts``."""
    return F.get("texts", F.lit(EXTRACT_COLUMNS.index(column)))


def header_lines(raw: DataFrame) -> DataFrame:
    """``(file_name, header, perm, header_ok)`` for each file present in ``raw``.

    ``perm`` holds, for each staging column in order, the 0-based position of its field in
    that file (-1 when the header does not name it); ``header_ok`` is true when all 12
    are named.  Computing this once per file keeps the per-line work to indexing.
    """
    heads = (raw.where(F.col("line_no") == 1)
             .select("file_name", F.split(strip_one_cr(F.col("text")), ";", -1).alias("header")))
    perm = F.array(*[(F.array_position("header", name) - 1).cast("int") for name, _ in EXTRACT_HEADER])
    return (heads.withColumn("perm", perm)
            .withColumn("header_ok", ~F.exists("perm", lambda p: p < 0)))


def stored_headers(raw: DataFrame) -> DataFrame:
    """:func:`header_lines` of ``raw``, written to the shared work folder and read back."""
    path = run_dir(raw.sparkSession, "extract_headers")
    header_lines(raw).write.parquet(path)
    return raw.sparkSession.read.parquet(path)


def extract_lines(raw: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Data lines with their file's header: every line except line 1 of its file and
    lines that are empty after dropping one trailing carriage return.

    ``headers`` (from :func:`header_lines`) defaults to the header lines found in ``raw``;
    a stream passes the headers of every file seen so far.
    Columns: ``line_id, file_name, line_no, line, fields, perm, header_ok``.
    """
    lines = raw.select("line_id", "file_name", "line_no", strip_one_cr(F.col("text")).alias("line"))
    if headers is None:
        headers = stored_headers(raw)
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    return (data.join(headers.select("file_name", "perm", "header_ok"), "file_name", "left")
            .withColumn("fields", F.split("line", ";", -1)))


def bound_texts(lines: DataFrame) -> DataFrame:
    """Add ``texts``: the cleaned field of each of :data:`EXTRACT_COLUMNS`, bound by header name.

    ``bound`` is true when the line has exactly 12 fields and its header names all 12;
    otherwise ``texts`` is null.
    """
    bound = F.coalesce(F.col("header_ok"), F.lit(False)) & (F.size("fields") == FIELD_COUNT)
    texts = F.transform("perm", lambda place: clean_field(F.get(F.col("fields"), place)))
    return lines.withColumn("bound", bound).withColumn("texts", F.when(F.col("bound"), texts))


def lines_with_customer(raw: DataFrame, name: str) -> DataFrame:
    """All lines of ``raw`` as they are, with the customer id that a data line carries as column ``name``.

    The id stands where the header of the line's file has it, however many fields the line has.
    Headers, blank lines and lines without a readable id have null.
    """
    place = EXTRACT_COLUMNS.index("customer_id")
    heads = stored_headers(raw).select(F.col("file_name").alias("_file"), F.col("perm")[place].alias("_at"))
    field = F.get(F.split(strip_one_cr(F.col("text")), ";", -1), F.col("_at"))
    owner = F.when(F.col("line_no") > 1, parse_field(clean_field(field), STAGED_TYPES["customer_id"]))
    return raw.join(heads, raw["file_name"] == heads["_file"], "left").select(*[raw[c] for c in raw.columns], owner.alias(name))


def read_extract_files(spark: SparkSession, path: str) -> DataFrame:
    """Delivered extract text files as lines: ``line_id, file_name, line_no, text``.

    Files are read as text split on ``\\n`` only, so a carriage return stays at the end of
    its line (and is dropped later, as for stored lines).  A large file is read in many
    blocks by many tasks; each line's number is its place within its block plus the
    number of lines in the file's earlier blocks, taken from a small table with one row
    per block.  ``file_name`` is the file's base name; ``line_id`` numbers all lines in
    file-path order.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("value").alias("text"),
                     F.col("_metadata.file_path").alias("_path"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_mid")))
    blocks = lines.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_lines"),
                                                  F.min("_mid").alias("_first_mid"))
    # One row per file block: a small table, numbered in one partition on purpose.
    ordered = Window.orderBy("_path", "_block")
    offsets = blocks.select(
        "_path", "_block", "_first_mid",
        (F.sum("_lines").over(Window.partitionBy("_path").orderBy("_block")) - F.col("_lines")).alias("_before"),
        (F.sum("_lines").over(ordered) - F.col("_lines")).alias("_global_before"))
    numbered = lines.join(F.broadcast(offsets), ["_path", "_block"])
    within = F.col("_mid") - F.col("_first_mid")
    return numbered.select(
        (F.col("_global_before") + within + 1).alias("line_id"),
        F.col("_path").alias("file_name"),
        (F.col("_before") + within + 1).cast("int").alias("line_no"),
        "text")
