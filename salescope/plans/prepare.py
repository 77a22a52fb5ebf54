"""Preparation of delivered extracts into typed staging rows.

* :func:`read_raw_sales` -- data lines bound by header name, as trimmed strings;
* :func:`apply_types`    -- the same lines typed, counting untypable values per line;
* :func:`prepare_sales`  -- the strict job: profile, gate on code domains, write the
  clean table and its profile tables, or fail and write nothing;
* :func:`quarantine_extract` -- the job that keeps going: every line typed, valid rows
  to the clean table, rejected lines with their reasons to a quarantine table.

Jobs write into a new snapshot folder and publish it last (see
:mod:`salescope.sources.snapshot`), so a stopped run never leaves half an output behind
and a rerun produces the same content again.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions import labels as L
from salescope.functions.extract_text import parse_date, parse_field
from salescope.operators import profile
from salescope.operators.partitioning import spread
from salescope.plans.staging import domain_check_of, range_rules
from salescope.schema import CODED_COLUMNS, NUMERIC_COLUMNS, STAGED_COLUMNS, STAGED_SCHEMA, STAGED_TYPES
from salescope.session import job_root
from salescope.sources import snapshot
from salescope.sources.extract import EXTRACT_COLUMNS, bound_texts, extract_lines, stored_headers, text_of
from salescope.sources.tables import read_table

log = logging.getLogger(__name__)

KEY_COLUMNS = ("file_name", "line_no")
#: Tables of delivered lines, in the order of arrival.
DELIVERIES = ("accepted_extract", "raw_extract")


class GateFailed(RuntimeError):
    """The preparation gate found lines that must not be loaded; nothing was written."""

    def __init__(self, report: dict):
        super().__init__(f"extract rejected: {report}")
        self.report = report


def bound_lines(raw: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Data lines with their ``texts`` bound by header name, spread over the cluster.

    Headers come from the input as read; only the data lines are spread."""
    return bound_texts(extract_lines(spread(raw), stored_headers(raw) if headers is None else headers))


def read_raw_sales_of(raw: DataFrame) -> DataFrame:
    b = bound_lines(raw).where(F.col("bound"))
    return b.select(*KEY_COLUMNS, *[
        (parse_date(text_of(c)) if c == "purchase_date" else text_of(c)).alias(c) for c in STAGED_COLUMNS])


def read_raw_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Extract data lines with 12 fields bound by header name, as trimmed strings.

    Missing tokens are null and ``purchase_date`` is parsed (null when not a real date).
    """
    return read_raw_sales_of(read_table(spark, folder, "raw_extract"))


def apply_types_of(raw_rows: DataFrame) -> DataFrame:
    typed = {c: (F.col(c) if c == "purchase_date" else parse_field(F.col(c), STAGED_TYPES[c]))
             for c in STAGED_COLUMNS}
    failed = [F.when(F.col(c).isNotNull() & typed[c].isNull(), 1).otherwise(0)
              for c in STAGED_COLUMNS if c != "purchase_date"]
    untyped = failed[0]
    for f in failed[1:]:
        untyped = untyped + f
    return raw_rows.select(*KEY_COLUMNS, *[typed[c].alias(c) for c in STAGED_COLUMNS],
                           untyped.cast("int").alias("untyped"))


def apply_types(spark: SparkSession, folder: str) -> DataFrame:
    """Extract fields cast to their column types; ``untyped`` counts values that failed."""
    return apply_types_of(read_raw_sales(spark, folder))


def _in_domain(c: str) -> Column:
    return F.col(c).isin(*L.ALLOWED_CODES[c])


def typed_lines(raw: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every data line typed, with the sorted list of rules it breaks.

    Columns: ``line_id, file_name, line_no, line``, the 12 staging columns, ``valid`` and
    ``reasons``.  Reason codes: ``fields`` (not 12 fields or the header does not name
    them; no other reason then), ``null:C``, ``type:C``, ``domain:C`` and ``range:C``.
    """
    missing = lambda c: f"{c}_missing"
    # Fields are parsed in a generator, which filters such as ``valid`` do not pass: below it, they would parse each field anew for every rule.
    parsed = F.transform(F.array("texts"), lambda texts: F.struct(
        *[parse_field(F.get(texts, F.lit(i)), STAGED_TYPES[c]).alias(c) for i, c in enumerate(EXTRACT_COLUMNS)],
        *[F.get(texts, F.lit(i)).isNull().alias(missing(c)) for i, c in enumerate(EXTRACT_COLUMNS)]))
    typed = bound_lines(raw, headers).select("line_id", *KEY_COLUMNS, "line", "bound", F.inline(parsed))
    checks: list[tuple[str, Column]] = []
    for c in STAGED_COLUMNS:
        checks.append((f"null:{c}", F.col(missing(c))))
        checks.append((f"type:{c}", ~F.col(missing(c)) & F.col(c).isNull()))
    for c in CODED_COLUMNS:
        checks.append((f"domain:{c}", F.col(c).isNotNull() & ~_in_domain(c)))
    checks += [
        ("range:age", (F.col("age") < 18) | (F.col("age") > 100)),
        ("range:total_spend", F.col("total_spend") <= 0),
        ("range:amount", F.col("amount") <= 0),
        ("range:purchase_count", F.col("purchase_count") < 1),
        ("range:session_seconds", F.col("session_seconds") <= 0),
        ("range:purchase_date", F.year("purchase_date") != 2021),
    ]
    found = F.array_sort(F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])))
    reasons = F.when(F.col("bound"), found).otherwise(F.array(F.lit("fields")))
    return typed.select("line_id", *KEY_COLUMNS, "line", *STAGED_COLUMNS, reasons.alias("reasons")).withColumn(
        "valid", F.size("reasons") == 0)


def _gate_report(typed: DataFrame) -> dict:
    """Counts of lines that stop the strict job: bad field count, untypable values, null
    or out-of-domain codes; ``invalid_codes`` lists the latter by column."""
    untypable = F.exists("reasons", lambda r: r.startswith("type:"))
    bad_code = F.lit(False)
    for c in CODED_COLUMNS:
        bad_code = bad_code | F.col(c).isNull() | ~_in_domain(c)
    row = typed.agg(
        F.count_if(F.array_contains("reasons", "fields")).alias("bad_field_count"),
        F.count_if(untypable).alias("untypable"),
        F.count_if(~F.array_contains("reasons", "fields") & F.coalesce(bad_code, F.lit(True))).alias("bad_codes"),
        # codes are smallint, so these sets have a hard size bound
        *[F.sort_array(F.collect_set(F.when(~_in_domain(c), F.col(c)))).alias(c) for c in CODED_COLUMNS],
    ).first().asDict()
    invalid = {c: codes for c in CODED_COLUMNS if (codes := row.pop(c))}
    return {**row, "invalid_codes": invalid}


PROFILE_TABLES = ("missing_values", "duplicate_summary", "domain_check", "range_check", "iqr_outliers",
                  "describe_numeric", "category_frequencies", "dataset_overview")


def _profiles(clean: DataFrame) -> dict[str, DataFrame]:
    staged = clean.select(*STAGED_COLUMNS)
    ranges = profile.rule_counts(staged, range_rules()).select(
        "rule", "rows", F.when(F.col("rows") == 0, F.lit("OK")).otherwise(F.lit("REVISAR")).alias("status"))
    labels = clean.sparkSession.createDataFrame(
        [(c, code, label) for c, known in L.CODE_LABELS.items() for code, label in known.items()],
        "column_name string, code smallint, label string")
    return {
        "missing_values": profile.missing_values(staged, STAGED_COLUMNS),
        "duplicate_summary": profile.duplicate_summary(staged, "customer_id", STAGED_COLUMNS),
        "domain_check": domain_check_of(staged),
        "range_check": ranges,
        "iqr_outliers": profile.iqr_outliers(staged, NUMERIC_COLUMNS),
        "describe_numeric": profile.describe_numeric(staged, NUMERIC_COLUMNS),
        "category_frequencies": profile.code_frequencies(staged, CODED_COLUMNS, labels),
        "dataset_overview": profile.dataset_overview(staged, "purchase_date"),
    }


def run_prepare(spark: SparkSession, raw: DataFrame, out_root: str) -> str:
    """The strict preparation job.  Returns the published snapshot folder.

    Raises :class:`GateFailed` before any write when a line has a wrong field count, an
    untypable value, or a null or out-of-domain code.  The lines are typed once for the gate
    and again for the write, which needs no room on the executors.
    """
    typed = typed_lines(raw)
    report = _gate_report(typed)
    if any(report.values()):
        raise GateFailed(report)
    snap = snapshot.new_snapshot(out_root)
    clean_path = snapshot.write_table(typed.select(*KEY_COLUMNS, *STAGED_COLUMNS), snap, "staged_sale")
    for name, table in _profiles(spark.read.parquet(clean_path)).items():
        snapshot.write_table(table.coalesce(1), snap, f"profile_{name}")
    snapshot.publish(spark, out_root, snap)
    return snap


def _empty_prepared(spark: SparkSession) -> DataFrame:
    schema = "file_name string, line_no int, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in STAGED_SCHEMA.fields)
    return spark.createDataFrame([], schema)


def prepare_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Run the strict preparation job on the deliveries of ``folder``, one after the other.

    An accepted delivery replaces the clean table.  One that the gate rejects leaves it as it
    was; the reasons are logged.  Returns the clean table that is current in the end, without rows if
    no delivery was ever accepted.
    """
    root = job_root(spark, "prepare_sales", folder)
    for delivery in DELIVERIES:
        try:
            run_prepare(spark, read_table(spark, folder, delivery), root)
        except GateFailed as failed:
            log.warning("%s rejected, the clean table stays as it was: %s", delivery, failed.report)
    current = snapshot.current_snapshot(spark, root)
    return spark.read.parquet(f"{current}/staged_sale") if current else _empty_prepared(spark)


def run_quarantine(spark: SparkSession, raw: DataFrame, out_root: str) -> str:
    """Type every line and write it once, split by ``valid``: ``lines/valid=true`` is the
    clean staging table and ``lines/valid=false`` the quarantine, whose rows keep their
    reasons and original text.  One pass over the input; published when complete."""
    snap = snapshot.new_snapshot(out_root)
    write_typed_lines(raw, snap)
    snapshot.publish(spark, out_root, snap)
    return snap


def write_typed_lines(raw: DataFrame, snap: str) -> None:
    """Write the table ``lines`` of :func:`run_quarantine` into a snapshot folder."""
    text = F.when(~F.col("valid"), F.col("line")).alias("text")
    rows = typed_lines(raw).select("line_id", *KEY_COLUMNS, *STAGED_COLUMNS, "reasons", text, "valid")
    snapshot.write_table(rows, snap, "lines", partition_by=("valid",))


QUARANTINE_SCHEMA = ("line_id bigint, file_name string, line_no int, "
                     + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STAGED_SCHEMA.fields)
                     + ", reasons array<string>, text string, valid boolean")


def clean_rows(spark: SparkSession, snap: str, *others: str) -> DataFrame:
    """The valid lines of a quarantine snapshot: the clean staging table, after columns ``others``."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{snap}/lines").where("valid").select(
        *others, *KEY_COLUMNS, *STAGED_COLUMNS)


def quarantined_rows(spark: SparkSession, snap: str) -> DataFrame:
    """The rejected lines of a quarantine snapshot with their reasons and original text."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{snap}/lines").where(~F.col("valid")).select(
        "line_id", *KEY_COLUMNS, "text", *STAGED_COLUMNS, "reasons")


def quarantine_result(spark: SparkSession, snap: str) -> DataFrame:
    """Valid and rejected lines of a quarantine snapshot as one table."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{snap}/lines").select(
        *KEY_COLUMNS, *STAGED_COLUMNS, "valid", "reasons")


def quarantine_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Type every extract line, keep the valid ones and record why the rest were rejected."""
    raw = read_table(spark, folder, "raw_extract")
    snap = run_quarantine(spark, raw, job_root(spark, "quarantine_extract", folder))
    return quarantine_result(spark, snap)
