"""Extract reading and typing agree with a line-by-line Python reading."""

import os

import duckdb
import pytest

from salescope.plans import prepare
from salescope.schema import STAGED_COLUMNS
from tests.compare import same_rows
from tests.extract_reference import COLUMNS, read_lines

RAW_SCHEMA = "line_id bigint, file_name string, line_no int, text string"


def _rows(folder):
    path = os.path.join(folder, "raw_extract.parquet")
    return duckdb.sql(f"SELECT line_id, file_name, line_no, text FROM '{path}' ORDER BY line_id").fetchall()


def _made_up_lines():
    # Made-up extract lines for the test: one file with a reordered header, odd values,
    # a carriage return, a blank line and a line with an extra field.
    header = "Vale;Boletin;Navegador;Tiempo;MetodoPago;MontoCompra;FechaCompra;N_Compras;Venta_total;Genero;Edad;Id_cliente"
    lines = [
        header + "\r",
        "0;1;2;300;1;10.0005;2.2.21;3.0;12.345;1;40;7\r",
        "0;1;2;300;1;10.5;31.02.21;3;12;0;40;8",
        "0;1;2;40000;1;10.5;02.02.69;3;12;0;40;9",
        " 1 ; NA ;2;300;-;10.5;1.1.21; 4 ;0;1;17;10",
        "",
        "0;1;2;300;1;10.5;1.1.21;3;12;1;40;11;extra",
        "0;1;9;300;1;１0.5;1.1.2021;3;-1.5;2;101;12",
        "\r",
        "0;1;2;300;1;10.5;1.1.21;3;12;1;40;13\r\r",
    ]
    return [(i + 1, "ventas_20210301_000001.csv", i + 1, t) for i, t in enumerate(lines)]


@pytest.fixture(scope="module", params=["sf0.01", "odd", "made_up"])
def extract(request, spark, data_root):
    if request.param == "made_up":
        rows = _made_up_lines()
    else:
        rows = _rows(os.path.join(data_root, request.param))
    return spark.createDataFrame(rows, RAW_SCHEMA), list(read_lines(rows))


def test_read_raw_sales(extract):
    raw, expected = extract
    got = prepare.read_raw_sales_of(raw).collect()
    want = [(e["file_name"], e["line_no"],
             *[e["values"][c] if c == "purchase_date" else e["texts"][c] for c in COLUMNS])
            for e in expected if e["bound"]]
    assert not same_rows(got, want)


def test_apply_types(extract):
    raw, expected = extract
    got = prepare.apply_types_of(prepare.read_raw_sales_of(raw)).collect()
    want = []
    for e in expected:
        if not e["bound"]:
            continue
        untyped = sum(1 for c in COLUMNS if c != "purchase_date" and e["texts"][c] is not None
                      and e["values"][c] is None)
        want.append((e["file_name"], e["line_no"], *[e["values"][c] for c in COLUMNS], untyped))
    assert not same_rows(got, want)


def test_typed_lines_reasons(extract):
    raw, expected = extract
    got = (prepare.typed_lines(raw)
           .select("file_name", "line_no", *STAGED_COLUMNS, "valid", "reasons").collect())
    want = [(e["file_name"], e["line_no"], *[e["values"][c] for c in COLUMNS], not e["reasons"], e["reasons"])
            for e in expected]
    assert not same_rows(got, want)


def test_quarantine_job_writes_both_tables(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "raw_extract.parquet"))
    expected = list(read_lines(_rows(os.path.join(data_root, "odd"))))
    out = prepare.quarantine_extract(spark, os.path.join(data_root, "odd"))
    assert out.count() == len(expected)
    assert out.where("valid").count() == sum(1 for e in expected if not e["reasons"])
    assert raw.count() > out.count()


def test_prepare_gate_writes_nothing_on_dirty_input(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    with pytest.raises(prepare.GateFailed) as failed:
        prepare.run_prepare(spark, spark.read.parquet(f"{folder}/raw_extract.parquet"), str(tmp_path / "dirty"))
    assert failed.value.report["bad_codes"] and failed.value.report["invalid_codes"]["gender"]
    assert not os.path.exists(tmp_path / "dirty")
    out = prepare.prepare_sales(spark, folder)
    assert out.columns == ["file_name", "line_no", *STAGED_COLUMNS]
    accepted = spark.read.parquet(f"{folder}/accepted_extract.parquet").where("line_no > 1 AND rtrim('\\r', text) <> ''")
    assert out.count() == accepted.count()


def test_prepare_writes_clean_table_and_profiles(spark, tmp_path):
    # Made-up clean extract lines for the test.
    lines = ["Id_cliente;Edad;Genero;Venta_total;N_Compras;FechaCompra;MontoCompra;MetodoPago;Tiempo;Navegador;Boletin;Vale",
             "1;18;0;50.5;1;01.01.21;10.005;0;180;0;0;0",
             "2;27;1;98.0;2;15.01.21;20.000;1;300;0;1;0",
             "2;27;1;98.0;2;15.01.21;20.000;1;300;0;1;0"]
    raw = spark.createDataFrame([(i + 1, "f.csv", i + 1, t) for i, t in enumerate(lines)], RAW_SCHEMA)
    snap = prepare.run_prepare(spark, raw, str(tmp_path / "prepared"))
    clean = spark.read.parquet(f"{snap}/staged_sale")
    assert clean.count() == 3
    for name in prepare.PROFILE_TABLES:
        assert spark.read.parquet(f"{snap}/profile_{name}").count() > 0
    dup = spark.read.parquet(f"{snap}/profile_duplicate_summary").collect()[0]
    assert (dup["duplicate_rows"], dup["duplicate_keys"], dup["distinct_keys"]) == (1, 1, 2)


def test_quarantine_snapshot_views(spark, data_root, tmp_path):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "raw_extract.parquet"))
    snap = prepare.run_quarantine(spark, raw, str(tmp_path / "q"))
    clean = prepare.clean_rows(spark, snap)
    rejected = prepare.quarantined_rows(spark, snap).collect()
    total = prepare.quarantine_result(spark, snap).count()
    assert clean.count() + len(rejected) == total
    assert all(r["text"] is not None and r["reasons"] for r in rejected)
    assert clean.columns == ["file_name", "line_no", *STAGED_COLUMNS]


def test_valid_lines_are_parsed_once(spark):
    raw = spark.range(3).selectExpr("id AS line_id", "cast(id AS string) AS file_name", "cast(id + 1 AS int) AS line_no", "'1;2' AS text")
    typed = prepare.typed_lines(raw)
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan(typed.where("valid")).count("RLIKE") <= plan(typed).count("RLIKE")
