"""Delivered extract files read from disk keep their line numbers, even split in blocks."""

import os

from salescope.plans import prepare
from salescope.sources.extract import read_extract_files


def _write(folder, name, lines, newline):
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(newline.join(lines) + newline)


def test_files_become_numbered_lines(spark, tmp_path):
    # Made-up delivered files for the test: one with CRLF endings and reordered fields.
    folder = tmp_path / "in"
    folder.mkdir()
    header = "Id_cliente;Edad;Genero;Venta_total;N_Compras;FechaCompra;MontoCompra;MetodoPago;Tiempo;Navegador;Boletin;Vale"
    a = [header] + [f"{i};30;0;50.5;1;01.01.21;10.005;0;180;0;0;0" for i in range(1, 2001)]
    b = ["Vale;Boletin;Navegador;Tiempo;MetodoPago;MontoCompra;FechaCompra;N_Compras;Venta_total;Genero;Edad;Id_cliente",
         "0;1;2;300;1;10.5;2.2.21;3;12;1;40;7", "", "0;1;2;300;1;10.5;2.2.21;3;12;1;40;8"]
    _write(folder, "ventas_20210301_000001.csv", a, "\n")
    _write(folder, "ventas_20210302_000001.csv", b, "\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        rows = read_extract_files(spark, str(folder)).collect()
        typed = prepare.typed_lines(read_extract_files(spark, str(folder))).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r["file_name"]), {})[r["line_no"]] = r["text"]
    assert by_file["ventas_20210301_000001.csv"] == {i + 1: t for i, t in enumerate(a)}
    assert by_file["ventas_20210302_000001.csv"] == {i + 1: t + "\r" for i, t in enumerate(b)}
    assert sorted(r["line_id"] for r in rows) == list(range(1, len(rows) + 1))
    assert len(typed) == 2000 + 2
    assert sum(1 for r in typed if r["valid"]) == 2002


def test_files_of_one_name_in_two_folders_stay_apart(spark, tmp_path):
    header = "Id_cliente;Edad;Genero;Venta_total;N_Compras;FechaCompra;MontoCompra;MetodoPago;Tiempo;Navegador;Boletin;Vale"
    for number in (1, 2):
        (tmp_path / str(number)).mkdir()
        _write(tmp_path / str(number), "v.csv", [header, f"{number};30;0;50.5;1;01.01.21;10.005;0;180;0;0;0"], "\n")
    typed = prepare.typed_lines(read_extract_files(spark, str(tmp_path / "*"))).collect()
    assert sorted(r["customer_id"] for r in typed) == [1, 2]
