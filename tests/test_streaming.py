"""Stream batches can be replayed without counting a line twice."""

from salescope.sources import snapshot
from salescope.streaming import extract_stream

# Made-up extract lines for the test; the header arrives in the first batch only.
HEADER = "Id_cliente;Edad;Genero;Venta_total;N_Compras;FechaCompra;MontoCompra;MetodoPago;Tiempo;Navegador;Boletin;Vale"
FIRST = [HEADER, "1;30;0;50.5;1;01.01.21;10.005;0;180;0;0;0"]
SECOND = ["2;27;1;98.0;2;15.01.21;20.000;1;300;0;1;0", "3;17;1;98.0;2;15.01.21;20.000;9;300;0;1;0",
          "3;17;1;98.0;2;15.01.21;20.000;9;300;0;1;0"]


def _batch(spark, lines, first_id):
    rows = [(first_id + i, "ventas_20210201_000001.csv", first_id + i, t) for i, t in enumerate(lines)]
    return spark.createDataFrame(rows, extract_stream.RAW_SCHEMA)


def test_replayed_batch_counts_once(spark, tmp_path):
    out = str(tmp_path / "stream")
    extract_stream.process_batch(spark, _batch(spark, FIRST, 1), 0, out)
    extract_stream.process_batch(spark, _batch(spark, SECOND, 3), 1, out)
    # the second batch is processed again, as after a stop before its commit
    extract_stream.process_batch(spark, _batch(spark, SECOND, 3), 1, out)
    result = extract_stream.stream_result(spark, out).orderBy("line_no").collect()
    assert [r["line_no"] for r in result] == [2, 3, 4, 5]
    assert [r["valid"] for r in result] == [True, True, False, False]
    assert result[2]["reasons"] == ["domain:payment_id", "range:age"]
    assert len(snapshot.published_batches(spark, f"{out}/staging")) == 2
