"""Values that do not fit their column are refused, never changed."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.extract_text import parse_field
from salescope.operators.profile import decimal_scale_profile
from salescope.operators.stats import dense_counts
from salescope.sources.csv_io import read_staged_csv

SCHEMA = T.StructType().add("spend", "decimal(12,2)").add("day", "date").add("count", T.ShortType())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_import_refuses_what_does_not_fit(spark, tmp_path, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        for number, (line, fits) in enumerate({"12.34,2021-01-02,3": True, ",,": True, "12.345,2021-01-02,3": False, "1,2021,3": False,
                                               "1,2021-02-30,3": False, "1,2021-01-02,40000": False, "1,2021-01-02,3.0": False}.items()):
            file = tmp_path / f"{number}.csv"
            file.write_text(f"spend,day,count\n{line}\n")
            rows = read_staged_csv(spark, str(file), SCHEMA)
            if fits:
                assert rows.count() == 1 and len(rows.collect()) == 1
            else:
                with pytest.raises(Exception, match="is not"):
                    rows.collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_line_terminators_are_no_part_of_a_number_or_date(spark):
    ends = ["", "\u0085", "\u2028", "\n"]
    rows = spark.createDataFrame([(i, end) for i, end in enumerate(ends)], "i int, ending string")
    for text, kind in (("3", T.ShortType()), ("3.5", T.DecimalType(12, 2)), ("1.2.21", T.DateType())):
        got = rows.select("i", parse_field(F.concat(F.lit(text), "ending"), kind).alias("v")).orderBy("i").collect()
        assert [r["v"] is not None for r in got] == [True, False, False, False]


def test_scale_profile_counts_every_decimal(spark):
    rows = spark.sql("SELECT CAST(v AS DECIMAL(20,8)) AS v FROM VALUES ('1.23456'), ('2'), ('2.50'), ('100'), (NULL) AS t(v)")
    got = {r["decimals"]: r["rows"] for r in decimal_scale_profile(rows, ["v"]).collect()}
    assert got == {5: 1, 0: 2, 1: 1}


def test_any_text_can_be_a_level(spark):
    rows = [("f", "Pago S.A.", 2), ("m", "pago s.a.", 3), ("m", "a`b", 1)]
    got = {(r["g"], r["p"]): r["n"] for r in dense_counts(spark.createDataFrame(rows, "g string, p string, n long"), "g", "p").collect()}
    assert got == {(g, p): dict(((a, b), n) for a, b, n in rows).get((g, p), 0) for g in "fm" for _, p, _ in rows}
