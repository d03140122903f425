import datetime as dt

from pyspark.sql import functions as F

from matchfold.functions.expressions import (csv_cell, csv_fields, is_valid_date_text, lenient_number,
                                             probability_decimal, strict_iso_date)


def test_strict_dates(spark):
    texts = ["2020-02-29", "2019-02-30", "1900-02-29", "2000-02-29", "June 14", "2021-1-05", "2021-01-05 ",
             "0930-07-13", None, "", "2021-13-01"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: (r.d, r.v) for r in df.select("t", strict_iso_date("t").alias("d"),
                                              is_valid_date_text("t").alias("v")).collect()}
    assert got["2020-02-29"] == (dt.date(2020, 2, 29), True)
    assert got["2000-02-29"] == (dt.date(2000, 2, 29), True)
    assert got["0930-07-13"] == (dt.date(930, 7, 13), True)
    for bad in ["2019-02-30", "1900-02-29", "June 14", "2021-1-05", "2021-01-05 ", "", "2021-13-01"]:
        assert got[bad] == (None, False), bad
    assert got[None] == (None, True)


def test_lenient_numbers(spark):
    texts = [" 12 ", "12D", "TBD", "-", "NaN", "+3.5", "-7", "1e3", ".5", None, "6F"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.v for r in df.select("t", lenient_number("t").alias("v")).collect()}
    assert got[" 12 "] == 12.0 and got["+3.5"] == 3.5 and got["-7"] == -7.0
    for bad in ["12D", "TBD", "-", "NaN", "1e3", ".5", None, "6F"]:
        assert got[bad] is None, bad


def test_csv_fields_quotes_and_empties(spark):
    # Made-up CSV lines for the test.
    lines = ['a,b,c', 'x,"y, z",w', '"Kekaul ""B""",1,', ',,', '"",x', 'single']
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = [r.f for r in df.select(csv_fields("line").alias("f")).collect()]
    assert got[0] == ["a", "b", "c"]
    assert got[1] == ["x", "y, z", "w"]
    assert got[2] == ['Kekaul "B"', "1", ""]
    assert got[3] == ["", "", ""]
    assert got[4] == ["", "x"]
    assert got[5] == ["single"]


def test_null_tokens(spark):
    cells = ["", "NA", "N/A", "NULL", "None", "nan", "na", "0", None, "NaN"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.v for r in df.select(csv_cell("c").alias("v")).collect()]
    assert got == [None, None, None, None, None, None, "na", "0", None, "NaN"]


def test_probability_rounding_is_half_even(spark):
    df = spark.createDataFrame([(0.03125,), (0.5,), (1.0,), (0.00004,)], "p double")
    got = [r.v for r in df.select(probability_decimal("p").alias("v")).collect()]
    assert [str(v) for v in got] == ["0.0312", "0.5000", "1.0000", "0.0000"]
    assert df.select(probability_decimal(F.lit(None).cast("double")).alias("v")).first().v is None


def test_csv_fields_with_empty_leading_fields(spark):
    lines = [",a,b", ",,x", "", '"q",,', 'a,"",']
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = [r.f for r in df.select(csv_fields("line").alias("f")).collect()]
    assert got == [["", "a", "b"], ["", "", "x"], [""], ["q", "", ""], ["a", "", ""]]
