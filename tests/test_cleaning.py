"""Typing rules for raw extract text."""

from pyspark.sql import functions as F

from monthstar.functions.cleaning import (null_if_token, over_width, parse_day_month_year,
                                          parse_money, parse_whole, untypable)


def _one(spark, expr, values, data_type="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {data_type}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_null_tokens_are_exact(spark):
    got = _one(spark, null_if_token, ["", "NA", "N/A", "null", "NULL", "NaN", "nan", "n/a", "#N/A",
                                      " NA", "na", "Brazil", None])
    assert got == [None] * 9 + [" NA", "na", "Brazil", None]


def test_whole_numbers(spark):
    got = _one(spark, lambda c: parse_whole(c, "bigint"),
               ["123", "  123", "123.0", "123.00", "123.5", "1e3", "-4", "", "99999999999", None])
    assert got == [123, 123, 123, 123, None, None, None, None, 99999999999, None]


def test_int_overflow_is_untypable(spark):
    got = _one(spark, lambda c: parse_whole(c, "int"), ["2147483647", "2147483648"])
    assert got == [2147483647, None]


def test_money_two_decimals(spark):
    import decimal
    got = _one(spark, parse_money, ["12.99", "13", " 8.5 ", "12.345", "12.", "abc"])
    assert got == [decimal.Decimal("12.99"), decimal.Decimal("13.00"), decimal.Decimal("8.50"),
                   None, None, None]


def test_dates_day_month_year(spark):
    import datetime as dt
    got = _one(spark, parse_day_month_year,
               ["1.2.2023", "01.02.2023", " 5.3.2024 ", "31.02.2024", "01.02.23", "2023-02-01",
                "5/3/2024", "005.3.2024", "29.2.2024"])
    assert got == [dt.date(2023, 2, 1), dt.date(2023, 2, 1), dt.date(2024, 3, 5), None, None,
                   None, None, None, dt.date(2024, 2, 29)]


def test_untypable_and_widths(spark):
    df = spark.createDataFrame([("12x", "Smart TV (living room, 4K)"), (None, "Phone"),
                                ("7", None)], "age string, device string")
    rows = df.select(untypable("age", F.col("age")).alias("bad"),
                     over_width("device", F.col("device")).alias("wide")).collect()
    assert [(r.bad, r.wide) for r in rows] == [(True, True), (False, False), (False, False)]


def test_parsers_name_their_cell_once(spark):
    """Else Spark repeats whatever the cell is made from, up to methods that the JVM doesn't compile."""
    from monthstar.functions.cleaning import TYPED_COLUMNS, typed_value
    assert {c: str(typed_value(c, F.col("cell"))).count("cell") for c in TYPED_COLUMNS} == dict.fromkeys(TYPED_COLUMNS, 1)


def test_line_ends_in_cells(spark):
    from monthstar.functions.cleaning import typed_value
    cells = ["5\n", "5.0\r\n", "5\n\n", "5\u2028", "1.2.2024\n", "2024-02-01", "1.2.2024"]
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, cell string")
    found = rows.select("i", typed_value("age", F.col("cell")), typed_value("join_date", F.col("cell")).cast("string")).orderBy("i").collect()
    assert [r[1] for r in found] == [5, 5, None, None, None, None, None]
    assert [r[2] for r in found] == [None] * 6 + ["2024-02-01"]
