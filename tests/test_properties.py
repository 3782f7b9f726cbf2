"""Typing expressions against plain-Python models, on random text."""

import datetime as dt
import decimal
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from monthstar.functions.cleaning import parse_day_month_year, parse_money, parse_whole

NUMBER_TEXT = st.text(alphabet="0123456789. -e", max_size=12)
DATE_TEXT = st.one_of(
    st.text(alphabet="0123456789. /-", max_size=12),
    st.builds(lambda d, m, y, pad: f"{d:0{pad}d}.{m:0{pad}d}.{y}",
              st.integers(0, 40), st.integers(0, 14), st.integers(1000, 9999), st.integers(1, 2)))


def _whole(s):
    t = s.strip(" ")
    if not re.fullmatch(r"[0-9]+(\.0+)?", t):
        return None
    v = int(t.split(".")[0])
    return v if v < 2 ** 31 else None


def _money(s):
    t = s.strip(" ")
    if not re.fullmatch(r"[0-9]+(\.[0-9]{1,2})?", t):
        return None
    v = decimal.Decimal(t).quantize(decimal.Decimal("0.01"))
    return v if v < decimal.Decimal("100000000") else None


def _date(s):
    t = s.strip(" ")
    if not re.fullmatch(r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}", t):
        return None
    d, m, y = (int(x) for x in t.split("."))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _spark(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


@settings(max_examples=25, deadline=None)
@given(st.lists(NUMBER_TEXT, min_size=1, max_size=40))
def test_whole_numbers_match_model(spark, values):
    assert _spark(spark, values, lambda c: parse_whole(c, "int")) == [_whole(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(NUMBER_TEXT, min_size=1, max_size=40))
def test_money_matches_model(spark, values):
    assert _spark(spark, values, parse_money) == [_money(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(DATE_TEXT, min_size=1, max_size=40))
def test_dates_match_model(spark, values):
    assert _spark(spark, values, parse_day_month_year) == [_date(v) for v in values]
