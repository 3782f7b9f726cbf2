"""The calendar dimension against Python's own date formatting."""

import datetime as dt

from monthstar.operators.conform import build_calendar


def test_every_day_matches_strftime(spark):
    rows = build_calendar(spark).orderBy("date").collect()
    assert len(rows) == 4018
    day = dt.date(2020, 1, 1)
    for r in rows:
        assert r.date == day
        assert r.date_key == int(day.strftime("%Y%m%d"))
        assert r.week == int(day.strftime("%U"))
        assert r.day_name == day.strftime("%A")
        assert r.month_name == day.strftime("%B")
        assert r.quarter == (day.month - 1) // 3 + 1
        assert (r.year, r.day_of_month) == (day.year, day.day)
        day += dt.timedelta(days=1)


def test_known_weeks(spark):
    rows = {r.date_key: r for r in build_calendar(spark).collect()}
    assert rows[20200101].week == 0 and rows[20200105].week == 1
    assert rows[20230101].week == 1 and rows[20231231].week == 53
    assert rows[20301231].week == 52 and rows[20301231].day_name == "Tuesday"
