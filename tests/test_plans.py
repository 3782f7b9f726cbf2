"""Plan shape: pruned scans, broadcast calendar, no Python in the hot path."""

import re
from monthstar.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    for name in ["top_revenue_country", "usage_point_in_time", "viewing_by_birth_band",
                 "customer_history", "label_case_variants"]:
        plan = _plan(getattr(queries, name)(spark, folder))
        assert "PythonUDF" not in plan and "EvalPython" not in plan, name


def test_reports_type_only_the_columns_they_need(spark, data_dir):
    plan = _plan(queries.top_revenue_country(spark, str(data_dir / "sf0.001")))
    scans = [line for line in plan.splitlines() if "subscription_extract.parquet" in line]
    assert scans
    for unused in ("movies_watched", "series_watched", "active_profiles", "device", "subscription_type"):
        assert not any(unused in scan for scan in scans), unused


def test_profile_scan_prunes_to_value_columns(spark, data_dir):
    df = queries.late_deliveries(spark, str(data_dir / "sf0.001"))
    plan = _plan(df)
    assert "size_bytes" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_conform_joins_no_calendar(spark, data_dir):
    """The only joins pick the chosen deliveries and take out the rejected ones."""
    plan = _plan(queries.conform_usage(spark, str(data_dir / "sf0.001")))
    joins = [line for line in plan.splitlines() if "Join" in line and "[" in line]
    assert all("source_path" in line for line in joins)
    assert sorted(kind for line in set(joins) for kind in ("Inner", "LeftAnti") if kind in line) == ["Inner", "LeftAnti"]


def test_computed_keys_equal_the_calendar_join(spark):
    import datetime as dt

    from monthstar.operators.conform import CalendarRange, attach_date_key, build_calendar
    days = [(dt.date(1900, 1, 1),), (dt.date(2019, 12, 31),), (dt.date(2020, 1, 1),),
            (dt.date(2024, 2, 29),), (dt.date(2030, 12, 31),), (dt.date(2031, 1, 1),), (None,)]
    df = spark.createDataFrame(days, "d date")
    calendar = build_calendar(spark).selectExpr("date AS d", "date_key AS k")
    joined = sorted(tuple(r) for r in df.join(calendar, "d").collect())
    computed = sorted(tuple(r) for r in attach_date_key(df, CalendarRange(), "d", "k").collect())
    assert joined == computed == [(dt.date(2020, 1, 1), 20200101), (dt.date(2024, 2, 29), 20240229),
                                  (dt.date(2030, 12, 31), 20301231)]


def test_calendar_check_names_its_date_once(spark):
    """Else Spark parses the date from its text for each comparison."""
    from monthstar.operators.conform import in_calendar
    assert str(in_calendar("some_day")).count("some_day") == 1
