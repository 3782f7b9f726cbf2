"""Column expressions that turn raw extract text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a CSV reader treats as a missing value, matched exactly.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "n/a", "#N/A")

# Raw extract value columns, in delivery order.
VALUE_COLUMNS = (
    "user_id", "subscription_type", "monthly_revenue", "join_date",
    "last_payment_date", "country", "age", "gender", "device",
    "plan_duration", "active_profiles", "household_profile_ind",
    "movies_watched", "series_watched",
)

# Label columns and the largest number of characters each may hold.
LABEL_WIDTHS = {
    "subscription_type": 20,
    "country": 50,
    "gender": 10,
    "device": 20,
    "plan_duration": 20,
}

# Typed columns and their kind.
WHOLE_LONG = ("user_id",)
WHOLE_INT = ("age", "active_profiles", "household_profile_ind",
             "movies_watched", "series_watched")
DECIMAL_COLUMNS = ("monthly_revenue",)
DATE_COLUMNS = ("join_date", "last_payment_date")

TYPED_COLUMNS = WHOLE_LONG + DECIMAL_COLUMNS + DATE_COLUMNS + WHOLE_INT

# Each parser names its cell only once: Spark puts the cell's own expression in every place that
# names it, and methods that grow too long for the JVM's compiler are interpreted.
_WHOLE_PATTERN = r"^([0-9]+)(\.0+)?(\r\n?|\n)?\z"
_DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?(\r\n?|\n)?\z"
_DATE_PATTERN = r"(?s)^(?:([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})|.*)\z"  # all groups empty for other text


def null_if_token(c: Column) -> Column:
    """Null when the cell is empty or one of the missing-value tokens."""
    # One call instead of a comparison per token, for the same reason as above.  Cells with a comma are no token.
    return F.when(F.find_in_set(c, F.lit(",".join(NULL_TOKENS))) == 0, c)


def parse_whole(c: Column, data_type: str = "int") -> Column:
    """Whole number text, optionally with a zero fraction (``123.0``).

    Surrounding spaces are ignored.  Text that is not a whole number, or that
    overflows ``data_type``, gives null.
    """
    return F.regexp_extract(F.trim(c), _WHOLE_PATTERN, 1).try_cast(data_type)


def parse_money(c: Column) -> Column:
    """Decimal text with at most two decimals, as ``decimal(10,2)``."""
    return F.regexp_extract(F.trim(c), _DECIMAL_PATTERN, 0).try_cast("decimal(10,2)")


def parse_day_month_year(c: Column) -> Column:
    """``d.M.yyyy`` text with optional zero padding; impossible days give null."""
    return F.regexp_replace(F.trim(c), _DATE_PATTERN, "$3-$2-$1").try_cast("date")


def typed_value(name: str, c: Column) -> Column:
    """The typed value of raw column ``name`` (labels stay verbatim)."""
    if name in WHOLE_LONG:
        return parse_whole(c, "bigint")
    if name in WHOLE_INT:
        return parse_whole(c, "int")
    if name in DECIMAL_COLUMNS:
        return parse_money(c)
    if name in DATE_COLUMNS:
        return parse_day_month_year(c)
    return c


def over_width(name: str, c: Column) -> Column:
    """True when a label holds more characters than its column allows."""
    return F.coalesce(F.length(c) > F.lit(LABEL_WIDTHS[name]), F.lit(False))


def untypable(name: str, raw: Column) -> Column:
    """True when a non-null cell of a typed column cannot be typed."""
    return raw.isNotNull() & typed_value(name, raw).isNull()
