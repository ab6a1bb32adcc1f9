"""Calendar attributes of a date, computed without a time zone or locale.

Names come from fixed English lists indexed by the month and weekday numbers, so
the same date gives the same names in every session, whatever its time zone or
daylight-saving rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Full English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
# Full English day names, Sunday first: day_of_week 1 is Sunday, 7 is Saturday.
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

CALENDAR_COLUMNS = [
    "date_key", "year", "quarter", "month", "month_name", "day", "day_name", "day_of_week",
]


def _name(names: list[str], index: Column) -> Column:
    # A NULL index must give NULL; the lookup is only made for a present index.
    return F.when(index.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in names]), index))


def month_name(d: Column) -> Column:
    return _name(MONTH_NAMES, F.month(d))


def day_name(d: Column) -> Column:
    return _name(DAY_NAMES, F.dayofweek(d))


def calendar_columns(d: Column) -> dict[str, Column]:
    """The calendar attributes of date column ``d``, keyed by output name."""
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "month_name": month_name(d),
        "day": F.dayofmonth(d),
        "day_name": day_name(d),
        "day_of_week": F.dayofweek(d),
    }
