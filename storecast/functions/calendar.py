"""Calendar expressions shared by the dimensions, features and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """``yyyymmdd`` as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_weekday(d: Column) -> Column:
    """ISO weekday, 1 = Monday to 7 = Sunday."""
    return (F.weekday(d) + 1).cast("int")


def weekday0(d: Column) -> Column:
    """Weekday 0 = Monday to 6 = Sunday, as the forecast features use it."""
    return F.weekday(d).cast("int")


def school_holiday_rule(d: Column) -> Column:
    """1 in July and August and from 20 December to 6 January, else 0."""
    m = F.month(d)
    day = F.dayofmonth(d)
    return (
        F.when(m.isin(7, 8), 1)
        .when((m == 12) & (day >= 20), 1)
        .when((m == 1) & (day <= 6), 1)
        .otherwise(0)
        .cast("int")
    )


def month_start(d: Column) -> Column:
    """First day of the month of ``d`` as a date."""
    return F.trunc(d, "month")
