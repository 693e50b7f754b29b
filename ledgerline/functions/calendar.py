"""Calendar expressions: date parts, quarter starts and partition labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_parts(date_col: str | Column) -> dict[str, Column]:
    """Calendar year, quarter, month, ISO 8601 week and day of month.

    The week is the ISO week while the year stays the calendar year, so
    2021-01-01 is year 2021, week 53.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "week": F.weekofyear(d),
        "day": F.dayofmonth(d),
    }


def quarter_start(date_col: str | Column) -> Column:
    """First day of the calendar quarter holding the date."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.trunc(d, "quarter")


def period_label(prefix: str, date_col: str | Column, pattern: str) -> Column:
    """A partition label: the prefix followed by the date formatted with ``pattern``."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.concat(F.lit(prefix), F.date_format(d, pattern))
