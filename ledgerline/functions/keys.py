"""Business-key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def composite_key(left: str | Column, right: str | Column, sep: str = "-") -> Column:
    """``left || sep || right``; NULL when either part is NULL (unlike ``concat_ws``)."""
    return F.concat(_c(left), F.lit(sep), _c(right))


def key_text(c: str | Column) -> Column:
    """An integer business key as decimal text without leading zeros."""
    return _c(c).cast("bigint").cast("string")


def fact_row_id(order_id: str | Column, order_dt: str | Column) -> Column:
    """A stable bigint identity for a fact keyed by a 32-bit order id and a date.

    The order id fills the high 32 bits and the day number the low 32 bits, so
    distinct keys never share an id and no shuffle or counter is needed to
    assign it, whichever run or task inserts the row.
    """
    days = F.datediff(_c(order_dt), F.lit("1970-01-01").cast("date")).cast("bigint")
    return F.shiftleft(_c(order_id).cast("bigint"), 32).bitwiseOR(days.bitwiseAND(F.lit(0xFFFFFFFF)))
