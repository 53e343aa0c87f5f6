"""Scalar and aggregate expressions over opportunity rows.

Every function returns a ``Column`` built from Spark built-ins, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealcast.config import STATUS_LOST, STATUS_OPEN, STATUS_SOLD, STATUS_STARTED


def derive_status(prefix: str = "") -> Column:
    """Status key: first match wins, Started, Sold/Not Started, Lost, else Open."""
    return (
        F.when(F.col(prefix + "StartDate").isNotNull(), F.lit(STATUS_STARTED))
        .when(F.col(prefix + "SoldDate").isNotNull(), F.lit(STATUS_SOLD))
        .when(F.col(prefix + "ClosedLostDate").isNotNull(), F.lit(STATUS_LOST))
        .otherwise(F.lit(STATUS_OPEN))
        .cast("bigint")
    )


def resolution_date(prefix: str = "") -> Column:
    """The date a deal was decided: SoldDate, else ClosedLostDate."""
    return F.coalesce(F.col(prefix + "SoldDate"), F.col(prefix + "ClosedLostDate"))


def to_money(value: Column) -> Column:
    """Round half-up to cents (a decimal cast to a smaller scale rounds half-up)."""
    return value.cast("decimal(18,2)")


def margin_dollars(fees: Column, margin_pct: Column) -> Column:
    """Fees times margin fraction, multiplied exactly and rounded to cents once."""
    return to_money(fees * margin_pct)


def days_between(start: Column, end: Column) -> Column:
    """Days from ``start`` to ``end``; NULL when either is missing, negatives kept."""
    return F.datediff(end, start).cast("int")


def mean_half_up(total: Column, n: Column, scale_in: int) -> Column:
    """Exact mean rounded half-up to six places.

    ``total`` is a decimal sum with ``scale_in`` places and ``n`` its row count.
    Casting the sum to ``decimal(38, scale_in)`` makes Spark's decimal division
    produce exactly six places, so the quotient is rounded once, half-up.
    """
    return F.when(
        n > 0, (total.cast(f"decimal(38,{scale_in})") / n.cast("decimal(20,0)")).cast("decimal(18,6)")
    )
