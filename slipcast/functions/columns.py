"""Small column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(c: Column) -> Column:
    """True for a number that is neither NULL, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def invalid_reason(c: Column) -> Column:
    """'null', 'nan' or 'infinite' for a sample that must not enter features; NULL for a valid one."""
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(F.isnan(c), F.lit("nan"))
        .when(F.abs(c) == F.lit(float("inf")), F.lit("infinite"))
    )


def plain_zero(c: Column) -> Column:
    """Turns -0.0 into 0.0 so equal values compare, group and hash alike."""
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, or NULL when den is 0 or NULL (never an ANSI error)."""
    return F.try_divide(num, den)
