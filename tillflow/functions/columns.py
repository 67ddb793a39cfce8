"""Shared helpers for building column expressions."""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return whether all the given columns are non-null."""
    return reduce(and_, (as_column(column).isNotNull() for column in columns))


def plus(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls as the ``sum`` aggregate does."""
    return F.coalesce(left + right, left, right)


def trunc_div(dividend: Column, divisor: object) -> Column:
    """Return the exact integer quotient, truncated towards zero; ``/`` would cast to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Return the exact integer quotient, rounded towards negative infinity."""
    return trunc_div(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating an expensive ``expr`` once however often ``func`` references it."""
    return F.transform(F.array(expr), func)[0]


def expand_struct_once(struct: Column) -> Column:
    """Expand an expensive struct into columns, evaluating it once per row.

    Catalyst inlines a projected expression into every filter that it pushes below the projection,
    which would parse a message several times. A generator blocks this predicate pushdown.
    """
    return F.inline(F.array(struct))
