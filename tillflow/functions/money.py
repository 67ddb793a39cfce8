"""Exact money arithmetic on costs stored as doubles.

A stored cost represents whole cents (59.849999999999994 means 59.85). Costs are rounded individually
and summed as integers, so totals never depend on row order or partitioning.
Jobs and stored tables keep totals as decimals; ``cast_decimals_to_double`` converts the final result.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillflow.functions.columns import ColumnOrName, as_column, trunc_div

_CENT = Decimal("0.01")
_CARRY_BASE = 1_000_000_000


def cents(cost: ColumnOrName) -> Column:
    """Convert a cost to cents, rounding half away from zero; null for NaN, infinity or magnitude >= 1e16.

    Casting a double to a decimal goes through a string, so that path is used only where
    floating-point rounding is unreliable: very large costs and those close to half a cent.
    """
    cost = as_column(cost)
    scaled = cost * 100
    rounded = F.rint(scaled)
    is_unambiguous = (F.abs(cost) < 1e9) & (F.abs(scaled - rounded) < 0.49)
    exact_cents = (cost.try_cast("decimal(18,2)") * 100).cast("long")
    return F.when(is_unambiguous, rounded.cast("long")).otherwise(exact_cents)


def from_cents(amount_cents: ColumnOrName) -> Column:
    """Convert integer cents to a decimal(38,2) amount."""
    return as_column(amount_cents).cast("decimal(35,0)") * F.lit(_CENT)


def money_sum(cost: ColumnOrName) -> Column:
    """Aggregate costs, rounded to cents, into an exact decimal sum; null if there are no costs.

    Two 64-bit accumulators give the range of a wide decimal at the speed of integer addition.
    """
    amount_cents = cents(cost)
    high_order_sum = F.sum(trunc_div(amount_cents, _CARRY_BASE)).cast("decimal(19,0)")
    return from_cents(high_order_sum * _CARRY_BASE + F.sum(amount_cents % _CARRY_BASE))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, matching the type of the input costs."""
    return df.withColumns(
        {
            field.name: F.col(field.name).cast("double")
            for field in df.schema
            if isinstance(field.dataType, DecimalType)
        }
    )
