"""Null-safe arithmetic. Spark orders NaN above every number, so convert NaN to null on input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Differences this small come from floating-point summation order, not from the data.
EPSILON = 1e-9


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns({name: nan_to_null(f"`{name}`") for name in float_columns})


def snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) <= EPSILON, 0.0).otherwise(value)


def floor_at_zero(value: Column) -> Column:
    """Return ``max(value, 0)``, preserving nulls, which ``greatest`` would skip."""
    return F.when(value < 0, 0.0).otherwise(value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def relative_change(value: Column | str, base: Column | str) -> Column:
    """Return ``value / base - 1``, or null if the base is null or zero."""
    return F.try_divide(value, base) - 1


def to_indicator(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def differs(left: Column, right: Column) -> Column:
    """Check whether two values differ by more than ``EPSILON``. Null differs from every number."""
    return F.coalesce(F.abs(left - right) > EPSILON, ~left.eqNullSafe(right))


def compound_returns(returns: Column | str) -> Column:
    """Aggregate returns into a compound growth factor, treating null returns as 0."""
    return F.product(1 + F.coalesce(returns, F.lit(0.0)))
