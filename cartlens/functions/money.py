"""Exact money arithmetic.

Revenue is a double after parsing, but sums and means are taken over exact
decimals so the result does not depend on how rows are split across tasks
or in which order partial sums meet. Results are returned as double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision used for summing: 30 integer digits, 8 decimals.
MONEY_DECIMAL = "decimal(38,8)"


def as_money(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY_DECIMAL)


def exact_sum(c: Column | str) -> Column:
    """Decimal sum of a double column (NULLs skipped); stays decimal."""
    return F.sum(as_money(c))


def times(total: Column, count: Column) -> Column:
    """An exact total times a whole number, with all decimals.

    Spark shortens the decimals of a wide product, so whole and broken parts
    are multiplied apart.
    """
    count = count.cast("decimal(20,0)")
    whole = F.when(total < 0, F.ceil(total)).otherwise(F.floor(total))
    parts = (whole * count, total % F.lit(1).cast("decimal(1,0)") * count)
    return (parts[0].cast("decimal(37,8)") + parts[1].cast("decimal(37,8)")).cast(MONEY_DECIMAL)


def to_double(c: Column) -> Column:
    return c.cast("double")


def _fits(c: Column) -> Column:
    """Whether sums of such values stay within the decimal type."""
    return F.abs(c) < F.lit(1e20)


# A sum that is itself added up again is kept in two columns: NAME, the exact
# sum of the values that fit the decimal type, and NAME_huge, the others in double.


def money_sum(c: str, name: str) -> list[Column]:
    """The sum of a double column, in two columns."""
    value = F.col(c)
    exact, huge = exact_sum(F.when(_fits(value), value)), F.sum(F.when(~_fits(value), value))
    return [F.coalesce(exact, as_money(F.lit(0))).alias(name), F.coalesce(huge, F.lit(0.0)).alias(f"{name}_huge")]


def money_times(c: str, count: Column, name: str) -> list[Column]:
    """A sum in two columns, times a whole number."""
    return [times(F.col(c), count).alias(name), (F.col(f"{c}_huge") * count).alias(f"{name}_huge")]


def money_resum(c: str, name: str) -> list[Column]:
    """The sum of sums in two columns."""
    return [F.sum(c).cast(MONEY_DECIMAL).alias(name), F.sum(f"{c}_huge").alias(f"{name}_huge")]


def money_value(c: str) -> Column:
    """A sum in two columns as one double."""
    return (to_double(F.col(c)) + F.col(f"{c}_huge")).alias(c)


def exact_total(c: Column | str) -> Column:
    """Sum of the non-NULL values in double, added up exactly; NULL if there are none.

    Values too large for the decimal type are added up as doubles.
    """
    c = F.col(c) if isinstance(c, str) else c
    fits = _fits(c)
    exact, huge = to_double(exact_sum(F.when(fits, c))), F.sum(F.when(~fits, c))
    return F.coalesce(exact + huge, exact, huge)


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-NULL values: exact sum, then one double division."""
    return F.try_divide(exact_total(c), F.count(c).cast("double"))
