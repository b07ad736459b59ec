"""Exact decimal arithmetic for monetary amounts.

Spark reduces the scale when a result's precision would exceed 38 digits, so the types here are
chosen to prevent that: MONEY times RATE is exactly decimal(38,16), and a few SUBTOTALs can be
added without reaching the limit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.types import DecimalType

MONEY = DecimalType(23, 8)
MONEY_DIFFERENCE = DecimalType(24, 8)
RATE = DecimalType(14, 8)
SUBTOTAL = DecimalType(33, 8)
TOTAL = DecimalType(38, 8)


def zero_if_null(amount: Column | str) -> Column:
    return coalesce(amount, lit(0))


def total(amount: Column | str, result_type: DecimalType = TOTAL) -> Column:
    """Return the exact sum of a group, or 0 if it has no non-null values."""
    return zero_if_null(F.sum(amount)).cast(result_type)


def multiply_by_count(amount: Column | str, count_col: str) -> Column:
    """Multiply a MONEY amount by a row count, treating a null amount as 0.

    Multiplying directly by a long would lose two decimal places.
    """
    return (zero_if_null(amount) * col(count_col).cast(DecimalType(14, 0))).cast(
        SUBTOTAL
    )


def to_roubles(amount: str, result_type: DecimalType = MONEY) -> Column:
    """Multiply a MONEY column by the ``rate`` column, rounding once to 8 places, half away from zero.

    A null rate is treated as 1. Rouble rows follow this rule, so most rows skip the wide decimal multiplication.
    """
    sql_type = result_type.simpleString()
    return expr(
        f"IF(rate IS NULL, CAST({amount} AS {sql_type}), CAST({amount} * rate AS {sql_type}))"
    )


def apply_sign(sign: Column, amount: Column) -> Column:
    """Return ``amount`` for sign 1, ``-amount`` for -1, else null. Unlike multiplication, this preserves the type."""
    return when(sign == 1, amount).when(sign == -1, -amount)


def shuffle_with_compact_amounts(
    df: DataFrame, shuffle_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Encode the amount columns of ``df`` compactly, apply ``shuffle_fn``, then decode them.

    ``shuffle_fn`` must be a shuffle or join that passes the amounts through without using them.
    Each amount is split losslessly into hundredths and a remainder, and its rouble equivalent is delta-encoded
    against it. Each part fits in a long and many are 0, so they compress better than wide decimals.
    """
    amount_types = {
        field.name: field.dataType
        for field in df.schema
        if field.dataType in (MONEY, MONEY_DIFFERENCE)
    }
    encoded_cols, decoded_cols = {}, {}
    for name, data_type in amount_types.items():
        base_col = name.removesuffix("_rub")
        rounded_sql = f"CAST({name} AS DECIMAL(18, 2))"
        base_sql = (
            f"coalesce(CAST({base_col} AS DECIMAL(18, 2)), 0)"
            if base_col != name and base_col in amount_types
            else "0"
        )
        encoded_cols[name] = expr(f"CAST({rounded_sql} - {base_sql} AS DECIMAL(18, 2))")
        encoded_cols[f"_rest_{name}"] = expr(
            f"CAST({name} - {rounded_sql} AS DECIMAL(8, 8))"
        )
        decoded_cols[name] = expr(
            f"CAST({name} + {base_sql} + _rest_{name} AS {data_type.simpleString()})"
        )
    return (
        shuffle_fn(df.withColumns(encoded_cols))
        .withColumns(decoded_cols)
        .drop(*(f"_rest_{name}" for name in amount_types))
    )
