"""Exact arithmetic on ledger amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, lit, lpad, substring, when

from ledgermill.functions.columns import ColumnOrName, as_column, zero_if_null


def to_decimal(base_units: ColumnOrName) -> Column:
    """Cast a 64-bit amount to decimal to prevent overflow in sums and products."""
    return as_column(base_units).cast("decimal(19,0)")


def sum_base_units(base_units: ColumnOrName) -> Column:
    """Aggregate 64-bit amounts into an exact ``decimal(38,0)`` sum, or 0 if there are none."""
    return zero_if_null(F.sum(to_decimal(base_units))).cast("decimal(38,0)")


def base_units_to_tokens(base_units: ColumnOrName, decimals: int) -> Column:
    """Convert base units to tokens, as ``decimal(38, decimals)`` with a scale of up to 8.

    The casts keep the product's precision within 38, beyond which Spark would reduce the scale.
    """
    scale_factor = lit(Decimal(1).scaleb(-decimals)).cast(
        f"decimal({decimals},{decimals})"
    )
    return (as_column(base_units).cast("decimal(29,0)") * scale_factor).cast(
        f"decimal(38,{decimals})"
    )


def parse_hex_quantity(text: ColumnOrName) -> Column:
    """Parse ``0x`` followed by 1 to 30 hex digits as an exact ``decimal(38,0)``; otherwise null."""
    text = as_column(text)
    digits = lpad(substring(text, 3, 30), 30, "0")
    high, low = (
        to_decimal(conv(substring(digits, start, 15), 16, 10)) for start in (1, 16)
    )
    value = (high * to_decimal(lit(16**15)) + low).cast("decimal(38,0)")
    return when(text.rlike(r"\A0x\p{XDigit}{1,30}\z"), value)


def parse_stellar_amount(text: ColumnOrName) -> Column:
    """Parse a Stellar amount, a 64-bit number with seven decimal places, without precision loss."""
    return as_column(text).try_cast("decimal(19,7)")
