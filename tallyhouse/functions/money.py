"""Exact decimal arithmetic for monetary amounts.

Spark reduces the scale of a quotient or product that needs more than 38 digits to six, so rounding
the result causes double rounding: 12.24999999 would become 12.3. These functions keep intermediate
results exact and round once, half away from zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, try_divide, when

AMOUNT = "decimal(20,4)"
TOTAL = "decimal(38,4)"

# Wide enough for any sum of amounts, with spare precision for the arithmetic below.
_OPERAND_TYPE = "decimal(32,4)"


def total(amount: Column | str) -> Column:
    """Return the exact sum of a group, or null if all amounts are null."""
    return F.sum(amount).cast(TOTAL)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with zero, preserving the data type."""
    return coalesce(value, lit(0))


def safe_divide(part: Column, whole: Column) -> Column:
    """Return the unrounded quotient as a double, or null if `whole` is null or zero."""
    return try_divide(part.cast("double"), whole.cast("double"))


def variance_abs(actual: Column, target: Column) -> Column:
    """Return ``actual - target`` to two decimal places, treating a null target as zero."""
    return F.round(actual.cast(_OPERAND_TYPE) - coalesce_zero(target), 2).cast(
        "decimal(38,2)"
    )


def achievement_pct(actual: Column, target: Column) -> Column:
    """Return `actual` as a percentage of `target`, rounded to one decimal place."""
    return percentage(actual.cast(_OPERAND_TYPE), target.cast(_OPERAND_TYPE), places=1)


def percentage(part: Column, whole: Column, places: int) -> Column:
    """Return ``100 * part / whole`` to `places` decimals, or null if `whole` is null or zero."""
    divisor = F.abs(whole) * 2
    dividend = F.abs(part) * (200 * 10**places) + F.abs(whole)
    unscaled = ((dividend - dividend % divisor) / divisor).cast(
        f"decimal({37 - places},0)"
    )
    signed = when((part < 0) == (whole < 0), unscaled).otherwise(-unscaled)
    scale_factor = lit(f"1e-{places}").cast(f"decimal({places},{places})")
    return when(whole != 0, signed * scale_factor)


def extended_price(quantity: Column, price: Column) -> Column:
    """Return ``quantity * price`` rounded to two decimal places.

    The full product of two amounts needs 40 digits, so the integer and fractional parts of the
    quantity are multiplied separately. Truncating the magnitude to four decimal places cannot
    change how it rounds to cents.
    """
    int_part = floor(F.abs(quantity)).cast("decimal(16,0)")
    frac_part = (F.abs(quantity) - int_part).cast("decimal(4,4)")
    magnitude = F.round(int_part * F.abs(price) + floor(frac_part * F.abs(price), 4), 2)
    return when((quantity < 0) == (price < 0), magnitude).otherwise(-magnitude)
