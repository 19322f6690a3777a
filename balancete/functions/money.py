"""Fixed-point arithmetic for money and quantities.

Internally, money is stored in cents and quantities in thousandths, both as bigint. This makes sums
exact, independent of partitioning, and about ten times faster than sums of decimals. Values are
converted to decimal reais and units only for output.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from balancete.functions.columns import ColumnLike, as_column

MONEY_SCALE = 2
QUANTITY_SCALE = 3

# Sign, digits, decimal point and exponent, optionally padded with ASCII spaces. '1,50' and 'R$ 9,00' don't match.
NUMERIC_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
# Brazilian currency format, e.g. 'R$ -1.234,5'. Only the digits and the decimal comma are required.
BRAZILIAN_MONEY_PATTERN = r"\A(R\$)? *-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]{1,2}\z"


def _round_to_scaled_integer(
    float_value: Column, exact_value: Column, scale: int
) -> Column:
    """Scale and round to bigint in floating point, falling back to decimal near ties and for very large values."""
    scaled = float_value * 10**scale
    rounded = F.rint(scaled)
    is_float_safe = (F.abs(scaled) < 1e12) & (F.abs(scaled - rounded) < 0.499)
    decimal_result = (exact_value.try_cast(f"decimal(18,{scale})") * 10**scale).cast(
        "bigint"
    )
    return F.when(is_float_safe, rounded.cast("bigint")).when(
        F.abs(scaled) < 1e19, decimal_result
    )


def scaled_number(number: ColumnLike, scale: int) -> Column:
    """Convert to integer units of 10^-scale, rounding half away from zero; null if not finite or over 18 digits."""
    return _round_to_scaled_integer(
        as_column(number).cast("double"), as_column(number), scale
    )


def scaled_text(text: ColumnLike, scale: int) -> Column:
    """Parse numeric text and scale it like `scaled_number`. Non-numeric text becomes null."""
    text = as_column(text)
    return F.when(
        text.rlike(NUMERIC_PATTERN),
        _round_to_scaled_integer(text.try_cast("double"), text, scale),
    )


def parse_cents_lenient(text: ColumnLike) -> Column:
    """Parse numeric text or Brazilian-formatted currency as cents, returning null for anything else."""
    text = as_column(text)
    normalized = F.when(
        text.rlike(BRAZILIAN_MONEY_PATTERN), F.translate(text, ",.R$ ", ".")
    ).otherwise(text)
    return scaled_text(normalized, MONEY_SCALE)


def reais(cents: ColumnLike) -> Column:
    """Convert cents to decimal(18,2) reais."""
    return (as_column(cents) * F.expr("0.01BD")).cast("decimal(18,2)")


def millis_to_quantity(millis: ColumnLike) -> Column:
    """Convert thousandths to a decimal(18,3) quantity."""
    return (as_column(millis) * F.expr("0.001BD")).cast("decimal(18,3)")


def cent_columns_to_reais(*names: str) -> list[Column]:
    """Convert the given columns from cents to reais, keeping their names."""
    return [reais(name).alias(name) for name in names]


def amount() -> Column:
    """Convert the `cents` column to the output column `amount`, in reais."""
    return reais("cents").alias("amount")


def quantity() -> Column:
    """Convert the `millis` column to the output column `quantity`, in units."""
    return millis_to_quantity("millis").alias("quantity")


def percent(part: ColumnLike, total: ColumnLike) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0. Adding 0.0 normalizes negative zero."""
    return F.try_divide(as_column(part) * 100.0, as_column(total)) + 0.0


def percent_or_zero(part: ColumnLike, total: ColumnLike) -> Column:
    """Return `part` as a percentage of `total`, or 0 if `total` is 0."""
    return F.when(as_column(total) == 0, 0.0).otherwise(percent(part, total))


def unit_price(cents: ColumnLike = "cents", millis: ColumnLike = "millis") -> Column:
    """Compute reais per unit. A single division of two whole numbers ensures equal prices give equal doubles."""
    return F.try_divide(as_column(cents) * 10.0, as_column(millis))
