"""Scalar column expressions built from Spark's own functions (no Python UDFs)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Digits with at most one point, a sign and an exponent, white space around them.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def normalized_columns(df: DataFrame) -> dict[str, str]:
    """Map each trimmed, lower-cased column name to the name as delivered."""
    out: dict[str, str] = {}
    for name in df.columns:
        out.setdefault(name.strip().lower(), name)
    return out


def number_text(col: Column) -> Column:
    """The text if it writes a plain number, else null.

    Spark's own casts would also read ``2.1d`` and ``0x1p3`` as numbers.
    """
    text = col.cast(T.StringType())
    return F.when(text.rlike(NUMBER_TEXT), text)


def conform(col: Column, source: T.DataType, target: T.DataType) -> Column:
    """Convert a raw value to a declared type; unusable values become null.

    Text is trimmed and read as a number, NaN is missing, decimals are rounded
    half away from zero to the target scale, and values that do not fit the
    target type become null instead of failing the job. Integers are parsed
    through a decimal so that text such as ``31.0`` still reads as 31.
    Text targets keep the value as text.
    """
    if isinstance(target, T.StringType):
        return col.cast(T.StringType())
    exact = isinstance(target, (T.IntegralType, T.DecimalType))
    if isinstance(source, (T.IntegralType, T.DecimalType, T.BooleanType)):
        value = col
    elif isinstance(source, (T.FloatType, T.DoubleType)):
        value = F.when(~F.isnan(col), col)
    else:  # text keeps all its digits on the way to an exact type
        value = number_text(col).try_cast(T.DecimalType(38, 18) if exact else T.DoubleType())
    if isinstance(target, T.IntegralType) and not isinstance(source, (T.IntegralType,
                                                                      T.BooleanType)):
        value = value.try_cast(T.DecimalType(38, 0))
    return value.try_cast(target)


def overflows(col: Column, source: T.DataType, target: T.DecimalType) -> Column:
    """True when a present, numeric raw value does not fit ``target`` after rounding."""
    if isinstance(source, T.StringType):
        num = number_text(col).try_cast(T.DoubleType())
    else:
        num = col.cast(T.DoubleType())
    usable = num.isNotNull() & ~F.isnan(num)
    return usable & num.try_cast(target).isNull()


def strip_quotes(col: Column) -> Column:
    """Remove apostrophes and white space from a code such as ``'17031'``."""
    return F.regexp_replace(col, r"['\s]", "")


def fips_number(col: Column) -> Column:
    """Cleaned FIPS text read as an integer; anything else is null."""
    cleaned = strip_quotes(col)
    return F.when(cleaned.rlike(r"^[0-9]+$"), cleaned.try_cast(T.LongType()))


def to_rate(col: Column, scale: int = 3, precision: int = 6) -> Column:
    """Trimmed text read as a number and rounded to ``scale`` places; bad text is null."""
    return number_text(col).try_cast(T.DoubleType()).try_cast(T.DecimalType(precision, scale))


def compose_fips(state: Column, county: Column) -> Column:
    """Five-digit county code: state code followed by the county padded to 3 digits."""
    return state.cast("long") * 1000 + county.cast("long")


def split_fips(col: Column) -> tuple[Column, Column]:
    """(state, county) parts of a 5-digit county code: code // 1000 and code % 1000."""
    code = col.cast("long")
    return F.floor(code / 1000).cast("int"), (code % 1000).cast("int")


def decode(col: Column, mapping: Mapping) -> Column:
    """Map codes to labels with a literal map; unknown codes and nulls become null."""
    pairs = []
    for key, value in mapping.items():
        pairs.extend([F.lit(key), F.lit(value)])
    return F.try_element_at(F.create_map(*pairs), col)


def round_half_up(value: Column, digits: int) -> Column:
    """Round an exact (decimal) value half away from zero and return a double."""
    return F.round(value, digits).cast(T.DoubleType())


def exact_mean(col: Column) -> Column:
    """Mean of the non-null values of a decimal or integer column, kept exact.

    The sum of decimals is exact in Spark and the division is carried at a
    scale far beyond any rounding applied later, so rounding the result gives
    the same answer as rounding the true mean. Null when there are no values.
    """
    return F.try_divide(F.sum(col), F.count(col))


def mean_double(col: Column) -> Column:
    """Exact mean of non-null values returned as a double."""
    return exact_mean(col).cast(T.DoubleType())


def rounded_mean(col: Column, digits: int) -> Column:
    """Exact mean rounded half away from zero to ``digits`` places, as a double."""
    return round_half_up(exact_mean(col), digits)


def significance_stars(p: Column, style: str = "table") -> Column:
    """Significance label of a p-value.

    ``table``: 'Yes ***' below 0.001, 'Yes **' below 0.01, 'Yes *' below 0.05,
    else 'No'. ``strict``: 'Yes ***' below 0.001, else 'No'.
    ``stars``: '***', '**', '*' or 'ns'.
    """
    if style == "strict":
        return F.when(p < 0.001, "Yes ***").otherwise("No")
    if style == "stars":
        return (F.when(p < 0.001, "***").when(p < 0.01, "**").when(p < 0.05, "*")
                .otherwise("ns"))
    return (F.when(p < 0.001, "Yes ***").when(p < 0.01, "Yes **")
            .when(p < 0.05, "Yes *").otherwise("No"))


def fixed(value: Column, digits: int) -> Column:
    """Fixed-point text rounded half away from zero, no thousands separators."""
    return F.round(value.cast("decimal(38,18)"), digits).cast("string")


def scientific(value: Column, digits: int = 2) -> Column:
    """Scientific notation with a signed two-digit exponent, like ``1.23e-04``; null for null."""
    return F.when(value.isNotNull(), F.format_string(f"%.{digits}e", value))


def thousands(value: Column, digits: int = 0, unit: str = "") -> Column:
    """Text with thousands separators after an optional currency sign; null for null."""
    sign = F.when(value < 0, "-").otherwise("")
    return F.concat(sign, F.lit(unit), F.format_number(F.abs(value), digits))
