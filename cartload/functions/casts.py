"""Lenient casts that return null for malformed or out-of-range values instead of failing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, IntegralType, NumericType

_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]*)? *\z"
_NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_INT64_OVERFLOW_BOUND = 1e19


def equals_ignore_case(text: Column, literal: str) -> Column:
    """Compare ``text`` with ``literal``, ignoring case and surrounding spaces (but not tabs)."""
    return text.rlike(rf"(?i)\A *\Q{literal}\E *\z")


def lenient_cast(value: Column, source: DataType, target: DataType) -> Column:
    """Cast ``value`` from the ``source`` type to the ``target`` type.

    For numeric targets, strings may use decimal or scientific notation, or be ``true`` or
    ``false``. Fractions are truncated toward zero when the target is an integer.
    """
    if source == target:
        return value
    if not isinstance(target, NumericType) or isinstance(
        source, NumericType | BooleanType
    ):
        return value.try_cast(target)
    text = value.cast("string")
    parse = _parse_integer if isinstance(target, IntegralType) else _parse_float
    number = (
        parse(text, target)
        .when(equals_ignore_case(text, "true"), 1)
        .when(equals_ignore_case(text, "false"), 0)
    )
    return number.cast(target)


def _parse_integer(text: Column, target: DataType) -> Column:
    """Parse an integer exactly. Casting via double would lose precision on 64-bit IDs."""
    # Check the magnitude first so extreme exponents never reach the decimal cast.
    magnitude = F.abs(text.cast("double"))
    scientific_value = F.when(magnitude < 1, 0).when(
        magnitude < _INT64_OVERFLOW_BOUND,
        text.try_cast("decimal(38,19)").try_cast(target),
    )
    integer_part = F.substring_index(text, ".", 1).try_cast(target)
    return F.when(text.rlike(_DECIMAL_PATTERN), integer_part).when(
        text.rlike(_NUMBER_PATTERN), scientific_value
    )


def _parse_float(text: Column, target: DataType) -> Column:
    number = text.try_cast(target)
    return F.when(text.rlike(_NUMBER_PATTERN), F.when(is_finite(number), number))


def is_finite(number: Column) -> Column:
    """Check that ``number`` is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")
