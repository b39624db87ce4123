"""Cast and validate order lines, and split them into clean and rejected rows."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, NumericType

from cartload.functions.casts import lenient_cast, equals_ignore_case
from cartload.schemas import (
    FACT_LINE,
    DAYS_SINCE_PRIOR,
    DAYS_SINCE_PRIOR_MISSING,
    SOURCE_FIELDS,
    VALIDATED_TYPES,
)

CLEAN = "clean"
REJECTED = "rejected"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


@dataclass(frozen=True)
class ValidationRules:
    """Row-level validation rules. Checks never evaluate to null, so no row is lost in a split.

    Attributes:
        required: Columns that must be non-null.
        ranges: Inclusive bounds for non-null values.
        placeholders: Per-column sentinel string that represents a missing value.
        types: The type each column is narrowed to before validation.
    """

    required: Sequence[str] = ()
    ranges: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    placeholders: Mapping[str, str] = field(default_factory=dict)
    types: Mapping[str, DataType] = field(default_factory=dict)

    @property
    def checked_columns(self) -> list[str]:
        """The columns that have a rule, in schema order."""
        names = dict.fromkeys([*self.types, *self.required, *self.ranges])
        return [name for name in names if name in self.required or name in self.ranges]

    def normalised(self, name: str) -> Column:
        """Cast the column to its target type. Placeholders and failed casts become null."""
        value = F.col(name)
        if name in self.placeholders:
            value = F.when(~equals_ignore_case(value, self.placeholders[name]), value)
        return value.try_cast(self.types[name]) if name in self.types else value

    def passes(self, name: str) -> Column:
        """Return whether the column satisfies its rules."""
        if name in self.required:
            return F.isnotnull(name) & self._is_acceptable(name)
        return F.isnull(name) | self._is_acceptable(name)

    def _is_acceptable(self, name: str) -> Column:
        """Check a non-null value, using simple comparisons to allow Parquet predicate pushdown."""
        if name not in self.ranges:
            return self.normalised(name).isNotNull()
        low, high = self.ranges[name]
        if isinstance(self.types.get(name), IntegerType):
            return (F.col(name) >= max(low, INT_MIN)) & (
                F.col(name) <= min(high, INT_MAX)
            )
        value = self.normalised(name)
        return value.isNotNull() & (value >= low) & (value <= high)

    def broken_rule(self, name: str) -> Column:
        """Return the violated rule: ``required``, ``placeholder`` or ``range``; null if valid."""
        value_rule = "placeholder" if name in self.placeholders else "range"
        rule = F.when(F.isnull(name), "required").otherwise(value_rule)
        return F.when(~self.passes(name), rule)

    def is_clean(self) -> Column:
        """Return whether the row satisfies every rule."""
        return reduce(
            operator.and_, map(self.passes, self.checked_columns), F.lit(True)
        )


# Rules for order lines. DAYS_SINCE_PRIOR is null for a first order, and the source caps it at 30.
ORDER_RULES = ValidationRules(
    required=tuple(
        name for name in SOURCE_FIELDS if name not in (DAYS_SINCE_PRIOR, "eval_set")
    ),
    ranges={
        "order_number": (1, INT_MAX),
        "order_dow": (0, 6),
        "order_hour_of_day": (0, 23),
        DAYS_SINCE_PRIOR: (0, 30),
        "add_to_cart_order": (1, INT_MAX),
        "reordered": (0, 1),
    },
    placeholders={"department": "missing"},
    types=VALIDATED_TYPES,
)


def cast_columns(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Leniently cast columns to ``types``, adding any missing columns as nulls."""
    source_types = {column.name: column.dataType for column in df.schema}
    return df.withColumns(
        {
            name: (
                lenient_cast(F.col(name), source_types[name], target_type)
                if name in source_types
                else F.lit(None).cast(target_type)
            )
            for name, target_type in types.items()
        }
    )


def normalise_lines(
    lines: DataFrame, rules: ValidationRules = ORDER_RULES
) -> DataFrame:
    """Cast to the validated types, null out placeholders and flag missing ``DAYS_SINCE_PRIOR``."""
    normalised = lines.withColumns(
        {name: rules.normalised(name) for name in SOURCE_FIELDS}
    )
    return normalised.withColumn(DAYS_SINCE_PRIOR_MISSING, F.isnull(DAYS_SINCE_PRIOR))


def assign_zones(lines: DataFrame, rules: ValidationRules = ORDER_RULES) -> DataFrame:
    """Normalise every raw line and add its ``zone``: clean or rejected."""
    zone = F.when(rules.is_clean(), CLEAN).otherwise(REJECTED)
    return normalise_lines(lines.withColumn("zone", zone), rules)


def clean_lines(lines: DataFrame, rules: ValidationRules = ORDER_RULES) -> DataFrame:
    """Keep the raw lines that satisfy every rule and normalise them."""
    return normalise_lines(lines.filter(rules.is_clean()), rules)


def rejected_lines(lines: DataFrame, rules: ValidationRules = ORDER_RULES) -> DataFrame:
    """Return invalid lines with their raw values, listing failures in ``failed_columns``."""
    failures = [F.when(~rules.passes(name), name) for name in rules.checked_columns]
    return lines.filter(~rules.is_clean()).withColumn(
        "failed_columns", F.concat_ws(",", *failures)
    )


def cast_text_lines(
    lines: DataFrame, rules: ValidationRules = ORDER_RULES
) -> DataFrame:
    """Cast lines ingested as strings. ``lost_values`` counts each line's failed numeric casts."""
    numeric_cols = [
        name for name, dtype in rules.types.items() if isinstance(dtype, NumericType)
    ]
    non_null_count = reduce(
        operator.add, [F.isnotnull(name).cast("int") for name in numeric_cols]
    )
    typed = cast_columns(lines.withColumn("given_values", non_null_count), rules.types)
    return (
        normalise_lines(typed, rules)
        .withColumn("lost_values", F.col("given_values") - non_null_count)
        .drop("given_values")
    )


def conform_to_fact(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform normalised lines to the fact table schema, with the ``keep`` columns first."""
    without_nan = lines.withColumn(
        DAYS_SINCE_PRIOR, F.when(~F.isnan(DAYS_SINCE_PRIOR), F.col(DAYS_SINCE_PRIOR))
    )
    flagged = without_nan.withColumn(
        DAYS_SINCE_PRIOR_MISSING, F.isnull(DAYS_SINCE_PRIOR)
    )
    return flagged.select(
        *keep, *[F.col(column.name).cast(column.dataType) for column in FACT_LINE]
    )
