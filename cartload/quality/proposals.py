"""Infer validation rules from published history and evaluate them against landed lines.

A proposal has one row per ``column_name`` and ``rule``: ``required`` for columns with no nulls,
``range`` for a measure's min and max, and ``known_values`` for catalogue IDs and low-cardinality
string columns. Known values are stored in a separate table because a catalogue can be large.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from cartload.functions.columns import text_columns
from cartload.operators.skew import lookup_join
from cartload.operators.validation import ORDER_RULES
from cartload.profiling.categories import LOW_CARDINALITY_THRESHOLD, value_counts
from cartload.schemas import DAYS_SINCE_PRIOR, SOURCE_FIELDS, struct_of
from cartload.sources import files
from cartload.sources.lake import overwrite_folder
from cartload.sources.tables import literal_table
from cartload.workspace import scratch_scope, staged

REQUIRED = "required"
RANGE = "range"
KNOWN_VALUES = "known_values"
CATALOGUE_IDS = ("product_id", "aisle_id", "department_id")
MEASURES = tuple(ORDER_RULES.ranges)

_RULE_SCHEMA = struct_of(
    column_name=StringType(),
    rule=StringType(),
    lower_bound=DoubleType(),
    upper_bound=DoubleType(),
    value_count=LongType(),
)


class RuleProposal(NamedTuple):
    """The saved ``rules`` and their allowed (``column_name``, ``value``) pairs."""

    rules: DataFrame
    known_values: DataFrame


@scratch_scope()
def propose_rules(
    history: DataFrame, folder: str, few_values: int = LOW_CARDINALITY_THRESHOLD
) -> RuleProposal:
    """Infer rules from all of ``history`` and save them, overwriting the previous proposal."""
    categorical_columns = [*CATALOGUE_IDS, *text_columns(history, SOURCE_FIELDS)]
    distinct_values = staged(
        value_counts(history, categorical_columns)
        .select("column_name", "value")
        .dropna()
    )
    cardinalities = {
        name: cardinality
        for name, cardinality in distinct_values.groupBy("column_name")
        .count()
        .collect()
        if name in CATALOGUE_IDS or cardinality <= few_values
    }
    rules = [
        (name, KNOWN_VALUES, None, None, cardinality)
        for name, cardinality in cardinalities.items()
    ]

    not_null_aggs = [
        F.bool_and(F.isnotnull(name)).alias(name) for name in SOURCE_FIELDS
    ]
    min_max_aggs = [F.array(F.min(name), F.max(name)).alias(name) for name in MEASURES]
    is_complete, bounds = history.agg(
        F.struct(*not_null_aggs), F.struct(*min_max_aggs)
    ).first()
    rules += [
        (name, REQUIRED, None, None, None)
        for name in SOURCE_FIELDS
        if is_complete[name]
    ]
    rules += [
        (name, RANGE, *bounds[name], None)
        for name in MEASURES
        if None not in bounds[name]
    ]

    rules_df = literal_table(history.sparkSession, rules, _RULE_SCHEMA).coalesce(1)
    known_values = distinct_values.filter(F.col("column_name").isin(*cardinalities))
    return RuleProposal(
        overwrite_folder(rules_df, files.join(folder, "rules")),
        overwrite_folder(known_values, files.join(folder, KNOWN_VALUES)),
    )


def evaluate_rules(proposal: RuleProposal, lines: DataFrame) -> DataFrame:
    """Return each rule with its ``failed_lines`` and ``failed_batches`` counts."""
    rules = proposal.rules.collect()
    checks = [
        F.when(_violates_rule(rule), F.lit([rule.column_name, rule.rule]))
        for rule in rules
        if rule.rule != KNOWN_VALUES
    ]
    violations = F.array_compact(F.array(*checks).cast("array<array<string>>"))
    failures = lines.select("batch_id", F.explode(violations).alias("broken"))
    counts = failures.groupBy(
        failures.broken[0].alias("column_name"),
        failures.broken[1].alias("rule"),
        "batch_id",
    ).count()
    if categorical_columns := [
        rule.column_name for rule in rules if rule.rule == KNOWN_VALUES
    ]:
        counts = counts.unionByName(
            _count_unknown_values(lines, categorical_columns, proposal.known_values)
        )

    totals = counts.groupBy("column_name", "rule").agg(
        F.sum("count").alias("failed_lines"),
        F.count_distinct("batch_id").alias("failed_batches"),
    )
    evaluated_rules = proposal.rules.join(totals, ["column_name", "rule"], "left")
    return evaluated_rules.fillna(0, ["failed_lines", "failed_batches"])


def _violates_rule(rule: Row) -> Column:
    value = F.col(rule.column_name)
    if rule.rule == REQUIRED:
        return value.isNull()
    cast_value = value.cast("float") if rule.column_name == DAYS_SINCE_PRIOR else value
    return ~cast_value.between(rule.lower_bound, rule.upper_bound)


def _count_unknown_values(
    lines: DataFrame, columns: list[str], known_values: DataFrame
) -> DataFrame:
    """Count lines per column, value and batch for values missing from ``known_values``."""
    string_columns = [F.col(name).cast("string") for name in columns]
    values = lines.unpivot("batch_id", string_columns, "column_name", "value").dropna(
        subset="value"
    )
    counts = values.groupBy("column_name", "value", "batch_id").count()
    unknown_counts = lookup_join(
        counts, known_values, known_values.columns, "left_anti", known_values.count()
    )
    return unknown_counts.withColumn("rule", F.lit(KNOWN_VALUES)).drop("value")
