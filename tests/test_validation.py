"""Test order line validation, rejection reasons and recovery of rejected lines."""

from dataclasses import replace

from cartload.operators.validation import (
    ORDER_RULES,
    ValidationRules,
    assign_zones,
    clean_lines,
    conform_to_fact,
    rejected_lines,
    cast_text_lines,
)
from cartload.schemas import (
    FACT_LINE,
    DAYS_SINCE_PRIOR,
    DAYS_SINCE_PRIOR_MISSING,
    SOURCE_FIELDS,
    UNTYPED_LINE,
)
from tests.builders import make_line, raw, rows, table, df_from_tuples


def get_failed_columns(spark, overrides, rules=ORDER_RULES):
    """Validate one line per override and return each line's failed columns, or None if valid."""
    lines = [
        make_line(**override, batch_id=str(index))
        for index, override in enumerate(overrides)
    ]
    failures = dict(
        rows(rejected_lines(raw(spark, lines), rules), "batch_id", "failed_columns")
    )
    return [failures.get(str(index)) for index in range(len(overrides))]


def test_only_days_since_prior_and_eval_set_are_nullable(spark):
    actual = get_failed_columns(spark, [{name: None} for name in SOURCE_FIELDS])
    assert actual == [
        None if name in (DAYS_SINCE_PRIOR, "eval_set") else name
        for name in SOURCE_FIELDS
    ]


def test_bounds_are_inclusive(spark):
    ranges = ORDER_RULES.ranges.items()
    in_range = [{name: bound} for name, bounds in ranges for bound in bounds]
    out_of_range = [
        {name: value} for name, (low, high) in ranges for value in (low - 1, high + 1)
    ]
    assert get_failed_columns(spark, in_range) == [None] * len(in_range)
    assert get_failed_columns(spark, out_of_range) == [
        name for override in out_of_range for name in override
    ]


def test_days_since_prior_is_downcast_before_validation(spark):
    gaps = [30.0000001, 30.001, float("nan"), float("inf")]
    assert get_failed_columns(spark, [{DAYS_SINCE_PRIOR: gap} for gap in gaps]) == [
        None,
        DAYS_SINCE_PRIOR,
        DAYS_SINCE_PRIOR,
        DAYS_SINCE_PRIOR,
    ]


def test_missing_placeholder_applies_only_to_department(spark):
    overrides = [
        {"department": text} for text in (" MiSSing ", "\tmissing", "", "missing item")
    ]
    assert get_failed_columns(spark, [*overrides, {"aisle": "missing"}]) == [
        "department",
        *[None] * 4,
    ]


def test_failed_columns_are_listed_in_schema_order(spark):
    override = {"reordered": 2, "department": "missing", "user_id": None}
    assert get_failed_columns(spark, [override]) == ["user_id,department,reordered"]


def test_missing_department_is_allowed_when_not_required(spark):
    required = [name for name in ORDER_RULES.required if name != "department"]
    valid_df = clean_lines(
        raw(spark, [make_line(department="missing")]),
        replace(ORDER_RULES, required=required),
    )
    assert rows(valid_df, "department") == [(None,)]


def test_rules_support_arbitrary_schemas(spark):
    readings_df = df_from_tuples(
        spark, [("a", 5), ("b", 500), (None, None)], "sensor string, level int"
    )
    rules = ValidationRules(required=["sensor"], ranges={"level": (0, 100)})
    assert rows(rejected_lines(readings_df, rules)) == [
        ("b", 500, "level"),
        (None, None, "sensor"),
    ]


def test_overflowing_value_is_null_in_rejected_zone(spark):
    zoned_df = assign_zones(
        raw(
            spark,
            [
                make_line(
                    order_id=2**40, order_number=2**32 + 1, **{DAYS_SINCE_PRIOR: None}
                )
            ],
        )
    )
    assert rows(
        zoned_df, "zone", "order_id", "order_number", DAYS_SINCE_PRIOR_MISSING
    ) == [("rejected", 2**40, None, True)]


def test_cast_text_lines_counts_failed_casts(spark):
    text_line = {
        "order_id": "n/a",
        "order_dow": "",
        DAYS_SINCE_PRIOR: "x",
        "reordered": "true",
        "aisle": " 7 ",
    }
    typed_df = cast_text_lines(table(spark, [text_line], UNTYPED_LINE))
    assert rows(
        typed_df, "lost_values", "reordered", "aisle", DAYS_SINCE_PRIOR_MISSING
    ) == [(3, 1, " 7 ", True)]


def test_conform_to_fact_replaces_nan_with_null(spark):
    conformed_df = conform_to_fact(
        raw(spark, [make_line(**{DAYS_SINCE_PRIOR: float("nan")})])
    )
    assert conformed_df.schema.simpleString() == FACT_LINE.simpleString()
    assert rows(conformed_df, DAYS_SINCE_PRIOR, DAYS_SINCE_PRIOR_MISSING) == [(None, 1)]
