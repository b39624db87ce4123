"""Test the physical plan properties that jobs rely on at scale."""

import re

import pytest

from cartload.analytics import cards, demand, shoppers
from cartload.operators import skew
from cartload.operators.validation import clean_lines
from cartload.plans.dashboard import Dashboard
from cartload.profiling import columns, measures
from cartload.sources.tables import ORDERS_FACT, RAW_LINES


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def test_top_products_uses_column_pruning_and_partial_aggregation(
    spark, sample_dir, plan_of
):
    plan = plan_of(cards.top_products(ORDERS_FACT.read(spark, sample_dir)))
    assert "ReadSchema: struct<product_name:string,reordered:int>" in plan
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan


def test_segment_queries_use_single_scan_and_no_window(spark, sample_dir, plan_of):
    fact_df = ORDERS_FACT.read(spark, sample_dir)
    for query in (cards.basket_size_by_segment, shoppers.basket_trend_by_order_number):
        plan = plan_of(query(fact_df))
        assert (steps(plan, "Scan parquet"), steps(plan, "Window")) == (1, 0)


def test_validation_filters_are_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(clean_lines(RAW_LINES.read(spark, sample_dir)))
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert (
        "IsNotNull(user_id)" in pushed_filters
        and "LessThanOrEqual(order_dow,6)" in pushed_filters
    )


@pytest.mark.parametrize(
    "report",
    [columns.null_report, columns.approx_distinct_report, measures.numeric_summary],
)
def test_report_profiles_all_columns_in_single_scan(spark, sample_dir, plan_of, report):
    assert (
        steps(plan_of(report(RAW_LINES.read(spark, sample_dir))), "Scan parquet") == 1
    )


def test_lookup_is_broadcast_only_when_known_to_be_small(spark, plan_of):
    def count_broadcasts(lookup_rows):
        joined_df = skew.lookup_join(
            spark.range(9), spark.range(9), ["id"], lookup_rows=lookup_rows
        )
        return steps(plan_of(joined_df), "BroadcastExchange")

    assert [count_broadcasts(size) for size in (9, None, skew.BROADCAST_ROWS + 1)] == [
        1,
        0,
        0,
    ]


def test_category_rollup_aggregates_before_expand(spark, sample_dir, plan_of):
    plan = plan_of(demand.category_rollup(ORDERS_FACT.read(spark, sample_dir)))
    assert re.findall(r"Expand \(\d+\)\W+(\w+)", plan) == ["HashAggregate"]
    assert steps(plan, "Scan parquet") == 1


def test_fact_table_is_scanned_twice_for_pairs_and_five_times_for_dashboard(
    spark, sample_dir, tmp_path
):
    source_df = ORDERS_FACT.read(spark, sample_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    fact_df = source_df.mapInArrow(count_rows, source_df.schema)
    cards.product_pairs(fact_df).collect()
    assert rows_read.value == 2 * source_df.count()
    Dashboard().refresh(fact_df, str(tmp_path))
    assert rows_read.value == (2 + 5) * source_df.count()
