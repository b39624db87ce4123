"""Test that jobs bound per-task memory as input grows by adding tasks or using small batches."""

import re
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartload import session
from cartload.analytics import shoppers, visits
from cartload.learning import habits
from cartload.operators import skew
from cartload.quality import consistency
from tests.builders import basket, fact, make_line, rows

LINES, HELD_ROWS = 1200, 100


@pytest.fixture
def histories(spark, monkeypatch):
    """Return a fact table with 12 times the per-task row limit and too many visits to broadcast."""
    monkeypatch.setattr(session, "MIN_ROWS_PER_TASK", HELD_ROWS)
    monkeypatch.setattr(session, "MAX_HELD_ROWS", HELD_ROWS)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    baskets = [
        basket(
            10 * user + number,
            range(number, number + 5),
            user_id=user,
            order_number=number,
        )
        for user in range(60)
        for number in range(1, 5)
    ]
    return fact(spark, [line for lines in baskets for line in lines])


def max_partition_rows(df, partition_expr):
    return (
        df.select(partition_expr.alias("part"))
        .groupBy("part")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def get_bounded_shuffle_keys(plan):
    """Return the keys of hash repartitions with enough partitions for the per-task row limit."""
    shuffles = re.findall(r"hashpartitioning\((.*), (\d+)\), REPARTITION_BY_NUM", plan)
    return {
        re.sub(r"#\w+", "", keys)
        for keys, num_tasks in shuffles
        if int(num_tasks) >= LINES / HELD_ROWS
    }


def test_visit_join_bounds_partition_size(histories):
    assert (
        max_partition_rows(visits.purchases(histories), F.spark_partition_id())
        < 2 * HELD_ROWS
    )


def test_reorder_feature_generation_bounds_partition_size(histories):
    predictions_df = habits.predict_reorders(histories).predictions
    assert max_partition_rows(predictions_df, F.input_file_name()) < HELD_ROWS


def test_repurchase_interval_bounds_partition_size(histories, monkeypatch, capsys):
    original_staged = shoppers.staged

    def explain_and_stage(df):
        df.explain()
        return original_staged(df)

    monkeypatch.setattr(shoppers, "staged", explain_and_stage)
    intervals_df = shoppers.product_repurchase_interval(histories)
    assert "user_id, product_id, _block" in get_bounded_shuffle_keys(
        capsys.readouterr().out
    )
    assert rows(intervals_df.filter("product_id = 4")) == [(4, 180, 60, 7.0, 7.0)]


def test_reorder_flag_audit_bounds_partition_size(histories, capsys):
    consistency.reorder_flag_audit(histories).explain()
    expected = {"user_id, product_id, order_number", "user_id, product_id"}
    assert get_bounded_shuffle_keys(capsys.readouterr().out) == expected


def test_reorder_flag_audit_salts_hot_keys(spark, histories, monkeypatch, capsys):
    monkeypatch.setattr(skew, "ROWS_PER_KEY", HELD_ROWS)
    skewed_lines = [make_line(product_id=99, reordered=1)] * 600 + [
        make_line(product_id=99, order_number=3)
    ] * 200
    audit_df = consistency.reorder_flag_audit(
        histories.union(fact(spark, skewed_lines))
    )
    audit_df.explain()
    assert "user_id, product_id, order_number, salt" in get_bounded_shuffle_keys(
        capsys.readouterr().out
    )
    assert rows(audit_df)[-1] == (99, 800, 600, 200, 600, 75.0, 100.0)


def test_basket_trend_bounds_partition_size(histories, capsys):
    trend_df = shoppers.basket_trend_by_order_number(histories)
    trend_df.explain()
    assert get_bounded_shuffle_keys(capsys.readouterr().out) == {
        "user_id, order_number, product_id"
    }
    assert rows(trend_df, "stage", "carryover_share") == [
        (1, None),
        (2, 0.8),
        (3, 0.8),
        (4, 0.8),
    ]
