"""Tests for dashboard cards against hand-calculated results."""

import pytest

from cartload.analytics import cards, name_pairs
from cartload.schemas import DAYS_SINCE_PRIOR
from tests.builders import basket, fact, make_line, rows


def test_avg_days_between_orders_averages_over_lines_and_ignores_nulls(spark):
    lines = basket(1, [1, 2, 3], **{DAYS_SINCE_PRIOR: 10.0}) + [
        make_line(**{DAYS_SINCE_PRIOR: 2.0}),
        make_line(**{DAYS_SINCE_PRIOR: None}),
    ]
    assert rows(cards.avg_days_between_orders(fact(spark, lines))) == [(8.0,)]


def test_duplicated_order_counts_once_with_doubled_basket_size(spark):
    duplicated_df = fact(spark, basket(1, [1, 2]) * 2)
    assert rows(cards.avg_basket_size(duplicated_df)) == [(4.0,)]
    assert rows(cards.orders_by_day(duplicated_df)) == [(3, 1)]
    assert rows(cards.top_departments(duplicated_df)) == [("produce", 1, 4)]
    assert rows(cards.product_pairs(duplicated_df)) == [("product 1", "product 2", 4)]


def test_loyalty_segments_use_max_order_number(spark):
    lines = [
        make_line(user_id=number, order_number=number)
        for number in (0, 1, 2, 5, 6, 15, 16)
    ]
    assert rows(cards.loyalty_segments(fact(spark, lines))) == [
        ("Loyal (16+ orders)", 2),
        ("New (1 order)", 1),
        ("Regular (6-15 orders)", 2),
        ("Returning (2-5 orders)", 2),
    ]


def test_earlier_baskets_are_attributed_to_latest_segment(spark):
    regular_user_lines = basket(1, [1], order_number=1) + basket(
        2, [1, 2], order_number=6
    )
    new_user_lines = basket(3, [1, 2, 3], user_id=2, order_number=1)
    actual = cards.basket_size_by_segment(
        fact(spark, regular_user_lines + new_user_lines)
    ).collect()
    assert [tuple(row) for row in actual] == [
        ("New (1 order)", 3.0, 1),
        ("Regular (6-15 orders)", 1.5, 1),
    ]


def test_reorder_rate_requires_five_lines_and_rounds_half_to_even(spark):
    lines = [
        make_line(reordered=1),
        *[make_line()] * 31,
        *[make_line(product_id=2, reordered=1)] * 4,
    ]
    assert rows(cards.product_reorder_rate(fact(spark, lines))) == [
        ("product 1", 32, 1, 3.12)
    ]


def test_ties_sort_by_ascending_code_point_with_nulls_last(spark):
    names = ["😀", "￮", "a", "B"]
    products_df = fact(spark, [make_line(product_name=name) for name in names])
    assert rows(cards.top_products(products_df, limit=3), "product_name") == [
        ("B",),
        ("a",),
        ("￮",),
    ]
    aisles_df = fact(spark, [make_line(department=None), make_line(department="z")] * 5)
    assert rows(cards.aisle_performance(aisles_df, limit=1), "department") == [("z",)]


def test_pair_members_are_ordered_by_id_and_grouped_by_name(spark):
    names = {1: "tea", 2: "jam", 3: "tea"}
    lines = [
        make_line(order_id=order_id, product_id=product_id, product_name=name)
        for order_id in range(3)
        for product_id, name in names.items()
    ]
    actual = rows(
        cards.product_pairs(fact(spark, lines + basket(8, [4, 5]) + basket(9, [4, 5])))
    )
    assert actual == [("jam", "tea", 3), ("tea", "jam", 3), ("tea", "tea", 3)]


def test_finds_top_pair_outside_best_selling_products(spark, monkeypatch):
    monkeypatch.setattr(name_pairs, "FIRST_CHOICE", 2)
    single_item_lines = [
        make_line(order_id=order_id, product_id=order_id % 2)
        for order_id in range(100, 140)
    ]
    top_pair_lines = [
        line for order_id in range(4) for line in basket(order_id, [8, 9])
    ]
    rare_pair_lines = [
        line for order_id in range(10, 13) for line in basket(order_id, [0, 1])
    ]
    top_pair_df = cards.product_pairs(
        fact(spark, single_item_lines + top_pair_lines + rare_pair_lines), limit=1
    )
    assert rows(top_pair_df) == [("product 8", "product 9", 4)]
