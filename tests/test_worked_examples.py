"""Test analytics and audit queries on small datasets with hand-computed results."""

from datetime import date

import pytest

from cartload.catalogue import all_queries
from cartload.schemas import DAYS_SINCE_PRIOR
from tests.builders import basket, make_line, rows, write_tables

NEW = "New (1 order)"
RETURNING = "Returning (2-5 orders)"
REGULAR = "Regular (6-15 orders)"
LOYAL = "Loyal (16+ orders)"

# Shopper 1 is new (three lines). Shoppers 2 (four lines) and 3 (one line) are returning.
SHOPPER_LINES = [
    *basket(1, [1, 1, 2], user_id=1, order_number=1, department="dairy"),
    *basket(2, [1], user_id=2, order_number=1, department="produce"),
    *basket(3, [1], user_id=2, order_number=2, department="dairy", reordered=1),
    *basket(4, [2, 3], user_id=2, order_number=5, department=None),
    *basket(5, [4], user_id=3, order_number=5, department=None),
]
# Ten baskets: product 1 appears in six, product 2 in four and product 3 in five.
# Product 1 co-occurs with product 2 four times and with product 3 three times.
BASKET_LINES = [
    make_line(
        order_id=order,
        product_id=product,
        aisle_id=10 * product,
        add_to_cart_order=position,
    )
    for order, products in enumerate(
        [[1, 2, 1], [1, 2], [2, 1], [3, 1, 2], [3, 1], [3, 1], [3], [3], [4], [4]]
    )
    for position, product in enumerate(products, start=1)
]


@pytest.fixture
def result_of(spark, tmp_path):
    def run_query(name, *columns, **tables):
        actual = rows(
            all_queries()[name](spark, write_tables(tmp_path, **tables)), *columns
        )
        return [pytest.approx(row) for row in actual]

    return run_query


def test_reminders_count_each_order_once_and_require_days_since_prior(result_of):
    orders = [
        (1, 4.0, 9, 5),
        (1, 7.0, 9, 1),
        (1, None, 8, 1),
        (2, 0.5, 7, 1),
        (3, None, 7, 1),
    ]
    lines = [
        make_line(
            order_id=order,
            user_id=user,
            order_hour_of_day=hour,
            **{DAYS_SINCE_PRIOR: gap}
        )
        for order, (user, gap, hour, size) in enumerate([*orders, (2, None, 6, 1)])
        for _ in range(size)
    ]
    assert result_of("reorder_reminders", orders_fact=lines) == [
        (1, 2, 5.5, 4, 9),
        (2, 1, 0.5, 0, 6),
    ]


def test_basket_size_distribution_accumulates_in_descending_order(result_of):
    assert result_of("basket_size_distribution", orders_fact=SHOPPER_LINES) == [
        (NEW, 3, 1, 1.0),
        (RETURNING, 1, 3, 1.0),
        (RETURNING, 2, 1, 0.25),
    ]


def test_null_department_lines_count_toward_segment_but_not_department_mix(result_of):
    assert result_of("segment_department_mix", orders_fact=SHOPPER_LINES) == [
        (NEW, "dairy", 3, 1, 1.0, 1.25),
        (RETURNING, "dairy", 1, 1, 0.5, 0.625),
        (RETURNING, "produce", 1, 1, 0.5, 2.5),
    ]


def test_retention_curve_counts_shoppers_up_to_their_max_order_number(result_of):
    expected = [(1, 1, 3, 1.0, 2 / 3), (5, 2, 2, 2 / 3, 0.0)]
    assert result_of("retention_curve", orders_fact=SHOPPER_LINES) == expected


def test_segment_migration_ignores_invalid_lines_and_never_downgrades(result_of):
    new_lines = [
        make_line(user_id=1, order_number=6),
        make_line(user_id=2, order_number=1),
        make_line(user_id=3, order_number=20, order_dow=7),
        make_line(user_id=4, order_number=16),
        make_line(user_id=5, aisle=None),
    ]
    assert result_of(
        "segment_migration", orders_fact=SHOPPER_LINES, raw_lines=new_lines
    ) == [
        (NEW, REGULAR, 1),
        (RETURNING, RETURNING, 2),
        ("Unseen", LOYAL, 1),
    ]


def test_heatmap_includes_all_time_slots_and_flags_tied_peaks(result_of):
    order_hours = [(1, 8), (1, 8), (2, 8), (2, 9), (3, 9), (4, 23)]
    lines = [
        make_line(order_id=order, order_hour_of_day=hour) for order, hour in order_hours
    ]
    nonempty_slots = {
        (3, 8): (2, 1, 3, True),
        (3, 9): (2, 1, 2, True),
        (3, 23): (1, 1, 1, False),
    }
    assert result_of("day_hour_heatmap", orders_fact=lines) == [
        (day, hour, *nonempty_slots.get((day, hour), (0, 0, 0, False)))
        for day in range(7)
        for hour in range(24)
    ]


def test_rollup_counts_distinct_per_level_and_keeps_null_department(result_of):
    lines = [*SHOPPER_LINES, make_line(order_id=1, department="dairy", aisle="milk")]
    assert result_of("category_rollup", orders_fact=lines) == [
        ("aisle", "dairy", "fruit", 4, 2, 2, 25.0),
        ("aisle", "dairy", "milk", 1, 1, 1, 0.0),
        ("aisle", "produce", "fruit", 1, 1, 1, 0.0),
        ("aisle", None, "fruit", 3, 2, 2, 0.0),
        ("department", "dairy", None, 5, 2, 2, 20.0),
        ("department", "produce", None, 1, 1, 1, 0.0),
        ("department", None, None, 3, 2, 2, 0.0),
        ("total", None, None, 9, 5, 3, 11.11),
    ]


def test_aisle_share_denominator_includes_products_outside_top_n(result_of):
    lines = [*basket(1, [*range(22), 21, 21, 21]), make_line(aisle_id=2, product_id=21)]
    assert result_of("top_products_per_aisle", orders_fact=lines) == [
        (1, 1, 21, 4, 4 / 25),
        *((1, product + 2, product, 1, (product + 5) / 25) for product in range(19)),
        (2, 1, 21, 1, 1.0),
    ]


def test_association_rules_are_bidirectional_with_symmetric_lift(result_of):
    assert result_of("product_association_rules", orders_fact=BASKET_LINES) == [
        (1, 2, 4, 0.4, 4 / 6, 5 / 3),
        (1, 3, 3, 0.3, 0.5, 1.0),
        (2, 1, 4, 0.4, 1.0, 5 / 3),
        (3, 1, 3, 0.3, 0.6, 1.0),
    ]


def test_bought_together_ranks_by_jaccard_similarity(result_of):
    assert result_of("bought_together", orders_fact=BASKET_LINES) == [
        (1, 1, 2, 4, 4 / 6),
        (1, 2, 3, 3, 3 / 8),
        (2, 1, 1, 4, 4 / 6),
        (3, 1, 1, 3, 3 / 8),
    ]


def test_aisle_affinity_uses_earliest_cart_position(result_of):
    expected = [(10, 20, 4, 6, 4, 3, 5 / 3), (10, 30, 3, 6, 5, 0, 1.0)]
    assert result_of("aisle_affinity", orders_fact=BASKET_LINES) == expected


def test_drift_includes_categories_missing_from_batch(result_of):
    aisles = {"a": ["x", None], "b": ["y"] * 6}
    lines = [
        make_line(batch_id=batch, aisle=aisle)
        for batch in aisles
        for aisle in aisles[batch]
    ]
    stable_columns = ["department", "order_hour_of_day", "reordered"]
    assert result_of("batch_drift", raw_lines=lines) == [
        ("a", "aisle", 2, 0.75, 0.75),
        *(("a", name, 2, 0.0, 0.0) for name in stable_columns),
        ("b", "aisle", 6, 0.25, 0.25),
        *(("b", name, 6, 0.0, 0.0) for name in stable_columns),
    ]
