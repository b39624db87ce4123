"""Tests for shopper history, demand and data quality audits against hand-calculated results."""

from datetime import date, datetime

from cartload.analytics import demand, segments, shoppers
from cartload.quality import consistency, dependencies, drift, runs, spelling
from cartload.schemas import DAYS_SINCE_PRIOR
from tests.builders import basket, fact, make_line, raw, rows


def make_order_history(spark, products_by_order_number, **overrides):
    orders = products_by_order_number.items()
    baskets = [
        basket(number, products, order_number=number, **overrides)
        for number, products in orders
    ]
    return fact(spark, [line for order_lines in baskets for line in order_lines])


def test_streak_continues_across_missing_order_numbers(spark):
    history_df = make_order_history(
        spark, {1: [1], 2: [1, 1], 9: [1, 2], 10: [2], 11: [1, 2]}
    )
    candidates_df = shoppers.subscription_candidates(history_df)
    assert rows(candidates_df) == [(1, 1, 5, 4, 3, 1), (1, 2, 5, 3, 3, 3)]


def test_streak_length_is_unbounded(spark):
    history_df = make_order_history(
        spark, {number: [1 if number != 70 else 2] for number in range(1, 201)}
    )
    assert rows(shoppers.subscription_candidates(history_df)) == [
        (1, 1, 200, 199, 130, 130)
    ]


def test_repurchase_interval_sums_intervening_order_gaps(spark):
    history_df = make_order_history(
        spark, {1: [1], 2: [1], 3: [2], 4: [2], 5: [1]}, **{DAYS_SINCE_PRIOR: 7.0}
    )
    intervals_df = shoppers.product_repurchase_interval(history_df, min_intervals=2)
    assert rows(intervals_df) == [(1, 2, 1, 14.0, 14.0)]


def test_carryover_requires_consecutive_order_numbers(spark):
    trend_df = shoppers.basket_trend_by_order_number(
        make_order_history(spark, {1: [1], 2: [1, 2], 4: [1]})
    )
    assert rows(trend_df, "stage", "carryover_share") == [
        (1, None),
        (2, 0.5),
        (4, None),
    ]


def test_promotion_is_detected_as_demand_spike(spark):
    baseline_orders = [
        basket(order_id, [1, 2 + order_id % 20], batch_id=str(order_id // 100))
        for order_id in range(400)
    ]
    promotion_orders = [
        basket(order_id, [2, 2], batch_id="1") for order_id in range(400, 430)
    ]
    lines_df = raw(
        spark, [line for order in baseline_orders + promotion_orders for line in order]
    )
    assert rows(demand.demand_spikes(lines_df), "batch_id", "product_id", "orders") == [
        ("1", 2, 35)
    ]


def test_product_crossing_cumulative_share_threshold_stays_in_higher_class(spark):
    sales = {1: 70, 2: 15, 3: 10, 4: 5}
    lines = [
        make_line(product_id=product_id)
        for product_id, count in sales.items()
        for _ in range(count)
    ]
    classes = rows(
        demand.stock_classes(fact(spark, lines)), "product_id", "stock_class"
    )
    assert classes == [(1, "A"), (2, "A"), (3, "B"), (4, "C")]


def test_each_order_inconsistency_is_flagged_separately(spark):
    lines = [
        *basket(0, range(200)),
        *basket(1, [1]),
        make_line(
            order_id=1, product_id=2, add_to_cart_order=2, **{DAYS_SINCE_PRIOR: None}
        ),
        *basket(2, [1, 1]),
        *basket(3, [1]),
        make_line(order_id=3, product_id=2, add_to_cart_order=66),
        *basket(4, [1], order_number=1),
    ]
    assert rows(consistency.find_inconsistent_orders(fact(spark, lines))) == [
        (1, 2, True, False, False, False),
        (2, 2, False, True, False, False),
        (3, 2, False, False, True, False),
        (4, 1, False, False, False, True),
    ]


def test_reorder_flag_is_validated_against_prior_orders(spark):
    flags = {3: 1, 4: 0, 5: 1, 6: 0}
    lines = [
        make_line(order_number=number, reordered=flag) for number, flag in flags.items()
    ]
    audit_df = consistency.reorder_flag_audit(fact(spark, lines))
    assert rows(audit_df) == [(1, 4, 2, 2, 1, 50.0, 100.0)]


def test_reverted_product_attribute_creates_new_version(spark):
    lines = [
        make_line(batch_id=str(batch), product_name=name)
        for batch, name in enumerate("aaba")
    ]
    versions_df = drift.product_attribute_history(raw(spark, lines))
    assert rows(
        versions_df, "version", "product_name", "valid_from_batch", "valid_to_batch"
    ) == [
        (1, "a", "0", "2"),
        (2, "b", "2", "3"),
        (3, "a", "3", None),
    ]


def test_run_calendar_reports_daily_status_including_missed_runs(spark):
    def make_run_line(day, batch_id="first", **overrides):
        return make_line(
            fetched_at=datetime(2025, 1, day), batch_id=f"{day} {batch_id}", **overrides
        )

    lines = [
        make_run_line(1),
        make_run_line(3),
        make_run_line(3, "second"),
        make_run_line(4),
        make_run_line(4, user_id=None),
    ]
    assert rows(runs.run_calendar(raw(spark, lines)), "run_date", "status") == [
        (date(2025, 1, 1), "ok"),
        (date(2025, 1, 2), "missed"),
        (date(2025, 1, 3), "repeated"),
        (date(2025, 1, 4), "damaged"),
    ]


def test_spelling_variants_map_to_most_frequent_spelling(spark):
    names = ["Green Tea", "Green Tea", " green\ttea", "Greentea", None]
    variants_df = spelling.spelling_variants(
        raw(spark, [make_line(product_name=name) for name in names])
    )
    assert rows(variants_df) == [("product_name", " green\ttea", 1, "Green Tea", 2)]


def test_non_majority_values_per_key_count_as_dependency_conflicts(spark):
    lines = [make_line(product_name=name) for name in ("a", "a", "b", None)] + [
        make_line(product_id=2)
    ]
    conflicts_df = dependencies.dependency_conflicts(
        raw(spark, lines), [("product_id", "product_name")]
    )
    assert rows(conflicts_df) == [("product_id", "product_name", 2, 1, 1, 0.25)]


def test_retention_excludes_shoppers_with_unknown_first_order(spark):
    retained_lines = basket(1, [1, 2, 2], order_number=1) + basket(
        2, [3], order_number=6
    )
    churned_lines = basket(3, [1], user_id=2, order_number=1) + basket(
        4, [2], user_id=2, order_number=5
    )
    no_first_order_lines = basket(5, [1], user_id=3, order_number=9)
    lines_df = fact(spark, retained_lines + churned_lines + no_first_order_lines)
    retention_df = segments.first_basket_retention(lines_df, min_shoppers=1)
    assert rows(retention_df) == [(1, 2, 1, 0.5, 1.0), (2, 1, 1, 1.0, 2.0)]
