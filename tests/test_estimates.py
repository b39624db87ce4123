"""Check approximate query results against exact brute-force results, within error bounds."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from cartload.catalogue import all_queries
from cartload.profiling.measures import CHARTED_ORDER_COLUMNS, ORDER_MEASURES
from cartload.schemas import SOURCE_FIELDS
from tests.builders import rows
from tests.comparison import fetch_sql_pandas, fetch_sql_rows


def fetch_sorted_values(column_name, data_dir):
    sql = f"SELECT {column_name}::DOUBLE AS value FROM raw_lines WHERE isfinite({column_name}::DOUBLE) ORDER BY 1"
    return fetch_sql_pandas(sql, data_dir)["value"].to_numpy()


def assert_quantiles(row, sorted_values, rank_error):
    quantile_names = [
        name for name in row.asDict() if name in ("min", "max") or name[1:].isdigit()
    ]
    quantiles = [row[name] for name in quantile_names]
    count = len(sorted_values)
    if not count:
        assert set(quantiles) == {None}
        return
    assert quantiles == sorted(quantiles) and (quantiles[0], quantiles[-1]) == (
        sorted_values[0],
        sorted_values[-1],
    )
    for name in quantile_names[1:-1]:
        ranks = np.flatnonzero(sorted_values == row[name]) + 1
        assert (
            np.abs(ranks - int(name[1:]) / 100 * count).min() <= rank_error * count + 1
        )


def check_numeric_summary(result, data_dir):
    stats_by_column = {row.column_name: row for row in result.collect()}
    assert set(stats_by_column) == set(ORDER_MEASURES)
    for column_name, row in stats_by_column.items():
        values = fetch_sorted_values(column_name, data_dir)
        assert row.value_count == len(values)
        assert_quantiles(row, values, rank_error=0.001)
        if len(values) > 1:
            assert (row.mean, row.stddev) == pytest.approx(
                (values.mean(), values.std(ddof=1))
            )


def check_quantiles(result, data_dir):
    quantiles_by_column = {row.column_name: row for row in result.collect()}
    assert set(quantiles_by_column) == set(ORDER_MEASURES)
    for column_name, row in quantiles_by_column.items():
        assert_quantiles(
            row, fetch_sorted_values(column_name, data_dir), rank_error=0.01
        )


def check_sample(result, data_dir):
    actual = rows(result)
    assert actual == rows(result)
    for column_name in CHARTED_ORDER_COLUMNS:
        values = fetch_sorted_values(column_name, data_dir)
        sample_counts = Counter(
            {value: count for column, value, count in actual if column == column_name}
        )
        assert sample_counts.total() == min(
            len(values), 10_000
        ) and sample_counts <= Counter(values)
        sample = np.array(list(sample_counts.elements()))
        for value in np.unique(values):
            assert abs((sample <= value).mean() - (values <= value).mean()) <= 0.03


def check_distinct_estimates(result, data_dir):
    actual = rows(result)
    assert [row[0] for row in actual] == sorted(SOURCE_FIELDS)
    for column_name, estimate, row_count, has_null in actual:
        sql = f"SELECT {column_name} IS NULL, count(*) FROM raw_lines GROUP BY {column_name}"
        value_counts = fetch_sql_rows(sql, data_dir)
        assert abs(estimate - len(value_counts)) <= 0.05 * len(value_counts)
        assert row_count == sum(count for _, count in value_counts)
        assert has_null == any(is_null for is_null, _ in value_counts)


def check_active_users(result, data_dir):
    expected_rows = fetch_sql_rows(
        """
        WITH lines AS (
            SELECT department_id, fetched_at::DATE AS day, user_id FROM raw_lines
            WHERE user_id IS NOT NULL AND department_id IS NOT NULL
        )
        SELECT department_id, days.day, count(*) FILTER (lines.day = days.day),
               count(DISTINCT user_id) FILTER (lines.day = days.day), count(DISTINCT user_id)
        FROM (SELECT DISTINCT department_id, day FROM lines) days JOIN lines USING (department_id)
        WHERE lines.day BETWEEN days.day - 6 AND days.day GROUP BY ALL ORDER BY ALL
        """,
        data_dir,
    )
    for actual, expected in zip(rows(result), expected_rows, strict=True):
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(
            expected[3:], rel=0.05
        )


def check_frequent_pairs(result, data_dir):
    sql = "SELECT list(DISTINCT product_id) FROM orders_fact GROUP BY order_id"
    baskets = [sorted(products) for (products,) in fetch_sql_rows(sql, data_dir)]
    pair_counts = Counter(
        pair for products in baskets for pair in combinations(products, 2)
    )
    min_support = max(3, len(baskets) / 200)
    assert rows(result) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= min_support
    )


def check_similar_shoppers(result, data_dir):
    repeat_purchases = fetch_sql_rows(
        """
        SELECT user_id, list(product_id) FROM (
            SELECT user_id, product_id FROM orders_fact
            GROUP BY ALL HAVING count(DISTINCT order_id) >= 2
        ) GROUP BY ALL HAVING count(*) >= 5 ORDER BY user_id
        """,
        data_dir,
    )
    expected = set()
    for (user_a, products_a), (user_b, products_b) in combinations(repeat_purchases, 2):
        intersection_size = len(set(products_a) & set(products_b))
        union_size = len({*products_a, *products_b})
        if intersection_size / union_size >= 0.5:
            expected.add(
                (user_a, user_b, intersection_size, intersection_size / union_size)
            )
    actual = rows(result)
    assert set(actual) <= expected and len(set(actual)) == len(actual)
    assert len(expected) - len(actual) <= max(1, 0.1 * len(expected))


CHECKS = {
    "approx_similar_shoppers": check_similar_shoppers,
    "approx_frequent_pairs": check_frequent_pairs,
    "approx_active_users": check_active_users,
    "approx_profile_distinct": check_distinct_estimates,
    "chart_sample": check_sample,
    "profile_numeric": check_numeric_summary,
    "profile_quantiles": check_quantiles,
}


@pytest.fixture(scope="module")
def outcomes(spark, start_checks, folders):
    def check(name: str, tables: str) -> None:
        CHECKS[name](all_queries()[name](spark, folders[tables]), folders[tables])

    return start_checks(test_estimate_is_within_its_bound, check)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", CHECKS)
def test_estimate_is_within_its_bound(request, outcomes, name, tables):
    outcomes[request.node.callspec.id].result()
