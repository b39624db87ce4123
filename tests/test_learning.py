"""Test the models for row coverage, accuracy against baselines and target leakage."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest

from cartload.catalogue import all_queries
from cartload.learning import departments, forecast, habits, substitutes
from cartload.learning.evaluation import binary_classification_metrics
from cartload.schemas import DAYS_SINCE_PRIOR
from tests.builders import (
    basket,
    fact,
    make_line,
    raw,
    rows,
    df_from_tuples,
    write_tables,
)
from tests.comparison import fetch_sql_pandas, fetch_sql_rows

# With fewer shoppers than this, skip accuracy checks and only require well-formed predictions.
MIN_SHOPPERS = 200
LAST_ORDERS_SQL = """(
    SELECT *, order_number = max(order_number) OVER (PARTITION BY user_id) AS is_last
    FROM orders_fact
)"""


def assert_keys_and_labels_match(found, sql, data_dir):
    """Assert that the key and label columns match the result of ``sql``, ignoring row order."""
    expected = fetch_sql_pandas(sql, data_dir)
    actual = found[list(expected.columns)]
    assert sorted(actual.itertuples(index=False)) == sorted(
        expected.itertuples(index=False)
    )


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / negatives


def check_reorders(found, data_dir):
    sql = f"""SELECT user_id, product_id, bool_or(is_last)::INT AS bought_last FROM {LAST_ORDERS_SQL}
              GROUP BY ALL HAVING NOT bool_and(is_last)"""
    assert_keys_and_labels_match(found, sql, data_dir)
    assert found.probability.between(0, 1).all()
    if found.user_id.nunique() >= MIN_SHOPPERS:
        assert area_under_roc(found.bought_last, found.probability) >= 0.75
        brier_score = ((found.bought_last - found.probability) ** 2).mean()
        assert brier_score <= 0.95 * found.bought_last.var(ddof=0)


def check_next_gap(found, data_dir):
    sql = f"""SELECT user_id, (max({DAYS_SINCE_PRIOR}) FILTER (is_last))::DOUBLE AS actual_gap FROM {LAST_ORDERS_SQL}
              GROUP BY ALL HAVING count(DISTINCT order_number) >= 3 AND actual_gap IS NOT NULL"""
    assert_keys_and_labels_match(found, sql, data_dir)
    assert found.predicted_gap.between(0, 30).all()
    if len(found) >= MIN_SHOPPERS:
        mae = (found.actual_gap - found.predicted_gap).abs().mean()
        assert mae <= 0.9 * (found.actual_gap - found.actual_gap.median()).abs().mean()


def check_lapsed_users(found, data_dir):
    sql = """SELECT DISTINCT user_id,
                    (NOT EXISTS (FROM raw_lines WHERE user_id = orders_fact.user_id))::INT AS lapsed
             FROM orders_fact"""
    assert_keys_and_labels_match(found, sql, data_dir)
    assert found.probability.between(0, 1).all()
    if len(found) >= MIN_SHOPPERS:
        assert area_under_roc(found.lapsed, found.probability) >= 0.7


def check_recommendations(found, data_dir):
    def fetch_pairs(sql):
        return set(fetch_sql_rows(sql, data_dir))

    later_purchases = fetch_pairs("SELECT user_id, product_id FROM raw_lines")
    best_sellers = fetch_pairs("""
        SELECT user_id, product_id
        FROM (SELECT DISTINCT user_id FROM orders_fact) CROSS JOIN
             (SELECT product_id, count(DISTINCT user_id) AS buyers FROM orders_fact GROUP BY ALL)
        ANTI JOIN orders_fact USING (user_id, product_id)
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY buyers DESC, product_id) <= 10
        """)
    recommendations = list(zip(found.user_id, found.product_id, strict=True))
    assert sorted(user for user, _ in set(recommendations)) == sorted(
        user for user, _ in best_sellers
    )
    assert fetch_pairs("SELECT user_id, product_id FROM orders_fact").isdisjoint(
        recommendations
    )
    assert list(found.bought_later) == [
        pair in later_purchases for pair in recommendations
    ]
    for _, user_recs in found.sort_values("rank").groupby("user_id"):
        assert list(user_recs["rank"]) == list(range(1, len(user_recs) + 1))
        assert (
            user_recs.score.is_monotonic_decreasing
            and np.isfinite(user_recs.score).all()
        )
    if found.user_id.nunique() >= MIN_SHOPPERS:
        assert found.bought_later.sum() > len(best_sellers & later_purchases)


def check_clusters(found, data_dir):
    sql = "SELECT user_id, count(*) AS line_count FROM orders_fact GROUP BY user_id"
    assert_keys_and_labels_match(found, sql, data_dir)
    if found.empty:
        return
    lines = fetch_sql_pandas("SELECT user_id, department_id FROM orders_fact", data_dir)
    shares = lines.groupby("user_id").department_id.value_counts(normalize=True)
    features = shares.unstack(fill_value=0).loc[found.user_id]
    centroids = features.groupby(found.cluster_id.to_numpy()).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(found)), centroids.index.get_indexer(found.cluster_id)
    ]

    assert found.cluster_id.between(0, 7).all()
    assert found.squared_distance.to_numpy() == pytest.approx(
        assigned_distances, abs=1e-12
    )
    if len(found) >= MIN_SHOPPERS:
        assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
        assert (
            assigned_distances.sum()
            <= 0.7 * ((features - features.mean()) ** 2).to_numpy().sum()
        )


def check_departments(found, data_dir):
    for column_name, alias in (
        ("product_name", "product_name"),
        ("department", "known_department"),
    ):
        sql = f"""SELECT DISTINCT ON (product_id) product_id, {column_name} AS {alias} FROM orders_fact
                  GROUP BY product_id, {column_name} ORDER BY count(*) DESC, {column_name} NULLS LAST"""
        assert_keys_and_labels_match(found, sql, data_dir)
    labelled = found.dropna(subset="known_department")
    assert set(found.predicted_department) <= set(labelled.known_department)
    if len(labelled) >= 2000:
        assert (
            labelled.predicted_department == labelled.known_department
        ).mean() >= 0.65


def check_forecast(found, data_dir):
    demand_sql = """
        WITH lines AS (
            SELECT department_id, fetched_at::DATE AS day, min(day) OVER () AS first,
                   max(day) OVER () AS last
            FROM raw_lines WHERE department_id IS NOT NULL
        )
        SELECT department_id, last - age::INT AS forecast_date,
               count(*) FILTER (day = last - age::INT) AS actual_lines,
               count(*) FILTER (day <= last - 7) / (last - 6 - min(first)) AS baseline
        FROM lines, range(7) ages(age) GROUP BY department_id, last, age HAVING min(day) <= last - 7
    """
    assert_keys_and_labels_match(
        found, f"SELECT * EXCLUDE (baseline) FROM ({demand_sql})", data_dir
    )
    assert (np.isfinite(found.predicted_lines) & (found.predicted_lines >= 0)).all()
    if (line_count := found.actual_lines.sum()) >= 10_000:
        expected = fetch_sql_pandas(demand_sql, data_dir)
        absolute_error = (found.actual_lines - found.predicted_lines).abs().sum()
        max_error_ratio = 0.85 if line_count >= 100_000 else 1.25
        assert (
            absolute_error
            <= max_error_ratio * (expected.actual_lines - expected.baseline).abs().sum()
        )


def check_substitutes(found, data_dir):
    product_aisles = set(
        fetch_sql_rows("SELECT product_id, aisle_id FROM orders_fact", data_dir)
    )
    for product_ids in (found.product_id, found.substitute_id):
        assert set(zip(product_ids, found.aisle_id, strict=True)) <= product_aisles
    assert (found.product_id != found.substitute_id).all()
    assert found.score.between(0, found.context_similarity).all()
    assert (found.context_similarity <= 1).all()
    for _, ranked_substitutes in found.sort_values("rank").groupby("product_id"):
        assert (
            list(ranked_substitutes["rank"])
            == [1, 2, 3, 4, 5][: len(ranked_substitutes)]
        )
        assert ranked_substitutes.score.is_monotonic_decreasing


CHECKS = {
    "predict_reorders": check_reorders,
    "product_substitutes": check_substitutes,
    "shopper_clusters": check_clusters,
    "recommend_products": check_recommendations,
    "predict_lapsed_users": check_lapsed_users,
    "predict_next_gap": check_next_gap,
    "impute_missing_department": check_departments,
    "forecast_department_demand": check_forecast,
}


@pytest.fixture(scope="module")
def outcomes(spark, start_checks, folders):
    def check(name: str, tables: str) -> None:
        result = all_queries()[name](spark, folders[tables])
        CHECKS[name](result.toArrow().to_pandas(), folders[tables])

    return start_checks(test_model_covers_its_rows_and_beats_its_baseline, check)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", CHECKS)
def test_model_covers_its_rows_and_beats_its_baseline(request, outcomes, name, tables):
    outcomes[request.node.callspec.id].result()


@pytest.mark.parametrize(
    ("model", "prediction"),
    [
        (habits.predict_reorders, "probability"),
        (habits.predict_next_gap, "predicted_gap"),
    ],
)
def test_last_order_does_not_leak_into_same_user_prediction(spark, model, prediction):
    rng = random.Random(0)

    def make_order(user, order_number, products, gap_days):
        return basket(
            10 * user + order_number,
            products,
            user_id=user,
            order_number=order_number,
            **{DAYS_SINCE_PRIOR: gap_days},
        )

    history = [
        line
        for user in range(90)
        for order_number in range(1, 5)
        for line in make_order(
            user, order_number, rng.sample(range(6), 3), user % 20 + rng.random()
        )
    ]

    def predict(last_order):
        predictions_df = model(fact(spark, history + last_order)).predictions
        return [
            value for (value,) in rows(predictions_df.where("user_id = 0"), prediction)
        ]

    expected = predict(make_order(0, 5, [0], 1.0))
    assert expected and predict(make_order(0, 9, range(1, 6), 30.0)) == pytest.approx(
        expected
    )


def test_department_imputation_ignores_own_label(spark):
    products = [
        ("green tea", "drinks"),
        ("black tea", "drinks"),
        ("mint tea", "drinks"),
        ("rare oolong tea", "bakery"),
        ("rye bread", "bakery"),
        ("White Bread", None),
    ]
    lines = [
        make_line(product_id=product, product_name=name, department=department)
        for product, (name, department) in enumerate(products)
    ]
    predictions_df = departments.impute_departments(fact(spark, lines)).predictions
    predicted = dict(rows(predictions_df, "product_name", "predicted_department"))
    assert (predicted["rare oolong tea"], predicted["White Bread"]) == (
        "drinks",
        "bakery",
    )


def test_forecast_learns_weekly_seasonality_and_ignores_holdout(spark):
    weekly_demand = [20, 12, 8, 8, 8, 12, 16]
    monday = datetime(2025, 1, 6)

    def predict(holdout_week):
        demand = enumerate(weekly_demand * 3 + holdout_week)
        lines = [
            make_line(fetched_at=monday + timedelta(day))
            for day, n in demand
            for _ in range(n)
        ]
        return forecast.forecast_department_demand(raw(spark, lines))

    normal_result = predict(weekly_demand)
    spike_result = predict([50] * 7)
    for result in (normal_result, spike_result):
        predicted = rows(result.predictions, "forecast_date", "predicted_lines")
        assert [line_count for _, line_count in predicted] == pytest.approx(
            weekly_demand
        )
    assert (
        normal_result.quality["absolute_error"]
        < 0.01 * normal_result.quality["baseline_absolute_error"]
    )


def test_substitutes_share_basket_context_but_do_not_cooccur(spark):
    penne, fusilli, noodles, sauce, soy, milk = range(6)
    orders = [
        [penne, sauce],
        [fusilli, sauce],
        [noodles, soy],
        [milk],
        [milk],
        [milk],
    ] * 20
    lines = [
        make_line(order_id=order, product_id=product, aisle_id=max(product, noodles))
        for order, products in enumerate(orders)
        for product in products
    ]
    result = substitutes.product_substitutes(fact(spark, lines))
    assert rows(
        result, "product_id", "substitute_id", "context_similarity", "score"
    ) == [
        (penne, fusilli, 1.0, 1 / 11),
        (fusilli, penne, 1.0, 1 / 11),
    ]


def test_forecast_meets_error_threshold_on_larger_sample(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    result = (
        all_queries()["forecast_department_demand"](spark, data_dir)
        .toArrow()
        .to_pandas()
    )
    assert result.actual_lines.sum() >= 10_000
    check_forecast(result, data_dir)


def test_substitutes_beat_aisle_best_seller_baseline_for_covered_products(
    spark, sample_dir
):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    accepted_swaps_sql = (
        "FROM stock_swaps WHERE accepted AND product_id <> substitute_id"
    )
    swaps = fetch_sql_rows(
        f"SELECT product_id, substitute_id {accepted_swaps_sql}", data_dir
    )
    best_sellers_sql = """
        WITH sales AS (
            SELECT product_id, mode(aisle_id) AS aisle, count(*) AS n FROM orders_fact GROUP BY ALL
        )
        SELECT own.product_id, other.product_id FROM sales own JOIN sales other USING (aisle)
        WHERE own.product_id <> other.product_id
        QUALIFY row_number() OVER (PARTITION BY own.product_id ORDER BY other.n DESC) <= 5
    """
    result = all_queries()["product_substitutes"](spark, data_dir)
    predicted = set(rows(result, "product_id", "substitute_id"))
    baseline = set(fetch_sql_rows(best_sellers_sql, data_dir))
    covered_products = {product for product, _ in predicted}
    swaps = [swap for swap in swaps if swap[0] in covered_products]
    assert sum(swap in predicted for swap in swaps) > sum(
        swap in baseline for swap in swaps
    )


def test_finds_substitutes_when_all_context_products_are_rare(spark):
    # In each of 7,000 triples, two same-aisle products each co-occur with the third in 3 orders.
    orders = spark.range(42_000).selectExpr(
        "id AS order_id", "id div 6 AS trio", "id % 2 AS rival"
    )
    lines = orders.selectExpr("*", "explode(array(rival, 2)) AS role").selectExpr(
        "order_id",
        "3 * trio + role AS product_id",
        "if(role = 2, -1, trio div 50) AS aisle_id",
    )
    lines = lines.selectExpr("*", "'' AS product_name")
    actual = rows(substitutes.product_substitutes(lines), "product_id", "substitute_id")
    assert actual == [
        (3 * triple + offset, 3 * triple + 1 - offset)
        for triple in range(7000)
        for offset in (0, 1)
    ]


def test_finds_substitutes_for_all_popular_products_in_large_aisle(spark):
    # In each of 150 triples, two products from aisle 0 each co-occur with the third in 3 orders.
    orders = spark.range(900).selectExpr(
        "id AS order_id", "id div 6 AS trio", "id % 2 AS rival"
    )
    lines = orders.selectExpr("*", "explode(array(rival, 2)) AS role").selectExpr(
        "order_id",
        "3 * trio + role AS product_id",
        "role div 2 AS aisle_id",
        "'' AS product_name",
    )
    actual = rows(substitutes.product_substitutes(lines), "product_id", "substitute_id")
    assert actual == [
        (3 * triple + offset, 3 * triple + 1 - offset)
        for triple in range(150)
        for offset in (0, 1)
    ]


@pytest.mark.parametrize("width", [257, 1000])
def test_clustering_handles_high_department_cardinality(spark, tmp_path, width):
    lines = [
        make_line(user_id=user, department_id=31 * (user % 8)) for user in range(800)
    ] * 9
    lines += [
        make_line(user_id=department % 800, department_id=department)
        for department in range(width)
    ]
    data_dir = write_tables(tmp_path, orders_fact=lines)
    result = all_queries()["shopper_clusters"](spark, data_dir).toArrow().to_pandas()
    check_clusters(result, data_dir)
    assert result.groupby("cluster_id").size().tolist() == [100] * 8


def test_roc_auc_counts_ties_as_half(spark):
    predictions_df = df_from_tuples(
        spark, [(0, 0.1), (0, 0.5), (1, 0.5), (1, 1.0)], "label int, score double"
    )
    assert (
        binary_classification_metrics(predictions_df, "label", "score")[
            "area_under_roc"
        ]
        == 0.875
    )
