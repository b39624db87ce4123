"""Check that each exact query returns the same result as its DuckDB reference SQL."""

import pytest

from cartload.catalogue import all_queries
from tests.comparison import assert_matches_sql, get_reference_queries

# These are checked against error bounds or holdout accuracy in test_estimates and test_learning.
INEXACT_QUERIES = {
    "approx_active_users",
    "approx_frequent_pairs",
    "approx_profile_distinct",
    "approx_similar_shoppers",
    "chart_sample",
    "forecast_department_demand",
    "impute_missing_department",
    "predict_lapsed_users",
    "predict_next_gap",
    "predict_reorders",
    "product_substitutes",
    "profile_numeric",
    "profile_quantiles",
    "recommend_products",
    "shopper_clusters",
}


@pytest.fixture(scope="module")
def outcomes(spark, start_checks, folders):
    def check(name: str, tables: str) -> None:
        result = all_queries()[name](spark, folders[tables])
        assert_matches_sql(result, get_reference_queries()[name], folders[tables])

    return start_checks(test_query_matches_its_sql, check)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", get_reference_queries())
def test_query_matches_its_sql(request, outcomes, name, tables):
    outcomes[request.node.callspec.id].result()


def test_only_inexact_queries_lack_reference_sql():
    assert set(all_queries()) - set(get_reference_queries()) == INEXACT_QUERIES
