"""Test data profiling on generic tables, independent of the orders schema."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from cartload.plans.profile import Profiler
from cartload.profiling import categories, columns, measures, shards
from tests.builders import rows, df_from_tuples

NAN, INFINITY = float("nan"), float("inf")


def make_numeric_df(spark, values):
    return df_from_tuples(spark, [(value,) for value in values], "x double")


@pytest.fixture(scope="module")
def mixed(spark):
    """Return a mixed-type DataFrame; some column names contain dots or match report columns."""
    values = [
        ("a", 1, Decimal("1.5"), date(2025, 1, 1), [1], {"k": 1}, b"\xff"),
        ("", 1, None, date(2025, 1, 2), [1], {"k": 1}, b"\xfe"),
        (None, 2, None, None, [2], None, None),
    ]
    base_schema = "value string, `a.b` int, count decimal(3,1), day date"
    return df_from_tuples(
        spark,
        values,
        f"{base_schema}, list array<int>, tags map<string,int>, blob binary",
    )


def test_null_counts_as_distinct_and_nan_is_not_null(spark):
    df = make_numeric_df(spark, [1.0, 1.0, NAN, NAN, None])
    assert rows(columns.null_report(df)) == [("x", 1, 0.2, 4)]
    assert rows(columns.distinct_report(df)) == [("x", 3, 0.6)]


def test_column_reports_support_mixed_data_types(mixed):
    kinds = [kind for _, kind in rows(columns.schema_report(mixed), "position", "kind")]
    assert kinds == ["string", "numeric", "numeric", "other", "other", "other", "other"]
    expected = {
        "value": 3,
        "a.b": 2,
        "count": 2,
        "day": 3,
        "list": 2,
        "tags": 2,
        "blob": 3,
    }
    assert (
        dict(rows(columns.distinct_report(mixed), "column_name", "distinct_count"))
        == expected
    )
    estimates_df = columns.approx_distinct_report(mixed)
    assert dict(rows(estimates_df, "column_name", "distinct_estimate")) == expected


def test_category_reports_apply_cardinality_limits(spark):
    values = [("same", str(n % 2), str(n % 50), str(n)) for n in range(51)]
    df = df_from_tuples(
        spark, values, "one string, two string, fifty string, more string"
    )

    def count_by_column(report_df):
        return dict(rows(report_df.groupBy("column_name").count()))

    assert count_by_column(categories.top_values(df)) == {
        "two": 2,
        "fifty": 20,
        "more": 20,
    }
    assert count_by_column(categories.low_cardinality_values(df)) == {
        "two": 2,
        "fifty": 20,
    }


def test_histogram_puts_max_in_last_bin_and_constant_in_middle_bin(spark):
    df = df_from_tuples(
        spark, [(x, 7, None) for x in (0.0, 30.0, NAN)], "x double, y int, z int"
    )
    histogram_df = measures.histogram(df)
    nonempty_bins = rows(
        histogram_df.filter("value_count > 0"), "column_name", "bin", "value_count"
    )
    assert nonempty_bins == [("x", 0, 1), ("x", 49, 1), ("y", 25, 3)]
    assert histogram_df.count() == 100


def test_box_stats_summarizes_finite_values(spark):
    stats_df = measures.box_stats(
        make_numeric_df(spark, [1.0, 2.0, 3.0, 4.0, 100.0, None, INFINITY])
    )
    assert rows(stats_df) == [("x", 2.0, 3.0, 4.0, 1.0, 4.0, 1)]


def test_box_stats_quartiles_match_numpy(spark):
    values = np.random.default_rng(0).standard_cauchy(1000).round(2)
    (actual,) = rows(
        measures.box_stats(make_numeric_df(spark, values.tolist())),
        "q1",
        "median",
        "q3",
    )
    assert actual == pytest.approx(np.quantile(values, [0.25, 0.5, 0.75]))


def test_numeric_summary_includes_columns_without_valid_values(spark):
    df = df_from_tuples(spark, [(5.0, NAN), (None, None)], "one double, none double")
    assert rows(measures.numeric_summary(df)) == [
        ("none", 0, *[None] * 7),
        ("one", 1, 5.0, None, *[5.0] * 5),
    ]


def test_shards_merge_without_losing_precision(spark, monkeypatch):
    monkeypatch.setattr(shards, "SHARDS", 3)
    start, count = 10**12, 100_000
    df = spark.range(start, start + count, numPartitions=7)

    summary = measures.numeric_summary(df).first()
    assert (summary.value_count, summary.min, summary.max) == (
        count,
        start,
        start + count - 1,
    )
    assert summary.stddev == pytest.approx(np.arange(count).std(ddof=1))
    assert summary.p50 - start == pytest.approx(count / 2, abs=0.001 * count)
    estimate = columns.approx_distinct_report(df).first().distinct_estimate
    assert estimate == pytest.approx(count, rel=0.02)


def test_profiler_skips_reports_with_missing_columns(spark, mixed, tmp_path):
    default_reports_df = Profiler().profile(mixed, str(tmp_path / "texts"))
    assert dict(rows(default_reports_df, "report", "row_count")) == {
        "null_rate_ranking": 7,
        "profile_distinct": 7,
        "profile_low_cardinality": 3,
        "profile_nulls": 7,
        "profile_schema": 7,
        "profile_top_values": 3,
    }
    assert (tmp_path / "texts" / "profile_top_values" / "column_name=value").is_dir()

    all_reports_df = Profiler(measured=None, charted=None).profile(
        mixed, str(tmp_path / "all")
    )
    totals = dict(rows(all_reports_df, "report", "total"))
    assert totals["profile_numeric"] == totals["profile_histogram"] == 4


def test_profiler_supports_variant_types_and_column_named_batch(spark, tmp_path):
    variant_expr = "parse_json(string(id % 2))"
    df = spark.range(6).selectExpr(
        "id AS batch", f"{variant_expr} AS plain", f"array({variant_expr}) AS nested"
    )
    Profiler().profile(df, str(tmp_path))
    report_df = spark.read.csv(str(tmp_path / "profile_distinct"), header=True)
    assert dict(rows(report_df, "column_name", "distinct_count")) == {
        "batch": "6",
        "nested": "2",
        "plain": "2",
    }


def test_rerun_clears_stale_output_of_skipped_reports(spark, tmp_path):
    (tmp_path / "mine.txt").write_text("kept")
    Profiler().profile(
        df_from_tuples(spark, [(1, "a"), (2, "b")], "order_dow int, kind string"),
        str(tmp_path),
    )
    Profiler().profile(spark.range(2), str(tmp_path))
    for name in ("lines_by_day", "profile_top_values", "profile_low_cardinality"):
        assert not any(file.read_text() for file in (tmp_path / name).rglob("*.csv"))
    assert (tmp_path / "mine.txt").read_text() == "kept"
