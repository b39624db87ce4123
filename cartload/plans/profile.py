"""Write every profile report of one table as CSV.

Value counts are computed once for all columns. Distinct counts, top values, histograms and box
plots are then derived from those counts, and only the cheap reports rescan the table.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.casts import is_finite
from cartload.functions.columns import numeric_columns, text_columns
from cartload.profiling import categories, columns, measures
from cartload.sources import files
from cartload.sources.reports import clear_report, read_report, write_report
from cartload.workspace import run_concurrently, scratch_scope, staged

NULLS = "profile_nulls"
TIME_PATTERNS = {"lines_by_day": "order_dow", "lines_by_hour": "order_hour_of_day"}
# Reports that are generated only if the table has the required columns.
OPTIONAL_REPORTS = (
    "profile_box_stats",
    "profile_numeric",
    "profile_quantiles",
    "profile_histogram",
    "profile_top_values",
    "profile_low_cardinality",
    *TIME_PATTERNS,
)


class Report(NamedTuple):
    """A report's compute function, the column to sum in the index, and its partition columns."""

    name: str
    compute: Callable[[], DataFrame]
    figure: str | None = None
    split_by: Sequence[str] = ()


@dataclass(frozen=True)
class Profiler:
    """Profiles a table with configurable columns per report. The defaults suit order lines.

    Attributes:
        ignored: Columns excluded from every report.
        measured: Columns to compute statistics and box plots for; None for all numeric columns.
        charted: Columns to compute histograms for; None for all numeric columns.
    """

    ignored: Collection[str] = ()
    measured: Collection[str] | None = measures.ORDER_MEASURES
    charted: Collection[str] | None = measures.CHARTED_ORDER_COLUMNS

    def profile_folder(
        self, spark: SparkSession, input_dir: str, output_dir: str
    ) -> DataFrame:
        """Run ``profile`` on the Parquet data in ``input_dir``."""
        return self.profile(spark.read.parquet(input_dir), output_dir)

    @scratch_scope()
    def profile(self, table: DataFrame, output_dir: str) -> DataFrame:
        """Write each report to a directory named after it, and return an index of the reports.

        Reports whose required columns are missing are skipped, and cleared if an earlier run
        wrote them. Nothing else in ``output_dir`` is modified.
        """
        table = table.drop(*self.ignored)
        counts = staged(categories.value_counts(table, table.columns))
        reports = [
            *self._number_reports(table, counts),
            *_text_reports(table, counts),
            *_column_reports(table, counts),
            *_time_reports(table),
        ]
        results = run_concurrently(
            table.sparkSession, partial(_save_report, output_dir), reports
        )
        saved_dfs = dict(zip([report.name for report in reports], results, strict=True))
        for name in set(OPTIONAL_REPORTS).difference(saved_dfs):
            clear_report(table.sparkSession, files.join(output_dir, name))

        ranking = Report(
            "null_rate_ranking", partial(columns.null_rate_ranking, saved_dfs[NULLS])
        )
        saved_dfs[ranking.name] = _save_report(output_dir, ranking)
        entries = [
            _index_entry(report, saved_dfs[report.name])
            for report in [*reports, ranking]
        ]
        return reduce(DataFrame.unionByName, entries)

    def _number_reports(self, table: DataFrame, counts: DataFrame) -> list[Report]:
        def get_finite_counts(names: Sequence[str]) -> DataFrame:
            finite_df = counts.filter(
                F.col("column_name").isin(*names) & is_finite(F.col("number"))
            )
            return finite_df.drop("value").toDF("column_name", "value", "count")

        reports = []
        if stat_cols := numeric_columns(table, self.measured):
            box_stats = partial(
                measures.box_stats_from_counts, get_finite_counts(stat_cols)
            )
            summary = partial(measures.numeric_summary, table, stat_cols)
            reports += [
                Report("profile_box_stats", box_stats),
                Report("profile_numeric", summary, "value_count"),
                Report(
                    "profile_quantiles",
                    partial(measures.quantile_report, table, stat_cols),
                ),
            ]
        if histogram_cols := numeric_columns(table, self.charted):
            histogram = partial(
                measures.histogram_from_counts, get_finite_counts(histogram_cols)
            )
            reports.append(Report("profile_histogram", histogram, "value_count"))
        return reports


def _text_reports(table: DataFrame, counts: DataFrame) -> list[Report]:
    if not (names := text_columns(table)):
        return []
    text_counts = counts.filter(F.col("column_name").isin(*names))
    top_values = partial(categories.top_values_from_counts, text_counts)
    low_cardinality = partial(
        top_values, max_distinct=categories.LOW_CARDINALITY_THRESHOLD
    )
    return [
        Report(
            "profile_top_values", top_values, "value_count", split_by=["column_name"]
        ),
        Report(
            "profile_low_cardinality",
            low_cardinality,
            "value_count",
            split_by=["column_name"],
        ),
    ]


def _column_reports(table: DataFrame, counts: DataFrame) -> list[Report]:
    distinct = partial(columns.distinct_report_from_counts, counts, table.columns)
    return [
        Report(NULLS, partial(columns.null_report, table), "null_count"),
        Report("profile_distinct", distinct, "distinct_count"),
        Report("profile_schema", partial(columns.schema_report, table)),
    ]


def _time_reports(table: DataFrame) -> list[Report]:
    return [
        Report(name, partial(categories.lines_by, table, time_col), "line_count")
        for name, time_col in TIME_PATTERNS.items()
        if time_col in table.columns
    ]


def _save_report(output_dir: str, report: Report) -> DataFrame:
    report_df = report.compute()
    path = files.join(output_dir, report.name)
    write_report(report_df, path, *report.split_by)
    return read_report(report_df.sparkSession, path, report_df.schema)


def _index_entry(report: Report, report_df: DataFrame) -> DataFrame:
    total = F.coalesce(F.sum(report.figure), F.lit(0)) if report.figure else F.lit(None)
    return report_df.coalesce(1).agg(
        F.lit(report.name).alias("report"),
        F.count("*").alias("row_count"),
        total.cast("long").alias("total"),
    )
