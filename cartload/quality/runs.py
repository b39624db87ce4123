"""Calendar of nightly runs, including dates on which no data landed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartload.operators.validation import ORDER_RULES, ValidationRules
from cartload.workspace import checkpoint_dataframe


def run_calendar(
    lines: DataFrame,
    rules: ValidationRules = ORDER_RULES,
    max_rejection_rate: float = 0.2,
) -> DataFrame:
    """Return load counts and a ``status`` for every date from the first run to the last.

    In order of precedence, the status is ``missed``, ``damaged`` (rejection rate too high),
    ``repeated`` (multiple runs) or ``ok``. ``volume_ratio`` is the date's line count divided by
    the median for the same weekday, excluding dates without a run.
    """
    daily_counts = checkpoint_dataframe(
        lines.groupBy(F.to_date("fetched_at").alias("run_date")).agg(
            F.count_distinct("batch_id").alias("runs"),
            F.count("*").alias("line_count"),
            F.count_if(~rules.is_clean()).alias("rejected_lines"),
        )
    )
    dates = daily_counts.agg(
        F.sequence(F.min("run_date"), F.max("run_date")).alias("dates")
    )
    calendar = dates.select(F.explode("dates").alias("run_date")).join(
        daily_counts, "run_date", "left"
    )

    run_count = F.col("runs")
    line_count = F.col("line_count")
    weekday_median = F.median(F.when(run_count > 0, line_count)).over(
        Window.partitionBy(F.weekday("run_date"))
    )
    status = (
        F.when(run_count == 0, "missed")
        .when(F.col("rejected_lines") / line_count > max_rejection_rate, "damaged")
        .when(run_count > 1, "repeated")
        .otherwise("ok")
    )
    return calendar.fillna(0).withColumns(
        {"volume_ratio": line_count / weekday_median, "status": status}
    )
