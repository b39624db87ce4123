"""Forecast each department's daily demand.

Total demand is a linear trend multiplied by a weekday seasonality factor, and is allocated to
departments by their recent share. The weekday factors are medians, which makes them robust to
outliers such as a missed nightly load or a promotion.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.learning.evaluation import EvaluationResult
from cartload.workspace import checkpoint_dataframe

SHARE_HALF_LIFE_DAYS = 28


def forecast_department_demand(lines: DataFrame, horizon: int = 7) -> EvaluationResult:
    """Hold out the last ``horizon`` dates and forecast their line counts from earlier dates."""
    daily_counts = checkpoint_dataframe(
        lines.filter(F.isnotnull("department_id"))
        .groupBy("department_id", F.to_date("fetched_at").alias("date"))
        .agg(F.count("*").alias("lines"))
    )
    start_date, end_date = daily_counts.agg(F.min("date"), F.max("date")).first()
    if start_date is None:
        start_date = end_date = datetime.date.today()
    training_days = max((end_date - start_date).days + 1 - horizon, 0)
    history = daily_counts.filter(F.datediff("date", F.lit(start_date)) < training_days)

    holdout_dates = F.lit(
        [end_date - datetime.timedelta(days=offset) for offset in range(horizon)]
    )
    predicted = F.col("share") * _fit_total_demand(history, start_date, training_days)
    forecast = checkpoint_dataframe(
        _department_shares(history, end_date)
        .withColumn("date", F.explode(holdout_dates))
        .join(daily_counts, ["department_id", "date"], "left")
        .select(
            "department_id",
            F.col("date").alias("forecast_date"),
            F.coalesce("lines", F.lit(0)).alias("actual_lines"),
            F.greatest(predicted, F.lit(0.0)).alias("predicted_lines"),
            (F.col("past_lines") / max(training_days, 1)).alias("baseline_lines"),
        )
    )
    actual = F.col("actual_lines")
    metrics = forecast.agg(
        F.sum(actual).alias("actual_lines"),
        F.sum(F.abs(actual - F.col("predicted_lines"))).alias("absolute_error"),
        F.sum(F.abs(actual - F.col("baseline_lines"))).alias("baseline_absolute_error"),
    )
    return EvaluationResult(forecast.drop("baseline_lines"), metrics.first().asDict())


def _department_shares(history: DataFrame, end_date: datetime.date) -> DataFrame:
    """Return each department's ``past_lines`` and its recency-weighted ``share`` of all lines."""
    half_lives = F.datediff(F.lit(end_date), "date") / SHARE_HALF_LIFE_DAYS
    weighted_lines = F.col("lines") * F.pow(F.lit(0.5), half_lives)
    weighted_total = history.agg(F.sum(weighted_lines)).first()[0]
    return history.groupBy("department_id").agg(
        F.sum("lines").alias("past_lines"),
        F.try_divide(F.sum(weighted_lines), F.lit(weighted_total)).alias("share"),
    )


def _fit_total_demand(
    history: DataFrame, start_date: datetime.date, training_days: int
) -> Column:
    """Fit total demand across departments and return it as an expression over ``date``."""
    day_index = F.datediff("date", F.lit(start_date))
    date_spine = history.sparkSession.range(0, training_days, numPartitions=1).select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("date"),
        F.lit(0).alias("lines"),
    )
    daily_totals = checkpoint_dataframe(
        date_spine.unionByName(history.select("date", "lines"))
        .groupBy("date")
        .agg(F.sum("lines").alias("lines"))
    )
    # Estimate the slope within each weekday, so weekly seasonality is not mistaken for a trend.
    weekday_stats = daily_totals.groupBy(F.weekday("date")).agg(
        F.sum("lines").alias("lines"),
        F.regr_sxy("lines", day_index).alias("covariation"),
        F.regr_sxx("lines", day_index).alias("variation"),
    )
    slope_expr = F.try_divide(F.sum("covariation"), F.sum("variation"))
    level, slope = weekday_stats.agg(
        F.try_divide(F.sum("lines"), F.lit(training_days)), slope_expr
    ).first()
    trend = (level or 0.0) + (slope or 0.0) * (day_index - (training_days - 1) / 2)

    ratio = F.when(trend > 0, F.col("lines") / trend)
    by_weekday = daily_totals.groupBy(F.weekday("date")).agg(
        F.median(ratio).alias("factor")
    )
    factors = dict(by_weekday.filter(F.isnotnull("factor")).collect())
    return (
        trend
        * F.lit([factors.get(weekday, 1.0) for weekday in range(7)])[F.weekday("date")]
    )
