"""Detect strings that differ only in case or whitespace, which splits groups in dashboards."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartload.functions.columns import text_columns
from cartload.profiling.categories import value_counts


def spelling_variants(
    df: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Return each spelling variant in the string columns alongside its canonical spelling.

    The canonical spelling is the most frequent one, with ties broken by ascending value. Values
    are aggregated first, so each window partition holds only the distinct spellings of one value.
    """
    counts = value_counts(df, text_columns(df, columns)).drop("number").dropna()
    normalized = F.lower(F.trim(F.regexp_replace("value", r"[ \t\r\n]+", " ")))
    frequency_window = Window.partitionBy("column_name", normalized).orderBy(
        F.desc("value_count"), "value"
    )
    return counts.withColumns(
        {
            "usual_value": F.first("value").over(frequency_window),
            "usual_count": F.first("value_count").over(frequency_window),
        }
    ).filter(F.col("value") != F.col("usual_value"))
