"""DuckDB reference queries for the exact profile reports on the raw zone."""

from collections.abc import Sequence

from cartload.duckdb_sql import SOURCE_COLUMNS
from cartload.profiling.measures import CHARTED_ORDER_COLUMNS, ORDER_MEASURES
from cartload.schemas import SOURCE_FIELDS


def _union_per_column(columns: Sequence[str], select_list: str) -> str:
    """Build a UNION ALL of one query per column, with that column aliased as ``value``."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {select_list}"
        f" FROM (SELECT {name} AS value FROM raw_lines)"
        for name in columns
    )


def _finite_values_cte(columns: Sequence[str]) -> str:
    unpivot_sql = _union_per_column(columns, "value::DOUBLE AS value")
    return f"finite AS (SELECT * FROM ({unpivot_sql}) WHERE isfinite(value))"


def _top_values_sql(cardinality_predicate: str) -> str:
    unpivot_sql = _union_per_column(
        ["eval_set", "product_name", "aisle", "department"], "value"
    )
    return f"""
    SELECT column_name, row_number() OVER (
               PARTITION BY column_name ORDER BY value_count DESC, value NULLS LAST
           )::INT AS rank, value, value_count
    FROM (SELECT *, count(*) AS value_count FROM ({unpivot_sql}) GROUP BY ALL)
    QUALIFY rank <= 20 AND count(*) OVER (PARTITION BY column_name) {cardinality_predicate}
    """


PROFILE_SCHEMA = f"""
SELECT column_name, list_position({list(SOURCE_FIELDS)}, column_name)::INT AS position,
       CASE column_type WHEN 'BIGINT' THEN 'LongType()' WHEN 'DOUBLE' THEN 'DoubleType()'
                        WHEN 'VARCHAR' THEN 'StringType()' END AS spark_type,
       "null" = 'YES' AS nullable, if(column_type = 'VARCHAR', 'string', 'numeric') AS kind
FROM (DESCRIBE SELECT {SOURCE_COLUMNS} FROM raw_lines)
"""

PROFILE_NULLS = _union_per_column(
    SOURCE_FIELDS,
    """count(*) - count(value) AS null_count,
    coalesce(avg((value IS NULL)::INT), 0) AS null_rate, count(value) AS non_null_count""",
)

NULL_RATE_RANKING = f"""
SELECT column_name, null_rate, row_number() OVER (ORDER BY null_rate, column_name)::INT AS rank
FROM ({PROFILE_NULLS})
"""

PROFILE_DISTINCT = _union_per_column(
    SOURCE_FIELDS,
    """count(DISTINCT [value]) AS distinct_count,
    count(DISTINCT [value]) / greatest(count(*), 1) AS distinct_rate""",
)

PROFILE_TOP_VALUES = _top_values_sql("> 1")

PROFILE_LOW_CARDINALITY = _top_values_sql("BETWEEN 2 AND 50")

LINES_BY_DAY = "SELECT order_dow, count(*) AS line_count FROM raw_lines GROUP BY ALL"

LINES_BY_HOUR = (
    "SELECT order_hour_of_day, count(*) AS line_count FROM raw_lines GROUP BY ALL"
)

MEASURE_MOMENTS = f"""
WITH {_finite_values_cte(ORDER_MEASURES)}
SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, max(value) AS max
FROM (SELECT unnest({list(ORDER_MEASURES)}) AS column_name) LEFT JOIN finite USING (column_name)
GROUP BY ALL
"""

PROFILE_HISTOGRAM = f"""
WITH {_finite_values_cte(CHARTED_ORDER_COLUMNS)},
ranges AS (
    SELECT column_name, if(min(value) = max(value), 0.5, 0) AS margin,
           min(value) - margin AS low, max(value) + margin AS high
    FROM finite GROUP BY column_name
),
counts AS (
    SELECT column_name, least(floor((value - low) * 50 / (high - low)), 49)::INT AS bin,
           count(*) AS found
    FROM finite JOIN ranges USING (column_name) GROUP BY ALL
)
SELECT column_name, bin, low + bin * (high - low) / 50 AS bin_lower,
       low + (bin + 1) * (high - low) / 50 AS bin_upper, coalesce(found, 0) AS value_count
FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges) LEFT JOIN counts USING (column_name, bin)
"""

PROFILE_BOX_STATS = f"""
WITH {_finite_values_cte(ORDER_MEASURES)},
quartiles AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM finite GROUP BY ALL
)
SELECT column_name, q1, median, q3, min(value) FILTER (inside) AS whisker_low,
       max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_count
FROM (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM finite JOIN quartiles USING (column_name)
)
GROUP BY ALL
"""
