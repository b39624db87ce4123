"""DuckDB SQL queries that reproduce each job's output from the input tables."""

from pyspark.sql.types import NumericType

from cartload.analytics import duckdb_sql as cards
from cartload.duckdb_sql import (
    CLEAN_LINES,
    FACT_COLUMNS,
    IS_CLEAN,
    IS_PLACEHOLDER,
    NESTED_LINES,
    PAYLOAD_LINES,
    SOURCE_COLUMNS,
    ZONED_COLUMNS,
    lenient_cast_sql,
    cast_columns_sql,
)
from cartload.profiling import duckdb_sql as profiles
from cartload.quality.duckdb_sql import RULE_VIOLATIONS
from cartload.quality.rejections import PRODUCT_ATTRIBUTES
from cartload.schemas import DAYS_SINCE_PRIOR, RAW_TYPES, VALIDATED_TYPES

DAILY_ORDERS_REFRESH = (
    f"WITH {PAYLOAD_LINES} SELECT {FACT_COLUMNS} FROM landed WHERE {IS_CLEAN}"
)

ARCHIVE_PAYLOADS = """
SELECT response_id, batch_id, http_status, strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM api_responses
"""

LAND_ORDER_BATCHES = f"WITH {PAYLOAD_LINES} SELECT * FROM landed"

FLATTEN_NESTED_ORDERS = f"WITH {NESTED_LINES} SELECT * FROM flattened"

_LOST_VALUES = " + ".join(
    f"({name} IS NOT NULL AND {lenient_cast_sql(name, dtype)} IS NULL)::INT"
    for name, dtype in VALIDATED_TYPES.items()
    if isinstance(dtype, NumericType)
)

CAST_UNTYPED_LINES = f"""
SELECT * EXCLUDE (lost_values) REPLACE (if({IS_PLACEHOLDER}, NULL, department) AS department),
       days_since_prior_order IS NULL AS is_days_since_prior_order_missing, lost_values
FROM (
    SELECT batch_id, {cast_columns_sql(VALIDATED_TYPES)}, {_LOST_VALUES} AS lost_values
    FROM untyped_lines
)
"""

READ_DRIFTED_ZONE = f"""
SELECT batch_id, {SOURCE_COLUMNS} FROM raw_lines
UNION ALL
SELECT batch_id, {cast_columns_sql(RAW_TYPES)} FROM untyped_lines
"""

BACKFILL_BATCHES = f"""
WITH {NESTED_LINES}
SELECT * FROM flattened
UNION ALL
SELECT batch_id, {SOURCE_COLUMNS} FROM raw_lines ANTI JOIN nested_orders USING (batch_id)
"""

COMPACT_RAW_ZONE = """
SELECT strftime(fetched_at, '%Y-%m') AS landed_month, count(*) AS line_count,
       count(DISTINCT batch_id) AS batch_count, count(DISTINCT order_id) AS order_count,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM raw_lines GROUP BY ALL
"""

VALIDATE_AND_SPLIT = f"SELECT {ZONED_COLUMNS} FROM raw_lines"

_FAILED_COLUMNS = ", ".join(
    f"if({rule} IS NULL, NULL, '{name}')" for name, rule in RULE_VIOLATIONS.items()
)

REJECTED_LINES_AUDIT = f"""
SELECT batch_id, {SOURCE_COLUMNS}, concat_ws(',', {_FAILED_COLUMNS}) AS failed_columns
FROM raw_lines WHERE NOT {IS_CLEAN}
"""

_FILLED_ATTRIBUTES = ", ".join(f"""coalesce({name}, (
        SELECT clean.{name} FROM clean WHERE clean.product_id = rejected.product_id
        GROUP BY clean.{name} ORDER BY count(*) DESC, clean.{name} LIMIT 1
    )) AS {name}""" for name in PRODUCT_ATTRIBUTES)

REPAIR_REJECTED_LINES = f"""
WITH {CLEAN_LINES},
rejected AS (
    SELECT * REPLACE (if({IS_PLACEHOLDER}, NULL, department) AS department)
    FROM raw_lines WHERE NOT {IS_CLEAN}
),
filled AS (
    SELECT * REPLACE ({_FILLED_ATTRIBUTES}),
           {" + ".join(f"({name} IS NULL)::INT" for name in PRODUCT_ATTRIBUTES)} AS filled_fields
    FROM rejected
)
SELECT batch_id, {SOURCE_COLUMNS}, filled_fields FROM filled WHERE {IS_CLEAN}
"""

RELEASE_REPAIRED_LINES = f"""
SELECT batch_id, {FACT_COLUMNS}, false AS repaired FROM raw_lines WHERE {IS_CLEAN}
UNION ALL
SELECT batch_id, {FACT_COLUMNS}, true FROM ({REPAIR_REJECTED_LINES})
"""

PUBLISH_FACT_TABLE = f"SELECT {FACT_COLUMNS} FROM raw_lines WHERE {IS_CLEAN}"

FACT_UPSERT = f"""
WITH {CLEAN_LINES}
SELECT * FROM orders_fact ANTI JOIN clean USING (order_id)
UNION ALL
SELECT {FACT_COLUMNS} FROM clean QUALIFY batch_id = max(batch_id) OVER (PARTITION BY order_id)
"""


def _most_frequent_sql(key: str, attributes: str) -> str:
    return f"""(
        SELECT DISTINCT ON ({key}) {key}, {attributes} FROM orders_fact
        GROUP BY {key}, {attributes} ORDER BY count(*) DESC, {attributes}
    ) USING ({key})"""


_ORDER_VALUES = (
    f"user_id, order_number, order_dow, order_hour_of_day, {DAYS_SINCE_PRIOR}, eval_set"
)

PUBLISH_DIMENSIONAL_MODEL = f"""
SELECT {SOURCE_COLUMNS}, line_count
FROM (
    SELECT order_id, product_id, min(add_to_cart_order) AS add_to_cart_order,
           max(reordered) AS reordered, count(*) AS line_count
    FROM orders_fact GROUP BY ALL
)
JOIN {_most_frequent_sql("order_id", _ORDER_VALUES)}
JOIN {_most_frequent_sql("product_id", "product_name, aisle_id")}
JOIN {_most_frequent_sql("aisle_id", "aisle, department_id")}
JOIN {_most_frequent_sql("department_id", "department")}
"""

_CARD_MEASURES = {
    "avg_days_between_orders": (
        cards.AVG_DAYS_BETWEEN_ORDERS,
        "avg_days_between_orders",
    ),
    "avg_basket_size": (cards.AVG_BASKET_SIZE, "avg_basket_size"),
    "loyalty_segments": (cards.LOYALTY_SEGMENTS, "total_users"),
    "basket_size_by_segment": (cards.BASKET_SIZE_BY_SEGMENT, "avg_basket_size"),
    "orders_by_day": (cards.ORDERS_BY_DAY, "total_orders"),
    "orders_by_hour": (cards.ORDERS_BY_HOUR, "total_orders"),
    "top_departments": (cards.TOP_DEPARTMENTS, "total_items"),
    "top_products": (cards.TOP_PRODUCTS, "total_purchases"),
    "product_reorder_rate": (cards.PRODUCT_REORDER_RATE, "reorder_rate_pct"),
    "aisle_performance": (cards.AISLE_PERFORMANCE, "reorder_rate_pct"),
    "product_pairs": (cards.PRODUCT_PAIRS, "co_occurrence"),
}

DASHBOARD_REFRESH = " UNION ALL ".join(
    f"SELECT '{card}' AS card, count(*) AS row_count, max({measure})::DOUBLE AS top_value"
    f" FROM ({query})"
    for card, (query, measure) in _CARD_MEASURES.items()
)

_REPORT_METRICS = {
    "profile_schema": (profiles.PROFILE_SCHEMA, None),
    "profile_nulls": (profiles.PROFILE_NULLS, "null_count"),
    "null_rate_ranking": (profiles.NULL_RATE_RANKING, None),
    "profile_distinct": (profiles.PROFILE_DISTINCT, "distinct_count"),
    "profile_numeric": (profiles.MEASURE_MOMENTS, "value_count"),
    "profile_quantiles": (profiles.MEASURE_MOMENTS, None),
    "profile_box_stats": (profiles.PROFILE_BOX_STATS, None),
    "profile_histogram": (profiles.PROFILE_HISTOGRAM, "value_count"),
    "profile_top_values": (profiles.PROFILE_TOP_VALUES, "value_count"),
    "profile_low_cardinality": (profiles.PROFILE_LOW_CARDINALITY, "value_count"),
    "lines_by_day": (profiles.LINES_BY_DAY, "line_count"),
    "lines_by_hour": (profiles.LINES_BY_HOUR, "line_count"),
}

PROFILE_DATASET = " UNION ALL ".join(
    f"SELECT '{report}' AS report, count(*) AS row_count,"
    f" {f'coalesce(sum({metric}), 0)' if metric else 'NULL'}::BIGINT AS total FROM ({query})"
    for report, (query, metric) in _REPORT_METRICS.items()
)
