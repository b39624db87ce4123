"""DuckDB reference queries for each stream's expected output once all input is processed."""

from cartload.duckdb_sql import (
    CLEAN_LINES,
    FACT_COLUMNS,
    IS_CLEAN,
    PAYLOAD_LINES,
    SOURCE_COLUMNS,
    ZONED_COLUMNS,
    rounded_ratio_sql,
    loyalty_segment_sql,
)

INCREMENTAL_INGEST = f"SELECT batch_id, {ZONED_COLUMNS} FROM raw_lines"

STREAM_PAYLOADS_TO_FACT = f"""
WITH {PAYLOAD_LINES}
SELECT response_id, {FACT_COLUMNS} FROM landed WHERE {IS_CLEAN}
"""

STREAM_DEDUP_LINES = f"SELECT DISTINCT {SOURCE_COLUMNS} FROM raw_lines"

STREAM_LATEST_ORDERS = """
WITH latest AS (
    SELECT order_id, count(DISTINCT batch_id) AS batch_count, max(batch_id) AS batch_id
    FROM raw_lines GROUP BY order_id
)
SELECT order_id, batch_count, batch_id AS last_batch, min(user_id) AS user_id,
       count(*) AS line_count, count(DISTINCT product_id) AS product_count
FROM latest JOIN raw_lines USING (order_id, batch_id) GROUP BY ALL
"""

STREAM_QUALITY_WINDOWS = f"""
SELECT fetched_at::DATE - age AS window_start, count(*) AS line_count,
       count(*) FILTER (NOT {IS_CLEAN}) AS rejected_lines,
       count(*) FILTER (days_since_prior_order IS NULL) AS missing_gap_lines,
       rejected_lines / line_count AS rejection_rate
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS age FROM raw_lines) GROUP BY window_start
"""

STREAM_PRODUCT_TOTALS = f"""
WITH {CLEAN_LINES}
SELECT product_name, count(*) AS total_purchases, sum(reordered)::BIGINT AS total_reorder,
       {rounded_ratio_sql("100 * total_reorder", "total_purchases")} AS reorder_rate_pct
FROM clean GROUP BY product_name
"""

STREAM_PEAK_TIMES = f"""
WITH {CLEAN_LINES}
SELECT order_dow::INT AS order_dow, order_hour_of_day::INT AS order_hour_of_day,
       count(DISTINCT order_id) AS total_orders
FROM clean GROUP BY ALL
"""

STREAM_USER_LOYALTY = f"""
WITH {CLEAN_LINES},
shoppers AS (SELECT user_id, max(order_number)::INT AS max_order_number FROM clean GROUP BY ALL),
labelled AS (SELECT *, {loyalty_segment_sql("max_order_number")} AS segment FROM shoppers)
SELECT user_id, max_order_number, segment,
       min(fetched_at::DATE) FILTER ({loyalty_segment_sql("order_number")} = segment) AS segment_since,
       max(fetched_at::DATE) AS last_seen_on
FROM clean JOIN labelled USING (user_id) GROUP BY ALL
"""

STREAM_PRODUCT_PAIRS = f"""
WITH {CLEAN_LINES},
members AS (SELECT DISTINCT order_id, product_id FROM clean)
SELECT low.product_id AS product_id_a, high.product_id AS product_id_b, count(*) AS pair_orders
FROM members low JOIN members high USING (order_id)
WHERE low.product_id < high.product_id GROUP BY ALL HAVING pair_orders >= 3
"""
