"""DuckDB SQL equivalents of the data quality audits, run against the input tables."""

from cartload.duckdb_sql import (
    CLEAN_LINES,
    IS_CLEAN,
    IS_PLACEHOLDER,
    PAYLOAD_LINES,
    RESPONSE_OUTCOMES,
    SOURCE_COLUMNS,
    rounded_ratio_sql,
)
from cartload.quality.dependencies import CATALOGUE_DEPENDENCIES
from cartload.quality.proposals import CATALOGUE_IDS, MEASURES
from cartload.schemas import DAYS_SINCE_PRIOR, ORDER_TYPES, PRODUCT_TYPES, SOURCE_FIELDS


def _rule_violation_sql(name: str, bounds: str | None = None) -> str:
    out_of_range = f"WHEN {name} NOT BETWEEN {bounds} THEN 'range'" if bounds else ""
    return f"CASE WHEN {name} IS NULL THEN 'required' {out_of_range} END"


RULE_VIOLATIONS = {
    "order_id": _rule_violation_sql("order_id"),
    "user_id": _rule_violation_sql("user_id"),
    "order_number": _rule_violation_sql("order_number", "1 AND 2147483647"),
    "order_dow": _rule_violation_sql("order_dow", "0 AND 6"),
    "order_hour_of_day": _rule_violation_sql("order_hour_of_day", "0 AND 23"),
    "days_since_prior_order": "if(days_since_prior_order NOT BETWEEN 0 AND 30, 'range', NULL)",
    "product_id": _rule_violation_sql("product_id"),
    "product_name": _rule_violation_sql("product_name"),
    "aisle_id": _rule_violation_sql("aisle_id"),
    "aisle": _rule_violation_sql("aisle"),
    "department_id": _rule_violation_sql("department_id"),
    "department": f"if({IS_PLACEHOLDER}, 'placeholder', {_rule_violation_sql('department')})",
    "add_to_cart_order": _rule_violation_sql("add_to_cart_order", "1 AND 2147483647"),
    "reordered": _rule_violation_sql("reordered", "0 AND 1"),
}

PAYLOAD_ENVELOPE_AUDIT = f"""
WITH {PAYLOAD_LINES},
contents AS (
    SELECT response_id, count(*) AS orders, count(*) FILTER (size = 0) AS bare, sum(size) AS lines
    FROM (SELECT *, coalesce(json_array_length(order_json, '$.products'), 0) AS size FROM fetched)
    GROUP BY ALL
)
SELECT response_id, batch_id, outcome,
       if(outcome = 'ok', coalesce(orders, 0), NULL) AS order_count,
       if(outcome = 'ok', coalesce(bare, 0), NULL) AS orders_without_products,
       if(outcome = 'ok', coalesce(lines, 0), NULL)::BIGINT AS line_count
FROM outcomes LEFT JOIN contents USING (response_id)
"""

RUN_ROW_COUNTS = f"""
WITH {PAYLOAD_LINES},
stages AS (
    SELECT batch_id, if(outcome = 'ok', 'usable', 'failed') AS stage FROM outcomes
    UNION ALL SELECT batch_id, 'order' FROM fetched
    UNION ALL SELECT batch_id, if({IS_CLEAN}, 'clean', 'rejected') FROM landed
)
SELECT batch_id, count(*) FILTER (stage IN ('usable', 'failed')) AS responses,
       count(*) FILTER (stage = 'usable') AS usable_responses,
       count(*) FILTER (stage = 'order') AS fetched_orders,
       count(*) FILTER (stage IN ('clean', 'rejected')) AS raw_rows,
       count(*) FILTER (stage = 'clean') AS clean_rows,
       count(*) FILTER (stage = 'rejected') AS rejected_rows
FROM stages GROUP BY ALL
"""

_CHECKS = " UNION ALL ".join(
    f"SELECT batch_id, '{name}' AS column_name, {rule} AS rule FROM raw_lines"
    for name, rule in RULE_VIOLATIONS.items()
)

RULE_FAILURES_BY_BATCH = f"""
SELECT *, failed_lines / batch_lines AS failure_rate
FROM (SELECT *, count(*) AS failed_lines FROM ({_CHECKS}) WHERE rule IS NOT NULL GROUP BY ALL)
JOIN (SELECT batch_id, count(*) AS batch_lines FROM raw_lines GROUP BY ALL) USING (batch_id)
"""

LATEST_ORDER_VERSIONS = f"""
SELECT batch_id, {SOURCE_COLUMNS}, count(*) AS copies
FROM (
    SELECT * FROM raw_lines WHERE order_id IS NOT NULL
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY order_id)
)
GROUP BY ALL
"""

REPLAYED_ORDERS = f"""
WITH deliveries AS (
    SELECT order_id, batch_id, count(*) AS lines,
           list_sort(list(DISTINCT json_array({SOURCE_COLUMNS})::VARCHAR)) AS content
    FROM raw_lines WHERE order_id IS NOT NULL GROUP BY order_id, batch_id
)
SELECT order_id, count(*) AS batch_count, min(batch_id) AS first_batch,
       max(batch_id) AS last_batch, sum(lines)::BIGINT AS line_count,
       (sum(lines) - arg_max(lines, batch_id))::BIGINT AS superseded_lines,
       count(DISTINCT content) AS version_count
FROM deliveries GROUP BY order_id HAVING count(*) > 1
"""

LATE_ORDERS = """
WITH arrivals AS (
    SELECT user_id, order_id, order_number, min(fetched_at) AS arrived_at FROM raw_lines
    WHERE user_id IS NOT NULL AND order_id IS NOT NULL AND order_number >= 1 GROUP BY ALL
),
overtaken AS (
    SELECT *, min(arrived_at) OVER (
        PARTITION BY user_id ORDER BY order_number
        RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    ) AS overtaken_at
    FROM arrivals
)
SELECT user_id, order_id, order_number, arrived_at::DATE AS arrived_on,
       overtaken_at::DATE AS overtaken_on, (arrived_on - overtaken_on)::INT AS days_late
FROM overtaken WHERE overtaken_at < arrived_at
"""

ORDER_CONSISTENCY_AUDIT = """
SELECT * FROM (
    SELECT order_id, count(*) AS line_count,
           count(DISTINCT (user_id, order_number, order_dow, order_hour_of_day,
                           days_since_prior_order)) > 1 AS conflicting_header,
           count(DISTINCT product_id) < count(*) AS repeated_product,
           list_sort(list(DISTINCT add_to_cart_order))
               <> range(1, count(DISTINCT add_to_cart_order) + 1) AS broken_positions,
           bool_or(order_number = 1 AND (reordered = 1 OR days_since_prior_order IS NOT NULL))
               AS impossible_first_order
    FROM orders_fact GROUP BY order_id
)
WHERE conflicting_header OR repeated_product OR broken_positions OR impossible_first_order
"""

BATCH_DRIFT = """
WITH cells AS (
    SELECT batch_id,
           unnest(['department', 'aisle', 'order_hour_of_day', 'reordered']) AS column_name,
           unnest([[department], [aisle], [order_hour_of_day::TEXT], [reordered::TEXT]]) AS value
    FROM raw_lines
),
batches AS (SELECT batch_id, column_name, count(*) AS batch_lines FROM cells GROUP BY ALL),
overall AS (
    SELECT column_name, value, count(*) / (SELECT count(*) FROM raw_lines) AS share
    FROM cells GROUP BY column_name, value
),
shifts AS (
    SELECT batch_id, column_name, batch_lines,
           abs(coalesce(lines, 0) / batch_lines - share) AS shift
    FROM batches JOIN overall USING (column_name)
    LEFT JOIN (SELECT *, count(*) AS lines FROM cells GROUP BY ALL)
        USING (batch_id, column_name, value)
)
SELECT batch_id, column_name, batch_lines, sum(shift) / 2 AS distance, max(shift) AS largest_shift
FROM shifts GROUP BY ALL
"""

PRODUCT_ATTRIBUTE_HISTORY = """
WITH variants AS (
    SELECT product_id, batch_id, product_name, aisle_id, department_id, count(*) AS lines
    FROM raw_lines
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL
      AND aisle_id IS NOT NULL AND department_id IS NOT NULL
    GROUP BY ALL
),
states AS (
    SELECT *, [product_name, aisle_id::TEXT, department_id::TEXT] AS state FROM variants
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id, batch_id ORDER BY lines DESC, product_name, aisle_id, department_id
    )
),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY batch_id)
)
SELECT product_id, (row_number() OVER in_time)::INT AS version, product_name, aisle_id,
       department_id, batch_id AS valid_from_batch, lead(batch_id) OVER in_time AS valid_to_batch
FROM changes WINDOW in_time AS (PARTITION BY product_id ORDER BY batch_id)
"""

PAYLOAD_FIELD_CENSUS = f"""
WITH {PAYLOAD_LINES},
objects AS (
    SELECT batch_id, 'order' AS level, order_json AS object FROM fetched
    UNION ALL
    SELECT batch_id, 'product', unnest(json_extract(order_json, '$.products[*]')) FROM fetched
),
fields AS (
    SELECT batch_id, level, field, json_type(object, '/' || field) AS kind
    FROM (SELECT *, unnest(json_keys(object)) AS field FROM objects)
)
SELECT level, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind)
       END AS json_type,
       count(*) AS occurrences, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       field IN if(level = 'order', {[*ORDER_TYPES, "products"]}, {[*PRODUCT_TYPES]}) AS is_known
FROM fields GROUP BY level, field, json_type
"""

RUN_CALENDAR = f"""
WITH dates AS (
    SELECT unnest(generate_series(min(fetched_at::DATE), max(fetched_at::DATE), INTERVAL 1 DAY))
               ::DATE AS run_date
    FROM raw_lines
),
calendar AS (
    SELECT run_date, count(DISTINCT batch_id) AS runs, count(batch_id) AS line_count,
           count(batch_id) FILTER (NOT {IS_CLEAN}) AS rejected_lines
    FROM dates LEFT JOIN raw_lines ON fetched_at::DATE = run_date GROUP BY ALL
)
SELECT *, line_count / median(nullif(line_count, 0)) OVER (PARTITION BY weekday(run_date))
           AS volume_ratio,
       CASE WHEN runs = 0 THEN 'missed' WHEN 5 * rejected_lines > line_count THEN 'damaged'
            WHEN runs > 1 THEN 'repeated' ELSE 'ok' END AS status
FROM calendar
"""

MISSING_ORDER_RANGES = f"""
WITH {CLEAN_LINES},
visits AS (
    SELECT user_id, order_number FROM orders_fact UNION SELECT user_id, order_number::INT FROM clean
)
SELECT user_id, lag(order_number) OVER history + 1 AS first_missing,
       order_number - 1 AS last_missing, order_number - lag(order_number) OVER history - 1
           AS missing_orders
FROM visits WINDOW history AS (PARTITION BY user_id ORDER BY order_number)
QUALIFY missing_orders > 0
"""

SPELLING_VARIANTS = r"""
WITH counts AS (
    SELECT column_name, value, count(*) AS value_count,
           lower(trim(regexp_replace(value, '[ \t\r\n]+', ' ', 'g'), ' ')) AS plain
    FROM raw_lines UNPIVOT (value FOR column_name IN (eval_set, product_name, aisle, department))
    GROUP BY column_name, value
),
usual AS (
    SELECT column_name, plain, first(value ORDER BY value_count DESC, value) AS usual_value,
           max(value_count) AS usual_count
    FROM counts GROUP BY ALL
)
SELECT column_name, value, value_count, usual_value, usual_count
FROM counts JOIN usual USING (column_name, plain) WHERE value <> usual_value
"""

REORDER_FLAG_AUDIT = f"""
WITH lines AS (
    SELECT product_id, reordered = 1 AS flagged,
           order_number > min(order_number) OVER (PARTITION BY user_id, product_id) AS seen_before
    FROM orders_fact
)
SELECT product_id, count(*) AS line_count, count(*) FILTER (flagged) AS flagged_reorders,
       count(*) FILTER (seen_before AND NOT flagged) AS missed_reorders,
       count(*) FILTER (flagged AND NOT seen_before) AS unconfirmed_reorders,
       {rounded_ratio_sql("100 * flagged_reorders", "line_count")} AS reported_rate_pct,
       {rounded_ratio_sql("100 * (flagged_reorders + missed_reorders)", "line_count")} AS corrected_rate_pct
FROM lines GROUP BY product_id
"""

FETCH_RELIABILITY = f"""
WITH {RESPONSE_OUTCOMES},
pages AS (
    SELECT batch_id, url, count(*) FILTER (outcome = 'ok') AS usable,
           bool_or(outcome = 'ok' AND attempt <= 1) AS at_once
    FROM outcomes GROUP BY ALL
)
SELECT batch_id, count(*) AS pages, count(*) FILTER (usable > 0 AND NOT at_once) AS recovered_pages,
       count(*) FILTER (usable = 0) AS lost_pages, count(*) FILTER (usable > 1) AS repeated_pages,
       1 - lost_pages / count(*) AS completeness
FROM pages GROUP BY batch_id
"""

CATALOGUE_CONFLICTS = " UNION ALL ".join(f"""
    SELECT '{key}' AS key_column, '{dependent}' AS dependent_column,
           count(DISTINCT {key}) AS key_count, count(*) FILTER (place = 2) AS conflicting_keys,
           sum(if(place > 1, lines, 0))::BIGINT AS dissenting_rows,
           dissenting_rows / sum(lines) AS dissent_rate
    FROM (
        SELECT {key}, count(*) AS lines,
               row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC) AS place
        FROM orders_fact WHERE {key} IS NOT NULL AND {dependent} IS NOT NULL
        GROUP BY {key}, {dependent}
    )
    HAVING count(*) > 0
    """ for key, dependent in CATALOGUE_DEPENDENCIES)


def _proposed_rules_sql(name: str) -> list[str]:
    def rule_sql(rule_type: str, stats: str, precondition: str, violation: str) -> str:
        return f"""SELECT '{name}', '{rule_type}', * FROM
            (SELECT {stats} FROM orders_fact HAVING count({name}) > 0 AND {precondition}),
            (SELECT count(*), count(DISTINCT batch_id) FROM raw_lines WHERE {violation})"""

    required = rule_sql(
        "required", "NULL, NULL, NULL", f"count({name}) = count(*)", f"{name} IS NULL"
    )
    if name in ("order_id", "user_id"):
        return [required]
    if name in MEASURES:
        value = f"{name}::FLOAT" if name == DAYS_SINCE_PRIOR else name
        low, high = (
            f"(SELECT {agg_func}({name}) FROM orders_fact)"
            for agg_func in ("min", "max")
        )
        out_of_range = f"{value} NOT BETWEEN {low} AND {high}"
        return [
            required,
            rule_sql(
                "range", f"{low}::DOUBLE, {high}::DOUBLE, NULL", "true", out_of_range
            ),
        ]
    cardinality_check = (
        "true" if name in CATALOGUE_IDS else f"count(DISTINCT {name}) <= 50"
    )
    is_unknown = (
        f"{name} NOT IN (SELECT {name} FROM orders_fact WHERE {name} IS NOT NULL)"
    )
    return [
        required,
        rule_sql(
            "known_values",
            f"NULL, NULL, count(DISTINCT {name})",
            cardinality_check,
            is_unknown,
        ),
    ]


SUGGEST_VALIDATION_RULES = f"""
FROM ({" UNION ALL ".join(rule for name in SOURCE_FIELDS for rule in _proposed_rules_sql(name))})
    rules(column_name, rule, lower_bound, upper_bound, value_count, failed_lines, failed_batches)
"""
