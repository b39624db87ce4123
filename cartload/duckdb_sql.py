"""Shared SQL fragments for the DuckDB reference implementations of the queries.

Each package keeps its reference SQL in its own ``duckdb_sql`` module. The SQL favours readability
over performance, and the tests compare the Spark jobs' output against it.
"""

from collections.abc import Callable, Mapping

from pyspark.sql.types import DataType, FractionalType, StringType

from cartload.schemas import ORDER_TYPES, PRODUCT_TYPES, RAW_TYPES, SOURCE_FIELDS

SOURCE_COLUMNS = ", ".join(SOURCE_FIELDS)


def lenient_cast_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that casts a string expression to ``data_type``, returning null on failure."""
    if isinstance(data_type, StringType):
        return expr
    sql_type = data_type.simpleString()
    if isinstance(data_type, FractionalType):
        numeric_cast = f"if(isfinite(TRY_CAST({expr} AS {sql_type})), TRY_CAST({expr} AS {sql_type}), NULL)"
    else:
        numeric_cast = (
            f"TRY_CAST(trunc(TRY_CAST({expr} AS DECIMAL(38, 18))) AS {sql_type})"
        )
    return rf"""CASE
        WHEN lower(trim({expr}, ' ')) = 'true' THEN 1
        WHEN lower(trim({expr}, ' ')) = 'false' THEN 0
        WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN {numeric_cast}
    END::{sql_type}"""


def cast_columns_sql(
    types: Mapping[str, DataType], get_expr: Callable[[str], str] = str
) -> str:
    """Build a select list that casts each column from the string expression ``get_expr(name)``."""
    return ", ".join(
        f"{lenient_cast_sql(get_expr(name), data_type)} AS {name}"
        for name, data_type in types.items()
    )


def rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio rounded to two decimals using half-even rounding."""
    return f"round_even(100 * ({numerator}) / ({denominator}), 0) / 100"


def loyalty_segment_sql(order_number: str) -> str:
    """Build SQL that maps an order number to its default loyalty segment."""
    return f"""CASE
        WHEN {order_number} > 15 THEN 'Loyal (16+ orders)'
        WHEN {order_number} > 5 THEN 'Regular (6-15 orders)'
        WHEN {order_number} > 1 THEN 'Returning (2-5 orders)'
        WHEN {order_number} = 1 THEN 'New (1 order)'
    END"""


def _json_field(name: str) -> str:
    return f"({'order_json' if name in ORDER_TYPES else 'product_json'} ->> '$.{name}')"


IS_PLACEHOLDER = "lower(trim(department, ' ')) = 'missing'"

IS_CLEAN = f"""coalesce(
    order_id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
    AND product_name IS NOT NULL AND aisle_id IS NOT NULL AND aisle IS NOT NULL
    AND department_id IS NOT NULL AND NOT {IS_PLACEHOLDER}
    AND order_number BETWEEN 1 AND 2147483647 AND add_to_cart_order BETWEEN 1 AND 2147483647
    AND order_dow BETWEEN 0 AND 6 AND order_hour_of_day BETWEEN 0 AND 23
    AND reordered BETWEEN 0 AND 1 AND coalesce(days_since_prior_order, 0) BETWEEN 0 AND 30,
    false)"""

NARROWED_COLUMNS = f"""
    order_id, user_id, TRY_CAST(order_number AS INT) AS order_number,
    TRY_CAST(order_dow AS INT) AS order_dow,
    TRY_CAST(order_hour_of_day AS INT) AS order_hour_of_day,
    days_since_prior_order::FLOAT AS days_since_prior_order, eval_set,
    product_id, product_name, aisle_id, aisle, department_id,
    if({IS_PLACEHOLDER}, NULL, department) AS department,
    TRY_CAST(add_to_cart_order AS INT) AS add_to_cart_order,
    TRY_CAST(reordered AS INT) AS reordered"""

ZONED_COLUMNS = f"""if({IS_CLEAN}, 'clean', 'rejected') AS zone, {NARROWED_COLUMNS},
    days_since_prior_order IS NULL AS is_days_since_prior_order_missing"""

FACT_COLUMNS = f"""{NARROWED_COLUMNS},
    (days_since_prior_order IS NULL)::TINYINT AS is_days_since_prior_order_missing"""

CLEAN_LINES = f"clean AS (SELECT * FROM raw_lines WHERE {IS_CLEAN})"

RESPONSE_OUTCOMES = """outcomes AS (
    SELECT *, CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN document IS NULL THEN 'not_json'
        WHEN NOT json_exists(document, '$.orders') THEN 'no_orders_key'
        WHEN json_type(document, '$.orders') <> 'ARRAY' THEN 'orders_not_array'
        ELSE 'ok'
    END AS outcome
    FROM (SELECT *, if(json_valid(body), body, NULL) AS document FROM api_responses)
)"""

PAYLOAD_LINES = f"""{RESPONSE_OUTCOMES},
fetched AS (
    SELECT response_id, batch_id, unnest(json_extract(document, '$.orders[*]')) AS order_json
    FROM outcomes WHERE outcome = 'ok'
),
landed AS (
    SELECT response_id, batch_id, {cast_columns_sql(RAW_TYPES, _json_field)}
    FROM (SELECT *, unnest(json_extract(order_json, '$.products[*]')) AS product_json FROM fetched)
)"""

NESTED_LINES = f"""flattened AS (
    SELECT batch_id, {", ".join(ORDER_TYPES)},
           {", ".join(f"product.{name} AS {name}" for name in PRODUCT_TYPES)}
    FROM (SELECT *, unnest(products) AS product FROM nested_orders)
)"""
