"""Test data builders. Order lines are valid by default; tests override fields as needed."""

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartload import schemas
from cartload.schemas import (
    DAYS_SINCE_PRIOR,
    DAYS_SINCE_PRIOR_MISSING,
    ORDER_TYPES,
    PRODUCT_TYPES,
)

SCHEMAS = {
    "api_responses": schemas.RESPONSE,
    "nested_orders": schemas.NESTED_ORDER,
    "untyped_lines": schemas.UNTYPED_LINE,
    "raw_lines": schemas.RAW_LINE,
    "orders_fact": schemas.FACT_LINE,
}


def make_line(**overrides) -> dict:
    """Build a line with all raw and fact columns, deriving the default product name from its ID."""
    values = {
        "order_id": 1,
        "user_id": 1,
        "order_number": 2,
        "order_dow": 3,
        "order_hour_of_day": 10,
        DAYS_SINCE_PRIOR: 7.0,
        "eval_set": "prior",
        "product_id": 1,
        "product_name": f"product {overrides.get('product_id', 1)}",
        "aisle_id": 1,
        "aisle": "fruit",
        "department_id": 1,
        "department": "produce",
        "add_to_cart_order": 1,
        "reordered": 0,
        "batch_id": "20250101_000000",
        "fetched_at": datetime(2025, 1, 1),
    } | overrides
    return values | {DAYS_SINCE_PRIOR_MISSING: int(values[DAYS_SINCE_PRIOR] is None)}


def basket(order_id: int, products: Iterable[int], **overrides) -> list[dict]:
    """Build the lines of one order, in add-to-cart order."""
    return [
        make_line(
            order_id=order_id,
            product_id=product_id,
            add_to_cart_order=position,
            **overrides,
        )
        for position, product_id in enumerate(products, start=1)
    ]


def nested(lines: list[dict]) -> dict:
    """Build a nested order in the API's format, taking order-level fields from the first line."""
    products = [{name: line[name] for name in PRODUCT_TYPES} for line in lines]
    return {name: lines[0][name] for name in ORDER_TYPES} | {"products": products}


def payload(*orders: list[dict]) -> str:
    return json.dumps({"orders": [nested(lines) for lines in orders]})


def response(response_id: int, body: str | None, **overrides) -> dict:
    return {
        "response_id": response_id,
        "batch_id": "20250101_000000",
        "url": f"https://orders.invalid/{response_id}",
        "attempt": 1,
        "fetched_at": datetime(2025, 1, 1),
        "http_status": 200,
        "body": body,
    } | overrides


def make_arrow_table(records: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def table(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def df_from_tuples(spark: SparkSession, values: Iterable[tuple], ddl: str) -> DataFrame:
    schema = spark.createDataFrame([], ddl).schema
    return table(
        spark, [dict(zip(schema.names, row, strict=True)) for row in values], schema
    )


def raw(spark: SparkSession, lines: Iterable[Mapping]) -> DataFrame:
    return table(spark, lines, schemas.RAW_LINE)


def fact(spark: SparkSession, lines: Iterable[Mapping]) -> DataFrame:
    return table(spark, lines, schemas.FACT_LINE)


def responses(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    return table(spark, records, schemas.RESPONSE)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Atomically add one Parquet file to each named table, so streams never see partial files."""
    for name, records in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        temp_path = table_dir / "_unfinished"
        pq.write_table(make_arrow_table(records, SCHEMAS[name]), temp_path)
        temp_path.rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls last."""
    collected = [tuple(row) for row in df.select(*columns or ["*"]).collect()]
    return sorted(collected, key=lambda row: [(value is None, value) for value in row])
