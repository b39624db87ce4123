"""Order schemas for each pipeline stage, from the API response to the fact table.

A *line* is one product in one order: seven order fields followed by eight product fields.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DAYS_SINCE_PRIOR = "days_since_prior_order"
DAYS_SINCE_PRIOR_MISSING = "is_days_since_prior_order_missing"

# Source fields from the order service and their raw zone types.
ORDER_TYPES = {
    "order_id": LongType(),
    "user_id": LongType(),
    "order_number": LongType(),
    "order_dow": LongType(),
    "order_hour_of_day": LongType(),
    DAYS_SINCE_PRIOR: DoubleType(),
    "eval_set": StringType(),
}
PRODUCT_TYPES = {
    "product_id": LongType(),
    "product_name": StringType(),
    "aisle_id": LongType(),
    "aisle": StringType(),
    "department_id": LongType(),
    "department": StringType(),
    "add_to_cart_order": LongType(),
    "reordered": LongType(),
}
RAW_TYPES = ORDER_TYPES | PRODUCT_TYPES

# Validation downcasts counters, codes and days since the prior order. IDs remain 64-bit.
VALIDATED_TYPES = RAW_TYPES | {
    "order_number": IntegerType(),
    "order_dow": IntegerType(),
    "order_hour_of_day": IntegerType(),
    DAYS_SINCE_PRIOR: FloatType(),
    "add_to_cart_order": IntegerType(),
    "reordered": IntegerType(),
}

SOURCE_FIELDS = tuple(RAW_TYPES)


def struct_of(**types: DataType) -> StructType:
    """Build a schema of nullable fields, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


RESPONSE = struct_of(
    response_id=LongType(),
    batch_id=StringType(),
    url=StringType(),
    attempt=IntegerType(),
    fetched_at=TimestampNTZType(),
    http_status=IntegerType(),
    body=StringType(),
)
FETCH_OUTCOME = struct_of(
    response_id=LongType(),
    batch_id=StringType(),
    url=StringType(),
    http_status=IntegerType(),
    outcome=StringType(),
    order_count=LongType(),
)
NESTED_ORDER = struct_of(
    **ORDER_TYPES, products=ArrayType(struct_of(**PRODUCT_TYPES)), batch_id=StringType()
)
UNTYPED_LINE = struct_of(
    **dict.fromkeys(SOURCE_FIELDS, StringType()), batch_id=StringType()
)
RAW_LINE = struct_of(**RAW_TYPES, batch_id=StringType(), fetched_at=TimestampNTZType())
LANDED_LINE = StructType([StructField("response_id", LongType()), *RAW_LINE])
VALIDATED_LINE = struct_of(
    **VALIDATED_TYPES, **{DAYS_SINCE_PRIOR_MISSING: BooleanType()}
)
FACT_LINE = struct_of(**VALIDATED_TYPES, **{DAYS_SINCE_PRIOR_MISSING: ByteType()})
