"""Test table publishing and the data visible to readers during and after a load."""

import random
from itertools import pairwise
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from cartload import session
from cartload.plans import dimensions
from cartload.workspace import unique_database_name, unique_table_name
from tests.builders import fact, make_line, raw, rows


@pytest.fixture
def name():
    return unique_table_name("published")


def read_stored_keys(spark, table_name):
    """Return a table's (order_id, product_id) pairs, ordered by file path and row position."""
    parts = [
        pq.read_table(urlparse(uri).path)
        for uri in sorted(spark.table(table_name).inputFiles())
    ]
    return [
        (row["order_id"], row["product_id"])
        for part in parts
        for row in part.to_pylist()
    ]


def test_dimensional_model_resolves_conflicts_and_enforces_key_integrity(spark, lake):
    lines = [
        *[
            make_line(
                order_id=1, product_name="b", aisle_id=2, department=None, eval_set=None
            )
        ]
        * 2,
        make_line(
            order_id=1, product_name="a", aisle_id=2, add_to_cart_order=7, reordered=1
        ),
        make_line(order_id=1, product_name="a", aisle_id=3),
    ]
    database = unique_database_name()
    row_counts = dimensions.publish_model(fact(spark, lines), lake, database)
    assert row_counts == {
        "orders": 1,
        "items": 1,
        "products": 1,
        "aisles": 2,
        "departments": 1,
    }
    columns = [
        "eval_set",
        "product_name",
        "aisle_id",
        "department",
        "reordered",
        "line_count",
    ]
    items_df = dimensions.read_items(spark, lake, database)
    assert rows(items_df, *columns) == [("prior", "b", 2, "produce", 1, 4)]

    tables = {name: spark.table(f"{database}.{name}") for name in row_counts}
    for invalid_aisles_df in (
        tables["aisles"].limit(0),
        tables["aisles"].union(tables["aisles"]),
    ):
        with pytest.raises(dimensions.KeyIntegrityError):
            dimensions.verify_keys(tables | {"aisles": invalid_aisles_df})
