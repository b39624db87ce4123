"""Generate schema-valid input tables full of edge cases.

All data is synthetic, including the malformed response bodies and corrupted text. Keys are
deliberately skewed: a third of the lines belong to one user, one order contains every product,
and one product appears in most orders.
"""

import json
import random
from datetime import datetime, timedelta
from functools import cache

from cartload.schemas import DAYS_SINCE_PRIOR, SOURCE_FIELDS
from tests.builders import make_line, nested, response

NAMES = [
    "tea",
    "Tea",
    " tea",
    "tea\t",
    "",
    'a, "b"\\',
    "café",
    "café",
    "茶",
    "😀",
    "￮",
    "a\nb",
]
DEPARTMENTS = ["produce", "Produce", "", "dairy eggs", "\tmissing"]
PRODUCTS = [-5, 0, *range(1, 22), 2**40, 2**63 - 1]
BATCHES = [
    *["20250130_000000", "20250131_000000", "20250131_120000", "20250203_000000"],
    *["A/b", "a/B", ""],
]
CORRUPTIONS = [
    *[{name: None} for name in SOURCE_FIELDS],
    *[{"department": spelling} for spelling in ("missing", " MISSING ")],
    *[{"order_number": number} for number in (0, -1, 2**31)],
    *[{DAYS_SINCE_PRIOR: days} for days in (-1.0, 30.5, float("inf"), float("nan"))],
    {"order_dow": 7},
    {"order_hour_of_day": 24},
    {"add_to_cart_order": 2**32 + 1},
    {"reordered": 2, "user_id": None},
    {"product_name": None, "aisle_id": None, "department": "Missing"},
]
NUMERIC_STRINGS = [
    *[
        "12.0",
        " 4 ",
        "3.7",
        "-3.7",
        "+5",
        "007",
        "30E-1",
        "1e2",
        ".5",
        "5.",
        "true",
        " False ",
    ],
    *["3,5", "n/a", "", "NaN", "Infinity", "0x10", "1d", "\t4", "1e400", "4294967297"],
    *["9007199254740993", "9223372036854775807", "9223372036854775808"],
]
INVALID_BODIES = [
    *[
        None,
        "",
        " ",
        "<html>",
        "[]",
        "7",
        "null",
        '"orders"',
        "{}",
        '{"orders": [{"order_id": 1}',
    ],
    *['{"Orders": []}', '{"orders": null}', '{"orders": {}}', '{"orders": "[]"}'],
    *['{"orders": []} trailing', '{"orders": []}{"orders": []}', '[{"orders": []}]'],
]
EDGE_CASE_ORDERS = [
    {},
    None,
    {"order_id": 9, "products": None},
    {"order_id": 9, "products": [], "coupon": {"code": "x"}},
    {"order_id": "9", "Products": [{}]},
    {
        "order_id": 9.9,
        "order_dow": True,
        "products": [None, {}, {"reordered": False, "price": 1.5}],
    },
]


def _generate_orders(rng: random.Random) -> list[list[dict]]:
    orders, last_order_numbers = [], {}
    for index in range(150):
        user_id = 2**40 if index % 3 == 0 else rng.randrange(-1, 11)
        last_order_numbers[user_id] = order_number = last_order_numbers.get(
            user_id, 0
        ) + rng.choice([1, 1, 1, 1, 3])
        header = {
            "order_id": rng.randrange(-(2**62), 2**62),
            "user_id": user_id,
            "order_number": 2**31 - 1 if index == 147 else order_number,
            "order_dow": rng.randrange(7),
            "order_hour_of_day": rng.choice([0, 9, 10, 23]),
            DAYS_SINCE_PRIOR: rng.choice([None, 0.0, 2.5, 7.0, 7.0, 30.0]),
            "eval_set": rng.choice(["prior", "train", None]),
        }
        popular_ids = [
            product_id
            for product_id in range(1, 7)
            if rng.random() < 0.9 - product_id / 12
        ]
        product_ids = (
            PRODUCTS * 3
            if index == 0
            else popular_ids + rng.choices(PRODUCTS, k=index % 4)
        )
        cart = enumerate(product_ids or [1], start=1)
        lines = [
            _generate_line(rng, header, product_id, position)
            for position, product_id in cart
        ]
        orders.append(lines)
        if index % 10 == 1:
            overrides = rng.choice(
                [{}, {"order_hour_of_day": 5}, {"user_id": 3}, {DAYS_SINCE_PRIOR: None}]
            )
            orders.append(
                [make_line(**line | overrides) for line in lines[: rng.choice([1, 9])]]
            )
    return orders


def _generate_line(
    rng: random.Random, header: dict, product_id: int, position: int
) -> dict:
    attribute_index = product_id + (rng.random() < 0.05)
    return make_line(
        **header,
        product_id=product_id,
        product_name=NAMES[attribute_index % len(NAMES)],
        aisle_id=attribute_index % 6,
        aisle=NAMES[attribute_index % 5],
        department_id=attribute_index % 5,
        department=DEPARTMENTS[attribute_index % 5],
        add_to_cart_order=position + rng.choice([0] * 30 + [1, 64]),
        reordered=rng.randrange(2),
    )


def _generate_raw_lines(rng: random.Random, lines: list[dict]) -> list[dict]:
    batch_index = rng.randrange(len(BATCHES))
    fetched_at = datetime(2025, 1, 30) + timedelta(batch_index**2 / 3)
    batch_metadata = {"batch_id": BATCHES[batch_index], "fetched_at": fetched_at}
    return [
        line | batch_metadata | (rng.choice(CORRUPTIONS) if rng.random() < 0.15 else {})
        for line in lines
    ]


def _stringify_fields(rng: random.Random, line: dict) -> dict:
    string_fields = {
        name: None if line[name] is None else str(line[name]) for name in SOURCE_FIELDS
    }
    return (
        line | string_fields | {rng.choice(SOURCE_FIELDS): rng.choice(NUMERIC_STRINGS)}
    )


def _generate_responses(rng: random.Random, raw_orders: list[list[dict]]) -> list[dict]:
    bodies = [
        *INVALID_BODIES,
        '{"orders": []}',
        json.dumps({"orders": EDGE_CASE_ORDERS}),
    ]
    for start in range(0, len(raw_orders), 12):
        orders = [
            nested(
                [_stringify_fields(rng, line) if start % 24 else line for line in lines]
            )
            for lines in raw_orders[start : start + 12]
            if all(
                line[DAYS_SINCE_PRIOR] is None or abs(line[DAYS_SINCE_PRIOR]) < 99
                for line in lines
            )
        ]
        json_options = {
            "indent": rng.choice([None, 1]),
            "ensure_ascii": rng.random() < 0.5,
        }
        bodies.append(json.dumps({"page": start, "orders": orders}, **json_options))
    statuses = [200] * len(bodies) + [None, 399, 400, 500]
    bodies += [bodies[-1]] * 4
    return [
        response(response_id, body, http_status=status, batch_id=rng.choice(BATCHES))
        for response_id, (body, status) in enumerate(zip(bodies, statuses, strict=True))
    ]


@cache
def tables() -> dict[str, list[dict]]:
    """Return deterministic records for the five input tables, keyed by table name."""
    rng = random.Random(7)
    fact_orders = _generate_orders(rng)
    raw_orders = [
        _generate_raw_lines(rng, lines)
        for lines in _generate_orders(rng) + fact_orders[:20] + fact_orders[:10]
    ]
    raw_lines = [line for lines in raw_orders for line in lines]
    nested_orders = [
        nested(lines) | {"batch_id": rng.choice([BATCHES[0], "new"])}
        for lines in raw_orders[:30]
    ]
    return {
        "orders_fact": [
            line | ({"department": None} if line["product_id"] in (7, 8) else {})
            for lines in fact_orders
            for line in lines
        ],
        "raw_lines": raw_lines + raw_lines[:40],
        "untyped_lines": [_stringify_fields(rng, line) for line in raw_lines],
        "nested_orders": [
            *nested_orders,
            nested_orders[0],
            nested_orders[1] | {"products": [None]},
            nested_orders[2] | {"products": None, "batch_id": BATCHES[1]},
            nested_orders[3] | {"products": [], "batch_id": BATCHES[1]},
        ],
        "api_responses": _generate_responses(rng, raw_orders),
    }
