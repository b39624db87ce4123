"""Tests for lenient casts and exact rounding."""

import random
from datetime import datetime
from fractions import Fraction

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, StringType

from cartload.functions.batches import parse_batch_timestamp
from cartload.functions.casts import lenient_cast
from cartload.functions.ratios import rounded_percent, rounded_ratio
from tests.builders import rows, df_from_tuples


def read(spark, texts, target_type):
    df = df_from_tuples(spark, [(text,) for text in texts], "text string")
    return dict(
        df.select(
            "text", lenient_cast(F.col("text"), StringType(), target_type)
        ).collect()
    )


def test_integer_cast_accepts_all_decimal_formats(spark):
    expected = {
        " 4 ": 4,
        "3.7": 3,
        "-3.7": -3,
        "+5": 5,
        "007": 7,
        "1e2": 100,
        "30E-1": 3,
        ".9": 0,
    }
    expected |= {"TRUE": 1, " false ": 0, "2147483647.9": 2**31 - 1, "1e-999999999": 0}
    assert read(spark, expected, IntegerType()) == expected


def test_malformed_and_overflowing_integers_become_null(spark):
    texts = [
        "3,5",
        "",
        " ",
        "n/a",
        "NaN",
        "Infinity",
        "4294967297",
        "1e999999999",
        "\t4",
        "4\n",
    ]
    texts += ["0x10", "1d", "1 2", "--1", ".", "٣", None]
    assert read(spark, texts, IntegerType()) == dict.fromkeys(texts)


def test_long_cast_preserves_64_bit_precision(spark):
    rng = random.Random(0)
    numbers = [
        2**63 - 1,
        -(2**63),
        2**53 + 1,
        *[rng.randrange(2**63) for _ in range(50)],
    ]
    expected = {
        f"{number}{suffix}": number for number in numbers for suffix in ("", ".0", "e0")
    }
    expected[str(2**63)] = None
    assert read(spark, expected, LongType()) == expected


def test_float_cast_preserves_fractions_and_nulls_non_finite_values(spark):
    expected = {
        "2.5": 2.5,
        "true": 1.0,
        "1e39": None,
        "NaN": None,
        "-Infinity": None,
        "1f": None,
    }
    assert read(spark, expected, FloatType()) == expected


def test_double_to_long_cast_truncates_or_returns_null(spark):
    df = df_from_tuples(
        spark, [(-3.7,), (3.7,), (1e30,), (float("nan"),)], "value double"
    )
    cast_df = df.select(lenient_cast(F.col("value"), DoubleType(), LongType()))
    assert rows(cast_df) == [(-3,), (3,), (None,), (None,)]


def test_parses_only_valid_timestamps_from_batch_ids(spark):
    expected = {"orders_20250131_020304.json": datetime(2025, 1, 31, 2, 3, 4)}
    expected |= dict.fromkeys(["20251399_000000", "nightly", "", None])
    names_df = df_from_tuples(spark, [(name,) for name in expected], "name string")
    assert (
        dict(names_df.select("name", parse_batch_timestamp(F.col("name"))).collect())
        == expected
    )


def test_rounding_matches_exact_arithmetic(spark):
    pairs = [
        (part, whole) for whole in (1, 3, 8, 32, 200, 4000) for part in range(whole + 2)
    ]
    pairs_df = df_from_tuples(spark, pairs, "part long, whole long")
    part, whole = F.col("part"), F.col("whole")
    rounded_df = pairs_df.select(
        part, whole, rounded_ratio(part, whole), rounded_percent(part, whole)
    )
    for part, whole, ratio, percent in rounded_df.collect():
        assert ratio == float(round(Fraction(part, whole), 2))
        assert percent == float(round(Fraction(100 * part, whole), 2))
