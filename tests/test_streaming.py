"""Test that streams match batch results regardless of micro-batching, input order or restarts."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.types import LongType
from cartload.schemas import struct_of
from cartload.sources.tables import API_RESPONSES
from cartload.streaming import zones
from tests.builders import (
    make_line,
    payload,
    response,
    responses,
    rows,
    df_from_tuples,
    write_tables,
)

NUM_BATCHES = 3
COUNTS_SCHEMA = struct_of(key=LongType(), total=LongType())


def test_unusable_responses_and_rejected_lines_are_quarantined(spark, tmp_path):
    api_responses = [
        response(1, payload([make_line(), make_line(reordered=2)])),
        response(2, "<html>"),
    ]
    data_dir = write_tables(tmp_path, api_responses=api_responses)
    job = zones.payloads_to_fact(
        API_RESPONSES.stream(spark, data_dir), str(tmp_path / "job")
    )
    assert rows(job.catch_up(), "response_id", "reordered") == [(1, 0)]

    output_df = spark.read.parquet(str(tmp_path / "job" / "rows"))
    assert rows(output_df, "zone", "response_id", "outcome", "body") == [
        ("clean", 1, "ok", None),
        ("rejected", 1, "ok", None),
        ("unusable", 2, "not_json", "<html>"),
    ]
