"""End-to-end CLI tests, from ingesting historical files to building the dashboard."""

import json
from datetime import datetime

import pandas as pd
import pytest

from cartload.cli import main
from cartload.schemas import SOURCE_FIELDS
from cartload.workspace import unique_database_name, unique_table_name
from tests.builders import (
    basket,
    make_line,
    nested,
    payload,
    response,
    responses,
    rows,
    write_tables,
)


def run(*args):
    main([str(arg) for arg in args])


def test_refresh_loads_fact_table_and_merge_applies_replayed_batch(
    spark, lake, tmp_path
):
    table_name = unique_table_name("orders_fact")
    payload_dir = tmp_path / "payloads"
    payload_dir.mkdir()
    for day, products in ((1, [1, 2]), (2, [3])):
        document = json.dumps({"orders": [nested(basket(7, products))]}, indent=2)
        (payload_dir / f"orders_2025010{day}_020000.json").write_text(document)

    run(
        "refresh", "--lake", lake.root, "--table", table_name, "--payloads", payload_dir
    )
    assert rows(spark.table(table_name), "product_id") == [(1,), (2,), (3,)]
    run(
        "merge",
        "--lake",
        lake.root,
        "--table",
        table_name,
        "--batches",
        "20250102_020000",
    )
    assert rows(spark.table(table_name), "product_id") == [(3,)]


def test_pipeline_stages_run_as_separate_commands(spark, lake, tmp_path):
    lines = [make_line(), make_line(order_id=2, aisle=None)]
    write_tables(tmp_path, api_responses=[response(1, payload(lines))])
    lake_args = ["--lake", lake.root]
    table_args = ["--table", unique_table_name("orders_fact")]
    run("land", *lake_args, "--responses", tmp_path / "api_responses.parquet")
    run("validate", *lake_args)
    run("repair", *lake_args)
    run("publish", *lake_args, *table_args)
    run("dashboard", *lake_args, *table_args, "--output", tmp_path / "cards")
    ignore_args = [
        "--ignore",
        "response_id",
        "batch_id",
        "batch",
        "fetched_at",
        "landing",
    ]
    run(
        "profile",
        "--input",
        lake.raw.path,
        "--output",
        tmp_path / "reports",
        *ignore_args,
    )

    assert rows(spark.read.parquet(lake.folder("repairs")), "zone") == [("repaired",)]
    assert rows(spark.read.parquet(str(tmp_path / "cards" / "avg_basket_size"))) == [
        (1.0,)
    ]
    nulls_df = spark.read.csv(str(tmp_path / "reports" / "profile_nulls"), header=True)
    assert nulls_df.count() == len(SOURCE_FIELDS) and nulls_df.first()[:2] == (
        "aisle",
        "1",
    )


def test_release_model_and_suggest_process_repaired_lines(spark, lake, tmp_path):
    write_tables(
        tmp_path,
        api_responses=[response(1, payload([make_line(), make_line(aisle=None)]))],
    )
    lake_args = ["--lake", lake.root]
    database = unique_database_name()
    table_args = ["--table", f"{database}.orders_fact"]
    run("land", *lake_args, "--responses", tmp_path / "api_responses.parquet")
    run("release", *lake_args, *table_args, "--rebuild")
    for _ in range(2):
        run("model", *lake_args, *table_args, "--database", database)
    run("suggest", *lake_args, *table_args)

    assert rows(spark.table(f"{database}.items"), "line_count") == [(2,)]
    known_values_df = spark.read.parquet(lake.folder("proposal/known_values"))
    assert ("aisle", "fruit") in rows(known_values_df)


def test_failed_fetch_is_attempted_twice_and_logged(spark, lake, tmp_path):
    (tmp_path / "urls.txt").write_text("made up\n\n made up \n")
    run(
        "land",
        "--lake",
        lake.root,
        "--urls",
        tmp_path / "urls.txt",
        "--batch-id",
        "run",
    )
    assert (
        rows(lake.fetch_log.read(spark), "batch_id", "outcome")
        == [("run", "no_answer")] * 2
    )


def test_import_derives_batch_ids_from_filenames_and_supports_maintenance(
    spark, lake, tmp_path, capsys
):
    # A null makes pandas store that batch's product IDs as floats.
    batches = {
        "orders_20250131_020000": [make_line()],
        "orders_20250201_020000": basket(2, [1, None]),
    }
    (tmp_path / "runs").mkdir()
    for name, lines in batches.items():
        pd.DataFrame(lines, columns=SOURCE_FIELDS).to_parquet(
            tmp_path / "runs" / f"{name}.parquet"
        )
    run("import", "--lake", lake.root, "--lines", tmp_path / "runs")
    assert rows(lake.raw.read(spark), "batch_id", "fetched_at", "product_id") == [
        ("20250131_020000", datetime(2025, 1, 31, 2), 1),
        ("20250201_020000", datetime(2025, 2, 1, 2), 1),
        ("20250201_020000", datetime(2025, 2, 1, 2), None),
    ]

    refetched_order = nested(basket(2, [1, 2])) | {"batch_id": "20250201_020000"}
    write_tables(tmp_path, nested_orders=[refetched_order])
    run("backfill", "--lake", lake.root, "--orders", tmp_path / "nested_orders.parquet")
    run("compact", "--lake", lake.root)
    compacted_df = spark.read.parquet(lake.folder("compacted"))
    assert rows(compacted_df, "landed_month", "product_id") == [
        ("2025-01", 1),
        ("2025-02", 1),
        ("2025-02", 2),
    ]

    run("validate", "--lake", lake.root, "--compacted")
    assert rows(lake.read_validated(spark), "zone") == [("clean",)] * 3

    run("stream", "product_totals", "--lake", lake.root)
    assert "product 2" in capsys.readouterr().out


def test_query_writes_output_and_fails_if_directory_exists(spark, tmp_path):
    data_dir = write_tables(tmp_path, orders_fact=basket(1, [1, 2]))
    args = [
        "query",
        "avg_basket_size",
        "--data",
        data_dir,
        "--output",
        tmp_path / "result",
    ]
    run(*args)
    assert rows(spark.read.parquet(str(tmp_path / "result"))) == [(2.0,)]
    with pytest.raises(Exception, match="already exists"):
        run(*args)
