"""Tests for reading files with schema drift, writing reports and storing intermediate results."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import LongType, StringType

from cartload import workspace
from cartload.schemas import struct_of
from cartload.sources import drifted, files
from cartload.sources.reports import read_report, write_report
from tests.builders import rows, df_from_tuples

DRIFTED_SCHEMA = struct_of(id=LongType(), name=StringType())


@pytest.mark.parametrize("few_files", [0, 100], ids=["grouped by footer", "one by one"])
def test_reads_files_with_schema_drift_as_one_table(
    spark, tmp_path, monkeypatch, few_files
):
    monkeypatch.setattr(drifted, "FEW_FILES", few_files)
    file_contents = [
        {"id": [1], "name": ["a"]},
        {"id": [2], "name": ["b"]},
        {"name": ["c"], "id": [3.9], "extra": [True]},
        {"id": [" 4 ", "n/a"], "name": [4, 5]},
        {"id": pa.array([6], pa.int32())},
        {"id": pa.nulls(1), "name": ["d"]},
    ]
    for index, columns in enumerate(file_contents):
        pq.write_table(pa.table(columns), tmp_path / f"run [{index}], 100%.parquet")
    actual = rows(drifted.read_drifted(spark, [str(tmp_path)], DRIFTED_SCHEMA))
    assert actual == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (4, "4"),
        (6, None),
        (None, "5"),
        (None, "d"),
    ]


def test_report_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        'a,"b"',
        "a\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "#a",
        "\t",
        "茶 😀",
        "null",
    ]
    report_df = df_from_tuples(
        spark, [(text, 1 / 3e7) for text in texts], "value string, rate double"
    )
    path = str(tmp_path / "report")
    write_report(report_df.limit(1), path)
    write_report(report_df, path)
    assert rows(read_report(spark, path, report_df.schema)) == rows(report_df)


def test_missing_report_returns_empty_dataframe(spark, tmp_path):
    assert read_report(spark, str(tmp_path / "absent"), DRIFTED_SCHEMA).count() == 0


def test_checkpoint_and_scratch_dirs_are_under_shared_dir(spark):
    shared_dir = workspace.get_shared_dir(spark)
    assert workspace.checkpoint_dataframe(spark.range(3)).count() == 3
    for path in (
        spark.sparkContext.getCheckpointDir(),
        workspace.create_scratch_dir(spark),
    ):
        assert files.qualify_path(spark, path).startswith(
            files.qualify_path(spark, shared_dir)
        )


def test_scratch_scope_deletes_only_dirs_created_inside_it(spark):
    before = workspace.create_scratch_dir(spark)
    with workspace.scratch_scope():
        inside = workspace.create_scratch_dir(spark)
    after = workspace.create_scratch_dir(spark)
    assert [files.exists(spark, path) for path in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_materialized_table_is_deleted_on_context_or_scope_exit(spark):
    with workspace.scratch_scope():
        with workspace.MaterializedTable(spark.range(2), [spark.range(1)]) as inner_df:
            assert rows(inner_df) == [(0,), (0,), (1,)]
        outer_df = workspace.MaterializedTable(spark.range(2)).rows
        paths = [df.inputFiles()[0] for df in (inner_df, outer_df)]
        assert [files.exists(spark, path) for path in paths] == [False, True]
    assert not files.exists(spark, paths[1])
