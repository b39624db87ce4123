"""Tests for archiving, landing and the daily job, with a focus on idempotency."""

from datetime import datetime
from pathlib import Path

import pytest

from cartload.plans import compact
from cartload.schemas import NESTED_ORDER
from tests.builders import make_line, payload, raw, responses, rows, table


def get_parquet_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def test_compaction_preserves_rows_and_rejects_overwriting_source(spark, lake):
    timestamps = [
        datetime(2025, 1, 31, 23, 59),
        datetime(2025, 2, 1),
        datetime(2025, 2, 1),
    ]
    lines_df = raw(
        spark,
        [make_line(fetched_at=timestamp, order_id=None) for timestamp in timestamps],
    )
    compact.compact_by_month(lines_df, lake)
    compacted_df = compact.compact_by_month(lines_df, lake)
    assert rows(compacted_df.drop(compact.MONTH_COLUMN)) == rows(lines_df)
    assert sorted(
        path.parent.name for path in get_parquet_mtimes(lake.folder("compacted"))
    ) == [
        "landed_month=2025-01",
        "landed_month=2025-02",
    ]
    with pytest.raises(ValueError, match="overwrite the source"):
        compact.compact_by_month(compacted_df, lake)
