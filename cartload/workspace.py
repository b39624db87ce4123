"""Materialize intermediate results so that they survive executor loss.

All data is stored in the shared directory configured by ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartload.session import default_settings
from cartload.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Once a table is written, its upstream shuffle files are no longer needed.
SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Rows can be megabytes in size. Small row groups with frequent size checks keep reader memory
# low and read parallelism high.
WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it on the context if unset.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = files.TemporaryFolder(spark, tempfile.gettempdir()).path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory on shared storage, deleted when its scope or the application ends."""
    return _create_scoped_dir(spark).path


def _create_scoped_dir(spark: SparkSession) -> files.TemporaryFolder:
    temp_dir = files.TemporaryFolder(spark, get_shared_dir(spark))
    if (scope := _scratch_scope.get()) is not None:
        scope.callback(temp_dir.discard)
    return temp_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the scratch directories this thread creates in a block or decorated function."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def unique_database_name() -> str:
    """Generate a unique database name."""
    return f"cartload_{uuid.uuid4().hex}"


def unique_table_name(name: str) -> str:
    """Qualify a table name with a unique database name."""
    return f"{unique_database_name()}.{name}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a small DataFrame to shared storage, truncating its lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, read_as: StructType | None = None) -> DataFrame:
    """Stage a potentially large DataFrame as Parquet and read it back, truncating its lineage.

    Downstream steps then benefit from column pruning and accurate size statistics.
    """
    path = files.join(create_scratch_dir(rows.sparkSession), "staged")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(read_as or rows.schema).parquet(path)


class MaterializedTable:
    """One or more DataFrames written sequentially to a Parquet table, exposed as ``rows``.

    The data survives executor loss. It is deleted by ``discard``, or when the enclosing ``with``
    block, ``scratch_scope`` or application ends.
    """

    def __init__(self, first: DataFrame, others: Iterable[DataFrame] = ()) -> None:
        spark = first.sparkSession
        self._folder = _create_scoped_dir(spark)
        path = files.join(self._folder.path, "rows")
        with default_settings(spark, SHUFFLE_CLEANUP_CONFIG):
            for df in (first, *others):
                df.write.options(**WRITE_OPTIONS).parquet(path, mode="append")
        self.rows = spark.read.schema(first.schema).parquet(path)

    def discard(self) -> None:
        """Delete the table's files."""
        self._folder.discard()

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info: object) -> None:
        self.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs in a thread pool so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
