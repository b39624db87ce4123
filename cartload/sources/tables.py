"""Input table definitions. Each table is stored as ``<name>.parquet`` in a data directory."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartload import schemas
from cartload.sources import files

# Cap the micro-batch size so that a failure during a large backlog only reprocesses one batch.
STREAM_OPTIONS = {"maxBytesPerTrigger": str(512 * 2**30)}


@dataclass(frozen=True)
class InputTable:
    """A Parquet file or directory with an explicit schema."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return files.join(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a streaming DataFrame."""
        # The file stream source rejects a single-file path, but accepts a glob that matches it.
        pattern = files.join(
            files.escape_glob(str(data_dir)), f"{{{self.name}.parquet}}"
        )
        return (
            spark.readStream.schema(self.schema)
            .options(**STREAM_OPTIONS)
            .parquet(pattern)
        )


API_RESPONSES = InputTable("api_responses", schemas.RESPONSE)
NESTED_ORDERS = InputTable("nested_orders", schemas.NESTED_ORDER)
UNTYPED_LINES = InputTable("untyped_lines", schemas.UNTYPED_LINE)
RAW_LINES = InputTable("raw_lines", schemas.RAW_LINE)
ORDERS_FACT = InputTable("orders_fact", schemas.FACT_LINE)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so scanning it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
