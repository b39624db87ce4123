"""Data lake layout, with helpers to read and overwrite each zone."""

import hashlib
import re
import time
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cartload import schemas
from cartload.sources import files
from cartload.sources.tables import STREAM_OPTIONS, literal_table

# Write version column: each write of a batch has a higher value than the one it replaces.
LANDING = "landing"
# Flags tombstone rows in a stream, which carry no data and signal that a write emptied a batch.
IS_EMPTIED = "is_emptied"
# Concurrent writers keep one file open per zone, so tasks can skip sorting rows by zone.
ZONE_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

_EMPTIED_SCHEMA = schemas.struct_of(batch_id=StringType(), **{LANDING: LongType()})
_PARTITION_COLUMN = "batch"
_SAFE_NAME_PATTERN = "[0-9a-z][0-9a-z_-]{0,62}"
# The archive must round-trip exactly: a corrupt file raises an error instead of yielding nulls.
_ARCHIVE_OPTIONS = {
    "compression": "gzip",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "maxStringLen": str(2**31 - 1),
    "mode": "FAILFAST",
}
# Overwrite all partitions and write a _SUCCESS marker, regardless of cluster defaults.
_STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def _folder_name(batch_id: str) -> str:
    """Return the batch ID if it is a safe folder name on any file system, else its SHA-256."""
    is_safe = re.fullmatch(_SAFE_NAME_PATTERN, batch_id)
    return batch_id if is_safe else hashlib.sha256(batch_id.encode()).hexdigest()


def _folder_column(batch_id: Column) -> Column:
    """Return the column expression equivalent of ``_folder_name``."""
    is_safe = batch_id.rlike(rf"\A{_SAFE_NAME_PATTERN}\z")
    return F.when(is_safe, batch_id).otherwise(F.sha2(batch_id, 256))


@dataclass(frozen=True)
class BatchZone:
    """A lake zone partitioned by batch, so that each batch can be overwritten independently."""

    path: str
    schema: StructType
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def replace_batches(
        self, df: DataFrame, batch_ids: Collection[str] = ()
    ) -> list[str]:
        """Overwrite the partitions of the batches in ``df`` and return their IDs.

        Batches in ``batch_ids`` with no rows in ``df`` are emptied. All others are untouched.
        """
        observation = Observation()
        write_version = time.time_ns()
        observed_df = df.to(self.schema).observe(
            observation, F.collect_set("batch_id").alias("batches")
        )
        metadata_columns = {
            LANDING: F.lit(write_version),
            _PARTITION_COLUMN: _folder_column(F.col("batch_id")),
        }
        writer = self._writer(observed_df.withColumns(metadata_columns))
        writer.partitionBy(_PARTITION_COLUMN).option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.path)
        written_batch_ids = sorted(observation.get["batches"])

        # Dynamic partition overwrite only replaces partitions that received rows.
        for batch_id in set(batch_ids).difference(written_batch_ids):
            empty_df = literal_table(df.sparkSession, [], self.schema)
            self._writer(empty_df).save(
                files.join(self.path, f"{_PARTITION_COLUMN}={_folder_name(batch_id)}")
            )
            tombstone = literal_table(
                df.sparkSession, [(batch_id, write_version)], _EMPTIED_SCHEMA
            )
            tombstone.write.parquet(self._emptied_folder, mode="append")
        return written_batch_ids

    def read(
        self, spark: SparkSession, batch_ids: Collection[str] | None = None
    ) -> DataFrame:
        """Read the whole zone or only the ``batch_ids`` partitions. A missing zone is empty."""
        if not files.exists(spark, self.path):
            return literal_table(spark, [], self.schema)
        df = spark.read.load(
            self.path, self.file_format, self._stored_schema(), **self.options
        )
        if batch_ids is not None:
            df = df.filter(F.col(_PARTITION_COLUMN).isin(*map(_folder_name, batch_ids)))
        return df.drop(LANDING, _PARTITION_COLUMN)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the zone. An overwritten batch is re-emitted with a higher ``landing`` value."""
        reader = spark.readStream.options(**STREAM_OPTIONS, **self.options)
        df = reader.load(self.path, self.file_format, self._stored_schema()).drop(
            _PARTITION_COLUMN
        )
        tombstone_glob = files.join(
            files.escape_glob(self._emptied_folder), "*.parquet"
        )
        tombstones = spark.readStream.schema(_EMPTIED_SCHEMA).parquet(tombstone_glob)
        combined_df = df.withColumn(IS_EMPTIED, F.lit(False)).unionByName(
            tombstones.withColumn(IS_EMPTIED, F.lit(True)), allowMissingColumns=True
        )
        # Files written to the zone by other tools have no write version.
        return combined_df.fillna({LANDING: 0})

    @property
    def _emptied_folder(self) -> str:
        return f"{self.path}_emptied"

    def _stored_schema(self) -> StructType:
        metadata_fields = [
            StructField(LANDING, LongType()),
            StructField(_PARTITION_COLUMN, StringType()),
        ]
        return StructType([*self.schema, *metadata_fields])

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.write.format(self.file_format).mode("overwrite").options(**self.options)
        )


def rebalance_by_batch(df: DataFrame) -> DataFrame:
    """Rebalance by ``batch_id`` to reduce the output file count. Spark splits large batches."""
    return df.hint("rebalance", "batch_id")


def overwrite_folder(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return a DataFrame over the written files."""
    df.write.mode("overwrite").options(**_STATIC_OVERWRITE_OPTIONS).partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


@dataclass(frozen=True)
class Lake:
    """The lake zones under one root folder. Jobs write to zones and never overwrite the root."""

    root: str

    @property
    def archive(self) -> BatchZone:
        """All order service responses, stored unmodified as compressed UTF-8 JSON Lines."""
        return BatchZone(
            self.folder("archive"), schemas.RESPONSE, "json", _ARCHIVE_OPTIONS
        )

    @property
    def fetch_log(self) -> BatchZone:
        """The outcome of every response. Any outcome other than ``ok`` is a failed fetch."""
        return BatchZone(self.folder("fetch_log"), schemas.FETCH_OUTCOME)

    @property
    def raw(self) -> BatchZone:
        """Order lines as landed: typed, but neither validated nor deduplicated."""
        return BatchZone(self.folder("raw"), schemas.LANDED_LINE)

    @property
    def validated(self) -> str:
        """Path to validated lines, partitioned into ``zone=clean`` and ``zone=rejected``."""
        return self.folder("validated")

    @property
    def quarantine(self) -> str:
        """Path to rejected lines in their raw form, with the columns that failed validation."""
        return self.folder("quarantine")

    @property
    def warehouse(self) -> str:
        """Path to the data files of the published tables."""
        return self.folder("warehouse")

    def merged(self, table: str) -> str:
        """Return the path that tracks the orders and batches merged into ``table``."""
        return self.folder(f"merged/{table}")

    def folder(self, name: str) -> str:
        """Return the path of a folder directly under the root."""
        return files.join(self.root, name)

    def read_validated(self, spark: SparkSession) -> DataFrame:
        """Read the clean and rejected zones. Filtering on ``zone`` enables partition pruning."""
        schema = StructType(
            [StructField("zone", StringType()), *schemas.VALIDATED_LINE]
        )
        return spark.read.schema(schema).parquet(self.validated).select(*schema.names)
