"""Take over history that was kept as one file per run, such as ``orders_20250131_020000.json``.

The rows of such files carry no batch, so it is read from the time in the file's name. A file
without a time in its name is a batch of that name, fetched when the file was last changed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.batches import extract_batch_id, parse_batch_timestamp
from cartload.schemas import RAW_LINE, RESPONSE
from cartload.sources.drifted import read_drifted


def read_payload_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read each ``.json`` file under ``source_dir`` as one successful response, ready to land."""
    payloads_df = spark.read.text(
        source_dir, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    response_columns = {
        "response_id": F.xxhash64("_metadata.file_path"),
        "url": F.col("_metadata.file_path"),
        "attempt": F.lit(1),
        "http_status": F.lit(200),
        "body": F.col("value"),
    }
    return payloads_df.withColumns(response_columns | _run_metadata_columns()).select(
        *RESPONSE.names
    )


def read_line_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read raw lines from Parquet under ``source_dir``, tolerating schema drift between runs."""
    return read_drifted(spark, [source_dir], RAW_LINE, **_run_metadata_columns())


def _run_metadata_columns() -> dict[str, Column]:
    file_name = F.col("_metadata.file_name")
    modified_at = F.col("_metadata.file_modification_time")
    return {
        "batch_id": F.coalesce(extract_batch_id(file_name), file_name),
        "fetched_at": F.coalesce(
            parse_batch_timestamp(file_name), modified_at.cast("timestamp_ntz")
        ),
    }
