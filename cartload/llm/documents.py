"""Shared helpers for document DataFrames, which have ``doc_id`` and ``text`` columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Below this much text per core, the input partitioning may leave cores idle.
BYTES_PER_CORE = 8 << 20
MIN_BYTES_PER_TASK = 1 << 20


def select_versioned_docs(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``version`` hash that distinguishes texts sharing an id."""
    version = F.xxhash64("text").alias("version")
    return docs.select(F.col("doc_id").cast("long"), version, "text", *extra_columns)


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``findings`` onto ``docs``, keeping each original row in a ``row`` struct.

    ``findings`` must have at most one row per ``doc_id`` and ``version``.
    """
    left = select_versioned_docs(docs, F.struct("*").alias("row")).drop("text")
    right = findings.withColumnsRenamed(
        {"doc_id": "found_id", "version": "found_version"}
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("found_id")) & (
        left.version == right.found_version
    )
    return left.join(right, join_condition, "left").drop(
        "doc_id", "version", "found_id", "found_version"
    )


def unpack_row(df: DataFrame, extra_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and add ``extra_columns``, overwriting fields of the same name."""
    fields = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.select("row.*").columns
    }
    fields.update({name: column.alias(name) for name, column in extra_columns.items()})
    return df.select(*fields.values())


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def repartition_if_small(docs: DataFrame, text_bytes: int) -> DataFrame:
    """Repartition a small DataFrame across the available cores. Return a large one unchanged."""
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    if text_bytes >= num_cores * BYTES_PER_CORE:
        return docs
    return docs.repartition(
        min(num_cores, text_bytes // MIN_BYTES_PER_TASK + 1), "doc_id"
    )
