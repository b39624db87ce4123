"""Streaming jobs that load order lines between lake zones with exactly-once semantics."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.operators.payloads import USABLE, parse_responses, unnest_responses
from cartload.operators.validation import (
    CLEAN,
    ORDER_RULES,
    REJECTED,
    ValidationRules,
    assign_zones,
    conform_to_fact,
)
from cartload.schemas import FACT_LINE, SOURCE_FIELDS, VALIDATED_LINE
from cartload.sources import files
from cartload.sources.lake import IS_EMPTIED, LANDING
from cartload.streaming.jobs import StreamJob, deduplicate_stream
from cartload.streaming.landings import VERSION, still_current, with_landings
from cartload.streaming.tables import LiveTable

UNUSABLE = "unusable"
EMPTIED = "emptied"


def incremental_validation(
    raw: DataFrame, folder: str, rules: ValidationRules = ORDER_RULES
) -> StreamJob:
    """Build a job that appends newly landed lines to the clean and rejected zones.

    The result matches a full rebuild.
    """
    columns = ["batch_id", "zone", *VALIDATED_LINE.names]
    zoned_df = assign_zones(with_landings(raw), rules).select(
        *columns, LANDING, IS_EMPTIED
    )
    return _build_zone_job(zoned_df, raw, folder, [CLEAN, REJECTED], columns)


def payloads_to_fact(
    responses: DataFrame, folder: str, rules: ValidationRules = ORDER_RULES
) -> StreamJob:
    """Build a job that loads responses into the fact table, the ``zone=clean`` output partition.

    Rejected lines go to ``zone=rejected``, and unusable responses, with their outcome and body,
    to ``zone=unusable``. One sink commits all three atomically, and each body is parsed once.
    """
    is_unusable = F.col("outcome") != USABLE
    lineage_columns = ["response_id", "outcome", "body", *VERSION, IS_EMPTIED]
    parsed_df = parse_responses(with_landings(responses))
    lines_df = unnest_responses(
        parsed_df.withColumn("body", F.when(is_unusable, F.col("body"))),
        lineage_columns,
    )
    # Keep placeholder rows with no order line: they are the only record of an empty landing.
    is_placeholder = F.col(IS_EMPTIED) | (~is_unusable & F.isnull("line_place"))
    zoned_df = assign_zones(lines_df.withColumn(IS_EMPTIED, is_placeholder), rules)
    zoned_df = zoned_df.withColumn(
        "zone", F.when(is_unusable, UNUSABLE).otherwise(F.col("zone"))
    )
    output_df = conform_to_fact(zoned_df, keep=["zone", *lineage_columns])
    return _build_zone_job(
        output_df, responses, folder, [CLEAN], ["response_id", *FACT_LINE.names]
    )


def distinct_lines(raw: DataFrame, folder: str) -> StreamJob:
    """Build a job that emits each line's first occurrence and drops duplicates, however late."""
    deduplicated_df = deduplicate_stream(raw, SOURCE_FIELDS)
    table = LiveTable(files.join(folder, "lines"), deduplicated_df.schema)
    return StreamJob.updating(
        deduplicated_df, folder, table.apply, lambda: table.read(raw.sparkSession)
    )


def _build_zone_job(
    zoned_df: DataFrame,
    source_df: DataFrame,
    folder: str,
    visible_zones: list[str],
    columns: list[str],
) -> StreamJob:
    """Build an append job partitioned by zone.

    Its reader returns ``columns`` for the current rows in ``visible_zones``.
    """
    zone = F.when(F.col(IS_EMPTIED), EMPTIED).otherwise(F.col("zone"))
    job = StreamJob.appending(
        zoned_df.withColumn("zone", zone).drop(IS_EMPTIED), folder, "zone"
    )

    def read_output() -> DataFrame:
        return (
            still_current(job.read(), source_df)
            .filter(F.col("zone").isin(visible_zones))
            .select(*columns)
        )

    return replace(job, read=read_output)
