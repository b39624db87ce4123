"""Release: move the quarantined lines that can be repaired into the published fact table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.operators.validation import (
    ORDER_RULES,
    ValidationRules,
    clean_lines,
    conform_to_fact,
    rejected_lines,
)
from cartload.plans.publish import FACT_ORDER
from cartload.quality.rejections import fill_attributes
from cartload.sources.lake import Lake
from cartload.sources.sorted_files import SortedMerge, sorted_files
from cartload.sources.warehouse import publish_table, read_table, sorted_across
from cartload.workspace import scratch_scope, staged

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReleaseCounts:
    """Counts of lines released from quarantine, still quarantined, and now in the fact table."""

    released: int
    remaining: int
    published: int


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that holds a fact table's rejected lines."""
    return f"{table}_quarantine"


def publish_with_quarantine(
    raw_df: DataFrame, lake: Lake, table: str, rules: ValidationRules = ORDER_RULES
) -> int:
    """Publish valid lines with their batch IDs, and write the rest to the quarantine table."""
    rejected_df = rejected_lines(raw_df, rules).withColumn(
        "released_before", F.lit(0).cast("long")
    )
    publish_table(rejected_df, quarantine_table_name(table), lake.warehouse)
    return publish_table(
        _to_fact_lines(raw_df, rules, False),
        table,
        lake.warehouse,
        FACT_ORDER,
        raw_df.count(),
    )


@scratch_scope()
def release_repaired(
    spark: SparkSession, lake: Lake, table: str, rules: ValidationRules = ORDER_RULES
) -> ReleaseCounts:
    """Backfill product attributes on quarantined lines, and publish those that become valid.

    Values come only from originally valid lines, so reruns are idempotent. The fact table is
    swapped first. The quarantine table records how many lines had been released when it was
    written, so a run interrupted between the two writes can be retried without adding duplicates.
    """
    fact_df = read_table(spark, table, lake.warehouse)
    quarantine_df = read_table(spark, quarantine_table_name(table), lake.warehouse)
    published, repaired = fact_df.agg(F.count("*"), F.count_if("repaired")).first()
    filled_df = staged(
        fill_attributes(quarantine_df, fact_df.filter(~F.col("repaired")), rules)
    )
    released, is_pending = filled_df.agg(
        F.count_if(rules.is_clean()), F.max("released_before") == repaired
    ).first()

    if released and is_pending:
        published = published + released
        repaired = repaired + released
        new_df = staged(
            sorted_across(_to_fact_lines(filled_df, rules, True), FACT_ORDER, released)
        )
        old_files, new_files = (
            sorted_files(df, "order_id") for df in (fact_df, new_df)
        )
        merged_df = SortedMerge(
            new_df, "order_id", old_files, new_files, replaces=False
        ).rows()
        sorted_df = merged_df.sortWithinPartitions(*FACT_ORDER)
        publish_table(sorted_df, table, lake.warehouse, exact_rows=published)
    rejected_df = rejected_lines(filled_df.drop("filled_fields"), rules)
    rejected_df = rejected_df.withColumn(
        "released_before", F.lit(repaired).cast("long")
    )
    remaining = publish_table(rejected_df, quarantine_table_name(table), lake.warehouse)
    counts = ReleaseCounts(released, remaining, published)
    logger.info("released repaired lines into %s: %s", table, counts)
    return counts


def _to_fact_lines(
    lines: DataFrame, rules: ValidationRules, is_repaired: bool
) -> DataFrame:
    valid_df = conform_to_fact(clean_lines(lines, rules), keep=["batch_id"])
    return valid_df.withColumn("repaired", F.lit(is_repaired))
