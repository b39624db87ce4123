"""Run the data quality audits with default parameters on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cartload.operators.validation import clean_lines
from cartload.quality import consistency, drift, runs, spelling
from cartload.quality.dependencies import dependency_conflicts
from cartload.quality.proposals import propose_rules, evaluate_rules
from cartload.schemas import SOURCE_FIELDS
from cartload.sources.tables import API_RESPONSES, ORDERS_FACT, RAW_LINES
from cartload.workspace import create_scratch_dir


def run_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily run status, flagging missed runs, repeated runs and high rejection rates."""
    return runs.run_calendar(RAW_LINES.read(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw zone values that are case or whitespace variants of a more frequent value."""
    return spelling.spelling_variants(RAW_LINES.read(spark, data_dir), SOURCE_FIELDS)


def catalogue_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure conflicts among product, aisle and department IDs and names in the fact table."""
    return dependency_conflicts(ORDERS_FACT.read(spark, data_dir))


def reorder_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each product's reported reorder rate against user purchase histories."""
    return consistency.reorder_flag_audit(ORDERS_FACT.read(spark, data_dir))


def order_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published orders with inconsistent lines."""
    return consistency.find_inconsistent_orders(ORDERS_FACT.read(spark, data_dir))


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each batch's distribution drift relative to the whole raw zone."""
    return drift.batch_drift(RAW_LINES.read(spark, data_dir))


def suggest_validation_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer rules from the fact table and count the raw zone lines that each would reject."""
    proposal = propose_rules(
        ORDERS_FACT.read(spark, data_dir), create_scratch_dir(spark)
    )
    return evaluate_rules(proposal, RAW_LINES.read(spark, data_dir))
