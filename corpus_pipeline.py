"""Build a training mix from raw documents: filter, deduplicate, decontaminate and resample.

Each stage takes a session, the previous stage's output and the data directory. All stages but the
last preserve the input columns, regardless of their names. Long texts are processed without
truncation, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.llm import decontamination, jaccard, mixing, queries, repeats
from cartload.llm.documents import unpack_row
from cartload.llm.tables import read_table
from cartload.sources import files
from cartload.workspace import create_scratch_dir, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``.

    Rows are scored on text only, with null treated as empty. A score of exactly 0.5 passes.
    """
    scored_df = queries.quality_model(spark, sf_dir).score(_pack_original_row(docs))
    return scored_df.filter(F.col("predicted") == 1).select("given.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates.

    Rows with no words or a null ID are kept. Identical rows are kept or dropped together.
    """
    return jaccard.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen substrings of at least 100 bytes and update ``n_chars``.

    Documents whose entire text is removed are dropped. Documents with nothing to remove and rows
    with a null text or ID are unchanged. Identical rows count as one document and have the same
    spans removed.
    """
    # Null out the text in the packed row to avoid shuffling it twice.
    row_without_text = F.col("given").withField("text", F.lit(None).cast("string"))
    spans_df = repeats.remove_duplicate_substrings(
        _pack_original_row(docs).withColumn("given", row_without_text)
    )
    has_removals = F.size("removed") > 0
    remaining_text = F.col("rest")
    cleaned_df = spans_df.withColumn(
        "rest", repeats.remove_spans(F.col("text"), F.col("removed"))
    )
    row = F.col("given").withField("text", remaining_text)
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(has_removals, F.length(remaining_text)).otherwise(row.n_chars),
        )
    return (
        cleaned_df.filter(~has_removals | (remaining_text != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``.

    Rows are matched on text only, regardless of ID. Rows with null or empty text are kept.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    flagged_df = decontamination.flag_contamination(
        _pack_original_row(docs), benchmark_df
    )
    return flagged_df.filter(~F.col("contaminated")).select("given.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, numbering copies in ``copy``.

    Null is treated as a separate source, and sources with no words are excluded. Identical rows
    are counted individually and get the same number of copies. An existing ``copy`` column is
    overwritten.
    """
    original_row = F.struct("*").alias("given")
    copies_df = mixing.explode_copies(
        queries.mix_plan(docs.select("doc_id", "text", "source", original_row))
    )
    return unpack_row(
        copies_df.withColumnRenamed("given", "row"), {"copy": F.col("copy")}
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_dir(spark)
    for name, stage in STAGES:
        with scratch_scope():
            result_df, path = stage(spark, docs, sf_dir), files.join(scratch_dir, name)
            result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs


def _pack_original_row(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and pack the original row into a ``given`` struct.

    This prevents columns added by an operator from overwriting the input columns.
    """
    return docs.select("doc_id", "text", F.struct("*").alias("given"))
