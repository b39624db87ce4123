"""Queries that run each operator on its full table in a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.llm import (
    decontamination,
    jaccard,
    language_model,
    licences,
    mixing,
    neighbours,
    quality,
    repeats,
    warc,
)
from cartload.llm.documents import in_fold
from cartload.llm.tables import read_table
from cartload.sources import files
from cartload.workspace import create_scratch_dir


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    archive_dir = files.join(create_scratch_dir(spark), "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the document quality classifier, holding out a third of the labels."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(3, 1))
    train_labels = labels.select("doc_id", F.col("quality").alias("label"))
    return quality.fit_classifier(
        read_table(spark, data_dir, "documents"), train_labels
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    scored = quality_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id", in_fold(3, 1).alias("held_out"), "score", "predicted"
    )


def mix_plan(docs: DataFrame) -> DataFrame:
    """Plan each document's copy count for cyclic source weights 3, 1, 2 and a 150% total budget."""
    weights = mixing.cyclic_weights([3, 1, 2])
    return mixing.plan_mix(
        docs, mixing.source_targets(docs, weights, total=1.5, max_rate=2)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each row, with its source's size and target.

    The copy count is read from the index of each row's last copy, which keeps duplicate rows
    separate and avoids shuffling them.
    """
    plan = mix_plan(read_table(spark, data_dir, "documents"))
    plan = plan.withColumns(
        {"size": mixing.word_count(F.col("text")), "planned": F.col("copies")}
    )
    n_copies = F.coalesce(F.col("copy") + 1, F.lit(0))
    last_copies = mixing.explode_copies(plan, keep_unused=True).filter(
        n_copies == F.col("planned")
    )
    sampled_words = (n_copies * F.col("size")).alias("taken")
    return last_copies.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source"
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    scanned = licences.scan_licences(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licence", "dice", "licences")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return jaccard.jaccard_components(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return each document's removal stats and output checksum."""
    deduped = repeats.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    zero = F.lit(0).cast("long")
    return deduped.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), zero).alias("n_bytes"),
        F.aggregate("removed", zero, lambda acc, x: acc + x.end - x.start).alias(
            "n_removed"
        ),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(embeddings)
    return neighbours.search_index(
        index, embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the matching item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = decontamination.flag_contamination(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "match", "item_id", "n_items")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    return language_model.score_documents(docs, held_out=in_fold(7, 2))
