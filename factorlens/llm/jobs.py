"""The operations of this package as jobs over a folder of landed ``<table>.parquet`` files.

Every job reads its whole table and returns one result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import cut_lineage
from .contamination import contamination
from .conversation_repair import checked_turns, conversation_hashes, repair_plan, repaired_turns
from .fuzzy_lines import repeated_lines
from .licenses import license_scan
from .mixing import mixed_documents, word_count
from .near_duplicates import near_duplicates
from .nearest import best_matches
from .packing import packed_tokens
from .quality import quality_report
from .repeated_passages import without_repeats
from .toxicity import ToxicityChain


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, compression ratios and the verdict of the quality rules for every document."""
    return quality_report(_table(spark, folder, "documents"))


def packed_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return packed_tokens(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words."""
    found = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once passages of earlier documents are removed from it."""
    cleaned = without_repeats(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names or quotes."""
    return license_scan(_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    mixed = mixed_documents(_table(spark, folder, "documents"), word_count(F.col("text")))
    return mixed.select(
        "document.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality and, given that, toxic."""
    documents = _table(spark, folder, "documents")
    chain = ToxicityChain.fit(documents, _table(spark, folder, "labels"), ["quality", "toxic"])
    return chain.score(documents).select(
        "doc_id",
        F.col("quality").alias("quality_probability"),
        F.col("toxic").alias("toxic_probability"),
        (F.col("toxic") > 0.5).alias("toxic"),
    )


def document_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every document that repeat an earlier line of the corpus."""
    found = repeated_lines(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", F.size("removed").cast("long").alias("n_removed"), "removed")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return best_matches(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def conversation_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The faults of every conversation, its cheapest repair and a hash of the repaired turns.

    ``conversations`` has the ``conv_id`` of those to report on, also where no turn is left:
    they have no faults and an empty repair.
    """
    checked = cut_lineage(checked_turns(turns), "checked-turns")
    plan = cut_lineage(repair_plan(checked), "repair-plan")
    hashes = conversation_hashes(repaired_turns(checked, plan))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return (
        conversations.select("conv_id")
        .distinct()
        .join(plan, "conv_id", "left")
        .join(hashes, "conv_id", "left")
        .select(
            "conv_id",
            *(F.coalesce(name, F.lit(0)).alias(name) for name in counts),
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
    )
