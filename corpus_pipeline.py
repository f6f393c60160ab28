"""From raw documents to packed training rows, one stage after another.

Each stage reads what the stage before it wrote, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlens.llm.contamination import contamination
from factorlens.llm.mixing import mixed_documents, word_count
from factorlens.llm.near_duplicates import near_duplicates
from factorlens.llm.packing import packed_tokens
from factorlens.llm.quality import good_documents
from factorlens.sources.store import cut_lineage


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return good_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    others = near_duplicates(docs).where("doc_id <> class_id")
    return docs.join(others, "doc_id", "left_anti")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without a passage of a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return docs.join(contamination(docs, items).where("n_hit > 0"), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of their sources takes them."""
    mixed = mixed_documents(docs, word_count(F.col("text")))
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mixed.select("document", copies).select("document.*")


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows of token ids for training."""
    return packed_tokens(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("packed tokens", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents in ``sf_dir`` and return the packed rows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
