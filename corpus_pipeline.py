"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the input
columns, including any extra ones. Every stage expects full document texts and returns an empty
DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, crc32

from factload.llm.decontamination import drop_contaminated
from factload.llm.near_duplicates import drop_near_duplicates
from factload.llm.packing import pack_documents
from factload.llm.personal_data import mask_personal_data
from factload.llm.quality import fit_quality_classifier
from factload.llm.queries import read_table
from factload.llm.tasks import checkpoint_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the quality labels and drop the documents it rejects.

    Null and empty texts are scored like any other. If there are no usable labels, no rows are
    dropped.
    """
    return fit_quality_classifier(docs, read_table(spark, sf_dir, "labels")).accepted(
        docs
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the lowest ID in each cluster.

    Documents are linked at a similarity threshold of 0.8 on five-word shingles. Rows with no words
    or a null ID are not clustered. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    length = coalesce(F.length("text").cast("long"), "n_chars")
    return mask_personal_data(docs).withColumn("n_chars", length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token IDs into 1024-token sequences and return the segments.

    A null text produces only the end-of-document token.
    """
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet.

    Each checkpoint is deleted once the next is written, so only the packed output remains.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream, (_, stage_fn) = stages
        return checkpoint_result(
            spark, lambda: stage_fn(spark, run_stages(upstream), sf_dir)
        )

    return run_stages(STAGES)
