"""Jobs that run the operators on a folder of ``documents``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    transform,
    when,
)

from factload.llm.chosen_path import ChosenPathSearch
from factload.llm.decontamination import find_contamination
from factload.llm.documents import text_or_empty
from factload.llm.identifiers import PII_TYPES
from factload.llm.language_model import score_documents
from factload.llm.near_duplicates import find_near_duplicate_groups
from factload.llm.packing import pack_documents
from factload.llm.personal_data import find_personal_data
from factload.llm.quality import fit_quality_classifier
from factload.llm.repeats import remove_repeats
from factload.llm.sharding import assign_shards


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def assign_fold(n_folds: int) -> Column:
    """Deterministically hash each ``doc_id`` into one of ``n_folds`` folds."""
    return crc32(col("doc_id").cast("string")) % n_folds


def repeat_removal_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the bytes removed per document as repeats of 400+ bytes, and a digest of the rest.

    ``n_passage_words`` counts the words in repeated passages of over 50 words, including passages
    that have too few bytes to be removed.
    """

    def sum_span_lengths(spans_col: str) -> Column:
        total = aggregate(
            spans_col, lit(0), lambda acc, span: acc + span["end"] - span["start"]
        )
        return total.cast("long")

    return remove_repeats(
        read_table(spark, sf_dir, "documents"), passage_words=51
    ).select(
        "doc_id",
        "n_bytes",
        sum_span_lengths("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        sum_span_lengths("passages").alias("n_passage_words"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality, with a third of the labels held out for evaluation."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = assign_fold(3).eqNullSafe(1)
    labels = read_table(spark, sf_dir, "labels").where(~held_out)
    scored = fit_quality_classifier(documents, labels).score(documents)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's contamination flag, benchmark match count and best match."""
    tables = (read_table(spark, sf_dir, name) for name in ("documents", "benchmark"))
    scored_matches = transform(
        "matches", lambda x: struct(x["lcs_share"], x.alias("match"))
    )
    return (
        find_contamination(*tables)
        .withColumn("best", array_max(scored_matches)["match"])
        .select(
            "doc_id",
            "contaminated",
            size("matches").cast("long").alias("n_items"),
            "best.*",
        )
    )


def digest_pieces(pieces: DataFrame) -> DataFrame:
    """Replace the token IDs of each packed piece with a CRC32 checksum."""
    crc = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each piece."""
    return digest_pieces(pack_documents(read_table(spark, sf_dir, "documents")))


def shard_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard, with the shard's hash prefix and size."""
    assigned = assign_shards(read_table(spark, sf_dir, "documents"))
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    shard_cols = ("shard_id", "depth", "prefix", "shard_bytes", "oversized")
    return assigned.select("doc_id", n_bytes, *shard_cols)


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of format-based matches, plus all spans.

    Spans detected from context are listed under the kind ``learned``.
    """

    def serialize_spans(spans: Column) -> Column:
        def serialize_span(span: Column) -> Column:
            kind = when(span["learned"], "learned").otherwise(span["kind"])
            return concat_ws(":", kind, span["start"], span["end"])

        return array_join(transform(spans, serialize_span), ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter(format_matches, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    format_matches = F.filter("spans", lambda span: ~span["learned"])
    return find_personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PII_TYPES),
        sha2(serialize_spans(format_matches), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard threshold 0.85, five-word shingles)."""
    return find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), ChosenPathSearch(0.85)
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability, holding out a tenth of the corpus from training."""
    scored = score_documents(
        read_table(spark, sf_dir, "documents"), ~assign_fold(10).eqNullSafe(0)
    )
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )
    return scored.select("doc_id", (~col("trained_on")).alias("held_out"), *metric_cols)
