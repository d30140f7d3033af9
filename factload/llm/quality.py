"""Train a quality classifier on labelled documents and use it to score a corpus.

Labels apply to whole documents and do not identify the low-quality passages, so the classifier
learns attention weights over passages. It is fitted on a bounded sample; scoring reads every
passage and requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    octet_length,
    xxhash64,
)

from factload.llm.arrays import lengths_to_offsets
from factload.llm.attention import Bags, GatedAttention, train_attention_network
from factload.llm.blocks import TextBlock, to_binary_array, split_text_batches
from factload.llm.documents import select_keyed_texts, text_or_empty
from factload.llm.passage_features import N_FEATURES, extract_passage_features
from factload.llm.tasks import Batches, map_batches, prepare_workers


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality classifier. Its few thousand weights are serialized with each task.

    A score depends only on ``text``, which is never truncated. A null or empty text is scored as
    one empty passage. Rows are scored independently, so duplicates, null IDs and empty input need
    no special handling.
    """

    network: GatedAttention

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` (the probability of label 1) and per-passage ``attention`` weights.

        Existing columns with those names are replaced.
        """
        scored = documents.withColumn("score", self._judgement(documents))
        return scored.withColumns(
            {name: col("score")[name] for name in ("score", "attention")}
        )

    def accepted(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        return documents.where(self._judgement(documents)["score"] >= threshold)

    def _judgement(self, documents: DataFrame) -> Column:
        def predict_batch(batch: pa.RecordBatch) -> pa.Array:
            bags = extract_passage_features(TextBlock.of(batch["text"]))
            result = self.network.forward(bags)
            attention = pa.ListArray.from_arrays(
                lengths_to_offsets(bags.sizes), result.attention
            )
            return pa.StructArray.from_arrays(
                [result.scores, attention], ["score", "attention"]
            )

        def predict(texts: pa.Array) -> pa.Array:
            batches = split_text_batches([pa.record_batch({"text": texts})])
            return pa.concat_arrays([predict_batch(batch) for batch in batches])

        prepare_workers(documents.sparkSession)
        return arrow_udf(predict, "score double, attention array<double>")(
            text_or_empty()
        )


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 6000,
    max_bytes: int = 16 << 20,
    seed: int = 0,
) -> QualityClassifier:
    """Fit a classifier to the ``label_col`` column of ``labels``, joined on ``doc_id``.

    Training uses a random sample of at most ``max_documents`` complete labelled texts, totalling at
    most ``max_bytes``. The sample and weights are deterministic given the rows and ``seed``.
    Labels other than 0 and 1, and labels with null or unknown IDs, are ignored; multiple labels for
    one ID are averaged. With no training data, every score is 0.5, so every document is accepted.
    """
    targets = (
        labels.select(
            col("doc_id").cast("long"), col(label_col).cast("double").alias("target")
        )
        .where(col("target").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("target").alias("target"))
    )
    texts = select_keyed_texts(documents)
    sizes = texts.select("key", "key.doc_id", octet_length("text").alias("size"))
    candidates = (
        sizes.join(targets, "doc_id")
        .where(col("size") <= max_bytes)
        .distinct()
        .orderBy(xxhash64("key", lit(seed)), "key")
        .limit(max_documents)
        .toArrow()
    )
    sample = candidates.filter(candidates["size"].to_numpy().cumsum() <= max_bytes)
    network = train_attention_network(
        _collect_bags(texts, sample["key"]), sample["target"].to_numpy(), seed=seed
    )
    return QualityClassifier(network)


def _collect_bags(texts: DataFrame, keys: pa.ChunkedArray) -> Bags:
    """Collect the passage features of the sampled texts to the driver, in the order of ``keys``."""

    def featurize(batches: Batches):
        for batch in split_text_batches(batches):
            bags = extract_passage_features(TextBlock.of(batch["text"]))
            offsets = lengths_to_offsets(bags.sizes) * N_FEATURES
            yield batch["place"], to_binary_array(bags.features.ravel(), offsets)

    indexed_keys = pa.table({"key": keys, "place": np.arange(len(keys))})
    sampled = texts.join(
        broadcast(texts.sparkSession.createDataFrame(indexed_keys)), "key"
    )
    featurized = map_batches(
        sampled.select("place", "text"), featurize, "place long, features binary"
    )
    features = [
        row.features for row in sorted(featurized.dropDuplicates(["place"]).collect())
    ]
    sizes = np.fromiter(map(len, features), np.int64) // (
        N_FEATURES * np.float32().itemsize
    )
    return Bags(
        np.frombuffer(b"".join(features), np.float32).reshape(-1, N_FEATURES), sizes
    )
