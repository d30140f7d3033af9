"""Detect PII by format, then bootstrap context patterns to detect more.

Seeds are well-formed email addresses, IP addresses, card numbers and phone numbers, plus values
that the text labels as a password or token. The words around each identifier-like token form its
context patterns, such as ``call me on <number>``. Patterns and the values they match form a
bipartite graph that is scored iteratively (Agichtein and Gravano, 2000): a pattern is scored from
the values it matches, and a value takes the score of its best pattern. For example, a local phone
number is detected because it appears in the same contexts as international ones.

The texts are scanned once. All later steps are joins and aggregations over the extracted mentions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
    udf,
    when,
)

from factload.llm.blocks import split_text_batches
from factload.llm.documents import (
    ROW_KEY_TYPE,
    select_keyed_texts,
    row_key,
    make_unique_column_name,
    text_or_empty,
)
from factload.llm.identifiers import (
    CREDENTIAL_PATTERNS,
    PII_TYPES,
    Mention,
    detect_pii_type,
    find_mentions,
    patterns,
    recognised,
)
from factload.llm.tasks import (
    Batches,
    checkpoint,
    checkpoint_and_count,
    checkpoint_result,
    map_batches,
)
from factload.operators.joins import lookup

_MENTION_SCHEMA = (
    f"key {ROW_KEY_TYPE}, start int, end int, kind string,"
    " value string, form string, patterns array<string>"
)


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for bootstrapping PII values from context patterns.

    ``iterations``: maximum number of rounds of scoring patterns and then values.
    ``min_confidence``: minimum confidence to accept a pattern. Its confidence for a PII type is the
    total score of its distinct values of that type, divided by (all distinct values + ``doubt``).
    ``doubt``: smoothing term that keeps a pattern with only two or three seeds from being accepted.
    """

    iterations: int = 3
    min_confidence: float = 0.7
    doubt: float = 2.0


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return each input row's ``doc_id`` and its PII ``spans``, sorted by start and then by kind.

    A span has ``start`` and ``end`` in code points (end exclusive), ``kind``, ``confidence`` and
    ``learned``, which is false if it was detected by format alone. A card or phone number that had
    to be split from an adjacent number counts as learned. ``seeds`` can supply known ``value``
    strings of any ``kind``, such as customer numbers, from which others are then learned.

    Null and empty texts have no spans, and long texts are scanned in full. Duplicate rows get the
    same spans and count only once towards a pattern's confidence. IDs may be null, other columns
    are ignored, and empty input returns an empty result.
    """
    spans = checkpoint_result(
        documents.sparkSession, lambda: _find_spans(documents, seeds, settings)
    )
    joined = select_keyed_texts(documents).join(spans, "key", "left")
    return joined.select("key.doc_id", coalesce("spans", array()).alias("spans"))


def mask_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a placeholder like ``[EMAIL]``.

    Overlapping spans share one placeholder. A number that only becomes well formed after an
    adjacent span is masked is also masked. Texts without spans (including nulls) and all other
    columns are unchanged. Only texts that may contain PII are shuffled.
    """
    key_col = make_unique_column_name(documents, "key")
    spans_col = make_unique_column_name(documents, "spans")
    spans = checkpoint_result(
        documents.sparkSession, lambda: _find_spans(documents, seeds, settings)
    )
    candidates = documents.where(_may_contain_pii())
    non_candidates = documents.where(~_may_contain_pii())
    joined = candidates.join(
        spans.toDF(key_col, spans_col), row_key() == col(key_col), "left"
    )
    text_to_mask = when(col(spans_col).isNotNull(), make_valid_utf8("text"))
    masked = udf(_mask_spans, "string", useArrow=True)(text_to_mask, spans_col)
    return (
        joined.withColumn("text", coalesce(masked, "text"))
        .drop(key_col, spans_col)
        .union(non_candidates)
    )


def score_values(
    edges: DataFrame,
    seeds: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return every seed and discovered ``value`` with its ``kind`` and ``confidence``.

    ``edges`` holds the distinct (``pattern``, ``value``) pairs. A value's score is fixed when it is
    first discovered, so patterns cannot keep inflating their own confidence.
    """
    value_counts = edges.groupBy("pattern").agg(count("*").alias("values"))
    known = seeds.groupBy("value").agg(
        F.min("kind").alias("kind"), lit(1.0).alias("confidence")
    )
    for _ in range(settings.iterations):
        known_edges = lookup(edges, known, "value", "inner")
        support = known_edges.groupBy("pattern", "kind").sum("confidence")
        # Round so that floating-point summation order cannot push a pattern across the threshold.
        confidence = F.round(
            col("sum(confidence)") / (col("values") + settings.doubt), 6
        )
        scored = support.join(value_counts, "pattern").withColumn(
            "confidence", confidence
        )
        accepted = _select_most_confident(
            scored.where(col("confidence") >= settings.min_confidence), "pattern"
        )
        candidates = lookup(
            lookup(edges, accepted, "pattern", "inner"), known, "value", "left_anti"
        )
        discovered, n_discovered = checkpoint_and_count(
            _select_most_confident(candidates, "value")
        )
        if not n_discovered:
            break
        known = known.unionByName(discovered)
    return known


def _select_most_confident(scored: DataFrame, group_col: str) -> DataFrame:
    best = scored.groupBy(group_col).agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return best.select(group_col, "best.kind", "best.confidence")


def _find_spans(
    documents: DataFrame, seeds: DataFrame | None, settings: BootstrapSettings
) -> DataFrame:
    mentions = checkpoint(_extract_mentions(documents))
    edges = mentions.select(explode("patterns").alias("pattern"), "value").distinct()
    format_matches = mentions.where(col("kind").isNotNull())
    credentials = edges.where(col("pattern").isin(CREDENTIAL_PATTERNS))
    format_seeds = mentions.select("value", col("form").alias("kind")).dropna()
    all_seeds = format_seeds.union(credentials.select("value", lit("secret")))
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select(lower("value"), "kind").dropna())
    scores = score_values(edges, all_seeds, settings)
    learned = lookup(
        mentions.where(isnull("kind")).drop("kind"), scores, "value", "inner"
    )
    spans = format_matches.withColumns(
        {"confidence": lit(1.0), "learned": lit(False)}
    ).unionByName(learned.withColumn("learned", lit(True)))
    kind_order = array_position(lit(list(PII_TYPES)), col("kind")).alias("order")
    span = struct("start", kind_order, "end", "kind", "confidence", "learned")
    sorted_spans = transform(
        sort_array(collect_set(span)), lambda x: x.dropFields("order")
    )
    return spans.groupBy("key").agg(sorted_spans.alias("spans"))


def _may_contain_pii() -> Column:
    """Check for a digit or ``@``. Every mention has one, so other texts can stay in the JVM."""
    return text_or_empty().rlike("[0-9@]")


def _extract_mentions(documents: DataFrame) -> DataFrame:
    def build_record(text: str, mention: Mention) -> tuple:
        value = text[mention.start : mention.end]
        return (
            *mention,
            value.lower(),
            mention.kind or detect_pii_type(value),
            patterns(text, mention),
        )

    def scan_batches(batches: Batches):
        for batch in split_text_batches(batches):
            records = [
                (row_index, *build_record(text, mention))
                for row_index, text in enumerate(batch["text"].to_pylist())
                for mention in find_mentions(text)
            ]
            if records:
                row_indices, *columns = zip(*records)
                yield batch["key"].take(list(row_indices)), *columns

    texts = select_keyed_texts(documents.where(_may_contain_pii()))
    return map_batches(
        texts.withColumn("text", make_valid_utf8("text")), scan_batches, _MENTION_SCHEMA
    )


def _mask_spans(text: str | None, spans: Sequence | None) -> str | None:
    while spans:
        parts, cursor = [], 0
        for span in spans:
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        text = "".join([*parts, text[cursor:]])
        spans = recognised(text)
    return text
