"""Test corpus jobs on the sample tables against brute-force results, SQL or held-out labels."""

import hashlib
import zlib

import duckdb
import pytest

from factload.llm import queries
from factload.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from tests.llm import brute_force
from tests.support import assert_rows_equal, data_dir, make_df


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return dict(
        queries.read_table(spark, folder, "documents")
        .select("doc_id", "text")
        .collect()
    )


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def test_repeat_removal_report_matches_brute_force(spark, folder, texts):
    results = brute_force.remove_repeated_substrings(list(texts.values()), 400)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            sha256(deduped),
        )
        for (doc_id, text), (spans, deduped) in zip(texts.items(), results)
    ]
    passages = brute_force.find_repeated_passages(list(texts.values()), 51)
    expected = [
        (*row, sum(end - start for start, end in spans))
        for row, spans in zip(expected, passages)
    ]
    assert_rows_equal(queries.repeat_removal_report(spark, folder), expected)


def test_shared_passage_over_50_words_is_reported_even_if_too_short_to_remove(
    spark, tmp_path
):
    longer, shorter = (
        " ".join(f"{prefix}{i}" for i in range(n))
        for prefix, n in (("a", 51), ("b", 50))
    )
    rows = list(
        enumerate(
            [
                f"one {longer} two",
                f"three {longer}",
                f"four {shorter}",
                f"{shorter} five",
            ]
        )
    )
    make_df("doc_id long, text string", rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (doc_id, len(text), 0, 0, sha256(text.encode()), word_count)
        for (doc_id, text), word_count in zip(rows, (51, 51, 0, 0))
    ]
    assert_rows_equal(queries.repeat_removal_report(spark, str(tmp_path)), expected)


def test_quality_predictions_are_accurate_on_held_out_documents(spark, folder):
    labels_df = queries.read_table(spark, folder, "labels")
    scores_df = queries.quality_scores(spark, folder)
    held_out = scores_df.where("held_out").join(labels_df, "doc_id").collect()
    assert all(zlib.crc32(b"%d" % row.doc_id) % 3 == 1 for row in held_out)
    assert (
        sum(row.predicted == row.quality for row in held_out)
        >= 0.95 * len(held_out)
        > 0
    )


def test_contamination_report_counts_benchmark_items_per_document(spark, folder, texts):
    benchmark_df = queries.read_table(spark, folder, "benchmark")
    items = [row.text.casefold() for row in benchmark_df.collect()]
    expected = [
        (doc_id, sum(item in text.casefold() for item in items))
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        queries.contamination_report(spark, folder).select("doc_id", "n_items"),
        expected,
    )


def test_packed_pieces_and_shards_cover_every_document(spark, folder, texts):
    totals_df = (
        queries.packed_pieces(spark, folder)
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
    )
    assert [total == doc_tokens for _, doc_tokens, total in totals_df.collect()] == [
        True
    ] * len(texts)
    assignments_df = queries.shard_assignments(spark, folder).where("NOT oversized")
    expected = [(doc_id, len(text.encode())) for doc_id, text in texts.items()]
    assert_rows_equal(assignments_df.select("doc_id", "n_bytes"), expected)


def test_pii_report_matches_regex_reference(spark, folder, texts):
    def build_expected_row(doc_id, text):
        spans = brute_force.find_pii_by_regex(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = [
            serialized_spans.count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        return doc_id, *counts, sha256(serialized_spans.encode()), serialized_spans

    assert_rows_equal(
        queries.personal_data_report(spark, folder),
        map(build_expected_row, texts, texts.values()),
    )


def test_near_duplicate_report_matches_duckdb(spark, folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = connection.sql(NEAR_DUPLICATE_GROUPS).fetchall()
    assert_rows_equal(queries.near_duplicate_report(spark, folder), expected)


def test_language_model_scores_match_brute_force(spark, folder, texts):
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in texts}
    model = brute_force.TrieModel(
        [texts[doc_id] for doc_id in texts if not held_out[doc_id]], order=5
    )
    scored_rows = queries.language_model_scores(spark, folder).collect()
    assert {row.doc_id: row.held_out for row in scored_rows} == held_out
    for row in filter(lambda row: row.held_out, scored_rows):
        assert row.score == pytest.approx(model.score(texts[row.doc_id]))
