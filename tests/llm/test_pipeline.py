"""End-to-end tests from raw documents to packed sequences. The email address is synthetic."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from factload.llm.tasks import checkpoint
from factload.llm.tokens import TOKEN_ID, read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_rows_equal, make_df

BENCHMARK_ITEM = generate_text(500, 30)
CLEAN_ROWS = [(doc_id, generate_text(doc_id, 150)) for doc_id in range(30)]
SPAM_ROWS = [
    (doc_id, generate_text(doc_id, 150).upper().replace(" ", "$$ "))
    for doc_id in range(30, 50)
]
INJECTED_ROWS = [
    (60, CLEAN_ROWS[1][1]),
    (61, replace_random_words(CLEAN_ROWS[2][1], 2, seed=1)),
    (62, f"{generate_text(62, 90)} {BENCHMARK_ITEM} {generate_text(63, 40)}"),
    (64, f"{generate_text(64, 150)} ann@example.org"),
]


def write_tables(data_dir, rows, labels, items):
    documents(rows).withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df("doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df("item_id long, text string", items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_packed_output_reflects_every_stage(spark, tmp_path):
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(10, 45)]
    data_dir = write_tables(
        tmp_path, CLEAN_ROWS + SPAM_ROWS + INJECTED_ROWS, labels, [(1, BENCHMARK_ITEM)]
    )
    tokens_by_doc = {}
    for segment in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        tokens_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, TOKEN_ID).tolist()
        )
    tokenizer = Tokenizer.from_str(read_vocabulary())
    decoded_rows = [
        (doc_id, tokenizer.decode(ids[:-1])) for doc_id, ids in tokens_by_doc.items()
    ]
    assert_rows_equal(
        decoded_rows, [*CLEAN_ROWS, (64, f"{generate_text(64, 150)} [EMAIL]")]
    )


def test_run_cleans_up_intermediate_checkpoints(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, CLEAN_ROWS + INJECTED_ROWS, [], [(1, BENCHMARK_ITEM)]
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*"))
    segments_df = corpus_pipeline.run(spark, data_dir)
    (result_path,) = set(checkpoint_dir.glob("*")) - existing_paths
    assert (
        all(result_path.name in file for file in segments_df.inputFiles())
        and not segments_df.isEmpty()
    )
    assert spark.read.parquet(f"{data_dir}/documents.parquet").count() == len(
        CLEAN_ROWS + INJECTED_ROWS
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_stages_preserve_edge_case_rows_and_extra_columns(spark, tmp_path, rows):
    data_dir = write_tables(tmp_path, rows, [(None, None)], [(None, None)])
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs_df = checkpoint(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
    assert_rows_equal(docs_df, input_df.distinct())
    assert pack_stage(spark, docs_df, data_dir).where("start = 0").count() == len(
        set(rows)
    )
