"""Tests for tokenization and sequence packing."""

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from factload.llm.blocks import TextBlock
from factload.llm.packing import assemble_sequences, pack_documents
from factload.llm.tokens import TOKEN_ID, CachingEncoder, read_vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　'.,<éßœ×東🙂1",
    "  ",
    "'s",
    "'ll",
    "it",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizers(request):
    vocabulary = read_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return CachingEncoder(vocabulary), Tokenizer.from_str(vocabulary)


def unpack_token_ids(buffer):
    return np.frombuffer(buffer, TOKEN_ID).tolist()


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join),
        max_size=4,
    )
)
def test_caching_encoder_matches_reference_tokenizer(tokenizers, texts):
    encoder, tokenizer = tokenizers
    ids, offsets = encoder.encode(TextBlock.of(pa.array(texts, pa.string())))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [
        *((doc_id, generate_text(doc_id, 3 * doc_id)) for doc_id in range(40)),
        *EDGE_CASE_ROWS,
    ]
    segments_df = pack_documents(documents(rows), length=100, end_id=50256)
    sequences = (
        assemble_sequences(segments_df, length=100).orderBy("sequence_id").collect()
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.n_tokens for row in sequences[:-1]} == {100}

    tokens_by_doc, doc_key = defaultdict(list), None
    for sequence in sequences:
        ids, expected_offset = unpack_token_ids(sequence.ids), 0
        for offset, length, doc_id, start in sequence.boundaries:
            doc_key = doc_key if start else (doc_id, len(tokens_by_doc))
            assert (offset, start) == (expected_offset, len(tokens_by_doc[doc_key]))
            tokens_by_doc[doc_key] += ids[offset : offset + length]
            expected_offset += length
    tokenizer = Tokenizer.from_str(read_vocabulary())
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 50256]) for doc_id, text in rows
    ]
    assert_rows_equal(
        [(doc_id, ids) for (doc_id, _), ids in tokens_by_doc.items()], expected
    )
    token_counts_df = segments_df.where("start = 0").select("doc_id", "doc_tokens")
    assert_rows_equal(token_counts_df, [(doc_id, len(ids)) for doc_id, ids in expected])


@pytest.mark.parametrize(
    "count, ids", [(0, []), (3, [[0, 0, 0, 9, 9, 9]]), (4, [[0, 0, 0, 0]])]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(spark, count, ids):
    segments_df = pack_documents(documents([(1, "")] * count), length=6)
    assert [
        unpack_token_ids(row.ids)
        for row in assemble_sequences(segments_df, 6, padding_id=9).collect()
    ] == ids
