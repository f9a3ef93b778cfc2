import hashlib
import os
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ackledger.llm.bpe import decode_documents, encode_documents
from ackledger.llm.queries import token_round_trip, load_word_tokenizer
from ackledger.llm.token_automaton import compile_merges
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    check_passthrough_and_collect,
)
from tests.support import collect_multiset, collect_tuples

FRAGMENTS = [
    "<|endoftext|>",
    "<|STARTOFTEXT|>",
    "'s",
    "'LL",
    " ",
    "\x1c",
    "\x85",
    "\u00a0",
    "e\u0301",
    "İ",
    "ΟΣ",
    "12",
    "the",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def round_trip(tokenizer: Tokenizer, text: str | None) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join),
        max_size=4,
    )
)
def test_round_trip_matches_reference_tokenizer(library, texts):
    ids = load_word_tokenizer().encode(pa.array(texts, pa.string()))
    actual = zip(ids.to_pylist(), load_word_tokenizer().decode(ids).to_pylist())
    assert list(actual) == [round_trip(library, text) for text in texts]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=14),
    st.lists(st.integers(0, 1), min_size=1),
)
def test_automaton_matches_sequential_merges(raw_pairs, symbols):
    merges = [
        (left % (2 + rank), right % (2 + rank))
        for rank, (left, right) in enumerate(raw_pairs)
    ]
    expected = bytes(symbols)
    for merged_id, pair in enumerate(merges, 2):
        expected = expected.replace(bytes(pair), bytes([merged_id]))
    tokens, _ = compile_merges(2, merges).encode(
        np.array(symbols), np.array([len(symbols)])
    )
    assert tokens.tolist() == list(expected)


def test_edge_case_documents_match_reference_tokenizer(spark, library):
    rows = make_document_rows(["a" * 5000]) + EDGE_CASE_ROWS
    decoded_df = decode_documents(
        encode_documents(documents(spark, rows), load_word_tokenizer()),
        load_word_tokenizer(),
    )
    assert check_passthrough_and_collect(decoded_df, "token_ids", "decoded") == [
        round_trip(library, text) for _, text, *_ in rows
    ]


def test_sample_digests_match_reference_tokenizer(spark, sample_dir, library):
    expected = Counter()
    for doc_id, text in collect_tuples(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    ):
        ids, decoded = round_trip(library, text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), decoded.encode())
        )
        expected[doc_id, len(ids), *digests] += 1
    assert collect_multiset(token_round_trip(spark, sample_dir)) == expected
