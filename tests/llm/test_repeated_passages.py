import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ackledger.llm.repeated_passages import SHARD_BYTES, remove_repeated_passages
from ackledger.llm.suffix_array import permuted_lcp, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    check_passthrough_and_collect,
    prose,
)


def brute_force_passage_removal(rows: list[tuple], width: int) -> Counter:
    texts = [(text or "").encode() for _, text, *_ in rows]
    window_counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    expected = Counter()
    for (doc_id, *_), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if window_counts[text[i : i + width]] > 1:
                removal_mask[i : i + width] = b"x" * width
        spans = tuple(run.span() for run in re.finditer(b"x+", removal_mask))
        expected[
            doc_id,
            spans,
            bytes(
                byte for byte, is_removed in zip(text, removal_mask) if not is_removed
            ),
        ] += 1
    return expected


@pytest.mark.parametrize(("width", "shard_bytes"), [(400, SHARD_BYTES), (40, 300)])
def test_passage_removal_matches_brute_force(spark, width, shard_bytes):
    rng = random.Random(4)
    common = prose(1, 300)
    rare = prose(2, 300)
    split = prose(3, 300)[:width]
    texts = [
        f"{prose(10 + i, 30)}{common[i : i + rng.randrange(3 * width)]}é{prose(60 + i, 9)}"
        for i in range(40)
    ]
    texts += [
        f"<{rare[:width]}>",
        f"[{rare[:width]}]",
        f"<{rare[1 - width :]}>",
        f"[{rare[1 - width :]}]",
    ]
    texts += [
        split,
        split[: width // 2],
        split[width // 2 :],
        f"{prose(4, 90)} and {prose(4, 90)}",
    ]
    texts += [
        "x" * width,
        "y" * (width + 1),
        "z" * 5000,
        "äb" * width,
        f"{prose(5, 99)}é",
        f"{prose(5, 99)}è",
    ]
    rows = make_document_rows(texts) + EDGE_CASE_ROWS
    cleaned_df = remove_repeated_passages(documents(spark, rows), width, shard_bytes)
    actual = Counter(
        (doc_id, tuple((span["start"], span["end"]) for span in spans), kept_bytes)
        for doc_id, spans, kept_bytes in check_passthrough_and_collect(
            cleaned_df, "doc_id", "removed_spans", "kept_bytes"
        )
    )
    assert actual == brute_force_passage_removal(rows, width)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"a", b"ab", b"aab" * 9, b"\xff"]),
        min_size=1,
        max_size=60,
    ).map(b"".join)
)
def test_suffix_array_and_lcp_match_brute_force(text):
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    expected_lcp = {
        curr: len(commonprefix([text[curr:], text[prev:]]))
        for prev, curr in zip(expected, expected[1:])
    }
    data = np.frombuffer(text, np.uint8)
    suffix_order = suffix_array(data)
    assert suffix_order.tolist() == expected
    assert permuted_lcp(data, suffix_order).tolist() == [
        expected_lcp.get(i, 0) for i in range(len(text))
    ]
