import random
from collections import Counter

from ackledger.llm.line_quality import QUALITY_METRICS, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    check_passthrough_and_collect,
    prose,
    row,
    split_words,
)


def expected_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * num_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(2)
    fragments = [
        "a ",
        "b ",
        "A ",
        "a\n",
        "b\r\n",
        "\n",
        "<é>",
        "\U0001f512",
        "\x0c",
        "\u00a0",
    ]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(120)]
    texts += [prose(seed, 45 + seed, vocabulary=4 + seed % 5) for seed in range(30)] + [
        "a a a",
        "a a a a",
        "a " * 9999,
    ]
    rows = make_document_rows(texts) + EDGE_CASE_ROWS
    actual = check_passthrough_and_collect(
        evaluate_quality(documents(spark, rows)),
        "doc_id",
        *QUALITY_METRICS,
        "base_failed",
    )
    assert Counter(actual) == Counter(
        (doc_id, *expected_quality_metrics(text)) for doc_id, text, *_ in rows
    )


def test_removes_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(spark):
    banner = prose(500, 60)
    bodies = [prose(seed, 80) for seed in range(6)]
    rows = make_document_rows(
        f"{banner.upper() if i % 2 else banner}\n{body}\n Page  {i}"
        for i, body in enumerate(bodies)
    )
    rows += [
        row(10, f"{banner}\nlittle else"),
        row(11, f"{banner}\nanother host", "blog"),
    ]
    rows += make_document_rows([prose(600, 80)] * 9, first=20)
    actual = check_passthrough_and_collect(
        evaluate_quality(documents(spark, rows)),
        "doc_id",
        "clean_text",
        "n_removed_lines",
        "kept",
    )
    assert sorted(actual) == [
        *[(i, body, 2, True) for i, body in enumerate(bodies)],
        (10, "little else", 1, False),
        *[(doc_id, text, 0, True) for doc_id, text, *_ in rows[7:]],
    ]


def test_removes_line_shared_by_five_texts_regardless_of_host_size(spark):
    banner = prose(500, 60)
    quote = prose(501, 20)
    bodies = [prose(seed, 80) for seed in range(4)]
    rows = make_document_rows(f"{banner}\n{quote}\n{body}" for body in bodies) + [
        row(10, f"{banner}\nlittle else")
    ]
    unrelated_rows = make_document_rows(
        (prose(seed, 50) for seed in range(1000, 4000)), first=1000
    )
    result_df = evaluate_quality(documents(spark, rows + unrelated_rows))
    assert sorted(
        check_passthrough_and_collect(
            result_df, "doc_id", "clean_text", "n_removed_lines", "kept"
        )
    ) == [
        *[(i, f"{quote}\n{body}", 1, True) for i, body in enumerate(bodies)],
        (10, "little else", 1, False),
        *[(doc_id, text, 0, True) for doc_id, text, *_ in unrelated_rows],
    ]
