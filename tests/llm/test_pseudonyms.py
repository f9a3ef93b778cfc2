"""Tests for pseudonymization. All PII and secrets here are synthetic."""

import ipaddress
import re
from datetime import date, timedelta

import pytest

from ackledger.llm.pseudonyms import pseudonymize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    check_passthrough_and_collect,
    prose,
)

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"
VALUES = [
    CARD,
    IBAN,
    "078-05-1120",
    "1984-02-29",
    "(555) 555-0100",
    "ann.b7@example.org",
    'token = "0123abcd4567ef89"',
]
INVALID = [
    "4111 1111 1111 1112",
    "666-05-1120",
    "1983-02-29",
    "300.1.2.3",
    "version 1.2.3.4.5",
    "room 101 at 12:30",
]
DAYS = [str(date(2000, 1, 1) + timedelta(offset)) for offset in range(300)]
TEXTS_WITH_PII = [
    f"Pay with {CARD}.\nAgain: {CARD.replace(' ', '')}!",
    f"{prose(1, 30_000)} {CARD}",
    "29.02.1984",
    "192.0.2.1",
]


def rewritten(spark, rows: list[tuple], key: str) -> dict[str | None, tuple]:
    output_rows = check_passthrough_and_collect(
        pseudonymize(documents(spark, rows), key), "text", "n_pseudonyms"
    )
    return dict(zip([text for _, text, *_ in rows], output_rows, strict=True))


@pytest.fixture(scope="module")
def results(spark):
    return rewritten(
        spark,
        make_document_rows(VALUES + INVALID + DAYS + TEXTS_WITH_PII) + EDGE_CASE_ROWS,
        "first key",
    )


def shape(value: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", value)))


@pytest.mark.parametrize("value", VALUES)
def test_replaces_value_and_preserves_format(results, value):
    pseudonym, count = results[value]
    assert (pseudonym != value, shape(pseudonym), count) == (True, shape(value), 1)


def test_pseudonyms_are_valid_values(results):
    digits = [int(digit) for digit in reversed(results[CARD][0].replace(" ", ""))]
    assert (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0
    iban = results[IBAN][0].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert ipaddress.ip_address(results["192.0.2.1"][0]) != ipaddress.ip_address(
        "192.0.2.1"
    )
    assert len({date.fromisoformat(results[day][0]) for day in DAYS}) == len(DAYS)


def test_pseudonyms_are_consistent_across_formats(results):
    card = results[CARD][0]
    assert results[TEXTS_WITH_PII[0]] == (
        f"Pay with {card}.\nAgain: {card.replace(' ', '')}!",
        2,
    )
    assert results[TEXTS_WITH_PII[1]] == (TEXTS_WITH_PII[1].replace(CARD, card), 1)
    assert results["29.02.1984"][0].split(".")[::-1] == results["1984-02-29"][0].split(
        "-"
    )


def test_text_without_pii_is_unchanged(results):
    for text in [*INVALID, *[text for _, text, *_ in EDGE_CASE_ROWS]]:
        assert results[text] == (text, 0)


def test_different_key_produces_different_pseudonyms(spark, results):
    assert all(
        actual != results[value]
        for value, actual in rewritten(
            spark, make_document_rows(VALUES), "second key"
        ).items()
    )
