"""Small synthetic corpora for testing the operators."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ackledger.llm.columns import named
from tests.support import frame, collect_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    key _key found _found line host document size count piece _piece data fingerprint _fingerprint _number _range
    _draw _identity _rewritten component seed start a.b
""".split()


def prose(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocabulary)) for _ in range(num_words))


def word(word_id: int) -> str:
    return "w" + "".join("abcdefghik"[int(digit)] for digit in str(word_id))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def row(doc_id: int | None, text: str | None, source: str | None = "web") -> tuple:
    return (
        doc_id,
        text,
        None if source is None else "en",
        source,
        None if text is None else len(text),
    )


def make_document_rows(
    texts: Iterable[str | None], source: str | None = "web", first: int = 0
) -> list[tuple]:
    return [row(doc_id, text, source) for doc_id, text in enumerate(texts, first)]


EDGE_CASE_ROWS = [
    row(None, None, None),
    row(None, prose(-1, 70), None),
    row(-1, None),
    row(-2, ""),
    row(-3, " \n\t\x0b"),
    *[row(-4, prose(90_004, 90))] * 2,
    row(-5, prose(90_005, 60)),
    row(-5, "É\u00a0é \U0001f512\x00 ß"),
    row(2**62, prose(90_006, 60_000)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    return frame(spark, rows, DOCUMENTS_SCHEMA).select(
        "*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    )


def check_passthrough_and_collect(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns, asserting that ``CONFLICTING_COLUMNS`` passed through unchanged."""
    rows = collect_tuples(df.select(*columns, *map(named, CONFLICTING_COLUMNS)))
    assert {record[len(columns) :] for record in rows} <= {tuple(CONFLICTING_COLUMNS)}
    return [record[: len(columns)] for record in rows]
