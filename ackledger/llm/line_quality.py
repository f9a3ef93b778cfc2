"""Quality rules: per-text metrics and removal of boilerplate lines shared by many documents from the same host."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    get,
    least,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ackledger.llm.columns import (
    WORD,
    let,
    row_fingerprint,
    unique_column_name,
    text_or_empty,
    words,
)
from ackledger.storage.scratch import stage

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for `evaluate_quality`.

    A text fails the base checks if it has fewer than ``min_words`` words, or over ``max_repeat_percent`` of them are in
    repeated n-grams. A line is boilerplate if it occurs in more than ``max_line_documents`` distinct texts from a host,
    regardless of the host's size. A document is also rejected if boilerplate removal leaves less than
    ``min_kept_percent`` of its characters, or fewer than ``min_kept_chars``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 4
    min_kept_percent: int = 30
    min_kept_chars: int = 100


def evaluate_quality(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add `QUALITY_METRICS`, ``base_failed``, ``n_removed_lines``, ``n_removed_chars``, ``clean_text`` and ``kept``.

    Requires ``doc_id``, ``text`` and the column named by ``host_col``. Existing output columns are replaced. Texts are
    shuffled only if they are used downstream.

    A null text is treated as empty, fails the checks and stays null. Null hosts are grouped as one host. Ids may be
    null or duplicated. Duplicate rows and other exact duplicates count as one document for line frequencies, so they
    do not turn each other's lines into boilerplate, and each gets its own result. Long texts are not truncated, and
    empty input yields empty output.
    """
    key_col, metrics_col, removal_col = (
        unique_column_name(docs, name) for name in ("document", "measures", "removal")
    )
    row_key = row_fingerprint(docs, ["doc_id", host_col, "text"])
    removals = _find_boilerplate_lines(
        docs.select(row_key.alias("document"), col(host_col).alias("host"), "text"),
        thresholds,
    )
    with_metrics = docs.withColumns(
        {key_col: row_key, metrics_col: compute_text_metrics(col("text"))}
    )
    joined = with_metrics.join(removals.toDF(key_col, removal_col), key_col, "left")

    metrics = col(metrics_col)
    line_numbers = col(removal_col)["line_numbers"]
    removed_chars = coalesce(col(removal_col)["chars"], lit(0))
    too_repetitive = (
        100 * metrics["n_repeat_words"]
        > thresholds.max_repeat_percent * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < thresholds.min_words) | too_repetitive
    kept_chars = metrics["chars"] - removed_chars
    too_short = (100 * kept_chars < thresholds.min_kept_percent * metrics["chars"]) | (
        kept_chars < thresholds.min_kept_chars
    )
    result_cols = {
        "base_failed": base_failed,
        "n_removed_lines": coalesce(array_size(line_numbers), lit(0)).cast("long"),
        "n_removed_chars": removed_chars,
        "clean_text": when(line_numbers.isNull(), col("text")).otherwise(
            _remove_lines("text", line_numbers)
        ),
        "kept": ~base_failed & ~((removed_chars > 0) & too_short),
    }
    return joined.withColumns(
        {name: metrics[name] for name in QUALITY_METRICS} | result_cols
    ).drop(key_col, metrics_col, removal_col)


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of `QUALITY_METRICS` and ``chars``, computed per row in O(n log n).

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` counts words covered by a trigram that occurs more than once.
    """
    text = text_or_empty(text)
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def build_metrics(tokens: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": let(
                nonblank_lines,
                lambda lines: size(lines) - size(array_union(lines, array())),
            ),
            "n_repeat_words": when(
                size(tokens) > _WINDOW_WORDS, _count_repeated_words(tokens)
            ).otherwise(0),
            "chars": length(text),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    return let(words(text), build_metrics)


def normalise_line(line: Column) -> Column:
    """Lowercase and remove whitespace. In lines with letters, replace numbers with 0 so dates and counters match."""
    compact_line = replace(lower(line), lit(" "))
    masked_line = when(
        line.rlike(r"\p{L}"), regexp_replace(compact_line, "[0-9]+", "0")
    ).otherwise(compact_line)
    return regexp_replace(masked_line, r"[\x09-\x0D]", "")


def _count_repeated_words(tokens: Column) -> Column:
    """Count words in repeated n-grams. Sort (hash, position) packed as longs, then compare text only on equal hash."""

    def get_ngram(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(_WINDOW_WORDS)]

    def find_duplicates(entries: Column, key) -> Column:
        def filter_adjacent_matches(ordered: Column) -> Column:
            return F.filter(
                ordered,
                lambda entry, i: key(entry).isin(
                    key(get(ordered, i - 1)), key(get(ordered, i + 1))
                ),
            )

        return let(sort_array(entries), filter_adjacent_matches)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    all_starts = sequence(lit(0), size(tokens) - _WINDOW_WORDS)
    hashed = transform(
        all_starts, lambda start: shiftleft(xxhash64(*get_ngram(start)), 32) + start
    )
    candidates = find_duplicates(hashed, lambda entry: shiftright(entry, 32))
    positions = transform(
        candidates, lambda entry: entry.bitwiseAND(2**31 - 1).cast("int")
    )
    ngrams = transform(
        positions,
        lambda i: struct(
            concat_ws(" ", *get_ngram(i)).alias("words"), i.alias("start")
        ),
    )
    return let(
        sort_array(find_duplicates(ngrams, lambda entry: entry["words"])["start"]),
        count_covered_words,
    )


def _find_boilerplate_lines(
    docs: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return a struct of the sorted boilerplate ``line_numbers`` and total ``chars`` for each affected ``document``."""
    hashes = [xxhash64("host").alias("host"), xxhash64("text").alias("content")]
    split_docs = docs.select("document", *hashes, split("text", "\n").alias("lines"))
    line = col("line")
    lines = stage(
        split_docs.select(
            "document",
            "host",
            "content",
            posexplode_outer("lines").alias("line_no", "line"),
        )
        .where(line.rlike(WORD))
        .withColumns({"chars": length(line), "line": xxhash64(normalise_line(line))})
    )
    boilerplate = (
        lines.groupBy("host", "line")
        .agg(count_distinct("content").alias("documents"))
        .where(col("documents") > thresholds.max_line_documents)
    )
    # Stage both sides of the join so adaptive query execution can split partitions skewed by very frequent lines.
    matches = lines.join(
        stage(boilerplate.select("host", "line")), ["host", "line"], "left_semi"
    )
    by_doc = matches.groupBy("document").agg(
        sort_array(collect_set(struct("line_no", "chars"))).alias("lines")
    )
    total_chars = aggregate("lines.chars", lit(0).cast("long"), lambda acc, x: acc + x)
    removal = struct(
        col("lines.line_no").alias("line_numbers"), total_chars.alias("chars")
    )
    return stage(by_doc.select("document", removal.alias("removal")))


def _remove_lines(text_col: str, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(split(text_col, "\n"), join_remaining_lines)
