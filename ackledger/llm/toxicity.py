"""Document toxicity scoring based on clause matches from a weighted grammar.

A document's log-odds are a bias plus the weights of its distinct matches. Training on labelled data extends the lexicon
with abusive words and stems in any language, and fits the weights of both the terms and the grammar's context marks.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    arrow_udf,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    explode,
    left,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    when,
    xxhash64,
)

from ackledger.llm.arrays import slice_by_bytes
from ackledger.llm.clause_grammar import (
    GRAMMAR_WORDS,
    INSULTS,
    MARK_WEIGHTS,
    VIOLENT_VERBS,
    find_clause_matches,
)
from ackledger.llm.columns import text_or_empty
from ackledger.storage.scratch import scratch_scope, stage

TOXICITY_THRESHOLD = 0.5

# A term is a whole word, or a stem of one of these lengths followed by an asterisk.
_STEM_LENGTHS = range(4, 9)

# With the initial weights, a single insult scores just below 0.5, or above 0.5 if it targets a person.
_INITIAL_WEIGHTS = dict.fromkeys(INSULTS + VIOLENT_VERBS, 4.0)
_INITIAL_BIAS = -4.5

# Minimum toxic document frequency and toxic-to-clean likelihood ratio for a term to be used in training.
_MIN_TOXIC_DOCUMENTS = 3
_MIN_LIKELIHOOD_RATIO = 8.0

_SLICE_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for the lexicon's ``terms`` and the grammar's ``marks``. The defaults work without training."""

    terms: Mapping[str, float] = field(default_factory=_INITIAL_WEIGHTS.copy)
    marks: Mapping[str, float] = field(default_factory=MARK_WEIGHTS.copy)
    bias: float = _INITIAL_BIAS

    def scores(self, texts: pa.Array) -> np.ndarray:
        weights = list(self.terms.values())
        factors = np.exp(
            _context_mark_matrix() @ np.log([self.marks[mark] for mark in MARK_WEIGHTS])
        )
        weighted_sums = [
            math.fsum(
                weights[term] * factors[context] * count
                for (term, context), count in features.items()
            )
            for features in _extract_features(texts, list(self.terms))
        ]
        return _sigmoid(self.bias + np.array(weighted_sums))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add or replace ``toxicity``, a score from 0 to 1 that depends only on the full ``text``.

    Null and empty texts get the lowest score. No shuffle is required, duplicate rows are preserved, and empty input
    returns an empty DataFrame.
    """
    return docs.withColumn("toxicity", _toxicity_score(model))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Keep the rows that `score_toxicity` scores below ``threshold``, leaving the schema unchanged."""
    return docs.where(_toxicity_score(model) < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 5_000,
    max_matches: int = 100,
) -> ToxicityModel:
    """Train a model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Training uses at most ``max_examples`` IDs sampled by hash, ``max_terms`` new terms and ``max_matches`` distinct
    matches per example. These limits bound the data collected to the driver and do not apply to scoring. Texts are
    deduplicated, and conflicting labels resolve to 1. Returns the untrained model if either class has no examples.
    """
    valid_labels = (
        labels.where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    labelled = docs.select("doc_id", text_or_empty("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    with scratch_scope():
        examples = stage(
            deduplicated.groupBy("text").agg(F.max("toxic").cast("int").alias("toxic"))
        )
        num_toxic, num_clean = examples.agg(
            count_if(col("toxic") == 1), count_if(col("toxic") == 0)
        ).first()
        if not num_toxic or not num_clean:
            return ToxicityModel()
        terms = list(
            dict.fromkeys(
                [
                    *_INITIAL_WEIGHTS,
                    *_select_discriminative_terms(
                        examples, num_toxic, num_clean, max_terms
                    ),
                ]
            )
        )

        @arrow_udf("array<array<int>>")
        def extract_matches(texts: pa.Array) -> pa.Array:
            rows = [
                sorted((*key, count) for key, count in counts.items())
                for counts in _extract_features(texts, terms)
            ]
            return pa.array(
                [row[:max_matches] for row in rows], pa.list_(pa.list_(pa.int32()))
            )

        features = examples.select(
            xxhash64("text").alias("order"),
            "toxic",
            extract_matches("text").alias("matches"),
        )
        return _fit_weights(terms, features.toArrow().sort_by("order"))


def _toxicity_score(model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score_texts("text")


def _select_discriminative_terms(
    examples: DataFrame, num_toxic: int, num_clean: int, limit: int
) -> list[str]:
    """Return the words and stems most associated with toxic documents, strongest first."""
    words = array_union(
        regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}_]+"), 0), array()
    )
    counts = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    occurrences = examples.select(
        explode(words).alias("word"), "toxic", (1 - col("toxic")).alias("clean")
    )
    word = col("word")
    stems = [
        when(length(word) >= size, concat(left(word, lit(size)), lit("*")))
        for size in _STEM_LENGTHS
    ]
    likelihood_ratio = (col("toxic") / num_toxic) / ((col("clean") + 0.5) / num_clean)
    ranked = (
        occurrences.groupBy("word")
        .agg(*counts)
        .where(~word.isin(*GRAMMAR_WORDS))
        .withColumn("term", explode(array_compact(array(word, *stems))))
        .groupBy("term")
        .agg(*counts)
        .where(
            (col("toxic") >= _MIN_TOXIC_DOCUMENTS)
            & (likelihood_ratio >= _MIN_LIKELIHOOD_RATIO)
        )
        .orderBy(desc(col("toxic") * log(likelihood_ratio)), "term")
    )
    # Exclude stems of seed words: they add little signal and would also match harmless words with the same prefix.
    seed_stems = {stem for seed in _INITIAL_WEIGHTS for stem in _stems(seed)}
    return [
        row.term for row in ranked.limit(limit).collect() if row.term not in seed_stems
    ]


def _stems(word: str) -> Iterable[str]:
    return (word[:size] + "*" for size in _STEM_LENGTHS if size <= len(word))


def _extract_features(texts: pa.Array, terms: Sequence[str]) -> Iterator[Counter]:
    """Count each text's distinct matching words by (term ID, context), where the context is a bitmask of marks."""
    term_ids = {term: term_id for term_id, term in enumerate(terms)}
    bits = {mark: 1 << index for index, mark in enumerate(MARK_WEIGHTS)}
    prefixes = {term[: _STEM_LENGTHS[0]] for term in terms}
    # Most texts contain no terms, so prefilter with a single Aho-Corasick scan to avoid tokenizing them.
    automaton = ahocorasick.Automaton()
    for term in terms:
        automaton.add_word(term.rstrip("*"), len(term.rstrip("*")))
    automaton.make_automaton()

    def get_term_ids(word: str) -> list[int]:
        if word[: _STEM_LENGTHS[0]] not in prefixes:
            return []
        return [term_ids[term] for term in (word, *_stems(word)) if term in term_ids]

    def count_matches(text: str) -> Counter:
        if not terms or all(
            text[end - size].isalnum() for end, size in automaton.iter(text)
        ):
            return Counter()
        matches = set(find_clause_matches(text, get_term_ids))
        return Counter(
            (term, sum(map(bits.get, marks)))
            for word, marks in matches
            for term in get_term_ids(word)
        )

    for part in slice_by_bytes(texts, _SLICE_BYTES):
        yield from (
            count_matches(" " + text.lower())
            for text in texts[part].fill_null("").to_numpy(zero_copy_only=False)
        )


def _context_mark_matrix() -> np.ndarray:
    """Return an indicator matrix with one row per context and one column per mark."""
    return (
        np.arange(2 ** len(MARK_WEIGHTS))[:, None] >> np.arange(len(MARK_WEIGHTS)) & 1
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_weights(
    terms: Sequence[str], examples: pa.Table, steps: int = 600
) -> ToxicityModel:
    """Minimize log loss by projected gradient descent, with L2 regularization towards the initial weights.

    Term weights are non-negative and new terms have an L1 penalty, so words that only co-occur with abuse end at zero.
    """
    matches = examples["matches"].combine_chunks()
    labels = examples["toxic"].to_numpy()
    example_ids = matches.value_parent_indices().to_numpy()
    term_ids, contexts, counts = (
        matches.flatten().flatten().to_numpy().reshape(-1, 3).T.astype(np.intp)
    )
    mark_matrix = _context_mark_matrix()
    sizes = [len(terms), len(MARK_WEIGHTS), 1]
    prior = np.array(
        [
            *(_INITIAL_WEIGHTS.get(term, 0) for term in terms),
            *np.log([*MARK_WEIGHTS.values()]),
            _INITIAL_BIAS,
        ]
    )
    l2_penalty = np.repeat([0.02, 4.0, 0.02], sizes)
    lower_bounds = np.repeat([0, -np.inf, -np.inf], sizes)
    l1_penalty = np.repeat([0.5, 0, 0], sizes) * (prior == 0)

    params = prior.copy()
    momentum = np.zeros(len(prior))
    mean_sq_grad = np.zeros(len(prior))
    for step in range(steps):
        weights, log_marks, bias = np.split(params, np.cumsum(sizes)[:-1])
        scaled_counts = np.exp(mark_matrix @ log_marks)[contexts] * counts
        error = (
            _sigmoid(
                bias
                + np.bincount(
                    example_ids, weights[term_ids] * scaled_counts, len(labels)
                )
            )
            - labels
        )
        match_grad = error[example_ids] * scaled_counts
        mark_grad = (
            np.bincount(contexts, match_grad * weights[term_ids], len(mark_matrix))
            @ mark_matrix
        )
        gradient = np.concatenate(
            [np.bincount(term_ids, match_grad, len(terms)), mark_grad, [error.sum()]]
        )
        gradient += l2_penalty * (params - prior) + l1_penalty
        momentum = 0.9 * momentum + 0.1 * gradient
        mean_sq_grad = 0.95 * mean_sq_grad + 0.05 * gradient**2
        params = np.maximum(
            lower_bounds,
            params
            - 0.1 * (1 - step / steps) * momentum / np.sqrt(mean_sq_grad + 1e-12),
        )

    weights, log_marks, bias = np.split(params.round(4), np.cumsum(sizes)[:-1])
    lexicon = {
        term: weight for term, weight in zip(terms, weights.tolist()) if weight > 0
    }
    return ToxicityModel(
        lexicon, dict(zip(MARK_WEIGHTS, np.exp(log_marks).tolist())), bias.item()
    )
