"""Toxicity scoring tests. All insults and threats are synthetic test data."""

import pyarrow as pa
import pytest

from ackledger.llm.queries import read_table, toxicity_scores
from ackledger.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    check_passthrough_and_collect,
    prose,
)
from tests.support import collect_multiset, frame

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("toxic", "harmless"),
    [
        ("You are an idiot.", "You are not an idiot."),
        ("He is a moron!", "She said he is a moron!"),
        ("You loser", 'The sign read "you loser" in red'),
        ("I will kill you.", "I will kill the process."),
        ("We are going to hurt them", "These shoes hurt you"),
        ("Not now. You are scum", "Skim off the scum, if you like"),
    ],
)
def test_toxicity_score_depends_on_clause_context(toxic, harmless):
    toxic_score, harmless_score = ToxicityModel().scores(pa.array([toxic, harmless]))
    assert harmless_score < TOXICITY_THRESHOLD <= toxic_score


def test_fitted_model_detects_learned_word_at_end_of_long_text(spark):
    train_rows = (
        make_document_rows(
            prose(seed, 40, 60) + " zorglub" * (seed % 5 == 0) for seed in range(200)
        )
        + EDGE_CASE_ROWS
    )
    labels = [(seed, int(seed % 5 == 0)) for seed in range(200)] + [
        (None, 1),
        (-1, 0),
        (-2, None),
        (-4, 0),
        (-4, 0),
    ]
    model = fit_toxicity(
        documents(spark, train_rows), frame(spark, labels, LABELS_SCHEMA)
    )

    unseen_df = documents(
        spark,
        make_document_rows([prose(900, 50_000, 60) + " Zorglub!", prose(901, 40, 60)])
        + EDGE_CASE_ROWS,
    )
    scores = check_passthrough_and_collect(
        score_toxicity(unseen_df, model), "doc_id", "toxicity"
    )
    assert [
        doc_id for doc_id, score in scores if not 0 <= score < TOXICITY_THRESHOLD
    ] == [0]
    assert len(check_passthrough_and_collect(drop_toxic(unseen_df, model))) == 1 + len(
        EDGE_CASE_ROWS
    )


def test_held_out_recall_and_false_positive_rate(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = (
        toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    confusion_matrix = collect_multiset(scored_df.select("toxic", "predicted"))
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
