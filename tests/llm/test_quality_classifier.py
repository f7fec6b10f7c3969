import numpy as np
import pytest

from forgelake.llm.quality_classifier import (
    estimate_accuracies,
    compute_posteriors,
    score_quality,
    train_quality_model,
)
from forgelake.llm.queries import quality_predictions, read_corpus_table
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_prose
from tests.support.compare import to_multiset, collect_by_key

# Synthetic corruptions used to generate low-quality test documents.
CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", "### "),
    lambda text: " ".join(word for word in text.split()[:8] for _ in range(10)),
]


def make_corpus(seeds):
    return [
        (n, CORRUPTIONS[n % 3](generate_prose(n)) if n % 5 == 0 else generate_prose(n))
        for n in seeds
    ]


def test_label_model_recovers_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.6, 0.6, 0.55])
    true_labels = rng.choice([-1, 1], 50_000)
    votes = true_labels[:, None] * np.where(rng.random((50_000, 5)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.7
    estimated = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(accuracies, abs=0.02)
    posterior_accuracy = (
        (compute_posteriors(votes, estimated) > 0.5) == (true_labels > 0)
    ).mean()
    assert (
        posterior_accuracy
        > ((votes.sum(axis=1) > 0) == (true_labels > 0)).mean() + 0.05
    )


@pytest.mark.parametrize("max_rows", [150, 20_000])
def test_classifies_unseen_corrupted_and_clean_documents(spark, max_rows):
    model = train_quality_model(
        make_documents_df(spark, make_corpus(range(400))), max_rows=max_rows
    )
    scored_df = score_quality(
        make_documents_df(spark, make_corpus(range(1000, 1100))), model
    )
    assert collect_by_key(scored_df, "doc_id", "kept") == {
        n: n % 5 > 0 for n in range(1000, 1100)
    }


def test_keeps_all_documents_in_clean_corpus(spark):
    docs_df = make_documents_df(
        spark, [(n, generate_prose(n, 30 + 5 * n)) for n in range(100)]
    )
    assert to_multiset(
        score_quality(docs_df, train_quality_model(docs_df)), "kept"
    ) == {(True,): 100}


def test_scores_edge_case_rows_and_assigns_zero_to_blank_text(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    scored_rows = score_quality(docs_df, train_quality_model(docs_df)).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert {row.score for row in scored_rows if row.doc_id in (-3, -2, -1)} == {0}


def test_empty_training_set_yields_neutral_score(spark):
    model = train_quality_model(make_documents_df(spark, []))
    assert (
        score_quality(make_documents_df(spark, [(1, "word")]), model).first().score
        == 0.5
    )
    assert score_quality(make_documents_df(spark, []), model).count() == 0


def test_predictions_agree_with_unseen_ground_truth_labels(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir(0.1), "labels")
    scored_df = quality_predictions(spark, sample_dir(0.1)).join(labels_df, "doc_id")
    confusion_matrix = to_multiset(scored_df, "quality", "kept")
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]
