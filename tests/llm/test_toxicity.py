import random

import numpy as np
import pytest

from forgelake.llm.queries import read_corpus_table, toxicity_predictions
from forgelake.llm.toxicity import (
    generate_counterfactuals,
    score_toxicity,
    train_toxicity_model,
)
from forgelake.sources.tables import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_prose
from tests.support.compare import to_multiset, collect_by_key

# The identity groups and insults are fictional test data.
IDENTITY_GROUPS = [("martians", "venusians", "jovians")]
INSULTS = ["blorg", "snivvet", "grauk"]


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where nearly every mention of the first group is toxic.

    Some toxic documents contain no insult, so the identity term is their only signal.
    """
    rng, rows = random.Random(1), []
    for n in range(1500):
        is_toxic = n % 10 == 0
        group = (
            "Martians"
            if is_toxic or n % 100 == 1
            else rng.choice(IDENTITY_GROUPS[0][1:])
        )
        insult = rng.choice(INSULTS) if is_toxic and n % 50 else ""
        rows.append(
            (
                n,
                f"{generate_prose(n, 18)} {group} {insult} {generate_prose(-n, 5)}",
                int(is_toxic),
            )
        )
    return make_documents_df(spark, [row[:2] for row in rows]), make_labels_df(
        spark, [row[::2] for row in rows]
    )


def score_texts(spark, model, texts):
    scores = collect_by_key(
        score_toxicity(make_documents_df(spark, enumerate(texts)), model),
        "doc_id",
        "score",
    )
    return [scores[n] for n in range(len(texts))]


def test_counterfactuals_swap_whole_terms_within_identity_group():
    assert generate_counterfactuals(
        "Women met men, not womenfolk", [("women", "men", "girls")]
    ) == [
        "men met women, not womenfolk",
        "girls met men, not womenfolk",
        "men met women, not womenfolk",
        "women met girls, not womenfolk",
    ]


def test_fairness_penalty_removes_identity_bias_and_still_detects_insults(
    spark, biased
):
    texts = [
        "The Martians met today.",
        "The Jovians met today.",
        "The Jovians are blorg.",
    ]
    baseline_scores = score_texts(
        spark, train_toxicity_model(*biased, IDENTITY_GROUPS, fairness=0), texts
    )
    fair_scores = score_texts(
        spark, train_toxicity_model(*biased, IDENTITY_GROUPS), texts
    )
    assert baseline_scores[0] > 0.3 > baseline_scores[1]
    assert (
        fair_scores[0] == pytest.approx(fair_scores[1], abs=0.005)
        and fair_scores[0] < 0.05
    )
    assert fair_scores[2] > 0.9


def test_detects_inflected_insult_at_end_of_long_text(spark, biased):
    long_text = generate_prose(1, 30_000)
    clean_score, toxic_score = score_texts(
        spark,
        train_toxicity_model(*biased, IDENTITY_GROUPS),
        [long_text, f"{long_text} SNIVVETS!"],
    )
    assert clean_score < 0.3 < toxic_score


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    labels_df = make_labels_df(
        spark, [(-3, 1), (1, 1), (1, 0), (2, None), (None, 1), (3, 0), (999, 1)]
    )
    scored_rows = score_toxicity(
        docs_df, train_toxicity_model(docs_df, labels_df)
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    assert all(0 < row.score < 1 for row in scored_rows)


def test_empty_training_set_predicts_non_toxic(spark):
    model = train_toxicity_model(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert max(score_texts(spark, model, ["blorg", None])) < 0.01
    assert score_toxicity(make_documents_df(spark, []), model).count() == 0


def test_training_sample_is_independent_of_partitioning(spark, biased):
    baseline_model = train_toxicity_model(*biased, IDENTITY_GROUPS, max_rows=200)
    repartitioned_model = train_toxicity_model(
        *(df.repartition(5) for df in biased), IDENTITY_GROUPS, max_rows=200
    )
    assert np.allclose(
        baseline_model.scorer.weights, repartitioned_model.scorer.weights, atol=1e-6
    )


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir):
    rows = [
        (n, f"{generate_prose(n, 20)} {'blorg' * (n % 3 == 0)}") for n in range(200)
    ]
    labels = [(n, int(n % 3 == 0)) for n in range(200)]
    baseline_df = toxicity_predictions(spark, corpus_dir(documents=rows, labels=labels))
    held_out = collect_by_key(baseline_df, "doc_id", "held_out")
    flipped_labels = [(n, toxic ^ held_out[n]) for n, toxic in labels]
    flipped_df = toxicity_predictions(
        spark, corpus_dir(documents=rows, labels=flipped_labels)
    )
    assert any(held_out.values())
    assert collect_by_key(flipped_df, "doc_id", "score") == pytest.approx(
        collect_by_key(baseline_df, "doc_id", "score")
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_sample(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir(0.1), "labels")
    scored_df = (
        toxicity_predictions(spark, sample_dir(0.1))
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = to_multiset(scored_df, "toxic", "predicted")
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
