import numpy as np
import pytest

from tests.llm.corpora import (
    collect_by_id,
    create_corpus_df,
    junk,
    create_edge_case_corpus,
    generate_text,
)
from tradeloom.llm.weak_labels import (
    ABSTAIN,
    LABELLERS,
    fit_label_model,
    fit_scorer,
    run_expectation_maximisation,
    score_documents,
)


def fit(docs):
    label_model = fit_label_model(docs)
    return label_model, fit_scorer(docs, label_model)


def test_recovers_labeller_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.7, 0.6, 0.55])
    is_good = rng.random(50_000) < 0.7
    votes = 2 * (is_good[:, None] == (rng.random((len(is_good), 5)) < accuracies))
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = run_expectation_maximisation(
        LABELLERS[:5], *np.unique(votes, axis=0, return_counts=True)
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.015)
    majority_vote = (votes - ABSTAIN).sum(axis=1) >= 0
    assert ((model.posterior(votes) > 0.5) == is_good).mean() > (
        majority_vote == is_good
    ).mean() + 0.03


def test_scorer_trained_with_edge_cases_classifies_unseen_documents(spark):
    def make_texts(seeds):
        return {
            seed: generate_text(120, seed) if seed % 5 else junk(120, seed)
            for seed in seeds
        }

    models = fit(create_edge_case_corpus(spark, make_texts(range(400)))[0])
    docs, expected = create_edge_case_corpus(spark, make_texts(range(400, 600)))
    scored = collect_by_id(score_documents(docs, *models))
    assert scored.keys() == expected.keys()
    assert all(scored[seed].kept == bool(seed % 5) for seed in range(400, 600))
    assert all(0 <= row.score <= 1 for row in scored.values())
    assert [scored[doc_id][1:] for doc_id in (9001, 9002, 9003)] == [(0, 0, False)] * 3
    assert scored[9007].kept


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = create_corpus_df(
        spark, {seed: generate_text(40 + seed, seed) for seed in range(200)}
    )
    assert all(row.kept for row in score_documents(docs, *fit(docs)).collect())


def test_empty_corpus_returns_no_rows(spark):
    docs = create_corpus_df(spark, {})
    assert score_documents(docs, *fit(docs)).collect() == []
