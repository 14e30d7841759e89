from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpora import (
    collect_by_id,
    create_corpus_df,
    junk,
    create_edge_case_corpus,
    generate_text,
    split_words,
)
from tradeloom.llm.crf import LinearChainCRF, forward_backward
from tradeloom.llm.line_quality import (
    fit_line_model,
    evaluate_documents,
    filter_by_quality,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
NAV_MENU_LINE = "home | about | contact | login | terms | privacy"


def score_all_labellings(model, emission_scores):
    return {
        labels: np.dot(labels, emission_scores)
        + sum(model.transitions[pair] for pair in pairwise(labels))
        for labels in product((0, 1), repeat=len(emission_scores))
    }


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = {
        seed: generate_text(100, seed) if seed % 3 else junk(100, seed)
        for seed in range(150)
    }
    labels = [(seed, int(seed % 3 > 0)) for seed in texts] + [
        (None, 1),
        (1, None),
        (2, 1),
        (999, 0),
    ]
    return fit_line_model(
        create_corpus_df(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)
    )


@pytest.mark.parametrize("seed", range(12))
def test_crf_decoding_and_expectations_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    crf = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(1, 1 + seed % 6, 3))
    emission_scores = features[0] @ crf.weights
    scores = score_all_labellings(crf, emission_scores)
    assert tuple(crf.decode(emission_scores.tolist())) == max(scores, key=scores.get)
    probs = np.exp(list(scores.values())) / np.exp(list(scores.values())).sum()
    marginals, transition_counts = forward_backward(crf, features)
    assert marginals[0] == pytest.approx(probs @ list(scores))
    assert transition_counts[0, 1] == pytest.approx(
        probs @ [list(pairwise(labels)).count((0, 1)) for labels in scores]
    )


def test_low_confidence_line_takes_label_of_adjacent_lines():
    smoothing_crf = LinearChainCRF(np.zeros(1), np.eye(2))
    assert smoothing_crf.decode([3, -1, 3, -9, 1, -9]) == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]


def test_counts_and_quality_flags_for_edge_cases(spark, model):
    half_repeated = " ".join(["a b c d e"] * 5 + [f"w{i}" for i in range(25)])
    cases = {
        1: generate_text(49, seed=201),
        2: generate_text(50, seed=202),
        3: half_repeated,
        4: "e " + half_repeated,
        5: "same\nsame\r\n\n\nsame\n same",
        6: "\n".join([NAV_MENU_LINE, "", generate_text(96, seed=203), NAV_MENU_LINE]),
        7: "\n".join([generate_text(24, seed=204), junk(120, seed=204)]),
    }
    docs, texts = create_edge_case_corpus(spark, cases)
    actual = collect_by_id(evaluate_documents(docs, model))
    assert {doc_id: row[1:7] for doc_id, row in actual.items()} == {
        doc_id: compute_expected_counts(texts[doc_id]) for doc_id in texts
    }
    assert [actual[doc_id].base_failed for doc_id in (1, 2, 3, 4)] == [
        True,
        False,
        False,
        True,
    ]
    assert (actual[6].boilerplate_lines, actual[6].kept) == ([0, 6], True)
    assert (actual[7].boilerplate_lines, actual[7].base_failed, actual[7].kept) == (
        [1, 2, 3, 4, 5],
        False,
        False,
    )
    assert not any(actual[doc_id].kept for doc_id in (9001, 9002, 9003))
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_by_id(filtered_df).keys() == {
        doc_id for doc_id, row in actual.items() if row.kept
    }


def test_classifies_unseen_documents(spark, model):
    texts = {
        seed: generate_text(80, seed) if seed % 3 else junk(80, seed)
        for seed in range(300, 400)
    }
    assert all(
        row.kept == bool(seed % 3)
        for seed, row in collect_by_id(
            evaluate_documents(create_corpus_df(spark, texts), model)
        ).items()
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)]], ids=["no labels", "one class"])
def test_treats_all_lines_as_content_when_training_class_is_missing(spark, labels):
    docs = create_corpus_df(spark, {1: junk(80, seed=4)})
    untrained_model = fit_line_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert evaluate_documents(docs, untrained_model).first().content_share == 1


def test_handles_empty_input(spark, model):
    assert evaluate_documents(create_corpus_df(spark, {}), model).collect() == []
