import random

import pytest

from tests.compare import sorted_rows
from tests.llm.corpora import (
    collect_by_id,
    create_corpus_df,
    create_edge_case_corpus,
    generate_words,
    split_words,
)
from tradeloom.llm.substrings import WinnowingConfig, find_repeats, remove_repeats


def brute_force_remaining_words(texts, width):
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        windows = [
            hash(tuple(words[start : start + width]))
            for start in range(len(words) - width + 1)
        ]
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        results[doc_id] = (
            [word for index, word in enumerate(words) if index not in removed],
            len(words),
            len(removed),
        )
        seen.update(windows)
    return results


def collect_remaining_words(result):
    return {
        doc_id: (split_words(row.text), row.n_words, row.n_removed)
        for doc_id, row in collect_by_id(result).items()
    }


def test_remove_repeats_matches_brute_force(spark):
    rng = random.Random(0)
    passage = generate_words(400, seed=0)
    cases = [
        passage[100:130],
        passage[:49],
        passage[:49],
        passage[200:250],
        passage[200:250],
    ]
    for seed in range(1, 60):
        start = rng.randrange(350)
        cases.append(
            generate_words(seed, seed)
            + passage[start : start + rng.randint(30, 200)]
            + [f"end{seed}"]
        )
    cases += [
        ["again"] * 300,
        ["again"] * 60,
        ["to", "fro"] * 90,
        ["fro", "to"] * 25,
        generate_words(70, seed=70) * 3,
    ]
    texts = {
        doc_id: rng.choice([" ", "\n", " \t"]).join(words)
        for doc_id, words in enumerate(cases)
    }
    docs, texts = create_edge_case_corpus(spark, texts)
    assert collect_remaining_words(remove_repeats(docs)) == brute_force_remaining_words(
        texts, 50
    )


@pytest.mark.parametrize(
    "winnowing", [WinnowingConfig(12, 3), WinnowingConfig(11, 11)], ids=str
)
def test_remove_repeats_is_exact_with_frequent_spurious_anchor_matches(
    spark, winnowing
):
    rng = random.Random(1)
    texts = {
        doc_id: " ".join(rng.choices("ab", k=rng.randint(0, 300)))
        for doc_id in range(12)
    }
    actual = collect_remaining_words(
        remove_repeats(create_corpus_df(spark, texts), winnowing)
    )
    assert actual == brute_force_remaining_words(texts, winnowing.min_words)


def test_repeat_is_reported_as_one_span_and_removed_with_its_whitespace(spark):
    passage = " ".join(generate_words(700, seed=1))
    docs = create_corpus_df(
        spark, {1: f"one {passage} two", 2: f" Three\tfour\n{passage}  five\n"}
    )
    assert sorted_rows(find_repeats(docs)) == [(2, 2, 700, 1, 1)]
    assert collect_by_id(remove_repeats(docs))[2].text == " Three\tfour\nfive\n"


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeats(create_corpus_df(spark, {})).collect() == []
