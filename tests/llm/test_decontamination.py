"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.compare import sorted_rows
from tests.llm.corpora import (
    collect_by_id,
    create_corpus_df,
    create_edge_case_corpus,
    generate_text,
    generate_words,
)
from tests.llm.test_line_dedup import longest_common_subsequence
from tradeloom.llm import latent
from tradeloom.llm.decontamination import (
    common_run_lengths,
    common_subsequence_lengths,
    drop_leaks,
    find_leaks,
    flag_leaks,
    build_match_masks,
)

BENCHMARK_SCHEMA = "item_id bigint, text string, answer string"


def embed_in_random_text(words, seed):
    return " ".join(
        [
            *generate_words(100 + seed % 50, 5000 + seed),
            *words,
            *generate_words(seed % 90, 6000 + seed),
        ]
    )


def replace_every_nth_word(words, every):
    return ["other" if i % every == 1 else word for i, word in enumerate(words)]


def test_bit_parallel_subsequence_and_run_lengths_match_reference():
    rng = np.random.default_rng(0)
    texts = rng.integers(0, 8, (200, 64))
    patterns = rng.integers(0, 8, (200, 32))
    texts[0, 10:42] = patterns[0]
    masks = build_match_masks(texts, patterns)
    pairs = list(zip(texts.tolist(), patterns.tolist()))
    assert common_subsequence_lengths(masks).tolist() == [
        longest_common_subsequence(*pair) for pair in pairs
    ]
    longest_matches = [
        SequenceMatcher(None, *pair).find_longest_match() for pair in pairs
    ]
    assert common_run_lengths(masks).tolist() == [
        match.size for match in longest_matches
    ]


def test_randomised_svd_approximates_exact_svd(spark):
    texts = {seed: generate_text(30, seed % 20) + f" own{seed}" for seed in range(100)}
    docs = create_corpus_df(spark, texts)
    passages = latent.Passages(pa.array(texts.values()))
    space = latent.TfidfSpace(
        latent.compute_idf(docs), np.unique(passages.term_counts()[1])
    )
    matrix = space.vectors(passages).times(np.eye(space.size, dtype=np.float32))
    basis = latent.randomised_svd(docs.withColumn("weight", lit(1.0)), space, rank=10)
    assert np.linalg.norm(matrix, axis=1) == pytest.approx(1, abs=1e-5)
    assert basis.T @ basis == pytest.approx(np.eye(10), abs=1e-4)
    assert np.linalg.norm(matrix @ basis, axis=0) == pytest.approx(
        np.linalg.svdvals(matrix)[:10], rel=0.01
    )


def test_flags_only_copies_and_paraphrases(spark):
    plain_item = generate_words(20, seed=1)
    question = generate_words(30, seed=2)
    long_item = generate_words(300, seed=3)
    items = [
        (1, " ".join(plain_item), None),
        (2, " ".join(question), "Forty-two apples"),
        (3, " ".join(long_item), None),
    ]
    items += [
        (4, "Zebras quietly juggle", None),
        (None, generate_text(30, seed=4), None),
        (5, None, "x"),
        (6, "?!", None),
    ]
    leak_cases = {
        1: (plain_item, [1]),
        2: ([f"{word.upper()},\n" for word in plain_item], [1]),
        3: (replace_every_nth_word(question, every=5), [2]),
        4: (
            [
                *replace_every_nth_word(question, every=3),
                "so",
                "forty",
                "two",
                "apples",
            ],
            [2],
        ),
        5: (long_item[100:160] + plain_item, [1, 3]),
        6: (["zebras", "quietly", "juggle"], [4]),
        7: (generate_words(30, seed=4), []),
        8: (long_item[200:213], [3]),
    }
    clean_cases = {
        10: replace_every_nth_word(question, every=3),
        11: sorted(question),
        12: ["zebras", "sleep", "quietly", "or", "juggle", "forty", "two", "apples"],
        13: plain_item[:6],
    }
    cases = {doc_id: words for doc_id, (words, _) in leak_cases.items()} | clean_cases
    docs, texts = create_edge_case_corpus(
        spark,
        {
            doc_id: embed_in_random_text(words, doc_id)
            for doc_id, words in cases.items()
        },
    )
    actual = collect_by_id(
        flag_leaks(docs, spark.createDataFrame(items * 2, BENCHMARK_SCHEMA))
    )
    assert actual.keys() == texts.keys()
    assert all(row.kept != row.contaminated for row in actual.values())
    flagged = {
        doc_id: row.item_ids for doc_id, row in actual.items() if row.contaminated
    }
    assert flagged == {doc_id: item_ids for doc_id, (_, item_ids) in leak_cases.items()}


def test_recall_across_blocks_when_passages_far_exceed_dimensions(spark):
    rng = random.Random(0)
    items = {
        item_id: generate_words(rng.randint(15, 60), 10_000 + item_id)
        for item_id in range(3000)
    }
    leaked_items = {item_id: items[item_id] for item_id in range(0, 3000, 20)}
    leaked_items |= {
        item_id: replace_every_nth_word(items[item_id], every=6)
        for item_id in range(10, 3000, 20)
    }
    docs = create_corpus_df(
        spark,
        {
            item_id: embed_in_random_text(words, item_id)
            for item_id, words in leaked_items.items()
        },
    )
    benchmark = create_corpus_df(
        spark, {item_id: " ".join(words) for item_id, words in items.items()}
    ).toDF("item_id", "text")
    detected_pairs = set(sorted_rows(find_leaks(docs, benchmark), "doc_id", "item_id"))
    assert detected_pairs <= {(item_id, item_id) for item_id in leaked_items}
    assert len(detected_pairs) >= 0.99 * len(leaked_items)


@pytest.mark.parametrize("operator", [flag_leaks, drop_leaks])
def test_latent_space_is_fitted_on_all_documents(spark, monkeypatch, operator):
    row_counts = []
    original_multiply = latent._times_gram_matrix

    def multiply_spy(texts, *args):
        row_counts.append(texts.count())
        return original_multiply(texts, *args)

    monkeypatch.setattr(latent, "_times_gram_matrix", multiply_spy)
    docs = spark.range(2500).selectExpr(
        "id AS doc_id", "concat('an item of text ', id) AS text"
    )
    operator(
        docs, spark.createDataFrame([(1, "An item of its own", None)], BENCHMARK_SCHEMA)
    )
    assert row_counts[-1] == 2501


def test_handles_empty_corpus_or_benchmark(spark):
    docs = create_corpus_df(spark, {1: generate_text(40, seed=1)})
    benchmark = spark.createDataFrame([(1, "An item", None)], BENCHMARK_SCHEMA)
    assert flag_leaks(docs.limit(0), benchmark).collect() == []
    assert sorted_rows(flag_leaks(docs, benchmark.limit(0))) == [
        (1, False, True, [], 0.0)
    ]
