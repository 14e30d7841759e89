import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    collect_by_id,
    create_corpus_df,
    create_edge_case_corpus,
    generate_words,
    split_words,
)
from tradeloom.llm.minhash import (
    MinHashConfig,
    find_near_duplicate_groups,
    compute_shingle_sets,
    compute_signatures,
)


def shingles(text, width):
    words = split_words(text.encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_groups(texts, width=5):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - overlap
        ):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return {
        doc_id: (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    }


def replace_random_words(words, edit_count, seed):
    positions = random.Random(seed).sample(range(len(words)), edit_count)
    return [f"edit{seed}" if i in positions else word for i, word in enumerate(words)]


def make_numbered_text(numbers):
    return " ".join(f"w{number}" for number in numbers)


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_signature_match_rate_approximates_jaccard_similarity(size):
    match_rates = []
    for start in range(0, 30 * size, size):
        pair = [
            make_numbered_text(range(start, start + size)),
            make_numbered_text(range(start + size // 4, start + size)),
        ]
        left_signature, right_signature = compute_signatures(
            *compute_shingle_sets(pa.array(pair), 1), 128
        )
        match_rates.append((left_signature == right_signature).mean())
    assert np.mean(match_rates) == pytest.approx(0.75, abs=0.03)


def test_groups_match_brute_force(spark):
    template, passage, mutated_words = (
        generate_words(count, seed) for seed, count in enumerate((150, 100, 200))
    )
    cases = [template] * 20 + [
        replace_random_words(template, seed % 8, seed) for seed in range(80)
    ]
    cases += [passage + generate_words(3 * seed, seed) for seed in range(3, 40)]
    for seed in range(12):
        mutated_words = replace_random_words(mutated_words, 4, seed)
        cases.append(mutated_words)
    random.Random(0).shuffle(cases)
    texts = {doc_id: " ".join(words) for doc_id, words in enumerate(cases)}
    texts |= {
        500: make_numbered_text(range(7)),
        501: make_numbered_text(range(8)),
        502: make_numbered_text(range(10)),
    }
    texts |= {
        510: "Two Words",
        511: "two\n words ",
        512: "two words É",
        513: "two words é",
    }
    docs, texts = create_edge_case_corpus(spark, texts)
    actual = collect_by_id(find_near_duplicate_groups(docs))
    assert actual == brute_force_groups(texts)
    assert [actual[doc_id].component_id for doc_id in (501, 502, 511, 513, 9002)] == [
        500,
        502,
        510,
        513,
        9002,
    ]


def test_bucket_members_dissimilar_to_hub_are_linked_across_blocks_and_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr("tradeloom.llm.minhash._BLOCK_SHINGLES", 30)
    monkeypatch.setattr("tradeloom.llm.minhash._LINKS_PER_TASK", 1)
    single_bucket_config = MinHashConfig(shingle_words=1, bands=1, band_bins=1)
    min_hash_word = int(
        compute_shingle_sets(
            pa.array([make_numbered_text([number]) for number in range(99)]), 1
        )[0].argmin()
    )
    other_words = [number for number in range(99) if number != min_hash_word]
    members = [
        [],
        other_words[:20],
        other_words[1:21],
        other_words[30:50],
        other_words[31:51],
        other_words[60:80],
        other_words[2:22],
    ]
    texts = {
        doc_id: make_numbered_text([min_hash_word, *words])
        for doc_id, words in enumerate(members)
    }
    actual = collect_by_id(
        find_near_duplicate_groups(create_corpus_df(spark, texts), single_bucket_config)
    )
    assert actual == brute_force_groups(texts, width=1)
    assert [actual[doc_id].component_id for doc_id in texts] == [0, 1, 1, 3, 3, 5, 1]


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(create_corpus_df(spark, {})).collect() == []
