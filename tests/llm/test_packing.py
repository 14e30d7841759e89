from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import create_corpus_df, create_edge_case_corpus, generate_text
from tests.llm.test_tokens import encode_with_reference_tokenizer
from tradeloom.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tradeloom.llm.packing_plan import pack_best_fit, build_linear_groups, plan_layouts
from tradeloom.llm.queries import packing_encoder
from tradeloom.llm.tokens import ID_TYPE


def count_sequences(layouts):
    return sum(layout.count for layout in layouts)


def test_linear_groups_have_equal_counts_and_are_keyed_by_max_length():
    assert build_linear_groups({9: 1, 8: 4, 5: 2}, groups=3) == {
        9: {9: 1, 8: 2},
        8: {8: 2, 5: 1},
        5: {5: 1},
    }


@given(
    st.dictionaries(st.integers(1, 64), st.integers(1, 9) | st.integers(1, 10**11)),
    st.integers(1, 20),
)
@settings(deadline=None)
def test_plan_assigns_each_piece_once_within_capacity(histogram, group_count):
    assigned_counts = Counter()
    for layout in plan_layouts(histogram, 64, group_count, small_share=0.125):
        assert layout.count > 0
        assert (
            0
            <= layout.free
            == 64 - sum(length * piece_count for length, piece_count in layout.contents)
            < 64
        )
        for length, piece_count in layout.contents:
            assigned_counts[length] += piece_count * layout.count
    assert assigned_counts == histogram


def test_plan_is_optimal_on_best_fit_worst_case():
    histogram = {510: 6000, 270: 6000, 260: 6000, 230: 12_000}
    assert count_sequences(pack_best_fit([], histogram, 1000)) == 11_000
    assert (
        count_sequences(plan_layouts(histogram, 1000, groups=5, small_share=0.125))
        == 9000
    )


def test_plan_stays_compact_and_near_optimal_for_billions_of_pieces():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 50_000).astype(int) % 2048 + 1
    histogram = {
        length: count * 10**5 for length, count in Counter(lengths.tolist()).items()
    }
    layouts = plan_layouts(histogram, 2048, groups=384, small_share=0.125)
    assert len(layouts) < 5000
    assert count_sequences(layouts) < 1.005 * lengths.sum() * 10**5 / 2048


def test_token_ids_round_trip_through_packed_sequences(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    cases = {
        seed: generate_text(seed % 70, seed) for seed in range(200)
    } | dict.fromkeys(range(200, 300), "one length")
    docs, texts = create_edge_case_corpus(
        spark, cases | {300: "a " * 127, 301: "a " * 128}
    )
    expected = encode_with_reference_tokenizer("word_bpe_49k.json", texts, end_id=0)
    packed_df = pack_pieces(
        split_into_pieces(docs, packing_encoder(spark), 128), 128, groups=12
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, ID_TYPE)
        for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for piece in packed_df.orderBy("piece").collect():
        assert piece.start == len(restored[piece.doc_id]) == 128 * piece.piece
        restored[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert restored == expected
    total_tokens = sum(map(len, expected.values()))
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 128
    )
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= ceil(total_tokens / 128) + 10


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_piece_with_invalid_length(spark, length):
    with pytest.raises(ValueError, match="no length"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id bigint, piece int, length bigint"
            )
        )


def test_handles_empty_input(spark):
    assert (
        pack_pieces(
            split_into_pieces(create_corpus_df(spark, {}), packing_encoder(spark))
        ).collect()
        == []
    )
