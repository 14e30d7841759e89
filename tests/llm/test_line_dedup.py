from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_id,
    create_corpus_df,
    create_edge_case_corpus,
    generate_text,
)
from tradeloom.llm.line_dedup import dedup_lines, drop_copied_lines
from tradeloom.llm.patience import IndexedLines, align

LINES = st.lists(st.integers(0, 9), max_size=15)


def patience_matches(left, right):
    return align(IndexedLines(left), IndexedLines(right))


def longest_common_subsequence(left, right):
    lengths = [0] * (len(right) + 1)
    for left_item in left:
        prev_lengths, lengths = lengths, [0]
        for i, right_item in enumerate(right):
            lengths.append(
                prev_lengths[i] + 1
                if left_item == right_item
                else max(prev_lengths[i + 1], lengths[-1])
            )
    return lengths[-1]


def build_text(*lines):
    return "\n".join(
        generate_text(16, line) if isinstance(line, int) else line for line in lines
    )


def texts_by_id(df):
    return {doc_id: row.text for doc_id, row in collect_by_id(df).items()}


@given(LINES, LINES)
def test_alignment_matches_equal_lines_in_order(left, right):
    matches = patience_matches(left, right)
    assert all(left[left_idx] == right[right_idx] for left_idx, right_idx in matches)
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1] for prev, curr in pairwise(matches)
    )


@given(st.permutations(range(12)), st.permutations(range(4, 14)))
def test_alignment_is_optimal_for_unique_lines(left, right):
    assert len(patience_matches(left, right)) == longest_common_subsequence(left, right)


def test_alignment_anchors_on_unique_lines_and_extends_to_repeated_lines():
    assert patience_matches("}}}a}x", "ya}}}}") == [(3, 1), (4, 2)]


@given(LINES, LINES)
def test_alignment_gaps_have_no_common_lines(left, right):
    boundaries = [(-1, -1), *patience_matches(left, right), (len(left), len(right))]
    for (left_idx, right_idx), (next_left_idx, next_right_idx) in pairwise(boundaries):
        assert set(left[left_idx + 1 : next_left_idx]).isdisjoint(
            right[right_idx + 1 : next_right_idx]
        )


def test_alignment_falls_back_to_longest_runs_without_unique_lines():
    assert patience_matches("(abc)", "a.b.c.abc.abc") == [(1, 6), (2, 7), (3, 8)]
    assert patience_matches("(z-a-b)", "aabbzz..") == [(3, 0), (5, 2)]
    assert patience_matches("(}" * 10_000, "})" * 10_000) == [
        (i + 1, i) for i in range(0, 20_000, 2)
    ]


def test_alignment_only_looks_up_lines_from_shorter_text(monkeypatch):
    long_text = IndexedLines([*range(10_000), *"}" * 10_000])
    calls = []
    original_single_place = long_text.single_place
    monkeypatch.setattr(
        long_text,
        "single_place",
        lambda *args: calls.append(args) or original_single_place(*args),
    )
    short_text = IndexedLines(["}", 70, 71, "own"])
    assert (align(short_text, long_text), align(long_text, short_text)) == (
        [(1, 70), (2, 71)],
        [(70, 1), (71, 2)],
    )
    assert len(calls) <= 16


def test_removes_duplicate_blocks_from_later_document(spark):
    cases = {
        1: (build_text(1, 2, "}", 3, 4, "Short."), None),
        2: (
            build_text(10, 2, "", " }\r", 3, 11, "Short."),
            build_text(10, 11, "Short."),
        ),
        3: (build_text(1, 2, "}", 3, 4, "Short."), ""),
        4: (build_text(12, 10, 13, 4, 14), build_text(12, 13, 14)),
        5: (build_text(4, 1, 2, 15), build_text(4, 15)),
        6: (build_text(20, 20, 20), None),
        7: (build_text("Short.", 21, "}"), None),
    }
    docs, texts = create_edge_case_corpus(
        spark, {doc_id: text for doc_id, (text, _) in cases.items()}
    )
    expected = (
        texts
        | {
            doc_id: deduped
            for doc_id, (_, deduped) in cases.items()
            if deduped is not None
        }
        | {2**62: ""}
    )
    actual = collect_by_id(dedup_lines(docs))
    assert {doc_id: row.text for doc_id, row in actual.items()} == expected
    assert [actual[doc_id][2:] for doc_id in (1, 2, 4, 9001)] == [
        (6, 0, []),
        (7, 4, [1]),
        (5, 2, [1, 2]),
        (0, 0, []),
    ]

    deduped_df = drop_copied_lines(docs)
    assert deduped_df.columns == docs.columns
    retained_texts = {
        doc_id: text for doc_id, text in expected.items() if doc_id not in (3, 2**62)
    } | {9001: None}
    assert {
        doc_id: row.text for doc_id, row in collect_by_id(deduped_df).items()
    } == retained_texts


def test_keeps_only_first_occurrence_of_frequent_lines_and_passages(spark):
    footer_texts = {doc_id: build_text(doc_id, 1000) for doc_id in range(200)}
    passage_texts = {
        doc_id: build_text(1001, 1002, 1003, doc_id) for doc_id in range(200, 400)
    }
    actual = collect_by_id(
        dedup_lines(create_corpus_df(spark, footer_texts | passage_texts))
    )
    expected = {doc_id: build_text(doc_id) for doc_id in range(400)} | {
        0: footer_texts[0],
        200: passage_texts[200],
    }
    assert {doc_id: row.text for doc_id, row in actual.items()} == expected


def test_deduplicates_many_copies_when_earlier_document_shares_longest_line(spark):
    longest_line = generate_text(64, seed=50, line_words=64)
    copies = {doc_id: build_text(1, 2, longest_line, 3) for doc_id in range(1, 151)}
    docs = create_corpus_df(spark, {0: build_text(10, longest_line, 11), **copies})
    retained_texts = {0: build_text(10, longest_line, 11), 1: build_text(1, 2, 3)}
    assert texts_by_id(dedup_lines(docs)) == dict.fromkeys(copies, "") | retained_texts
    assert texts_by_id(drop_copied_lines(docs)) == retained_texts


def test_removes_adjacent_frequent_passages_from_different_sources(spark):
    copies = {doc_id: build_text(1, 2, 3, 4, doc_id) for doc_id in range(10, 160)}
    actual = collect_by_id(
        dedup_lines(
            create_corpus_df(
                spark, {0: build_text(1, 2), 1: build_text(3, 4), **copies}
            )
        )
    )
    assert all(
        actual[doc_id][1:] == (build_text(doc_id), 5, 4, [0, 1]) for doc_id in copies
    )


@pytest.mark.parametrize("uses", [100, 101])
def test_minimum_block_size_is_independent_of_frequency(spark, uses):
    at_threshold, below_threshold = "e" * 50, "s" * 49
    texts = {
        doc_id: build_text(at_threshold, doc_id, below_threshold)
        for doc_id in range(uses)
    }
    expected = {doc_id: build_text(doc_id, below_threshold) for doc_id in texts} | {
        0: texts[0]
    }
    assert texts_by_id(dedup_lines(create_corpus_df(spark, texts))) == expected


def test_removes_copied_passage_that_appears_twice_in_source(spark):
    short_lines = [letter * 20 for letter in "abc"]
    sources = {
        0: build_text(10, 1, 2, 11, 1, 2, 12),
        1: build_text(
            short_lines[0],
            13,
            short_lines[1],
            14,
            short_lines[2],
            15,
            *short_lines,
            16,
            *short_lines,
            17,
        ),
    }
    copies = {
        2: build_text(20, 1, 2, 21),
        3: build_text(22, 1, 2, 23, 1, 2, 24),
        4: build_text(25, *short_lines, 26),
    }
    deduped = {2: build_text(20, 21), 3: build_text(22, 23, 24), 4: build_text(25, 26)}
    assert (
        texts_by_id(dedup_lines(create_corpus_df(spark, sources | copies)))
        == sources | deduped
    )


def test_removes_copied_block_whose_lines_first_appear_in_separate_documents(spark):
    a, b, c = (letter * 20 for letter in "abc")
    sources = {0: a, 1: b, 2: c, 3: build_text(1), 4: build_text(10, a, b, c, 11)}
    copies = {
        5: build_text(20, a, b, c, 21),
        6: build_text(1, a, 22),
        7: build_text(23, 1, a),
        8: build_text(24, a, b),
    }
    deduped = {
        5: build_text(20, 21),
        6: build_text(a, 22),
        7: build_text(23),
        8: copies[8],
    }
    assert (
        texts_by_id(dedup_lines(create_corpus_df(spark, sources | copies)))
        == sources | deduped
    )


def test_handles_long_documents_with_high_fan_out_and_fan_in(spark):
    count = 4000
    short_texts = {1 + line: build_text(line, count + line) for line in range(count)}
    fan_out_text = build_text(*range(count))
    fan_in_text = build_text(*range(count, 2 * count + 1))
    actual = collect_by_id(
        dedup_lines(
            create_corpus_df(
                spark, {0: fan_out_text, **short_texts, count + 1: fan_in_text}
            )
        )
    )
    assert actual[0].text == fan_out_text
    assert all(
        actual[1 + line][1:] == (build_text(count + line), 2, 1, [0])
        for line in range(count)
    )
    assert actual[count + 1][1:] == (
        build_text(2 * count),
        count + 1,
        count,
        list(short_texts),
    )


def test_handles_empty_input(spark):
    assert dedup_lines(create_corpus_df(spark, {})).collect() == []
