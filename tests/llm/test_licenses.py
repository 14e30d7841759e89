"""Tests for license detection. The license statements are synthetic, and some are deliberately corrupted."""

import pytest

from tests.compare import sorted_rows
from tests.llm.corpora import (
    collect_by_id,
    create_corpus_df,
    create_edge_case_corpus,
    generate_text,
)
from tradeloom.llm.license_templates import Template
from tradeloom.llm.licenses import find_license_spans, scan_licenses

MODIFIED_MIT_LICENSE = """// Permission is granted, free of any charge, to any person or firm obtaining a copy of this software
    // and associated documentation (the 'Software'), to deal in the Software without restriction"""


def test_labels_and_positions_for_edge_cases(spark):
    cases = {
        1: ("CC-BY cc_by, cc cc\nby", (7, 3, 0, 5, "cc-by", "cc-by", 1.0)),
        2: (
            "ALL RIGHTS RESERVED; Lesser General Public License",
            (7, 2, 0, 4, "gpl,reserved", "gpl,lgpl,reserved", 1.0),
        ),
        3: (
            "all rights reserved©, cc by, general public lİcense, cc",
            (8, 0, None, None, "", "", 0.0),
        ),
        4: (
            "Licensed under the Acme License, Version 2.0",
            (8, 0, None, None, "", "", 0.0),
        ),
        5: (
            "Licensed under the Apache Software License, Version 2.0",
            (9, 0, None, None, "", "apache", 8 / 9),
        ),
        6: (MODIFIED_MIT_LICENSE, (30, 0, None, None, "", "mit", 25 / 30)),
        7: (
            generate_text(30_000, seed=1) + " all rights reserved",
            (30_003, 1, 30_000, 30_000, "reserved", "reserved", 1.0),
        ),
        8: ("cc by " * 50_000, (100_000, 50_000, 0, 99_998, "cc-by", "cc-by", 1.0)),
    }
    docs, texts = create_edge_case_corpus(
        spark, {doc_id: text for doc_id, (text, _) in cases.items()}
    )
    actual = collect_by_id(scan_licenses(docs))
    assert actual.keys() == texts.keys()
    assert {doc_id: actual[doc_id][1:] for doc_id in cases} == {
        doc_id: row for doc_id, (_, row) in cases.items()
    }
    assert actual[9001][1:] == actual[9002][1:] == (0, 0, None, None, "", "", 0.0)
    assert not any(actual[doc_id].labels for doc_id in texts.keys() - cases.keys())


def test_merges_nearby_diagonals_and_keeps_distant_spans_separate(spark):
    words = [f"t{i}" for i in range(20)]
    cases = {
        1: [
            "x",
            *words[:5],
            "new",
            *words[5:10],
            "new",
            "new",
            *words[10:15],
            *words[16:],
            "x",
        ],
        2: [*words, *words],
        3: words[2:],
        4: [*words[:6], *["new"] * 40, *words[14:]],
        5: [*words[10:], *words[:10]],
    }
    docs = create_corpus_df(
        spark, {doc_id: " ".join(doc_words) for doc_id, doc_words in cases.items()}
    )
    spans_df = find_license_spans(
        docs, [Template("terms", " ".join(words), min_score=0.75)]
    )
    assert sorted_rows(spans_df, "doc_id", "start", "end", "score") == [
        (1, 1, 23, 18 / 22),
        (2, 0, 20, 1.0),
        (2, 20, 40, 1.0),
        (3, 0, 18, 0.9),
    ]


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="a word each"):
        find_license_spans(create_corpus_df(spark, {}), [Template("blank", "...")])


def test_handles_empty_input(spark):
    assert scan_licenses(create_corpus_df(spark, {})).collect() == []
