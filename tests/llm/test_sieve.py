import pytest

from tests.compare import sorted_rows
from tests.llm.corpora import with_conflicting_columns
from tests.shuffles import measure_shuffle_rows
from tradeloom.llm import corpus
from tradeloom.llm.sieve import split_by_bloom_filter
from tradeloom.operators.joins import BROADCAST_SETTING

DOCUMENTS, NAMED = 40_000, 2000


@pytest.fixture
def docs(spark):
    return with_conflicting_columns(
        spark.range(DOCUMENTS).selectExpr(
            "'clash' AS block", "'clash' AS lanes", "int(id) AS doc_id"
        )
    )


@pytest.fixture
def named(spark):
    return spark.range(0, DOCUMENTS, DOCUMENTS // NAMED).selectExpr(
        "id AS doc_id", "-id AS note"
    )


@pytest.mark.parametrize(
    ("limit", "most_suspected"), [(2**20, NAMED + DOCUMENTS // 200), (0, DOCUMENTS)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    configure, docs, named, limit, most_suspected
):
    configure({BROADCAST_SETTING: limit})
    candidates, non_matches = (
        sorted_rows(df, "doc_id") for df in split_by_bloom_filter(docs, named)
    )
    assert sorted(candidates + non_matches) == [
        (doc_id,) for doc_id in range(DOCUMENTS)
    ]
    assert set(sorted_rows(named, "doc_id")) <= set(candidates)
    assert len(candidates) <= most_suspected


def test_empty_lookup_table_yields_no_candidates(docs, named):
    assert [df.count() for df in split_by_bloom_filter(docs, named.limit(0))] == [
        0,
        DOCUMENTS,
    ]


@pytest.mark.parametrize(
    ("join", "rows"),
    [
        (corpus.only, NAMED),
        (corpus.without, DOCUMENTS - NAMED),
        (corpus.with_notes, DOCUMENTS),
    ],
)
def test_join_avoids_shuffling_unmatched_documents_when_ids_exceed_broadcast_limit(
    spark, configure, docs, named, join, rows
):
    configure({BROADCAST_SETTING: 20_000, "spark.sql.autoBroadcastJoinThreshold": -1})
    joined_df = join(docs, named)
    assert measure_shuffle_rows(spark, joined_df.toArrow) < 3 * NAMED
    assert joined_df.count() == rows
