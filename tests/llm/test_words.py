import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import sorted_rows
from tests.llm.corpora import create_corpus_df, create_edge_case_corpus, split_words
from tradeloom.llm import corpus
from tradeloom.llm.words import Words
from tradeloom.operators.joins import BROADCAST_SETTING

TEXTS = st.lists(
    st.none() | st.text("ab é\n\t\x00語", max_size=40), min_size=1, max_size=6
)


def assert_same_partition(hashes, values):
    assert (
        len(set(zip(hashes, values, strict=True)))
        == len(set(hashes))
        == len(set(values))
    )


@given(TEXTS)
def test_word_splitting_matches_regex(texts):
    words = Words(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert [
        words.content[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert_same_partition(words.hashes.tolist(), expected)


@given(TEXTS, st.integers(1, 4))
def test_window_hashes_match_iff_words_match(texts, width):
    words = Words(pa.array(texts, pa.string()))
    tokenized_docs = map(split_words, texts)
    expected = [
        tuple(doc[start : start + width])
        for doc in tokenized_docs
        for start in range(len(doc) - width + 1)
    ]
    assert_same_partition(
        words.window_hashes(words.window_starts(width), width).tolist(), expected
    )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    variants = ["a" * index + "b" + "a" * (39 - index) for index in range(40)] + [
        "a" * size for size in range(1, 41)
    ]
    assert len(np.unique(Words(pa.array(variants)).hashes)) == len(variants)


def test_chunks_contain_each_row_exactly_once():
    batch = pa.record_batch(
        {"text": ["a" * size for size in (0, 500, 10, 10, 3000, 1)]}
    )
    chunks = list(corpus.split_into_chunks(batch, 300))
    assert len(chunks) > 2
    assert pa.Table.from_batches(chunks) == pa.table(batch)


def test_corpus_preparation_handles_edge_cases(spark):
    docs, texts = create_edge_case_corpus(spark, {})
    assert sorted_rows(corpus.prepare_texts(docs)) == list(texts.items())
    assert corpus.deduplicate_by_id(docs).columns == docs.columns


def test_id_joins_return_same_rows_with_and_without_broadcast(spark, configure):
    docs = create_corpus_df(spark, {1: "a", 2: "b", 3: "c"}).select("text", "doc_id")
    notes = create_corpus_df(spark, {2: "note"}).toDF("doc_id", "note")
    for threshold in (0, 2**20):
        configure(
            {BROADCAST_SETTING: threshold, "spark.sql.autoBroadcastJoinThreshold": -1}
        )
        assert sorted_rows(corpus.only(docs, notes.union(notes)), "text") == [("b",)]
        assert sorted_rows(corpus.without(docs, notes)) == [("a", 1), ("c", 3)]
        assert sorted_rows(corpus.with_notes(docs, notes), "doc_id", "note") == [
            (1, None),
            (2, "note"),
            (3, None),
        ]
