from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    collect_by_id,
    create_corpus_df,
    create_edge_case_corpus,
    generate_text,
)
from tradeloom.llm import tokens
from tradeloom.llm.token_files import SequenceReader, read_documents, write_token_files
from tradeloom.llm.tokens import ID_TYPE, Encoder, resolve_tokenizer_path

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0 　́'sΣé語😀1.", "  ", "the", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=2)


def encode_with_reference_tokenizer(name, texts, end_id):
    encodings = Tokenizer.from_file(resolve_tokenizer_path(name)).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    return {
        doc_id: [*encoding.ids, end_id] for doc_id, encoding in zip(texts, encodings)
    }


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    word_encoder = Encoder(spark, resolve_tokenizer_path(name), end_id=7)

    @given(TEXTS)
    @example(["ends blank\n\n", "", "next\n\n<|endoftext|>"])
    @settings(max_examples=500, deadline=None)
    def assert_matches_reference(texts):
        ids, offsets = word_encoder.encode(pa.array(texts))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_matches_reference()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_are_batched_and_encoded_once_regardless_of_punctuation(
    spark, monkeypatch, name
):
    word_encoder = Encoder(spark, resolve_tokenizer_path(name), end_id=7)
    captured_texts = []
    original_encode = tokens._encode
    monkeypatch.setattr(
        tokens,
        "_encode",
        lambda model, texts: captured_texts.extend(texts.to_pylist())
        or original_encode(model, texts),
    )
    word_encoder.encode(
        pa.array(
            [
                "".join(
                    f" {number}kiwi{mark}" for number in range(1000) for mark in ".,!"
                )
            ]
        )
    )
    assert len(captured_texts) < 100 and "".join(captured_texts).count("kiwi") == 1000

    @given(
        st.lists(
            st.sampled_from([*FRAGMENTS, *'aZ,!="#_\0\u0338', "'ll"]), max_size=25
        ).map("".join)
    )
    @settings(max_examples=500, deadline=None)
    def assert_matches_reference(text):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert word_encoder.encode(pa.array([text]))[0].tolist() == [*expected, 7]

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    assert_matches_reference()


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer.add_prefix_space = True
    tokenizer.save(str(tmp_path / "marking.json"))
    ids, _ = Encoder(spark, str(tmp_path / "marking.json"), end_id=0).encode(
        pa.array(["one\ntwo"])
    )
    assert ids.tolist() == [*tokenizer.encode("one\ntwo").ids, 0]


def test_token_files_round_trip_documents_and_sequences(
    spark, encoder, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    docs, texts = create_edge_case_corpus(
        spark, {seed: generate_text(seed, seed) + "#" for seed in range(60)}
    )
    expected = encode_with_reference_tokenizer("byte_bpe_50k.json", texts, end_id=2)
    write_token_files(docs, encoder, str(tmp_path), sequence_length=64)
    # Simulate the partial file a task leaves behind when its executor is lost.
    (tmp_path / "part-00000000-lost.arrows").write_bytes(b"half a file")

    actual = collect_by_id(read_documents(spark, str(tmp_path)))
    offset = 0
    assert actual.keys() == expected.keys()
    for doc_id, ids in expected.items():
        assert actual[doc_id][1:] == (
            offset,
            len(ids),
            np.array(ids, ID_TYPE).tobytes(),
        )
        offset += len(ids)

    sequences = SequenceReader(str(tmp_path))
    assert {(len(ids), len(mask)) for ids, mask in sequences} == {(64, 64)}
    unmasked = np.concatenate(
        [ids[mask.to_numpy(zero_copy_only=False)] for ids, mask in sequences]
    )
    assert unmasked.tolist() == [token for ids in expected.values() for token in ids]
    allocated_before = pa.total_allocated_bytes()
    ids, _ = sequences[len(sequences) // 2]
    assert not ids.flags.owndata and pa.total_allocated_bytes() <= allocated_before


def test_full_sequence_has_no_padding_and_preserves_large_ids(spark, tmp_path):
    large_id_encoder = Encoder(
        spark, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=70_000
    )
    write_token_files(
        create_corpus_df(spark, {1: "a b c"}),
        large_id_encoder,
        tmp_path.as_uri(),
        sequence_length=4,
    )
    ((ids, mask),) = SequenceReader(tmp_path.as_uri())
    assert ids[-1] == 70_000 and mask.true_count == 4


def test_empty_corpus_writes_no_token_files_and_output_is_not_overwritten(
    spark, encoder, tmp_path
):
    path = str(tmp_path / "tokens")
    write_token_files(create_corpus_df(spark, {}), encoder, path)
    assert (
        read_documents(spark, path).collect()
        == list(SequenceReader(path))
        == list(Path(path).glob("*.arrows"))
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_files(create_corpus_df(spark, {1: "a"}), encoder, path)
