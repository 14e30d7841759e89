"""Tests for the corpus queries and pipeline on sample tables, and for the pipeline stages on edge cases."""

from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.compare import assert_matches_sql, sorted_rows, run_sql
from tests.llm.corpora import (
    collect_by_id,
    create_corpus_df,
    junk,
    create_edge_case_corpus,
    generate_text,
)
from tests.llm.test_minhash import brute_force_groups
from tests.llm.test_tokens import encode_with_reference_tokenizer
from tradeloom.llm import line_quality, queries, sql
from tradeloom.llm.queries import read_table
from tradeloom.operators.joins import BROADCAST_SETTING
from tradeloom.workspace import materialize

REFERENCE_SQL = {
    queries.quality_rules: sql.DOCUMENT_COUNTS,
    queries.url_verdicts: sql.URL_RULE_MATCHES,
    queries.license_labels: sql.LICENSE_PHRASE_PLACES,
    queries.repeated_passages: sql.REPEATED_PASSAGES,
}


@pytest.fixture(scope="module")
def sample_texts(spark, medium_data):
    return dict(
        sorted_rows(read_table(spark, medium_data, "documents"), "doc_id", "text")
    )


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Create a source directory seeded with documents for each filtering stage to remove."""
    texts = {
        seed: generate_text(120, seed) if seed % 3 else junk(120, seed)
        for seed in range(60)
    }
    labels = [(seed, int(seed % 3 > 0)) for seed in texts]
    benchmark_text = generate_text(32, seed=500, line_words=32)
    texts[100] = texts[1]
    texts[101] = f"{generate_text(72, seed=101)}\n{texts[2]}"
    texts[102] = generate_text(120, seed=4, line_words=40)
    texts[103] = f"{generate_text(72, seed=103)} {benchmark_text}"
    source_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": create_corpus_df(spark, texts).withColumn(
            "n_chars", length("text").cast("bigint")
        ),
        "labels": spark.createDataFrame(labels, "doc_id bigint, quality int"),
        "benchmark": create_corpus_df(spark, {1: benchmark_text}).toDF(
            "item_id", "text"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(source_dir / f"{name}.parquet"))
    return str(source_dir)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_a_query_matches_its_sql(spark, medium_data, query):
    columns = run_sql(
        f"FROM ({REFERENCE_SQL[query]}) LIMIT 0", medium_data
    ).column_names
    assert_matches_sql(
        query(spark, medium_data).select(columns), REFERENCE_SQL[query], medium_data
    )


@pytest.mark.parametrize(
    "query",
    [queries.license_labels, queries.repeated_passages],
    ids=lambda query: query.__name__,
)
def test_results_unchanged_when_ids_exceed_broadcast_limit(
    spark, configure, medium_data, query
):
    configure({BROADCAST_SETTING: 1000})
    test_a_query_matches_its_sql(spark, medium_data, query)


def test_quality_predictions_match_held_out_labels(spark, large_data):
    docs, labels = (
        read_table(spark, large_data, name) for name in ("documents", "labels")
    )
    line_preds = line_quality.evaluate_documents(
        docs, line_quality.fit_line_model(docs, labels.where("doc_id % 2 = 0"))
    )
    for predictions in (
        line_preds.where("NOT base_failed"),
        queries.quality_scores(spark, large_data),
    ):
        held_out = predictions.join(labels.where("doc_id % 2 = 1"), "doc_id")
        assert held_out.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.98


def test_near_duplicates_match_brute_force(spark, medium_data, sample_texts):
    assert collect_by_id(
        queries.near_duplicates(spark, medium_data)
    ) == brute_force_groups(sample_texts)


def test_detects_all_verbatim_benchmark_leaks(spark, medium_data, sample_texts):
    items = [
        text
        for (text,) in sorted_rows(read_table(spark, medium_data, "benchmark"), "text")
    ]
    verbatim_ids = {
        doc_id
        for doc_id, text in sample_texts.items()
        if any(item in text for item in items)
    }
    flagged_ids = collect_by_id(
        queries.benchmark_leaks(spark, medium_data).where("contaminated")
    ).keys()
    assert verbatim_ids and verbatim_ids <= flagged_ids
    assert len(flagged_ids) < 1.5 * len(verbatim_ids)


def test_checksums_use_little_endian_token_ids(spark, medium_data, sample_texts):
    token_ids = encode_with_reference_tokenizer(
        "byte_bpe_50k.json", sample_texts, end_id=2
    )
    actual = sorted_rows(
        queries.token_file_contents(spark, medium_data), "doc_id", "ids_crc32"
    )
    assert actual == [
        (doc_id, crc32(np.array(token_ids[doc_id], "<u4"))) for doc_id in token_ids
    ]


def test_packed_sequences_reflect_every_filtering_stage(spark, planted):
    expected_texts = {
        seed: generate_text(120, seed) for seed in range(60) if seed % 3
    } | {101: generate_text(72, seed=101)}
    token_ids = encode_with_reference_tokenizer(
        "word_bpe_49k.json", expected_texts, end_id=0
    )
    packed = sorted_rows(corpus_pipeline.run(spark, planted), "doc_id", "ids_crc32")
    assert packed == [
        (doc_id, crc32(np.array(token_ids[doc_id], "<u4"))) for doc_id in token_ids
    ]


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", {9001, 9002, 9003, 9004, 9005, 9006}),
        ("line_dedup", {2**62}),
        ("near_dedup", {2**62}),
        ("decontamination", set()),
        ("packing", set()),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, planted, name, dropped):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs, texts = create_edge_case_corpus(spark, {})
    docs = materialize(docs.select(lit(None).cast("bigint").alias("n_chars"), "*"))
    result = stage(spark, docs, planted)
    assert {
        doc_id for (doc_id,) in sorted_rows(result, "doc_id")
    } == texts.keys() - dropped
    assert name == "packing" or result.dtypes == docs.dtypes
    assert stage(spark, materialize(docs.limit(0)), planted).collect() == []
