"""Queries that run each corpus operator with its production parameters on a full table from a source directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, regexp_replace, sha2, trim

from tradeloom.llm import (
    decontamination,
    licenses,
    line_dedup,
    line_quality,
    minhash,
    packing,
    substrings,
    token_files,
    tokens,
    url_filter,
    weak_labels,
)
from tradeloom.llm.url_filter import ALLOW, BLOCK, Rule
from tradeloom.workspace import new_workspace_path

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def packing_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> tokens.Encoder:
    return tokens.Encoder(
        spark,
        tokens.resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        end_id=0,
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word counts, content line ratio and verdict, using a model fit on labelled documents."""
    docs = read_table(spark, sf_dir, "documents")
    return line_quality.evaluate_documents(
        docs, line_quality.fit_line_model(docs, read_table(spark, sf_dir, "labels"))
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by its matching URL rule, falling back to the URL's spam score."""
    pages = read_table(spark, sf_dir, "pages")
    model = url_filter.fit_url_model(url_filter.build_seed_examples(pages, URL_RULES))
    return url_filter.filter_urls(pages, URL_RULES, model)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality from 0 to 1, using a model trained only on heuristic labels."""
    docs = read_table(spark, sf_dir, "documents")
    label_model = weak_labels.fit_label_model(docs)
    return weak_labels.score_documents(
        docs, label_model, weak_labels.fit_scorer(docs, label_model)
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return minhash.find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in sequences of at most 2,048 tokens, with a checksum of its token ids."""
    pieces = packing.split_into_pieces(
        read_table(spark, sf_dir, "documents"), packing_encoder(spark, tokenizer_dir)
    )
    return packing.pack_pieces(_with_checksum(pieces))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text without the blocks of lines duplicated from earlier documents."""
    return line_dedup.dedup_lines(read_table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that are contaminated with benchmark items, and list the leaked items."""
    return decontamination.flag_leaks(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def token_file_contents(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as Arrow token files, and read back each document's offset, length and checksum."""
    encoder = tokens.Encoder(
        spark,
        tokens.resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        end_id=2,
    )
    path = new_workspace_path(spark, "tokens")
    token_files.write_token_files(read_table(spark, sf_dir, "documents"), encoder, path)
    return _with_checksum(token_files.read_documents(spark, path))


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licences that each document mentions or quotes."""
    return licenses.scan_licenses(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents; return word counts and a digest of the remaining words."""
    deduplicated = substrings.remove_repeats(read_table(spark, sf_dir, "documents"))
    single_spaced = trim(
        regexp_replace("text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
