"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the source directory, from which it reads any
additional tables. Every stage except the last preserves its input columns. Edge-case rows are handled according to
the corpus rules in ``tradeloom.llm``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tradeloom.llm import decontamination, line_dedup, line_quality, minhash, packing
from tradeloom.llm.queries import packing_encoder, read_table
from tradeloom.workspace import materialize, new_scratch_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out short, repetitive or mostly boilerplate documents, including those with null or empty text."""
    model = line_quality.fit_line_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return line_quality.filter_by_quality(docs, model)


def remove_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and drop any document this leaves with no words.

    Text that was already null or empty is unchanged. The ``n_chars`` column is recomputed if present.
    """
    deduped_df = line_dedup.drop_copied_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate group. Documents with no words are always kept."""
    return minhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and position in a sequence of at most 2,048 tokens.

    Null or empty text is encoded as a single end token. Use ``packing.assemble_sequences`` to get one row per sequence.
    """
    packed_df = packing.pack_pieces(
        packing.split_into_pieces(docs, packing_encoder(spark))
    )
    return packed_df.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_copied_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with new_scratch_folder(spark) as scratch_dir:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
        return materialize(final_stage(spark, docs, sf_dir))
