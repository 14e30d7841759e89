"""Helpers to prepare a corpus, join it with minimal text shuffling, and run vectorised code over it in small chunks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradeloom.llm import arrays
from tradeloom.llm.sieve import split_by_bloom_filter
from tradeloom.operators.joins import fits_broadcast
from tradeloom.shipping import ship_library

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Small enough for the arrays derived from a chunk's text to fit in the CPU cache.
CHUNK_BYTES = 2**19


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep one row per id, the one with the greatest text.

    Only the ids are shuffled unless there are duplicates.
    """
    valid_docs = docs.where(col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return valid_docs
    rows = valid_docs.select(
        "doc_id", struct("text").alias("rank"), struct("*").alias("row")
    )
    return (
        rows.groupBy("doc_id").agg(max_by("row", "rank").alias("row")).select("row.*")
    )


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Return one row per document, with a unique ``doc_id`` and a non-null ``text``."""
    text = coalesce(col("text").cast("string"), lit(""))
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))
    )


def sample_by_id(df: DataFrame, size: int) -> DataFrame:
    """Sample the ``size`` rows with the smallest id hashes. The sample does not depend on partitioning."""
    return df.orderBy(xxhash64("doc_id"), "doc_id").limit(size)


def only(docs: DataFrame, named: DataFrame) -> DataFrame:
    """Semi-join the documents to the materialized table ``named`` on ``doc_id``.

    If the ids are small enough to broadcast, no text is shuffled. Otherwise a Bloom filter limits the shuffle to the
    matching documents and a few false positives.
    """
    ids = named.select("doc_id")
    if fits_broadcast(ids):
        return _join_on_doc_id(docs, broadcast(ids), "left_semi")
    candidates, _ = split_by_bloom_filter(docs, ids)
    return _join_on_doc_id(candidates, ids.distinct(), "left_semi")


def without(docs: DataFrame, named: DataFrame) -> DataFrame:
    """Anti-join the documents to the materialized table ``named`` on ``doc_id``. Shuffles no more than ``only``."""
    ids = named.select("doc_id")
    if fits_broadcast(ids):
        return _join_on_doc_id(docs, broadcast(ids), "left_anti")
    candidates, unmatched = split_by_bloom_filter(docs, ids)
    return _join_on_doc_id(candidates, ids.distinct(), "left_anti").union(unmatched)


def with_notes(texts: DataFrame, notes: DataFrame) -> DataFrame:
    """Left-join a materialized table of annotations for some of the documents. Shuffles no more than ``only``."""
    if fits_broadcast(notes.select(to_json(struct("*")).alias("note"))):
        return texts.join(broadcast(notes), "doc_id", "left")
    candidates, unmatched = split_by_bloom_filter(texts, notes)
    return candidates.join(notes, "doc_id", "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of rows. It may return any number of rows, as columns keyed by name."""
    return map_partitions(df, lambda chunks: map(func, chunks), schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like ``map_chunks``, but ``func`` iterates over a partition's chunks, so it can keep state between them."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk
            for batch in batches
            for chunk in split_into_chunks(batch, chunk_bytes)
        ):
            yield pa.RecordBatch.from_pydict(
                {name: columns[name] for name in arrow_schema.names}, arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def split_into_chunks(
    batch: pa.RecordBatch, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into chunks with about ``chunk_bytes`` of text each."""
    row_bytes = np.full(batch.num_rows, 64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        arrays.mark_run_starts(arrays.counts_to_offsets(row_bytes)[:-1] // chunk_bytes)
    )
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)
    # Workers are reused across tasks, and Arrow's allocator would otherwise retain its peak memory.
    pa.default_memory_pool().release_unused()


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return docs.alias("docs").join(
        ids.alias("named"), col("docs.doc_id") == col("named.doc_id"), how
    )
