"""Line-level deduplication by aligning overlapping documents.

For each minimal block that a document shares with earlier documents, the earliest of them is taken as the source. The
two documents' line hashes are aligned with patience diff, and their common blocks are deleted from the later one. Each
line yields at most two sources regardless of how many documents contain it, and no text is shuffled until deletions
are applied. Alignment looks up the lines of the shorter document in each pair, so a long document can have, or be the
source for, any number of others.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    array_sort,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tradeloom.llm import corpus, patience
from tradeloom.llm.words import WHITE_SPACE
from tradeloom.operators.joins import skew_join
from tradeloom.workspace import materialize, new_scratch_folder

# Minimum target size of an alignment batch in lines, even for very short documents. Does not affect results.
_MIN_ALIGNMENT_BATCH_LINES = 64


@dataclass(frozen=True)
class LineDedupConfig:
    """Settings for line deduplication.

    A common block is deleted if it has at least ``min_block_bytes``, regardless of how many documents contain it.
    """

    min_block_bytes: int = 50


def dedup_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return each document's deduplicated ``text``, original ``n_lines``, ``n_removed_lines`` and their ``source_ids``.

    Text is split on newlines, and lines are trimmed before comparison. Blank lines are ignored when matching, but are
    removed if they fall inside a deleted block. Documents are ordered by ID and compared on their original text, so the
    first document containing a line keeps it. The ``corpus`` input rules apply: null or empty text has no lines and is
    returned as an empty string.
    """
    texts = corpus.prepare_texts(docs)
    annotated = corpus.with_notes(texts, _find_deletions(texts, config)).withColumn(
        "lines", split("text", "\n")
    )
    return annotated.select(
        "doc_id",
        _apply_deletions(col("text")).alias("text"),
        when(col("text") == "", 0)
        .otherwise(size("lines"))
        .cast("bigint")
        .alias("n_lines"),
        coalesce(array_size("deleted"), lit(0)).cast("bigint").alias("n_removed_lines"),
        coalesce("source_ids", array()).alias("source_ids"),
    )


def drop_copied_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Deduplicate lines as in ``dedup_lines``, preserving all columns and dropping documents that become empty."""
    rows = corpus.deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    annotated = corpus.with_notes(
        rows, _find_deletions(corpus.prepare_texts(docs), config)
    )
    edited = annotated.withColumn("lines", split("row.text", "\n")).withColumn(
        "text", _apply_deletions(col("row.text"))
    )
    retained = edited.where(~col("is_emptied").eqNullSafe(True))
    return retained.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _find_deletions(texts: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return the ``deleted`` line numbers, their ``source_ids`` and ``is_emptied`` for each affected document."""
    with new_scratch_folder(texts.sparkSession) as scratch:
        fingerprints = texts.select(
            "doc_id", _fingerprint_lines().alias("lines")
        ).withColumn("length", size("lines"))
        fingerprints = materialize(fingerprints, scratch)
        pairs = materialize(
            _orient_pairs_by_length(
                _find_candidate_pairs(fingerprints, config), fingerprints
            ),
            scratch,
        )
        schema = "doc_id bigint, source_id bigint, first int, last int, numbers array<int>, worded_lines int"
        blocks = corpus.map_chunks(
            _build_alignment_batches(pairs, fingerprints),
            partial(_align_batches, config.min_block_bytes),
            schema,
        )
        n_deleted = size(array_distinct(flatten(collect_list("numbers"))))
        deletions = blocks.groupBy("doc_id").agg(
            array_distinct(flatten(collect_list(sequence("first", "last")))).alias(
                "deleted"
            ),
            array_sort(collect_set("source_id")).alias("source_ids"),
            (n_deleted == F.max("worded_lines")).alias("is_emptied"),
        )
        return materialize(deletions)


def _fingerprint_lines() -> Column:
    """Return the ``number``, ``hash`` and byte ``size`` of each non-blank line in ``text``."""

    def fingerprint(line: Column, number: Column) -> Column:
        return struct(
            number.alias("number"),
            xxhash64(line).alias("hash"),
            octet_length(line).alias("size"),
        )

    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(WHITE_SPACE)))
    return F.filter(transform(trimmed, fingerprint), lambda line: line["size"] > 0)


def _find_candidate_pairs(
    fingerprints: DataFrame, config: LineDedupConfig
) -> DataFrame:
    """Return the distinct (``doc_id``, ``source_id``) pairs to align."""
    seeds = _compute_seed_hashes(fingerprints, config.min_block_bytes)
    seed_sources = seeds.groupBy("seed").agg(
        F.min("doc_id").alias("source_id"), count("*").alias("uses")
    )
    duplicates = skew_join(seeds, seed_sources.where("uses > 1"), "seed").where(
        "source_id < doc_id"
    )
    return duplicates.select("doc_id", "source_id").distinct()


def _compute_seed_hashes(fingerprints: DataFrame, min_bytes: int) -> DataFrame:
    """Compute ``seed`` hashes for the shortest blocks of at least ``min_bytes`` that start or end at each line.

    These blocks cover every longer block. Hashing a short line alone is not enough, because the first document
    containing it may lack the surrounding lines.
    """
    lines = fingerprints.select("doc_id", inline("lines"))
    by_doc = Window.partitionBy("doc_id")
    max_offset = max(min_bytes - 1, 0)
    lines = lines.withColumn("end", F.sum("size").over(by_doc.orderBy("number")))
    lines = lines.withColumn("start", col("end") - col("size"))
    windows = (
        by_doc.orderBy("start").rangeBetween(0, max_offset),
        by_doc.orderBy("end").rangeBetween(-max_offset, 0),
    )
    hashes = [
        when(
            F.sum("size").over(window) >= min_bytes,
            xxhash64(collect_list("hash").over(window)),
        )
        for window in windows
    ]
    with_seeds = lines.select("doc_id", array(*hashes).alias("seeds"))
    return with_seeds.select(
        "doc_id", explode(array_distinct("seeds")).alias("seed")
    ).dropna()


def _orient_pairs_by_length(pairs: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Label each pair's longer document as ``host`` and the shorter as ``guest``, and include their line counts."""
    lengths = fingerprints.select("doc_id", struct("length", "doc_id"))
    joined = skew_join(pairs, lengths.toDF("doc_id", "later"), "doc_id")
    joined = skew_join(joined, lengths.toDF("source_id", "earlier"), "source_id")
    oriented = joined.select(
        greatest("later", "earlier").alias("host"),
        least("later", "earlier").alias("guest"),
    )
    return oriented.select("host.*", "guest.*").toDF(
        "host_length", "host_id", "guest_length", "guest_id"
    )


def _build_alignment_batches(pairs: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Pair each ``host``'s line fingerprints with batches of ``guests`` whose total length is about the same.

    This spreads a heavily matched host over many rows without shuffling more host lines than guest lines.
    """
    batch_lines = greatest(F.max("host_length"), lit(_MIN_ALIGNMENT_BATCH_LINES))
    batch_counts = pairs.groupBy("host_id").agg(
        ceil(F.sum("guest_length") / batch_lines).alias("parties")
    )
    batch_id = pmod(xxhash64("guest_id"), "parties").alias("party")
    assignments = skew_join(pairs, batch_counts, "host_id").select(
        "host_id", "guest_id", batch_id
    )
    packed = fingerprints.select(
        "doc_id", "lines.number", "lines.hash", "lines.size"
    ).select("doc_id", struct("*"))
    shorter_docs = skew_join(assignments, packed.toDF("guest_id", "guest"), "guest_id")
    batches = shorter_docs.groupBy("host_id", "party").agg(
        collect_list("guest").alias("guests")
    )
    return skew_join(batches, packed.toDF("host_id", "host"), "host_id").select(
        "host", "guests"
    )


class _LineFingerprints:
    """A document's non-blank lines, indexed by hash."""

    def __init__(self, packed: pa.StructScalar):
        self.doc_id = packed["doc_id"].as_py()
        self.numbers, self.sizes, hashes = (
            packed[name].values.to_numpy() for name in ("number", "size", "hash")
        )
        self.hashes = patience.IndexedLines(hashes.tolist())


def _align_batches(min_block_bytes: int, parties: pa.RecordBatch) -> corpus.Columns:
    rows = [
        (
            later.doc_id,
            earlier.doc_id,
            line_numbers[0],
            line_numbers[-1],
            line_numbers,
            len(later.numbers),
        )
        for earlier, later in _iter_document_pairs(parties)
        for line_numbers in _find_common_blocks(later, earlier, min_block_bytes)
    ]
    column_names = ("doc_id", "source_id", "first", "last", "numbers", "worded_lines")
    return {
        name: [row[index] for row in rows] for index, name in enumerate(column_names)
    }


def _iter_document_pairs(
    parties: pa.RecordBatch,
) -> Iterator[tuple[_LineFingerprints, _LineFingerprints]]:
    """Yield each ``host`` paired with each of its ``guests``, with the lower document ID first."""
    for longer, shorter_docs in zip(
        map(_LineFingerprints, parties["host"]), parties["guests"]
    ):
        for shorter in map(_LineFingerprints, shorter_docs.values):
            yield (
                (longer, shorter)
                if longer.doc_id < shorter.doc_id
                else (shorter, longer)
            )


def _find_common_blocks(
    later: _LineFingerprints, earlier: _LineFingerprints, min_bytes: int
) -> Iterator[list[int]]:
    """Yield the later document's line numbers for each block of at least ``min_bytes`` that is contiguous in both."""
    matches = enumerate(patience.align(later.hashes, earlier.hashes))
    for _, block in groupby(
        matches, key=lambda match: (match[1][0] - match[0], match[1][1] - match[0])
    ):
        indices = [index for _, (index, _) in block]
        if later.sizes[indices].sum() >= min_bytes:
            yield later.numbers[indices].tolist()


def _apply_deletions(text: Column) -> Column:
    retained_numbers = array_except(sequence(lit(0), size("lines") - 1), "deleted")
    edited = array_join(
        transform(retained_numbers, lambda number: get("lines", number)), "\n"
    )
    return when(col("deleted").isNull(), text).otherwise(edited)
