"""Detect documents that leak benchmark items, either verbatim or paraphrased.

Documents and benchmark items are split into passages and compared by cosine similarity in a latent space. Each
candidate pair is then verified by its longest common subsequence of words, with a lower threshold if the item's answer
appears nearby. The benchmark is indexed and broadcast in blocks of bounded size, so no documents are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
)

from tradeloom.folders import ScratchFolder
from tradeloom.functions.numbers import sum_or_zero
from tradeloom.llm import corpus, latent
from tradeloom.llm.latent import PASSAGE_WORDS, STRIDE, Passages, TfidfSpace
from tradeloom.workspace import materialize, new_scratch_folder

_LEAK_SCHEMA = (
    "doc_id bigint, item_id bigint, first_word bigint, cosine double, overlap double"
)
_ITEM_SCHEMA = pa.schema(
    {"item_id": pa.int64(), "text": pa.string(), "answer": pa.string()}
)
_PASSAGE_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 4096


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for leak detection.

    The latent space has ``rank`` dimensions and is fitted to all documents plus one benchmark block, which holds up to
    ``block_chars`` characters or a single larger item. Passage pairs become candidates at a similarity of at least
    ``min_cosine``, which is scaled down for items shorter than a passage.

    A candidate is a leak if it quotes ``min_quoted_words`` consecutive words, or all of a shorter item. It is also a
    leak if it has a common subsequence of at least ``min_common_words`` words that covers ``min_overlap`` of the
    benchmark passage, or ``min_answered_overlap`` when the answer appears nearby. If an item has no answer, its last
    ``closing_words`` words are used instead.
    """

    rank: int = 256
    block_chars: int = 500_000
    min_cosine: float = 0.2
    min_quoted_words: int = 10
    min_overlap: float = 0.7
    min_answered_overlap: float = 0.5
    min_common_words: int = 8
    closing_words: int = 3


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return each leaking (``doc_id``, ``item_id``) pair, its approximate position, and max ``cosine`` and ``overlap``.

    ``benchmark`` has an integer ``item_id``, a ``text`` and an optional ``answer``. Items without words never match;
    items with null or duplicate ids are searched for like any other. The corpus rules apply to the documents.
    """
    spark = docs.sparkSession
    texts = corpus.prepare_texts(docs)
    idf = latent.compute_idf(texts)
    (text_bytes,) = texts.agg(sum_or_zero(octet_length("text"))).first()
    with new_scratch_folder(spark) as scratch:
        indexes = (
            _BenchmarkIndex(items, idf, texts, text_bytes, config)
            for items in _iter_benchmark_blocks(benchmark, config.block_chars)
        )
        block_leaks = [_search(texts, index, scratch) for index in indexes]
        by_pair = reduce(
            DataFrame.union, block_leaks or [spark.createDataFrame([], _LEAK_SCHEMA)]
        ).groupBy("doc_id", "item_id")
        max_scores = (F.max(name).alias(name) for name in ("cosine", "overlap"))
        return materialize(
            by_pair.agg(F.min("first_word").alias("first_word"), *max_scores)
        )


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Flag each document as ``contaminated`` or ``kept``, with its leaked ``item_ids`` and maximum ``overlap``.

    Documents with null or empty text are kept. If the benchmark is empty, all documents are kept.
    """
    leaks = find_leaks(docs, benchmark, config).groupBy("doc_id")
    leaks = leaks.agg(
        array_sort(collect_set("item_id")).alias("item_ids"),
        F.max("overlap").alias("overlap"),
    )
    flagged = corpus.prepare_texts(docs).select("doc_id").join(leaks, "doc_id", "left")
    return flagged.select(
        "doc_id",
        col("overlap").isNotNull().alias("contaminated"),
        col("overlap").isNull().alias("kept"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("overlap", lit(0.0)).alias("overlap"),
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the documents that leak no benchmark item, unchanged and with all their columns."""
    return corpus.without(
        corpus.deduplicate_by_id(docs), find_leaks(docs, benchmark, config)
    )


def build_match_masks(texts: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """For each token in each row of ``texts``, build a bitmask of its positions in that row's 32-token pattern."""
    return np.packbits(
        texts[:, :, None] == patterns[:, None, :], axis=2, bitorder="little"
    ).view("<u4")[:, :, 0]


def common_subsequence_lengths(masks: np.ndarray) -> np.ndarray:
    """Return the length of each row's longest common subsequence, using a bit-parallel algorithm (Hyyrö, 2004)."""
    unmatched = np.full(len(masks), 2**32 - 1, np.uint32)
    for token_masks in masks.T:
        matches = unmatched & token_masks
        unmatched = (unmatched + matches) | (unmatched - matches)
    return np.bitwise_count(~unmatched).astype(np.int64)


def common_run_lengths(masks: np.ndarray) -> np.ndarray:
    """Return the length of each row's longest common run of consecutive tokens."""
    lengths = np.zeros(len(masks), np.int64)
    rows = np.arange(len(masks))
    while (has_match := masks.any(axis=1)).any():
        rows, masks = rows[has_match], masks[has_match]
        lengths[rows] += 1
        masks = (masks[:, :-1] << 1) & masks[:, 1:]
    return lengths


class _BenchmarkIndex:
    """A similarity search index over one block of benchmark items."""

    def __init__(
        self,
        items: pa.RecordBatch,
        idf: np.ndarray,
        texts: DataFrame,
        text_bytes: int,
        config: LeakSearchConfig,
    ):
        self._search = config
        self._item_ids = items["item_id"]
        self._passages = Passages(items["text"])
        self._answers = latent.tokenize_normalised(items["answer"])
        self._space = TfidfSpace(idf, np.unique(self._passages.term_counts()[1]))
        item_texts, documents = _build_weighted_texts(items, texts, text_bytes)
        self._basis = latent.randomised_svd(
            documents.union(item_texts), self._space, config.rank, guide=item_texts
        )
        projected = self._space.vectors(self._passages).times(self._basis)
        # Divide by the squared norm of the projection so that a passage's cosine with itself stays at 1.
        self._probes = projected / np.maximum(
            (projected**2).sum(axis=1, keepdims=True), 1e-12
        )
        self._thresholds = (
            config.min_cosine * np.sqrt(self._passages.sizes / PASSAGE_WORDS)
        ).astype(np.float32)

    def leaks_in(self, batch: pa.RecordBatch) -> Iterator[corpus.Columns]:
        passages = Passages(batch["text"])
        candidates = [
            np.concatenate(column) for column in zip(*self._close_pairs(passages))
        ]
        for start in range(
            0, len(candidates[0]) if candidates else 0, _PAIR_BATCH_SIZE
        ):
            doc_rows, item_rows, cosines = (
                column[start : start + _PAIR_BATCH_SIZE] for column in candidates
            )
            overlaps, is_leak = self._check(passages, doc_rows, item_rows)
            yield {
                "doc_id": batch["doc_id"].take(passages.owners[doc_rows[is_leak]]),
                "item_id": self._item_ids.take(
                    self._passages.owners[item_rows[is_leak]]
                ),
                "first_word": passages.places[doc_rows[is_leak]],
                "cosine": np.minimum(cosines[is_leak], 1, dtype=np.float64),
                "overlap": overlaps[is_leak],
            }

    def _close_pairs(
        self, passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of candidate pairs as (document passage indices, benchmark passage indices, cosines)."""
        projected = self._space.vectors(passages).times(self._basis)
        for start in range(0, len(passages), _PASSAGE_BATCH_SIZE):
            cosines = projected[start : start + _PASSAGE_BATCH_SIZE] @ self._probes.T
            doc_rows, item_rows = np.divmod(
                np.flatnonzero(cosines >= self._thresholds), cosines.shape[1]
            )
            yield start + doc_rows, item_rows, cosines[doc_rows, item_rows]

    def _check(
        self, passages: Passages, doc_rows: np.ndarray, item_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Verify candidate passage pairs, returning each pair's overlap and whether it is a leak."""
        context_windows = passages.grid(
            passages.words.hashes, 0, doc_rows, margin=STRIDE
        )
        masks = build_match_masks(
            context_windows,
            self._passages.grid(self._passages.words.hashes, 1, item_rows),
        )
        lcs_lengths = common_subsequence_lengths(masks)
        sizes = self._passages.sizes[item_rows]
        overlaps = lcs_lengths / sizes
        has_min_words = lcs_lengths >= self._search.min_common_words
        is_quoted = common_run_lengths(masks) >= np.minimum(
            sizes, self._search.min_quoted_words
        )
        is_leak = is_quoted | has_min_words & (overlaps >= self._search.min_overlap)
        for pair in np.flatnonzero(
            has_min_words & ~is_leak & (overlaps >= self._search.min_answered_overlap)
        ):
            is_leak[pair] = self._is_answered(
                passages, doc_rows[pair], self._passages.owners[item_rows[pair]]
            )
        return overlaps, is_leak

    def _is_answered(self, passages: Passages, doc_row: int, item_index: int) -> bool:
        """Check whether the item's answer appears near a passage: within the item's length plus one passage length."""
        question = self._passages.words.hashes_of(item_index)
        question_suffix = question[-self._search.closing_words :]
        answer = (
            self._answers.hashes_of(item_index)
            if self._answers.counts[item_index]
            else question_suffix
        )
        radius = len(question) + len(answer) + PASSAGE_WORDS
        doc_hashes = passages.words.hashes_of(passages.owners[doc_row])
        position = passages.places[doc_row]
        return (
            answer.tobytes()
            in doc_hashes[
                max(position - radius, 0) : position + PASSAGE_WORDS + radius
            ].tobytes()
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[pa.RecordBatch]:
    """Stream benchmark items to the driver one block at a time, skipping items without words."""
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        col("item_id").cast("bigint"), col("text").cast("string"), answer.cast("string")
    )
    items_with_words = items.toDF(*_ITEM_SCHEMA.names).where(
        col("text").rlike(r"[\p{Alnum}\P{ASCII}]")
    )
    block, total_chars = [], 0
    for item in items_with_words.toLocalIterator():
        item_chars = len(item["text"]) + len(item["answer"] or "")
        if block and total_chars + item_chars > block_chars:
            yield pa.RecordBatch.from_pylist(block, _ITEM_SCHEMA)
            block, total_chars = [], 0
        block.append(item.asDict())
        total_chars += item_chars
    if block:
        yield pa.RecordBatch.from_pylist(block, _ITEM_SCHEMA)


def _build_weighted_texts(
    items: pa.RecordBatch, texts: DataFrame, text_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the weighted item texts and corpus. The corpus is down-weighted so it cannot dominate the SVD."""
    item_bytes = sum(len(text.encode()) for text in items["text"].to_pylist())
    item_texts = texts.sparkSession.createDataFrame(
        pa.table({"text": items["text"]})
    ).withColumn("weight", lit(1.0))
    documents = texts.select(
        "text", lit(item_bytes / max(text_bytes, item_bytes)).alias("weight")
    )
    # Use one partition: each task emits a full-size matrix product, and a block holds at most one chunk of text.
    return item_texts.coalesce(1), documents


def _search(
    texts: DataFrame, index: _BenchmarkIndex, scratch: ScratchFolder
) -> DataFrame:
    """Find and materialize one block's leaks, so executors can release its index before receiving the next."""
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)

    def search_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[corpus.Columns]:
        for chunk in chunks:
            yield from broadcast_index.value.leaks_in(chunk)

    leaks = materialize(
        corpus.map_partitions(texts, search_partition, _LEAK_SCHEMA), scratch
    )
    broadcast_index.destroy()
    return leaks
