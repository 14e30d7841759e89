"""TF-IDF passage vectors and their latent space, computed by randomised SVD (Halko, Martinsson and Tropp, 2011)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm import arrays, corpus
from tradeloom.llm.words import NOT_ALPHANUMERIC, Words

PASSAGE_WORDS = 32
STRIDE = PASSAGE_WORDS // 2

# Feature hashing: a term is a word hash truncated to this many bits, bounding the frequency table for any vocabulary.
TERM_BITS = 20

_CELLS_PER_PRODUCT = 1024
_TERMS_PER_STRIPE = 16
_STRIPE = "stripe bigint, values array<float>"

# Components with an eigenvalue below this fraction of the largest are treated as rounding noise.
_NOISE = 1e-6


def tokenize_normalised(texts: pa.Array) -> Words:
    """Split texts into lowercase words, dropping ASCII punctuation."""
    return Words(pc.utf8_lower(texts), NOT_ALPHANUMERIC)


class Passages:
    """Sliding windows of words with 50% overlap. The last is aligned to the end of its text; a short text has one."""

    def __init__(self, texts: pa.Array):
        self.words = tokenize_normalised(texts)
        max_starts = np.maximum(self.words.counts - PASSAGE_WORDS, 0)
        counts = (self.words.counts > 0) - (-max_starts // STRIDE)
        self.owners = arrays.counts_to_parent_indices(counts)
        self.places = np.minimum(
            arrays.concat_ranges(0, counts) * STRIDE, max_starts[self.owners]
        )
        self.starts = self.words.offsets[self.owners] + self.places
        self.sizes = np.minimum(self.words.counts, PASSAGE_WORDS)[self.owners]

    def __len__(self) -> int:
        return len(self.owners)

    def grid(
        self,
        values: np.ndarray,
        padding: int,
        rows: np.ndarray | slice,
        margin: int = 0,
    ) -> np.ndarray:
        """Gather per-word values into a padded matrix with one row per passage and ``margin`` extra words per side."""
        positions = self.starts[rows, None] + np.arange(-margin, PASSAGE_WORDS + margin)
        text_indices = self.owners[rows, None]
        in_bounds = (self.words.offsets[text_indices] <= positions) & (
            positions < self.words.offsets[text_indices + 1]
        )
        return np.where(
            in_bounds, values.take(positions, mode="clip"), values.dtype.type(padding)
        )

    def term_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-passage term frequencies as (passage indices, terms, counts)."""
        word_terms = (self.words.hashes >> np.uint64(64 - TERM_BITS)).astype(np.int32)
        terms = np.sort(self.grid(word_terms, -1, slice(None)), axis=1).ravel()
        is_run_start = arrays.mark_run_starts(terms)
        is_run_start[::PASSAGE_WORDS] = True
        run_starts = np.flatnonzero(is_run_start)
        counts = np.diff(run_starts, append=len(terms))
        is_valid = terms[run_starts] >= 0
        return (
            run_starts[is_valid] // PASSAGE_WORDS,
            terms[run_starts[is_valid]],
            counts[is_valid],
        )


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with entries sorted by row."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def transposed(self) -> "SparseMatrix":
        order = np.argsort(self.columns, kind="stable")
        return SparseMatrix(
            self.shape[::-1], self.columns[order], self.rows[order], self.values[order]
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix. Rows with the same number of non-zero entries are multiplied in batches."""
        counts = np.bincount(self.rows, minlength=self.shape[0])
        row_offsets = arrays.counts_to_offsets(counts)
        product = np.zeros((self.shape[0], dense.shape[1]), dense.dtype)
        for count in np.unique(counts[counts > 0]):
            group_rows = np.flatnonzero(counts == count)
            batch_size = max(_CELLS_PER_PRODUCT // count, 1)
            for start in range(0, len(group_rows), batch_size):
                batch_rows = group_rows[start : start + batch_size]
                entries = row_offsets[batch_rows, None] + np.arange(count)
                product[batch_rows] = (
                    self.values[entries][:, None]
                    @ dense.take(self.columns[entries], axis=0)
                )[:, 0]
        return product


class TfidfSpace:
    """Builds L2-normalised TF-IDF vectors, then keeps only the columns for the given ``terms``."""

    def __init__(self, idf: np.ndarray, terms: np.ndarray):
        self.size = len(terms)
        self._idf = idf
        self._columns = np.full(len(idf), -1, np.int32)
        self._columns[terms] = np.arange(len(terms))

    def vectors(self, passages: Passages) -> SparseMatrix:
        rows, terms, counts = passages.term_counts()
        weights = (1 + np.log(counts, dtype=np.float32)) * self._idf[terms]
        norms = np.sqrt(np.bincount(rows, weights**2), dtype=np.float32)
        columns = self._columns[terms]
        in_vocab = np.flatnonzero(columns >= 0)
        return SparseMatrix(
            (len(passages), self.size),
            rows[in_vocab],
            columns[in_vocab],
            weights[in_vocab] / norms[rows[in_vocab]],
        )


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute each term's inverse document frequency, treating every passage as a document."""
    total_slot = 2**TERM_BITS

    def count_doc_freqs(chunks: Iterator[pa.RecordBatch]) -> Iterator[corpus.Columns]:
        doc_freqs = np.zeros(total_slot + 1, np.int64)
        for chunk in chunks:
            passages = Passages(chunk["text"])
            np.add.at(doc_freqs, passages.term_counts()[1], 1)
            doc_freqs[total_slot] += len(passages)
        yield {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}

    partial_counts = corpus.map_partitions(
        texts.select("text"), count_doc_freqs, "term int, holders bigint"
    )
    total_counts = (
        partial_counts.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_freqs = np.bincount(
        total_counts["term"].to_numpy(),
        total_counts["holders"].to_numpy(),
        total_slot + 1,
    )
    return np.log((doc_freqs[total_slot] + 2) / (doc_freqs[:total_slot] + 1)).astype(
        np.float32
    )


def randomised_svd(
    texts: DataFrame,
    space: TfidfSpace,
    rank: int,
    power_iters: int = 1,
    oversamples: int = 16,
    guide: DataFrame | None = None,
) -> np.ndarray:
    """Compute the top right singular vectors of the passage-term matrix, counting each text ``weight`` times.

    Power iterations refine a random basis on ``guide``, which defaults to all texts. A final pass, always over all
    texts, computes the vectors by the Nyström method. The passage-term matrix stays on the executors; only matrices of
    shape (terms, ``rank`` + ``oversamples``) are exchanged with the driver.
    """
    basis = np.random.default_rng(0).standard_normal(
        (space.size, min(rank + oversamples, space.size)), np.float32
    )
    for _ in range(power_iters + 1):
        basis = np.linalg.qr(
            _times_gram_matrix(texts if guide is None else guide, space, basis)
        ).Q
    sketch = _times_gram_matrix(texts, space, basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    is_significant = eigenvalues > _NOISE * eigenvalues[-1]
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    top_components = (
        factor
        @ np.linalg.eigh(factor.T @ factor).eigenvectors[:, ::-1][:, :rank].copy()
    )
    return np.ascontiguousarray(np.linalg.qr(top_components).Q)


def _times_gram_matrix(
    texts: DataFrame, space: TfidfSpace, dense: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ dense``. Each task uses its own rows of A, and a shuffle sums the results by stripe."""
    broadcast_inputs = texts.sparkSession.sparkContext.broadcast(
        (space, np.ascontiguousarray(dense))
    )

    def multiply_partition(
        chunks: Iterator[pa.RecordBatch],
    ) -> Iterator[corpus.Columns]:
        tfidf_space, factor = broadcast_inputs.value
        total = np.zeros_like(factor)
        for chunk in chunks:
            passages = Passages(chunk["text"])
            matrix = tfidf_space.vectors(passages)
            weights = (
                chunk["weight"].to_numpy().astype(np.float32)[passages.owners, None]
            )
            total += matrix.transposed().times(weights * matrix.times(factor))
        offsets = np.append(
            np.arange(0, total.size, _TERMS_PER_STRIPE * total.shape[1]), total.size
        )
        yield {
            "stripe": np.arange(len(offsets) - 1),
            "values": arrays.to_list_array(total.ravel(), offsets),
        }

    partial_sums = corpus.map_partitions(texts, multiply_partition, _STRIPE)
    stripes = (
        corpus.map_partitions(partial_sums.repartition("stripe"), _add_up, _STRIPE)
        .toArrow()
        .sort_by("stripe")
    )
    broadcast_inputs.destroy()
    return stripes["values"].combine_chunks().flatten().to_numpy().reshape(dense.shape)


def _add_up(chunks: Iterator[pa.RecordBatch]) -> Iterator[corpus.Columns]:
    """Sum the partial results for each stripe. Running totals keep memory independent of the number of tasks."""
    totals = {}
    for chunk in chunks:
        for stripe, partial_sum in zip(chunk["stripe"].to_pylist(), chunk["values"]):
            totals[stripe] = totals.get(
                stripe, 0
            ) + partial_sum.values.to_numpy().astype(np.float64)
    for stripe, total in totals.items():
        yield {
            "stripe": [stripe],
            "values": arrays.to_list_array(
                total.astype(np.float32), np.array([0, len(total)])
            ),
        }
