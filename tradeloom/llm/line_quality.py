"""Quality filtering: classify each line as content or boilerplate, and keep documents that are mostly content.

A conditional random field (CRF) combines each line's features with the labels of adjacent lines, so a short heading
within prose counts as content while a plain line within a menu does not. Evaluation requires no shuffle.
"""

from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from tradeloom.llm import arrays, corpus
from tradeloom.llm.crf import LinearChainCRF, fit_crf
from tradeloom.llm.words import CharClass, Words
from tradeloom.shipping import ship_library

N_FEATURES = 13

_REPEAT_NGRAM_SIZE = 3
_CHAIN_LINES = 32
_QUALITY_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, content_share double, boilerplate_lines array<bigint>"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Documents that are too short or repetitive fail regardless of their content share."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_lines: int = 50_000,
) -> LinearChainCRF:
    """Train on at most ``max_lines`` lines from a sample of ``max_documents`` documents with a ``quality`` of 0 or 1.

    Lines inherit their document's label, using the minimum if labels conflict. Documents are concatenated so that the
    model also sees transitions between content and boilerplate. If either class has no examples, the returned model
    classifies every line as content.
    """
    targets = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("content"))
    )
    sample = broadcast(corpus.sample_by_id(targets, max_documents))
    examples = corpus.map_chunks(
        corpus.prepare_texts(docs).join(sample, "doc_id"),
        _extract_labelled_lines,
        "doc_id bigint, line bigint, features array<double>, content boolean",
    )
    lines = examples.orderBy(xxhash64("doc_id"), "line").limit(max_lines).toArrow()
    is_content = lines["content"].to_numpy()
    if is_content.all() or not is_content.any():
        return LinearChainCRF(np.zeros(N_FEATURES), np.zeros((2, 2)))
    features = (
        lines["features"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    )
    chain_indices = np.resize(
        np.arange(len(is_content)), (-(-len(is_content) // _CHAIN_LINES), _CHAIN_LINES)
    )
    return fit_crf(features[chain_indices], is_content[chain_indices])


def evaluate_documents(
    docs: DataFrame, model: LinearChainCRF, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's quality metrics, ``kept`` flag and zero-based ``boilerplate_lines``.

    ``word_chars`` counts characters in words, ``n_symbols`` characters in ``words.SYMBOLS``, ``n_dup_lines`` duplicates
    of an earlier line, and ``n_repeat_words`` words in repeated trigrams. ``base_failed`` is true if the counts alone
    reject the document. ``content_share`` is the fraction of ``word_chars`` in content lines. Lines without words are
    skipped. The ``corpus`` input rules apply: null or empty text has counts of 0 and is not kept.
    """
    texts = corpus.prepare_texts(docs)
    return texts.select(
        "doc_id", _build_quality_column(texts, model, rules).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame, model: LinearChainCRF, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that ``evaluate_documents`` marks as ``kept``, with all columns unchanged."""
    return corpus.deduplicate_by_id(docs).where(
        _build_quality_column(docs, model, rules)["kept"]
    )


class _Lines:
    """Flattened statistics for the non-blank lines in a batch of texts. Text ``i`` starts at ``offsets[i]``."""

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        byte_offsets = np.append(0, np.flatnonzero(words.content == ord("\n")) + 1)
        word_offsets = np.searchsorted(words.starts, byte_offsets)
        non_blank = np.flatnonzero(np.diff(word_offsets))
        first_lines = np.searchsorted(byte_offsets, words.text_borders)
        self.offsets = np.searchsorted(non_blank, first_lines)
        self.owners = arrays.counts_to_parent_indices(np.diff(self.offsets))
        self.numbers = non_blank - first_lines[self.owners]
        self.n_words = np.diff(word_offsets)[non_blank]
        self.kinds = words.count_kinds(byte_offsets)[non_blank]
        self.chars = self.kinds.sum(axis=1)
        self.repeat_words = arrays.sums(
            words.are_repeated(_REPEAT_NGRAM_SIZE), word_offsets
        )[non_blank]
        self.stop_words = arrays.sums(words.are_stop_words(), word_offsets)[non_blank]
        self.end_in_punctuation = (
            words.kinds[words.ends[word_offsets[non_blank + 1] - 1] - 1]
            == CharClass.PUNCTUATION
        )
        hashes = arrays.hash_byte_spans(
            words.content, byte_offsets[non_blank], byte_offsets[non_blank + 1]
        )
        self.duplicates = np.ones(len(non_blank), bool)
        self.duplicates[
            np.unique(hashes + self.owners.view(np.uint64), return_index=True)[1]
        ] = False

    def features(self) -> np.ndarray:
        """Return ``N_FEATURES`` features per line, scaled to similar ranges."""
        char_classes = [
            CharClass.UPPER,
            CharClass.DIGIT,
            CharClass.PUNCTUATION,
            CharClass.SYMBOL,
            CharClass.OTHER,
        ]
        return np.column_stack(
            [
                np.ones(len(self.chars)),
                1 / self.n_words,
                np.minimum(np.log(self.n_words) / 4, 1),
                np.minimum(self.chars / self.n_words / 10, 2),
                np.sqrt(self.kinds[:, char_classes] / self.chars[:, None]),
                np.sqrt(self.stop_words / self.n_words),
                self.repeat_words / self.n_words,
                self.end_in_punctuation,
                self.duplicates,
            ]
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return arrays.sums(values, self.offsets)


def _extract_labelled_lines(batch: pa.RecordBatch) -> corpus.Columns:
    lines = _Lines(batch["text"])
    return {
        "doc_id": batch["doc_id"].take(lines.owners),
        "line": lines.numbers,
        "features": arrays.to_list_array(
            lines.features().ravel(), np.arange(len(lines.owners) + 1) * N_FEATURES
        ),
        "content": batch["content"].take(lines.owners),
    }


def _build_quality_column(
    docs: DataFrame, model: LinearChainCRF, rules: QualityRules
) -> Column:
    ship_library(docs.sparkSession)

    @arrow_udf(_QUALITY_SCHEMA)
    def evaluate_quality(texts: pa.Array) -> pa.Array:
        chunks = corpus.split_into_chunks(pa.record_batch({"text": texts}))
        return pa.concat_arrays(
            [_evaluate_batch(chunk["text"], model, rules) for chunk in chunks]
        )

    return evaluate_quality(col("text").cast("string"))


def _evaluate_batch(
    texts: pa.Array, model: LinearChainCRF, rules: QualityRules
) -> pa.StructArray:
    lines = _Lines(texts)
    emission_scores = (lines.features() @ model.weights).tolist()
    labels = (
        model.decode(emission_scores[start:end])
        for start, end in pairwise(lines.offsets)
    )
    is_content = np.fromiter(chain.from_iterable(labels), bool, len(emission_scores))
    n_words, n_chars, n_repeat_words = map(
        lines.per_text, (lines.n_words, lines.chars, lines.repeat_words)
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    content_share = lines.per_text(lines.chars * is_content) / np.maximum(n_chars, 1)
    results = {
        "n_words": n_words,
        "word_chars": n_chars,
        "n_symbols": lines.per_text(lines.kinds[:, CharClass.SYMBOL]),
        "n_dup_lines": lines.per_text(lines.duplicates),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= rules.min_content_share),
        "content_share": content_share,
        "boilerplate_lines": arrays.to_list_array(
            lines.numbers[~is_content],
            arrays.counts_to_offsets(lines.per_text(~is_content)),
        ),
    }
    return pa.record_batch(results).to_struct_array()
