"""A weakly supervised document quality classifier that needs no manual labels.

Overlapping heuristics vote on every document. Expectation-maximisation estimates each one's reliability from their
agreement (Dawid and Skene, 1979). The resulting soft labels train a linear scorer on hashed words and word shapes,
which also covers documents on which the heuristics abstain or conflict.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tradeloom.llm import arrays, corpus
from tradeloom.llm.fitting import minimise, sigmoid
from tradeloom.llm.words import CharClass, Words

BAD, ABSTAIN, GOOD = 0, 1, 2

# The corpus is aggregated to one count per vote pattern, and there are 3 ** len(labellers) possible patterns.
MAX_LABELLERS = 12

_MIN_MEASURED_WORDS = 10


@dataclass(frozen=True)
class Labeller:
    """A labelling function over one metric from ``compute_text_metrics``.

    Votes bad or good when the metric is in the corresponding inclusive range, and abstains otherwise.
    """

    measure: str
    bad: tuple[float, float]
    good: tuple[float, float]

    def vote(self, values: np.ndarray) -> np.ndarray:
        in_range = [
            (low <= values) & (values <= high) for low, high in (self.bad, self.good)
        ]
        return np.select(in_range, [BAD, GOOD], ABSTAIN)


LABELLERS = (
    Labeller("letter_share", bad=(0, 0.85), good=(0.9, 1)),
    Labeller("capital_share", bad=(0.3, 1), good=(0.005, 0.1)),
    Labeller("symbols_per_word", bad=(0.1, inf), good=(0, 0.02)),
    Labeller("punctuation_per_word", bad=(0, 0.01), good=(0.05, 0.5)),
    Labeller("stop_word_share", bad=(0, 0.06), good=(0.15, 0.7)),
    Labeller("repeat_share", bad=(0.6, 1), good=(0, 0.3)),
    Labeller("stutter_share", bad=(0.2, 1), good=(0, 0.1)),
    Labeller("top_word_share", bad=(0.25, 1), good=(0, 0.15)),
    Labeller("richness", bad=(0, 0.7), good=(0.8, 1)),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior ``good_share`` and the conditional vote probabilities ``chances[labeller, is_good, vote]``."""

    labellers: Sequence[Labeller]
    good_share: float
    chances: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        log_ratios = np.log(self.chances[:, 1] / self.chances[:, 0])
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds + log_ratios[np.arange(len(log_ratios)), votes].sum(axis=1)
        )

    @property
    def accuracies(self) -> np.ndarray:
        """Each labeller's estimated accuracy, excluding abstentions."""
        joint = self.chances * np.array([1 - self.good_share, self.good_share])[:, None]
        return (joint[:, 0, BAD] + joint[:, 1, GOOD]) / joint[:, :, [BAD, GOOD]].sum(
            axis=(1, 2)
        )


def compute_text_metrics(words: Words) -> dict[str, np.ndarray]:
    """Compute per-text quality metrics. All are NaN for a very short text, so that every labeller abstains."""
    class_counts = words.count_kinds(words.text_borders)
    n_words = np.where(words.counts >= _MIN_MEASURED_WORDS, words.counts, np.nan)
    n_chars = np.where(
        words.counts >= _MIN_MEASURED_WORDS, class_counts.sum(axis=1), np.nan
    )
    row_indices, _, term_counts = _count_hashed_features(
        words.owners, words.hashes, 2**32
    )
    max_term_counts = np.zeros(len(n_words), np.int64)
    np.maximum.at(max_term_counts, row_indices, term_counts)
    n_distinct = np.bincount(row_indices, minlength=len(n_words))
    return {
        "letter_share": (
            class_counts[:, CharClass.LOWER] + class_counts[:, CharClass.UPPER]
        )
        / n_chars,
        "capital_share": class_counts[:, CharClass.UPPER] / n_chars,
        "symbols_per_word": (
            class_counts[:, CharClass.SYMBOL] + class_counts[:, CharClass.OTHER]
        )
        / n_words,
        "punctuation_per_word": class_counts[:, CharClass.PUNCTUATION] / n_words,
        "stop_word_share": arrays.sums(words.are_stop_words(), words.offsets) / n_words,
        "repeat_share": arrays.sums(words.are_repeated(3), words.offsets) / n_words,
        "stutter_share": arrays.sums(
            ~arrays.mark_run_starts(words.owners, words.hashes), words.offsets
        )
        / n_words,
        "top_word_share": (max_term_counts - 1) / n_words,
        "richness": np.log1p(n_distinct) / np.log1p(n_words),
    }


def fit_label_model(
    docs: DataFrame, labellers: Sequence[Labeller] = LABELLERS
) -> LabelModel:
    """Estimate the labellers' reliability from their votes on all documents."""
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"give between 1 and {MAX_LABELLERS} labellers")
    shape = (3,) * len(labellers)

    def encode_votes(batch: pa.RecordBatch) -> corpus.Columns:
        votes = _compute_votes(Words(batch["text"]), labellers)
        return {
            "pattern": np.ravel_multi_index(
                votes[(votes != ABSTAIN).any(axis=1)].T, shape
            )
        }

    counts = (
        corpus.map_chunks(corpus.prepare_texts(docs), encode_votes, "pattern bigint")
        .groupBy("pattern")
        .count()
    )
    counts_table = counts.toArrow().sort_by("pattern")
    votes = np.column_stack(np.unravel_index(counts_table["pattern"].to_numpy(), shape))
    return run_expectation_maximisation(
        labellers, votes, counts_table["count"].to_numpy()
    )


def run_expectation_maximisation(
    labellers: Sequence[Labeller],
    votes: np.ndarray,
    counts: np.ndarray,
    max_iterations: int = 500,
) -> LabelModel:
    """Fit a label model to vote patterns weighted by ``counts``, initialised from each one's fraction of good votes.

    Pseudocounts that favour correct votes prevent label switching.
    """
    pseudocounts = np.array([[2.0, 1.0, 0.5], [0.5, 1.0, 2.0]])
    one_hot_votes = np.eye(3)[votes]
    good_probs = ((votes == GOOD).sum(axis=1) + 0.01) / (
        (votes != ABSTAIN).sum(axis=1) + 0.02
    )
    for _ in range(max_iterations):
        class_counts = np.column_stack([1 - good_probs, good_probs]) * counts[:, None]
        vote_counts = (
            np.einsum("pc,plv->lcv", class_counts, one_hot_votes) + pseudocounts
        )
        good_prior = (class_counts[:, 1].sum() + 1) / (counts.sum() + 2)
        model = LabelModel(
            labellers, good_prior, vote_counts / vote_counts.sum(axis=2, keepdims=True)
        )
        previous_probs = good_probs
        good_probs = model.posterior(votes)
        if np.allclose(previous_probs, good_probs, rtol=0, atol=1e-7):
            break
    return model


def fit_scorer(
    docs: DataFrame,
    label_model: LabelModel,
    max_documents: int = 5000,
    n_features: int = 2**16,
    l2_penalty: float = 0.01,
) -> np.ndarray:
    """Fit a logistic regression to the label model's probabilities, on a sample of at most ``max_documents``.

    Documents with no votes are excluded. Returns one weight per hashed feature, followed by the intercept.
    """

    def featurise(batch: pa.RecordBatch) -> corpus.Columns:
        words = Words(batch["text"])
        row_indices, feature_indices, values = _extract_features(words, n_features)
        offsets = np.searchsorted(row_indices, np.arange(batch.num_rows + 1))
        votes = _compute_votes(words, label_model.labellers)
        return {
            "doc_id": batch["doc_id"],
            "target": pa.array(
                label_model.posterior(votes), mask=(votes == ABSTAIN).all(axis=1)
            ),
            "slots": arrays.to_list_array(feature_indices.astype(np.int32), offsets),
            "values": arrays.to_list_array(values.astype(np.float32), offsets),
        }

    texts = corpus.prepare_texts(docs)
    sample = texts.join(
        broadcast(corpus.sample_by_id(texts.select("doc_id"), max_documents)), "doc_id"
    )
    examples = corpus.map_chunks(
        sample,
        featurise,
        "doc_id bigint, target double, slots array<int>, values array<float>",
    )
    train_table = examples.dropna(subset="target").toArrow().sort_by("doc_id")
    targets = train_table["target"].to_numpy()
    row_indices = (
        train_table["slots"].combine_chunks().value_parent_indices().to_numpy()
    )
    feature_indices = (
        train_table["slots"].combine_chunks().flatten().to_numpy().astype(np.int64)
    )
    values = train_table["values"].combine_chunks().flatten().to_numpy()

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        errors = (
            _predict_probabilities(
                weights, row_indices, feature_indices, values, len(targets)
            )
            - targets
        )
        loss_gradient = np.append(
            np.bincount(feature_indices, errors[row_indices] * values, n_features),
            errors.sum(),
        )
        return (loss_gradient + l2_penalty * weights) / max(len(targets), 1)

    return minimise(compute_gradient, n_features + 1, steps=80, rate=0.5)


def score_documents(
    docs: DataFrame,
    label_model: LabelModel,
    weights: np.ndarray,
    min_score: float = 0.5,
) -> DataFrame:
    """Return each document's heuristic ``weak_label`` and model ``score``, both from 0 to 1, and a ``kept`` flag.

    The ``corpus`` conventions apply: a null or empty text scores 0 and is not kept. ``min_score`` is inclusive.
    """

    def score_batch(batch: pa.RecordBatch) -> corpus.Columns:
        words = Words(batch["text"])
        probs = _predict_probabilities(
            weights, *_extract_features(words, len(weights) - 1), batch.num_rows
        )
        return {
            "doc_id": batch["doc_id"],
            "weak_label": label_model.posterior(
                _compute_votes(words, label_model.labellers)
            )
            * (words.counts > 0),
            "score": probs * (words.counts > 0),
            "kept": (probs >= min_score) & (words.counts > 0),
        }

    schema = "doc_id bigint, weak_label double, score double, kept boolean"
    return corpus.map_chunks(corpus.prepare_texts(docs), score_batch, schema)


def _compute_votes(words: Words, labellers: Sequence[Labeller]) -> np.ndarray:
    metrics = compute_text_metrics(words)
    return np.column_stack(
        [labeller.vote(metrics[labeller.measure]) for labeller in labellers]
    )


def _extract_features(
    words: Words, n_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse unit vectors in COO format: the square root of each word's and word shape's relative frequency.

    A shape encodes the classes of a word's first and last characters, and whether it repeats the previous word.
    """
    boundary_classes = (
        words.kinds[words.starts] * len(CharClass) + words.kinds[words.ends - 1]
    )
    shapes = arrays.mix64(
        2 * boundary_classes + arrays.mark_run_starts(words.owners, words.hashes)
    )
    row_indices, feature_indices, counts = _count_hashed_features(
        np.tile(words.owners, 2), np.concatenate([words.hashes, shapes]), n_features
    )
    return (
        row_indices,
        feature_indices,
        np.sqrt(counts / (2 * words.counts[row_indices])),
    )


def _count_hashed_features(
    row_indices: np.ndarray, hashes: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    flat_indices, counts = np.unique(
        row_indices * n_features + (hashes % np.uint64(n_features)).view(np.int64),
        return_counts=True,
    )
    return *np.divmod(flat_indices, n_features), counts


def _predict_probabilities(
    weights: np.ndarray,
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    values: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    return sigmoid(
        np.bincount(row_indices, weights[feature_indices] * values, n_rows)
        + weights[-1]
    )
