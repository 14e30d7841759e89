"""Exact substring deduplication across documents, using seed-and-extend matching.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) assigns every window of ``min_words`` an anchor: its n-gram of
``anchor_words`` with the minimum hash. Equal windows have equal anchors and adjacent windows usually share one, so
joining documents on anchors finds every repeat from a few rows per window length. Each later occurrence of an anchor
is a seed, which is extended in both directions against the first occurrence. Even a passage that appears in a third of
all documents therefore costs only one comparison per document.

Two later documents can match beyond what they share with the first. To keep the result exact, windows that no
extension covers are matched against each other by hash if their anchor is contested (occurs more than twice).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    floor,
    min_by,
    struct,
)

from tradeloom.llm import arrays, corpus
from tradeloom.llm.words import Words
from tradeloom.operators.joins import skew_join
from tradeloom.workspace import materialize, new_scratch_folder

# Sources are shuffled as excerpts around blocks of this many words, to avoid copying a long text in full to each match.
_BLOCK_WORDS = 128
_MATCH_COLUMNS = ["doc_id", "start", "length", "source_id", "source_start"]


@dataclass(frozen=True)
class WinnowingConfig:
    """Minimum repeat length and anchor length. Longer anchors match by chance less often, but are more numerous."""

    min_words: int = 50
    anchor_words: int = 16

    def __post_init__(self):
        if not 0 < self.anchor_words <= self.min_words:
            raise ValueError("an anchor must have between one word and min_words")

    @property
    def reach(self) -> int:
        """Maximum number of words that a window can extend on either side of its anchor."""
        return self.min_words - self.anchor_words


def find_repeats(
    docs: DataFrame, winnowing: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Find maximal repeats: ``length`` words at ``start`` in ``doc_id`` and at ``source_start`` in ``source_id``.

    The source always has the lower id. Repeats may overlap, and together cover exactly the ``min_words`` windows that
    occur in an earlier document. Words are split on ASCII whitespace and indexed from 0. The corpus input rules apply.
    """
    return _find_repeats(corpus.prepare_texts(docs), winnowing)


def remove_repeats(
    docs: DataFrame, winnowing: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Return each document's ``text`` with repeats removed, its original ``n_words``, and ``n_removed``.

    Words are removed with their trailing whitespace. Matching uses the original texts, and repeats within a single
    document are kept. The corpus input rules apply: a null or empty text has no words and is returned empty.
    """
    texts = corpus.prepare_texts(docs)
    spans = collect_list(struct("start", "length")).alias("spans")
    spans_by_doc = materialize(
        _merge_spans(_find_repeats(texts, winnowing), ["doc_id"])
        .groupBy("doc_id")
        .agg(spans)
    )
    schema = "doc_id bigint, text string, n_words bigint, n_removed bigint"
    return corpus.map_chunks(
        corpus.with_notes(texts, spans_by_doc), _remove_spans, schema
    )


def _find_repeats(texts: DataFrame, winnowing: WinnowingConfig) -> DataFrame:
    with new_scratch_folder(texts.sparkSession) as scratch:
        schema = "doc_id bigint, anchor bigint, place int, uses int"
        anchors = materialize(
            corpus.map_chunks(texts, partial(_extract_anchors, winnowing), schema),
            scratch,
        )
        seeds = materialize(_find_seeds(anchors), scratch)
        candidates = _with_excerpts(seeds, texts, winnowing)
        schema = "doc_id bigint, start bigint, length bigint, source_id bigint, source_start bigint, window bigint"
        results = materialize(
            corpus.map_chunks(candidates, partial(_extend_seeds, winnowing), schema),
            scratch,
        )
        extended = results.where("window IS NULL").select(_MATCH_COLUMNS)
        return materialize(
            _merge_matches(
                extended.unionByName(
                    _match_windows(results.where("window IS NOT NULL"))
                )
            )
        )


class _Anchors:
    """The window start positions for a batch of texts, and the positions (``places``) of their selected anchors."""

    def __init__(self, words: Words, winnowing: WinnowingConfig):
        positions = np.arange(len(words))
        hashes = arrays.rolling_hashes(
            words.hashes,
            positions,
            np.minimum(positions + winnowing.anchor_words, len(words)),
        )
        # Pack the position into the low bits, so the minimum key identifies the leftmost minimum hash.
        min_keys = (hashes.view(np.int64) >> 32 << 32) | positions
        span = 1
        while step := min(span, winnowing.reach + 1 - span):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            span = span + step
        self.windows = words.window_starts(winnowing.min_words)
        anchor_positions = min_keys[self.windows] & 0xFFFFFFFF
        is_new = arrays.mark_run_starts(anchor_positions)
        self.of_window = np.cumsum(is_new) - 1
        self.places = anchor_positions[is_new]
        self.hashes = hashes[self.places].view(np.int64)
        self.owners = words.owners[self.places]


def _extract_anchors(
    winnowing: WinnowingConfig, batch: pa.RecordBatch
) -> corpus.Columns:
    """Return each document's distinct anchors with their first position (``place``) and count (``uses``)."""
    words = Words(batch["text"])
    anchors = _Anchors(words, winnowing)
    _, first_idx, counts = np.unique(
        anchors.hashes + anchors.owners, return_index=True, return_counts=True
    )
    order = np.argsort(first_idx)
    first_idx, doc_idx = first_idx[order], anchors.owners[first_idx[order]]
    return {
        "doc_id": batch["doc_id"].take(doc_idx),
        "anchor": anchors.hashes[first_idx],
        "place": anchors.places[first_idx] - words.offsets[doc_idx],
        "uses": counts[order],
    }


def _find_seeds(anchors: DataFrame) -> DataFrame:
    """Pair each document that has a later occurrence of a shared anchor with that anchor's first occurrence."""
    anchor_stats = anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("source_id"),
        min_by("place", "doc_id").alias("source_place"),
        count("*").alias("holders"),
        (F.sum("uses") > 2).alias("is_contested"),
    )
    joined = skew_join(
        anchors.drop("place"), anchor_stats.where("holders > 1"), "anchor"
    )
    seeds = joined.where("doc_id > source_id OR uses > 1").drop("uses", "holders")
    return seeds.withColumn("block", floor(col("source_place") / _BLOCK_WORDS))


def _with_excerpts(
    seeds: DataFrame, texts: DataFrame, winnowing: WinnowingConfig
) -> DataFrame:
    """Return the documents that have seeds, with their text and source ``excerpts``, each listing its seeds."""
    source_blocks = seeds.groupBy(col("source_id").alias("doc_id")).agg(
        collect_set("block").alias("blocks")
    )
    sources = corpus.only(texts, source_blocks).join(source_blocks, "doc_id")
    excerpts = corpus.map_chunks(
        sources,
        partial(_extract_excerpts, winnowing),
        "source_id bigint, block bigint, text string",
    )
    seed = struct("anchor", "source_place", "is_contested")
    by_block = seeds.groupBy("doc_id", "source_id", "block").agg(
        collect_list(seed).alias("seeds")
    )
    by_doc = skew_join(by_block, excerpts, ["source_id", "block"]).groupBy("doc_id")
    by_doc = by_doc.agg(
        collect_list(struct("source_id", "block", "text", "seeds")).alias("excerpts")
    )
    return corpus.only(texts, seeds.select("doc_id").distinct()).join(by_doc, "doc_id")


def _excerpt_starts(blocks: np.ndarray, winnowing: WinnowingConfig) -> np.ndarray:
    return np.maximum(blocks * _BLOCK_WORDS - winnowing.reach, 0)


def _extract_excerpts(
    winnowing: WinnowingConfig, batch: pa.RecordBatch
) -> corpus.Columns:
    """For each requested block, extract the text covering every window whose anchor can lie in that block."""
    words = Words(batch["text"])
    doc_idx = batch["blocks"].value_parent_indices().to_numpy()
    blocks = batch["blocks"].flatten().to_numpy()
    starts = words.offsets[doc_idx] + _excerpt_starts(blocks, winnowing)
    ends = words.offsets[doc_idx] + np.minimum(
        (blocks + 1) * _BLOCK_WORDS + winnowing.min_words, words.counts[doc_idx]
    )
    texts = [
        words.content[start:end].tobytes()
        for start, end in zip(words.starts[starts], words.ends[ends - 1])
    ]
    return {"source_id": batch["doc_id"].take(doc_idx), "block": blocks, "text": texts}


def _extend_seeds(winnowing: WinnowingConfig, batch: pa.RecordBatch) -> corpus.Columns:
    """Return seed extensions of at least ``min_words``, followed by each contested ``window`` they do not cover."""
    words = Words(batch["text"])
    anchors = _Anchors(words, winnowing)
    excerpts = batch["excerpts"].flatten()
    sources = Words(excerpts.field("text"))
    seeds = excerpts.field("seeds").flatten()
    seed_to_excerpt = excerpts.field("seeds").value_parent_indices().to_numpy()
    seed_keys = (
        seeds.field("anchor").to_numpy()
        + batch["excerpts"].value_parent_indices().to_numpy()[seed_to_excerpt]
    )
    order = np.argsort(seed_keys)
    anchor_ranks = arrays.find(seed_keys[order], anchors.hashes + anchors.owners)

    anchor_idx = np.flatnonzero(anchor_ranks >= 0)
    seed_idx = order[anchor_ranks[anchor_idx]]
    excerpt_idx = seed_to_excerpt[seed_idx]
    doc_idx = anchors.owners[anchor_idx]
    pos = anchors.places[anchor_idx]
    offset_in_source = seeds.field("source_place").to_numpy()[seed_idx]
    offset_in_excerpt = offset_in_source - _excerpt_starts(
        excerpts.field("block").to_numpy()[excerpt_idx], winnowing
    )
    source_pos = sources.offsets[excerpt_idx] + offset_in_excerpt
    max_left = np.minimum(pos - words.offsets[doc_idx], offset_in_excerpt)
    max_right = np.minimum(
        words.offsets[doc_idx + 1] - pos, sources.offsets[excerpt_idx + 1] - source_pos
    )
    n_left = _count_matching_words(
        words,
        pos - 1,
        sources,
        source_pos - 1,
        -1,
        np.minimum(max_left, winnowing.reach),
    )
    n_right = _count_matching_words(
        words, pos, sources, source_pos, 1, np.minimum(max_right, winnowing.min_words)
    )
    matches = pa.table(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": pos - n_left - words.offsets[doc_idx],
            "length": n_left + n_right,
            "source_id": excerpts.field("source_id").take(excerpt_idx),
            "source_start": offset_in_source - n_left,
        }
    )
    is_repeat = (n_left + n_right >= winnowing.min_words) & np.less(
        matches["source_id"], matches["doc_id"]
    )

    is_contested = np.zeros(len(anchors.places), bool)
    is_contested[anchor_idx] = seeds.field("is_contested").to_numpy(
        zero_copy_only=False
    )[seed_idx]
    last_windows = (pos + n_right)[is_repeat] - winnowing.min_words
    is_covered = arrays.spans_to_mask(
        (pos - n_left)[is_repeat], last_windows + 1, len(words)
    )
    uncovered = anchors.windows[
        is_contested[anchors.of_window] & ~is_covered[anchors.windows]
    ]
    windows = pa.table(
        {
            "doc_id": batch["doc_id"].take(words.owners[uncovered]),
            "start": uncovered - words.offsets[words.owners[uncovered]],
            "length": np.full(len(uncovered), winnowing.min_words),
            "window": words.window_hashes(uncovered, winnowing.min_words).view(
                np.int64
            ),
        }
    )
    combined = pa.concat_tables(
        [matches.filter(is_repeat), windows], promote_options="default"
    )
    return {name: combined[name].combine_chunks() for name in combined.column_names}


def _count_matching_words(
    words: Words,
    pos: np.ndarray,
    sources: Words,
    source_pos: np.ndarray,
    direction: int,
    limits: np.ndarray,
) -> np.ndarray:
    """Count consecutive matching words in ``direction`` from each pair of positions, up to that pair's limit."""
    lengths = np.zeros(len(pos), np.int64)
    active = np.arange(len(pos))
    for step in range(limits.max(initial=0)):
        active = active[limits[active] > step]
        offset = direction * step
        active = active[
            words.hashes[pos[active] + offset]
            == sources.hashes[source_pos[active] + offset]
        ]
        lengths[active] += 1
    return lengths


def _match_windows(windows: DataFrame) -> DataFrame:
    windows = windows.select("doc_id", "start", "length", "window")
    first_occurrence = F.min(
        struct(col("doc_id").alias("source_id"), col("start").alias("source_start"))
    )
    window_stats = windows.groupBy("window").agg(
        first_occurrence.alias("first"), F.max("doc_id").alias("last_id")
    )
    shared_windows = window_stats.where("first.source_id < last_id").select(
        "window", "first.*"
    )
    return (
        skew_join(windows, shared_windows, "window")
        .where("source_id < doc_id")
        .select(_MATCH_COLUMNS)
    )


def _merge_matches(matches: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping matches that have the same document pair and alignment offset."""
    with_shift = matches.withColumn("shift", col("source_start") - col("start"))
    merged = _merge_spans(with_shift, ["doc_id", "source_id", "shift"])
    return merged.withColumn("source_start", col("start") + col("shift")).select(
        _MATCH_COLUMNS
    )


def _merge_spans(df: DataFrame, keys: list[str]) -> DataFrame:
    """Merge adjacent or overlapping spans with the same keys, returning each result's ``start`` and ``length``."""
    spans = df.withColumn("end", col("start") + col("length"))
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    has_gap = col("start") > F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = spans.withColumn("is_apart", has_gap).withColumn(
        "repeat", count_if("is_apart").over(window_spec)
    )
    length = F.max("end") - F.min("start")
    return (
        numbered.groupBy(*keys, "repeat")
        .agg(F.min("start").alias("start"), length.alias("length"))
        .drop("repeat")
    )


def _remove_spans(batch: pa.RecordBatch) -> corpus.Columns:
    words = Words(batch["text"])
    spans = batch["spans"].flatten()
    starts = (
        words.offsets[batch["spans"].value_parent_indices().to_numpy()]
        + spans.field("start").to_numpy()
    )
    is_removed = arrays.spans_to_mask(
        starts, starts + spans.field("length").to_numpy(), len(words)
    )
    removed = np.flatnonzero(is_removed)
    trailing_newlines = words.text_borders[1:] - 1
    next_word_starts = np.append(words.starts, len(words.content))[removed + 1]
    sizes = (
        np.minimum(next_word_starts, trailing_newlines[words.owners[removed]])
        - words.starts[removed]
    )
    content = np.delete(
        words.content,
        np.append(
            arrays.concat_ranges(words.starts[removed], sizes), trailing_newlines
        ),
    )
    removed_bytes = arrays.sums(sizes, np.searchsorted(removed, words.offsets)) + 1
    return {
        "doc_id": batch["doc_id"],
        "text": arrays.to_binary_array(
            content,
            arrays.counts_to_offsets(np.diff(words.text_borders) - removed_bytes),
        ),
        "n_words": words.counts,
        "n_removed": arrays.sums(is_removed, words.offsets),
    }
