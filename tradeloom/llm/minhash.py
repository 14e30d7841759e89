"""Near-duplicate detection using one-permutation MinHash and locality-sensitive hashing (LSH).

Each shingle is hashed once and assigned to a bin by its hash. Each bin keeps its minimum hash, and empty bins are
filled by optimal densification (Shrivastava, 2017). Documents that match on a band of bins share a bucket. Each bucket
forms a star graph with an edge from its hub to every other member, and each edge is verified on the full shingle sets.

A star graph can miss two members that are similar to each other but not to the hub. If a bucket still spans several
components, a second pass uses the members that could match another component as hubs. No bucket is capped or skipped.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    max_by,
    pmod,
    shiftleft,
    struct,
    xxhash64,
)

from tradeloom.folders import ScratchFolder
from tradeloom.llm import arrays, corpus
from tradeloom.llm.words import Words
from tradeloom.operators.components import connected_components
from tradeloom.operators.joins import broadcast_if_small, skew_join
from tradeloom.workspace import materialize, new_scratch_folder

# Task and block sizes for partitioning the work. Neither affects results.
_LINKS_PER_TASK = 1_000_000
_BLOCK_SHINGLES = 50_000

_ROOTS_SCHEMA = "node bigint, root bigint"


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash settings. Documents match if the Jaccard similarity of their shingle sets is at least ``min_percent``.

    A pair with similarity s shares no bucket with probability ``(1 - s ** band_bins) ** bands``. With the defaults,
    this false negative rate is 5 in a million at the threshold and much lower above it.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    band_bins: int = 4

    def is_met(
        self, intersection_size: Column | np.ndarray, total_size: Column | np.ndarray
    ) -> Column | np.ndarray:
        return 100 * intersection_size >= self.min_percent * (
            total_size - intersection_size
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Group near-duplicates and return each document's ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the lowest document ID in the connected component, and only that document is ``kept``. Text is
    split on ASCII whitespace, with A-Z lowercased. Text shorter than a shingle forms a single shingle. The ``corpus``
    input rules apply: null or empty text has no shingles, matches nothing and is ``kept``.
    """
    texts = corpus.prepare_texts(docs)
    schema = (
        "doc_id bigint, n_shingles bigint, fingerprint bigint, buckets array<bigint>"
    )
    with new_scratch_folder(docs.sparkSession) as scratch:
        sketches = materialize(
            corpus.map_chunks(texts, partial(_compute_sketches, config), schema),
            scratch,
        )
        star_edges = materialize(
            _build_star_edges(
                materialize(
                    _rank_bucket_members(sketches.where("n_shingles > 0")), scratch
                )
            ),
            scratch,
        )
        edges = materialize(star_edges.select("doc_id", "hub").distinct(), scratch)
        candidate_ids = edges.select(explode(array("doc_id", "hub")).alias("doc_id"))
        candidate_texts = materialize(corpus.only(texts, candidate_ids), scratch)
        roots = _find_connected_components(
            _verify_edges(edges, candidate_texts, config), scratch
        )
        merged_roots = _find_connected_components(
            _find_cross_component_edges(
                star_edges, roots, candidate_texts, config, scratch
            ),
            scratch,
        )
        grouped = _resolve_component_ids(
            _resolve_component_ids(
                sketches.withColumn("component_id", col("doc_id")), roots
            ),
            merged_roots,
        )
        is_canonical = col("doc_id") == col("component_id")
        return materialize(
            grouped.select(
                "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group, with all columns unchanged."""
    return corpus.without(
        corpus.deduplicate_by_id(docs),
        find_near_duplicate_groups(docs, config).where("NOT kept"),
    )


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and the offsets that delimit the texts."""
    words = Words(pc.ascii_lower(texts))
    widths = np.clip(words.counts, 1, shingle_words)
    counts = words.counts - widths + 1
    hashes = words.window_hashes(
        arrays.concat_ranges(words.offsets[:-1], counts), np.repeat(widths, counts)
    )
    offsets = arrays.counts_to_offsets(counts)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_distinct = arrays.mark_run_starts(
        arrays.counts_to_parent_indices(counts), hashes
    )
    return hashes[is_distinct], arrays.counts_to_offsets(
        arrays.sums(is_distinct, offsets)
    )


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return a MinHash signature of ``n_bins`` hashes for each set.

    The probability that two signatures match in a bin equals the Jaccard similarity of their sets.
    """
    set_ids = arrays.counts_to_parent_indices(np.diff(offsets))
    bins = ((shingles >> np.uint64(32)) * np.uint64(n_bins) >> np.uint64(32)).view(
        np.int64
    )
    is_min = arrays.mark_run_starts(set_ids, bins)
    signatures = np.zeros((len(offsets) - 1, n_bins), np.uint64)
    is_filled = np.zeros(signatures.shape, bool)
    (
        signatures[set_ids[is_min], bins[is_min]],
        is_filled[set_ids[is_min], bins[is_min]],
    ) = (shingles[is_min], True)
    rows, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    for probes in _probe_orders(n_bins):
        source_bins = probes[empty_bins]
        found = is_filled[rows, source_bins]
        signatures[rows[found], empty_bins[found]] = signatures[
            rows[found], source_bins[found]
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]
    return signatures


@cache
def _probe_orders(n_bins: int) -> np.ndarray:
    """Return the bins to probe, one row per attempt. Each bin has its own random probe order, shared by all sets."""
    return arrays.mix64(np.arange(n_bins**2)).reshape(n_bins, n_bins).argsort(axis=0)


def _compute_sketches(config: MinHashConfig, batch: pa.RecordBatch) -> corpus.Columns:
    shingles, offsets = compute_shingle_sets(batch["text"], config.shingle_words)
    bins = compute_signatures(
        shingles, offsets, config.bands * config.band_bins
    ).ravel()
    bands = np.arange(batch.num_rows * config.bands)
    buckets = arrays.rolling_hashes(
        bins, bands * config.band_bins, (bands + 1) * config.band_bins
    ).view(np.int64)
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": np.diff(offsets),
        "fingerprint": arrays.sums(shingles, offsets, np.uint64).view(np.int64),
        "buckets": arrays.to_list_array(
            buckets + bands % config.bands, np.arange(batch.num_rows + 1) * config.bands
        ),
    }


def _rank_bucket_members(sketches: DataFrame) -> DataFrame:
    """Rank the members of buckets with multiple documents. Identical shingle sets also share a dedicated bucket.

    ``rank`` is based on the total size of a document's shared buckets, which puts an original above its edited copies.
    """
    buckets = explode(array_append("buckets", col("fingerprint"))).alias("bucket")
    members = sketches.select("doc_id", "fingerprint", buckets)
    members = members.select(
        "bucket", "doc_id", (col("bucket") == col("fingerprint")).alias("is_copy")
    )
    bucket_sizes = (
        members.groupBy("bucket").agg(count("*").alias("members")).where("members > 1")
    )
    total_bucket_size = F.sum("members").over(Window.partitionBy("doc_id"))
    rank = shiftleft(total_bucket_size, 20) + pmod(F.hash("doc_id"), lit(2**20))
    return skew_join(members, bucket_sizes, "bucket").withColumn("rank", rank)


def _build_star_edges(ranked: DataFrame) -> DataFrame:
    """Connect each bucket's highest-ranked member, its ``hub``, to every other member."""
    hubs = ranked.groupBy("bucket").agg(max_by("doc_id", "rank").alias("hub"))
    return skew_join(ranked.drop("rank"), hubs, "bucket").where("doc_id != hub")


def _verify_edges(
    edges: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Keep the (``doc_id``, ``hub``) edges whose full shingle sets meet the similarity threshold.

    Texts are shuffled instead of shingle sets because they are smaller.
    """

    def verify_batch(batch: pa.RecordBatch) -> corpus.Columns:
        doc_shingles, doc_offsets = compute_shingle_sets(
            batch["text"], config.shingle_words
        )
        hub_shingles, hub_offsets = compute_shingle_sets(
            batch["hub_text"], config.shingle_words
        )
        pairs = zip(
            np.split(doc_shingles, doc_offsets[1:-1]),
            np.split(hub_shingles, hub_offsets[1:-1]),
        )
        n_common = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )
        is_match = config.is_met(n_common, np.diff(doc_offsets) + np.diff(hub_offsets))
        return {
            "doc_id": batch["doc_id"].filter(is_match),
            "hub": batch["hub"].filter(is_match),
        }

    text_pairs = skew_join(
        texts.join(broadcast_if_small(edges), "doc_id"),
        texts.toDF("hub", "hub_text"),
        "hub",
    )
    return corpus.map_chunks(text_pairs, verify_batch, "doc_id bigint, hub bigint")


def _find_connected_components(links: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Compute connected components, first contracting edges within each partition to reduce global iterations."""
    links = materialize(links.toDF("node", "root"), scratch)
    coalesced = links.coalesce(links.count() // _LINKS_PER_TASK + 1)
    return connected_components(
        corpus.map_partitions(coalesced, _contract_edges, _ROOTS_SCHEMA), scratch
    )


def _contract_edges(links: Iterable[corpus.Columns]) -> Iterator[corpus.Columns]:
    """Reduce each connected component to a star graph rooted at its lowest node ID."""
    pairs = [np.stack([chunk["node"], chunk["root"]]) for chunk in links]
    nodes, endpoints = np.unique(
        np.concatenate([np.empty((2, 0), np.int64), *pairs], axis=1),
        return_inverse=True,
    )
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    yield {"node": nodes, "root": nodes[roots]}


def _resolve_component_ids(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each ``component_id`` with its root, if it has one."""
    with_roots = skew_join(
        df, roots.toDF("component_id", "root"), "component_id", "left"
    )
    return with_roots.withColumn("component_id", coalesce("root", "component_id")).drop(
        "root"
    )


def _find_cross_component_edges(
    star_edges: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    config: MinHashConfig,
    scratch: ScratchFolder,
) -> DataFrame:
    """Find edges missed by the first pass between components that share a bucket.

    Exact duplicates are represented by their original. Members that share too few shingles with other components are
    pruned.
    """
    originals = star_edges.where("members > 2").join(
        star_edges.where("is_copy").select("doc_id"), "doc_id", "left_anti"
    )
    members = _resolve_component_ids(
        originals.select("bucket", "doc_id", col("doc_id").alias("component_id")), roots
    )
    members = _filter_cross_component_keys(members, "bucket").groupBy(
        "doc_id", "component_id"
    )
    members = materialize(members.agg(collect_list("bucket").alias("buckets")), scratch)
    shared = _find_shared_shingles(
        texts.join(broadcast_if_small(members.drop("buckets")), "doc_id"),
        config,
        scratch,
    )
    candidates = shared.where(config.is_met(col("weight"), col("size") + col("weight")))
    block_pairs = _build_block_pairs(
        materialize(members.join(candidates, "doc_id"), scratch), config, scratch
    )
    return corpus.map_partitions(
        block_pairs,
        lambda chunks: _contract_edges(_compare_block_pairs(chunks, config)),
        _ROOTS_SCHEMA,
    )


def _filter_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key occurs in more than one component."""
    key_stats = df.groupBy(key).agg(
        (F.min("component_id") != F.max("component_id")).alias("is_spread")
    )
    return skew_join(df, key_stats.where("is_spread").select(key), key, "left_semi")


def _find_shared_shingles(
    texts: DataFrame, config: MinHashConfig, scratch: ScratchFolder
) -> DataFrame:
    """Return each document's set ``size``, the ``shingles`` shared with other components, and their count (``weight``).

    Only these shingles can overlap with another component, so comparing them is equivalent to comparing the full sets.
    """

    def extract_shingles(batch: pa.RecordBatch) -> corpus.Columns:
        shingles, offsets = compute_shingle_sets(batch["text"], config.shingle_words)
        return {
            "doc_id": batch["doc_id"],
            "component_id": batch["component_id"],
            "size": np.diff(offsets),
            "shingles": arrays.to_list_array(shingles.view(np.int64), offsets),
        }

    schema = "doc_id bigint, component_id bigint, size bigint, shingles array<bigint>"
    shingle_sets = materialize(
        corpus.map_chunks(texts, extract_shingles, schema), scratch
    )
    shared = _filter_cross_component_keys(
        shingle_sets.withColumn("shingles", explode("shingles")), "shingles"
    )
    shingle_list = collect_list("shingles").alias("shingles")
    return shared.groupBy("doc_id", "size").agg(
        count("*").alias("weight"), shingle_list
    )


def _build_block_pairs(
    docs: DataFrame, config: MinHashConfig, scratch: ScratchFolder
) -> DataFrame:
    """Pair blocks of each bucket's ``members`` with blocks of its new ``hubs`` (members outside its largest component).

    Blocks are planned from sizes alone, so shingles are shuffled only to buckets that have such a hub.
    """
    members = docs.select(
        "doc_id", "component_id", "size", "weight", explode("buckets").alias("bucket")
    )
    groups = members.groupBy("bucket", "component_id").agg(
        F.sum("weight").alias("weight"), F.min("size").alias("size")
    )
    buckets = groups.groupBy("bucket").agg(
        max_by("component_id", struct("weight", "component_id")).alias("largest"),
        F.min("size").alias("least_size"),
        ceil(F.sum("weight") / _BLOCK_SHINGLES).alias("member_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / _BLOCK_SHINGLES).alias("hub_blocks"),
    )
    can_match = config.is_met(col("weight"), col("size") + col("least_size"))
    members = materialize(
        skew_join(members, buckets.where("hub_blocks > 0"), "bucket").where(can_match),
        scratch,
    )
    hubs = members.where("component_id != largest")
    candidates = skew_join(
        members, hubs.select("bucket").distinct(), "bucket", "left_semi"
    )

    def to_blocks(df: DataFrame, count_col: str, name: str) -> DataFrame:
        block = collect_list(struct("component_id", "size", "shingles")).alias(name)
        joined = df.join(docs.select("doc_id", "shingles"), "doc_id")
        return (
            joined.groupBy("bucket", pmod(xxhash64("doc_id"), count_col))
            .agg(block)
            .select("bucket", name)
        )

    return skew_join(
        to_blocks(candidates, "member_blocks", "members"),
        to_blocks(hubs, "hub_blocks", "hubs"),
        "bucket",
    )


def _compare_block_pairs(
    chunks: Iterator[pa.RecordBatch], config: MinHashConfig
) -> Iterator[corpus.Columns]:
    """Yield the contracted edges between matching hub and member components for each block pair."""
    for block_pair in (row for chunk in chunks for row in chunk.to_struct_array()):
        yield from _contract_edges(
            _find_block_edges(
                block_pair["hubs"].values, block_pair["members"].values, config
            )
        )


def _find_block_edges(
    hubs: pa.StructArray, members: pa.StructArray, config: MinHashConfig
) -> Iterator[corpus.Columns]:
    component_ids, sizes, shingle_sets = members.flatten()
    vocabulary, codes = np.unique(shingle_sets.flatten(), return_inverse=True)
    starts = arrays.counts_to_offsets(shingle_sets.value_lengths().to_numpy())[:-1]
    for hub in hubs:
        is_common = arrays.find(np.sort(hub["shingles"].values), vocabulary) >= 0
        n_common = np.add.reduceat(is_common[codes], starts, dtype=np.int64)
        matched_ids = np.unique(
            component_ids.filter(
                config.is_met(n_common, sizes.to_numpy() + hub["size"].as_py())
            )
        )
        yield {
            "node": matched_ids,
            "root": np.full(len(matched_ids), hub["component_id"].as_py()),
        }
