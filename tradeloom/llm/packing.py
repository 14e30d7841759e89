"""Pack documents into as few training sequences as possible, splitting only those longer than a sequence.

Only a histogram of piece lengths is collected to the driver. The packing plan built from it maps each piece's rank by
length to a position in a sequence. Pieces are ranked by a distributed sort of their keys and then joined to the plan.
"""

from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    struct,
    when,
)

from tradeloom.llm import arrays, corpus, tokens
from tradeloom.llm.packing_plan import Layout, plan_layouts
from tradeloom.operators.ordered import ordered_table
from tradeloom.workspace import materialize, new_scratch_folder

_RUN_COLUMNS = (
    "length",
    "first_rank",
    "pieces",
    "first_sequence",
    "copies",
    "first_offset",
)


def split_into_pieces(
    docs: DataFrame, encoder: tokens.Encoder, capacity: int = 2048
) -> DataFrame:
    """Tokenize each document and split it into pieces of ``capacity`` tokens. Only the last piece may be shorter.

    Returns ``doc_id``, a zero-based ``piece`` index, the ``start`` offset in the document, ``length``, and
    ``token_ids`` as little-endian unsigned 32-bit integers. The ``corpus`` input rules apply: null or empty text yields
    one piece containing the end-of-document token.
    """

    def tokenize_and_split(
        chunks: Iterator[pa.RecordBatch],
    ) -> Iterator[corpus.Columns]:
        for chunk in chunks:
            token_ids, offsets = encoder.encode(chunk["text"])
            counts = -(-np.diff(offsets) // capacity)
            doc_indices = arrays.counts_to_parent_indices(counts)
            piece_indices = arrays.concat_ranges(0, counts)
            piece_offsets = np.append(
                offsets[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            yield {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices,
                "start": piece_indices * capacity,
                "length": np.diff(piece_offsets),
                "token_ids": arrays.to_binary_array(token_ids, piece_offsets),
            }

    schema = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
    return corpus.map_partitions(
        corpus.prepare_texts(docs), tokenize_and_split, schema, tokens.PORTION_BYTES
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    groups: int = 384,
    small_share: float = 0.125,
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in that sequence, with no gaps between pieces.

    ``doc_id`` and ``piece`` must form a unique key, which also breaks ties in ``length``. Existing ``sequence_id`` and
    ``offset`` columns are replaced, and all others are preserved. Raises ``ValueError`` if a length is null or not
    between 1 and ``capacity``. See ``packing_plan.plan_layouts`` for the other parameters; rounding wastes about
    ``1 / groups`` of the capacity.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    runs = list(
        _assign_rank_runs(
            plan_layouts(histogram, capacity, groups, small_share), histogram
        )
    )
    columns = np.array(runs, np.int64).reshape(-1, len(_RUN_COLUMNS)).T
    plan = broadcast(spark.createDataFrame(pa.table(list(columns), _RUN_COLUMNS)))
    index_in_run = col("rank") - col("first_rank")
    with new_scratch_folder(spark) as scratch:
        sort_keys = ["length", "doc_id", "piece"]
        ranked = (
            ordered_table(pieces.select(*sort_keys), sort_keys, scratch)
            .with_row_number("rank")
            .result()
        )
        matched = ranked.join(plan, "length").where(
            (index_in_run >= 0) & (index_in_run < col("pieces"))
        )
        sequence_id = col("first_sequence") + expr("(rank - first_rank) div copies")
        offset = col("first_offset") + index_in_run % col("copies") * col("length")
        assignments = matched.select(
            "doc_id", "piece", sequence_id.alias("sequence_id"), offset.alias("offset")
        )
        return pieces.join(materialize(assignments), ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``doc_ids``, ``lengths`` and concatenated ``token_ids`` in order."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
        )
    )


def _assign_rank_runs(
    layouts: list[Layout], histogram: Mapping[int, int]
) -> Iterator[tuple[int, ...]]:
    """Yield a run of consecutive piece ranks for each entry in each layout. Ranks start at 1 and ascend by length."""
    lengths = sorted(histogram)
    next_rank = dict(
        zip(lengths, accumulate((histogram[length] for length in lengths), initial=1))
    )
    first_sequence = 0
    for layout in layouts:
        offset = 0
        for length, copies in layout.contents:
            yield length, next_rank[
                length
            ], layout.count * copies, first_sequence, copies, offset
            next_rank[length] += layout.count * copies
            offset += length * copies
        first_sequence += layout.count
