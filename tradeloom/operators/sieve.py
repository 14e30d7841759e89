"""Match rows against a key set that is too large to broadcast, without shuffling the rows.

The keys are approximated by a split-block Bloom filter (Putze, Sanders and Singler, 2007) that uses only built-in
Spark functions. Each row of the filter is one block, and a key sets one bit in each lane of its block.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from tradeloom.folders import ScratchFolder
from tradeloom.operators.joins import fits_broadcast, max_broadcast_rows
from tradeloom.workspace import materialize

_LANES = 8
_BIT_INDEX_WIDTH = 6

# Gives a false positive rate of about 0.1%.
_KEYS_PER_BLOCK = 32


def sift(
    df: DataFrame, keys: DataFrame, scratch: ScratchFolder | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches using a Bloom filter on the columns of ``keys``.

    Neither output is shuffled. The filter is capped at the broadcast limit, so more keys only add false positives.
    It is materialized once if ``scratch`` is given; otherwise it is rebuilt each time an output is read.
    """
    num_blocks = max(
        min(
            keys.count() // _KEYS_PER_BLOCK,
            max_broadcast_rows(keys.sparkSession, 8 * _LANES),
        ),
        1,
    )
    cast_keys = (f"try_cast(sifted.`{name}` AS {dtype})" for name, dtype in keys.dtypes)
    key_hash = f"xxhash64({', '.join(cast_keys)})"
    block_index = f"pmod({key_hash}, {num_blocks})"
    lane_hashes = (
        f"shiftright(xxhash64({key_hash}), {lane * _BIT_INDEX_WIDTH})"
        for lane in range(_LANES)
    )
    bit_indexes = {
        f"lane_{lane}": f"int({bits} & {2**_BIT_INDEX_WIDTH - 1})"
        for lane, bits in enumerate(lane_hashes)
    }

    lanes = (
        expr(f"bit_or(shiftleft(1L, {bit_index})) AS {lane}")
        for lane, bit_index in bit_indexes.items()
    )
    bloom = _maybe_materialize(
        keys.alias("sifted").groupBy(expr(block_index).alias("block")).agg(*lanes),
        scratch,
    )

    bit_checks = (
        f"getbit(sieve.{lane}, {bit_index}) = 1"
        for lane, bit_index in bit_indexes.items()
    )
    might_contain = expr(" AND ".join([f"sieve.block = {block_index}", *bit_checks]))
    df = df.alias("sifted")
    bloom = broadcast(bloom.alias("sieve"))
    return df.join(bloom, might_contain, "left_semi"), df.join(
        bloom, might_contain, "left_anti"
    )


def split_by_keys(
    df: DataFrame, keys: DataFrame, scratch: ScratchFolder | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into matched and unmatched rows by an exact, null-safe comparison on the columns of ``keys``.

    Small key sets are broadcast. Large ones use a Bloom filter, and only keys are shuffled to find its false
    positives. Full rows are shuffled only if the filter is saturated. Both inputs are read more than once.
    """
    if fits_broadcast(keys):
        return _split_by_join(df, broadcast(keys))
    candidates, non_candidates = sift(df, keys, scratch)
    key_columns = keys.columns
    tagged_keys = keys.withColumn("_named", lit(True)).union(
        candidates.select(*key_columns, lit(False))
    )
    membership = tagged_keys.groupBy(*key_columns).agg(F.max("_named").alias("_named"))
    false_positives = _maybe_materialize(
        membership.where("NOT _named").select(*key_columns), scratch
    )
    if fits_broadcast(false_positives):
        unmatched, matched = _split_by_join(candidates, broadcast(false_positives))
    elif 2 * false_positives.count() < keys.count():
        unmatched, matched = split_by_keys(candidates, false_positives, scratch)
    else:
        unmatched, matched = _split_by_join(candidates, false_positives)
    return matched, non_candidates.union(unmatched)


def join_null_safe(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Perform a null-safe semi or anti join on all columns of ``right``."""
    conditions = [expr(f"stored.`{name}` <=> other.`{name}`") for name in right.columns]
    return left.alias("stored").join(right.alias("other"), conditions, how)


def _split_by_join(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    return join_null_safe(df, keys, "left_semi"), join_null_safe(df, keys, "left_anti")


def _maybe_materialize(df: DataFrame, scratch: ScratchFolder | None) -> DataFrame:
    return materialize(df, scratch) if scratch else df
