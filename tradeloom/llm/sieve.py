"""A Bloom filter of document ids.

Pre-filters a join with an id table that is too large to broadcast, so that only the documents that may match have to
be shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tradeloom.operators import sieve


def split_by_bloom_filter(
    docs: DataFrame, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents by ``doc_id`` into possible matches and definite non-matches of a materialized lookup table.

    Neither output is shuffled. The filter never exceeds the broadcast limit: more ids only add false positives.
    """
    return sieve.sift(docs, lookup_df.select(col("doc_id").cast("bigint")))
