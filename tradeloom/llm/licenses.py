"""License detection by n-gram matching and diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is hashed and joined to its positions in the templates. Hits from the same occurrence of
a template share a diagonal: the document position minus the template position. An inserted or deleted word shifts the
remaining hits to an adjacent diagonal, so nearby diagonals are merged into a candidate span, which is then verified by
its edit distance from the template. Only the hits are shuffled.
"""

import json
import re
import string
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    decode,
    explode,
    expr,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    inline,
    lag,
    least,
    levenshtein,
    lit,
    lpad,
    max_by,
    min_by,
    posexplode,
    posexplode_outer,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from tradeloom.llm import corpus
from tradeloom.llm.license_templates import BASE_PHRASES, NOTICES, Template
from tradeloom.llm.words import NOT_ALPHANUMERIC
from tradeloom.workspace import materialize

# Limits the size of the template broadcast, which takes about 100 bytes per word.
MAX_TEMPLATE_WORDS = 500_000

# Listing the characters individually lets Java use a lookup table, which is twice as fast as matching ranges.
_SEPARATORS = "[{}]+".format(
    "".join(f"\\x{ord(char):02x}" for char in NOT_ALPHANUMERIC)
)
_TO_LOWER = (string.ascii_uppercase, string.ascii_lowercase)


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[Template] = BASE_PHRASES,
    notices: Sequence[Template] = NOTICES,
    ngram_size: int = 3,
) -> DataFrame:
    """Return each document's ``n_words`` and a summary of its matches against the base ``phrases`` and ``notices``.

    ``n_base`` counts the phrase matches, and ``first_word`` and ``last_word`` are their minimum and maximum start
    positions, or null if there are none. ``base_labels`` (phrases only) and ``labels`` (all matches) are distinct,
    sorted and comma-separated. ``score`` is the best match score, or 0. The ``corpus`` input rules apply: null or empty
    text has no words and no labels.
    """
    word_counts, spans = _scan(
        corpus.prepare_texts(docs), [*phrases, *notices], ngram_size
    )
    is_base = col("template") < len(phrases)
    stats = spans.groupBy("doc_id").agg(
        count_if(is_base).alias("n_base"),
        F.min(when(is_base, col("start"))).alias("first_word"),
        F.max(when(is_base, col("start"))).alias("last_word"),
        array_join(array_sort(collect_set(when(is_base, col("label")))), ",").alias(
            "base_labels"
        ),
        array_join(array_sort(collect_set("label")), ",").alias("labels"),
        F.max("score").alias("score"),
    )
    return word_counts.join(stats, "doc_id", "left").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    )


def find_license_spans(
    docs: DataFrame, templates: Sequence[Template], ngram_size: int = 3
) -> DataFrame:
    """Return one row per match with ``doc_id``, ``template`` index, ``label``, ``start``, ``end`` and ``score``.

    Positions are zero-based word offsets. A word is a sequence of ASCII alphanumeric or non-ASCII characters, with A-Z
    lowercased. A match must share ``ngram_size`` consecutive words with its template, or contain the whole template if
    that is shorter. The ``corpus`` input rules apply.
    """
    return _scan(corpus.prepare_texts(docs), templates, ngram_size)[1]


def _scan(
    texts: DataFrame, templates: Sequence[Template], ngram_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``n_words`` and the verified spans, using a single pass over all words."""
    lengths = [
        sum(map(bool, re.split(_SEPARATORS, template.text))) for template in templates
    ]
    if not lengths or not all(lengths) or sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"give templates with a word each, and at most {MAX_TEMPLATE_WORDS} words to one scan"
        )
    template_df = _build_template_df(texts.sparkSession, templates, ngram_size)
    widths = sorted({min(length, ngram_size) for length in lengths})
    lookup = _hash_ngrams(template_df, widths).where(
        "width = gram_words AND place + width <= n_words"
    )
    lookup = lookup.select(
        "gram", col("place").alias("template_place"), "template", "slack", "min_votes"
    )
    ngrams = _hash_ngrams(
        texts.select("doc_id", _tokenize("text").alias("words")), widths
    )
    # Keep each document's first position even if it has no hit, to preserve its word count.
    hits = ngrams.join(broadcast(lookup), "gram", "left").where(
        "template IS NOT NULL OR coalesce(place, 0) = 0"
    )
    diagonals = materialize(_count_diagonal_votes(hits))
    candidates = materialize(_merge_diagonals(diagonals.where("template IS NOT NULL")))
    return diagonals.select("doc_id", "n_words").distinct(), _verify_candidates(
        candidates, texts, template_df
    )


def _tokenize(text_col: str) -> Column:
    return array_remove(split(translate(text_col, *_TO_LOWER), _SEPARATORS), "")


def _build_template_df(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    """Tokenize the templates and add the match thresholds ``slack`` (maximum edit distance) and ``min_votes``."""
    schema = (
        "array<struct<label string, text string, min_score double, key_words string>>"
    )
    literal = from_json(
        lit(json.dumps([asdict(template) for template in templates])), schema
    )
    exploded = spark.range(1, numPartitions=1).select(
        posexplode(literal).alias("template", "given")
    )
    tokenized = exploded.select(
        "template",
        "given.label",
        "given.min_score",
        _tokenize("given.text").alias("words"),
        _tokenize("given.key_words").alias("key_words"),
    )
    length = size("words")
    width = least(length, lit(ngram_size))
    slack = floor(length / col("min_score") - length + 1e-9).cast("int")
    return tokenized.withColumns(
        {
            "gram_words": width,
            "slack": slack,
            "min_votes": greatest(length + 1 - (slack + 1) * width, lit(1)),
        }
    )


def _hash_ngrams(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one row per ``width`` and position (``place``), with the n-gram's hash as ``gram``.

    An n-gram truncated by the end of the text never matches a complete one. Text without words has one null position.
    """
    exploded = df.select("*", posexplode_outer("words").alias("place", "word"))
    next_words = [
        get("words", col("place") + offset) for offset in range(1, max(widths))
    ]
    hashes = {
        width: xxhash64(lit(width), "word", *next_words[: width - 1])
        for width in widths
    }
    ngram_hash = coalesce(
        *(when(col("width") == width, hash_col) for width, hash_col in hashes.items())
    )
    ngrams = exploded.withColumn("width", explode(lit(widths)))
    return ngrams.withColumns(
        {"gram": ngram_hash, "n_words": size("words").cast("bigint")}
    ).drop("words", "word")


def _count_diagonal_votes(hits: DataFrame) -> DataFrame:
    diagonal = (col("place") - col("template_place")).alias("diagonal")
    return hits.groupBy(
        "doc_id", "n_words", "template", "slack", "min_votes", diagonal
    ).agg(
        count("*").alias("votes"),
        F.min("place").alias("first_hit"),
        F.max("place").alias("last_hit"),
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge diagonals at most ``slack`` apart into candidate spans, keeping those with at least ``min_votes``."""
    window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(window) > col("slack")
    bands = diagonals.withColumn("is_apart", is_new_band).withColumn(
        "band", count_if("is_apart").over(window)
    )
    merged = bands.groupBy("doc_id", "template", "slack", "min_votes", "band").agg(
        F.sum("votes").alias("votes"),
        min_by("diagonal", struct("first_hit", -col("diagonal"))).alias(
            "first_diagonal"
        ),
        max_by("diagonal", struct("last_hit", -col("diagonal"))).alias("last_diagonal"),
        max_by("diagonal", struct("votes", -col("diagonal"))).alias("best_diagonal"),
    )
    return merged.where("votes >= min_votes").drop("slack", "min_votes", "votes")


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, template_df: DataFrame
) -> DataFrame:
    """Score each candidate by edit distance, trying both its first-to-last diagonal span and its best diagonal."""

    def to_span(first_diagonal: str, last_diagonal: str) -> Column:
        start = greatest(first_diagonal, lit(0))
        length = greatest(col(last_diagonal) + size("words") - start, lit(0))
        return struct("template", "band", start.alias("start"), length.alias("length"))

    bounds = array_distinct(
        array(
            to_span("first_diagonal", "last_diagonal"),
            to_span("best_diagonal", "best_diagonal"),
        )
    )
    doc_bounds = candidates.join(broadcast(template_df), "template").groupBy("doc_id")
    doc_bounds = doc_bounds.agg(flatten(collect_list(bounds)).alias("trials"))
    tokenized = (
        corpus.only(texts, candidates)
        .join(doc_bounds, "doc_id")
        .withColumn("text_words", _tokenize("text"))
    )
    spans = tokenized.select("doc_id", "text_words", inline("trials"))
    spans = spans.withColumn("span", expr("slice(text_words, start + 1, length)")).drop(
        "text_words"
    )

    max_len = greatest(size("span"), size("words"))
    score = (
        max_len
        - levenshtein(
            _encode_words_as_chars(col("span")), _encode_words_as_chars(col("words"))
        )
    ) / max_len
    start = col("start").cast("bigint")
    scored = struct(
        score.alias("score"), start.alias("start"), (start + size("span")).alias("end")
    )
    with_keywords = spans.join(broadcast(template_df), "template").where(
        "size(array_except(key_words, span)) = 0"
    )
    best = with_keywords.groupBy(
        "doc_id", "template", "band", "label", "min_score"
    ).agg(F.max(scored).alias("best"))
    return best.where("best.score >= min_score").select(
        "doc_id", "template", "label", "best.*"
    )


def _encode_words_as_chars(words: Column) -> Column:
    """Encode each word as one character so that ``levenshtein`` computes a word-level edit distance.

    All words missing from the template map to the same character.
    """

    def to_code_point(word: Column) -> Column:
        return lpad(F.hex(0x10000 + array_position("words", word)), 8, "0")

    return decode(unhex(array_join(transform(words, to_code_point), "")), "UTF-32")
