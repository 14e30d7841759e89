"""Rule-based URL filtering, with a character-level language model as the fallback for URLs that match no rule.

Two variable-order Markov models, one for accepted and one for rejected URLs, are smoothed by Witten-Bell interpolation.
A URL's score is its per-character log-likelihood ratio, calibrated to a probability on held-out examples. The models
are n-gram count tables and every step is a join or an aggregation, so no Python runs on executors.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    left,
    lit,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    right,
    split,
    struct,
    translate,
    var_pop,
    when,
    xxhash64,
)

from tradeloom.operators.joins import skew_join
from tradeloom.workspace import materialize, new_scratch_folder

ALLOW, BLOCK = "allow", "block"

# Words that mark a host as gambling, adult, pharmacy or advertising spam.
SPAM_WORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "betting",
    "casino",
    "gambling",
    "jackpot",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Rule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """N-gram ``counts`` for up to ``order`` + 1 characters, and a linear calibration from score to log-odds."""

    counts: DataFrame
    order: int
    slope: float
    intercept: float


def match_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row's ``page_id``, ``url``, ``host`` and ``path``, with the matching ``rule`` and its ``verdict``.

    The host follows the first ``://``, with ASCII letters lowercased. A URL that is null or has no ``://`` has an
    empty host and path. The longest matching rule takes precedence, with ties broken by list order. If no rule
    matches, ``rule`` and ``verdict`` are null.
    """
    url = coalesce(col("url"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed_urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    match_exprs = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    best_match = coalesce(
        *match_exprs, lit(None).cast("struct<rule string, verdict string>")
    )
    return parsed_urls.select(
        "*", best_match["rule"].alias("rule"), best_match["verdict"].alias("verdict")
    )


def build_seed_examples(
    pages: DataFrame, rules: Sequence[Rule], spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Build training examples from an unlabelled crawl: a URL is ``accepted`` unless its host has a spam word.

    Non-spam URLs blocked by a rule are merely out of scope, so they are excluded from both classes.
    """
    is_spam = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(spam_words)).cast("array<string>")
    )
    matched = match_rules(pages, rules).where(col("host") != "")
    return matched.where(is_spam | ~col("verdict").eqNullSafe(BLOCK)).select(
        "url", (~is_spam).alias("accepted")
    )


def fit_url_model(examples: DataFrame, order: int = 4, n_folds: int = 5) -> UrlModel:
    """Fit the model on the distinct (``url``, ``accepted``) pairs, ignoring rows where either is null.

    About one in ``n_folds`` URLs is held out for calibration. If the holdout set is missing a class, the raw score is
    used as the log-odds. If the full dataset is missing a class, the model predicts 0.5 for every URL.
    """
    labelled = examples.select("url", "accepted").dropna().distinct()
    labelled = labelled.withColumn("held_out", pmod(xxhash64("url"), lit(n_folds)) == 0)
    ngram_counts = (
        labelled.select("accepted", "held_out", _explode_ngrams(order))
        .groupBy("gram", "accepted", "held_out")
        .count()
    )
    with new_scratch_folder(examples.sparkSession) as scratch:
        ngram_counts = materialize(ngram_counts, scratch)
        held_out = labelled.where("held_out")
        train_counts = materialize(
            _count_all_ngram_orders(ngram_counts.where("NOT held_out"), order), scratch
        )
        slope, intercept = _calibrate(
            held_out.join(score_urls(held_out, train_counts, order), "url")
        )
        counts = materialize(_count_all_ngram_orders(ngram_counts, order))
    has_both_classes = all(counts.agg(F.sum("accepted"), F.sum("rejected")).first())
    return UrlModel(counts, order, slope if has_both_classes else 0.0, intercept)


def score_urls(urls: DataFrame, counts: DataFrame, order: int) -> DataFrame:
    """Return each distinct non-null ``url`` with its ``score``.

    The score is the mean per-character log-likelihood ratio of accepted to rejected, in nats.
    """
    distinct_urls = (
        urls.select("url").dropna().distinct().withColumn("key", xxhash64("url"))
    )
    ngrams = distinct_urls.select("key", _explode_ngrams(order))
    ratios = _compute_log_likelihood_ratios(
        ngrams.select("gram").distinct(), counts, order
    )
    scores = (
        skew_join(ngrams, ratios, "gram")
        .groupBy("key")
        .agg(avg("log_ratio").cast("double").alias("score"))
    )
    return distinct_urls.join(scores, "key").drop("key")


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, min_prob: float = 0.5
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``score`` and ``accept_chance``.

    A URL that matches no rule is allowed if its predicted probability is at least ``min_prob``. A URL without a host,
    such as a null or empty one, has a null probability and is blocked. Every row is classified, including those with
    null or duplicate ids; other input columns are ignored.
    """
    matched = match_rules(pages, rules)
    scores = score_urls(matched.where(col("host") != ""), model.counts, model.order)
    accept_prob = 1 / (1 + exp(-(model.slope * col("score") + model.intercept)))
    verdict = coalesce("verdict", when(accept_prob >= min_prob, ALLOW).otherwise(BLOCK))
    return skew_join(matched, scores, "url", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "score",
        accept_prob.alias("accept_chance"),
    )


def _explode_ngrams(order: int) -> Column:
    """Explode ``url`` into one n-gram per character and end marker, each with ``order`` preceding characters."""
    padded = concat(lit(_START * order), "url", lit(_END))
    return explode(
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."))
    ).alias("gram")


def _ngram_suffixes(order: int) -> Column:
    return array(*(right("gram", lit(length)) for length in range(1, order + 2)))


def _count_all_ngram_orders(max_order_counts: DataFrame, order: int) -> DataFrame:
    n_accepted = col("count") * col("accepted").cast("int")
    by_suffix = max_order_counts.withColumn(
        "gram", explode(_ngram_suffixes(order))
    ).groupBy("gram")
    return by_suffix.agg(
        F.sum(n_accepted).alias("accepted"),
        F.sum(col("count") - n_accepted).alias("rejected"),
    )


def _compute_log_likelihood_ratios(
    ngrams: DataFrame, counts: DataFrame, order: int
) -> DataFrame:
    """Compute the accepted-to-rejected log-likelihood ratio of each n-gram's last character given its context."""
    classes = ("accepted", "rejected")
    context = left("suffix", F.length("suffix") - 1).alias("context")
    counts = counts.withColumnRenamed("gram", "suffix")
    context_stats = counts.groupBy(context).agg(
        *(F.sum(label).alias(f"{label}_total") for label in classes),
        *(count_if(col(label) > 0).alias(f"{label}_kinds") for label in classes),
    )
    suffixes = ngrams.select(
        "gram", posexplode(_ngram_suffixes(order)).alias("depth", "suffix")
    ).select("*", context)
    suffix_stats = skew_join(
        skew_join(suffixes, counts, "suffix", "left"), context_stats, "context", "left"
    ).fillna(0)
    level = struct(
        "depth",
        *(f"{label}{stat}" for label in classes for stat in ("", "_total", "_kinds")),
    )
    levels = suffix_stats.groupBy("gram").agg(
        array_sort(collect_list(level)).alias("levels")
    )

    def estimate_prob(label: str) -> Column:
        def interpolate(backoff_prob: Column, level: Column) -> Column:
            total = level[f"{label}_total"]
            types = level[f"{label}_kinds"]
            return when(
                total > 0, (level[label] + types * backoff_prob) / (total + types)
            ).otherwise(backoff_prob)

        return aggregate("levels", lit(_UNSEEN_CHAR_PROBABILITY), interpolate)

    # Decimal addition is exact, so scores do not depend on aggregation order.
    return levels.select(
        "gram",
        F.log(estimate_prob("accepted") / estimate_prob("rejected"))
        .cast("decimal(8,5)")
        .alias("log_ratio"),
    )


def _calibrate(scored: DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept from score to acceptance log-odds, assuming Gaussian classes with equal variance."""
    moments = (
        scored.groupBy("accepted")
        .agg(count("*"), avg("score"), var_pop("score"))
        .collect()
    )
    if len(moments) < 2:
        return 1.0, 0.0
    (_, n_rejected, rejected_mean, rejected_var), (
        _,
        n_accepted,
        accepted_mean,
        accepted_var,
    ) = sorted(moments)
    pooled_var = (n_rejected * rejected_var + n_accepted * accepted_var) / (
        n_rejected + n_accepted
    )
    slope = (accepted_mean - rejected_mean) / max(pooled_var, _MIN_VARIANCE)
    return (
        slope,
        log(n_accepted / n_rejected) - slope * (accepted_mean + rejected_mean) / 2,
    )
