"""Tests for URL filtering. All URLs are synthetic."""

from collections import Counter, defaultdict
from math import log

import pytest

from tests.compare import sorted_rows
from tests.llm.corpora import generate_words, with_conflicting_columns
from tradeloom.llm.queries import URL_RULES
from tradeloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    filter_urls,
    fit_url_model,
    match_rules,
    build_seed_examples,
)

PAGES_SCHEMA = "page_id bigint, url string"
EXAMPLES_SCHEMA = "url string, accepted boolean"


def make_good_url(seed):
    return "https://{}.example/articles/{}/{}".format(*generate_words(3, seed))


def make_spam_url(seed):
    spam_keyword = ("casino-win", "free-bets", "cheap-pills")[seed % 3]
    return f"http://{spam_keyword}{seed % 97}.example/click?aff={seed}"


def log_likelihood(url, training_urls, order):
    def get_transitions(text):
        padded = "\x02" * order + text + "\x03"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    transition_counts = defaultdict(Counter)
    for context, char in (
        transition for text in training_urls for transition in get_transitions(text)
    ):
        for start in range(order + 1):
            transition_counts[context[start:]][char] += 1
    total = 0
    for context, char in get_transitions(url):
        probability = 1 / 256
        for counts in filter(
            None, (transition_counts[context[start:]] for start in range(order, -1, -1))
        ):
            probability = (counts[char] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        total += log(probability)
    return total


GOOD = {make_good_url(seed) for seed in range(200)}
SPAM = {make_spam_url(seed) for seed in range(60)}


@pytest.fixture(scope="module")
def model(spark):
    examples = [(url, url in GOOD) for url in GOOD | SPAM] * 2 + [
        (None, True),
        ("http://x.example/", None),
    ]
    return fit_url_model(
        with_conflicting_columns(spark.createDataFrame(examples, EXAMPLES_SCHEMA))
    )


def test_parses_host_and_path_and_matches_rules(spark):
    cases = {
        "https://WWW.Example.NET/en/a?b#c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "http://example.net?q=/en/": ("example.net", "", None, None),
        "http://example.net:80/": ("example.net:80", "/", None, None),
        "ftp://org/fr/#://x": ("org", "/fr/", "org/fr/", ALLOW),
        "://É.planet/\n": ("É.planet", "/\n", None, None),
        "example.com/de/": ("", "", None, None),
        None: ("", "", None, None),
    }
    matched = match_rules(
        spark.createDataFrame(list(enumerate(cases)), PAGES_SCHEMA), URL_RULES
    )
    assert {row.url: row[2:] for row in matched.collect()} == cases


def test_first_rule_takes_precedence_when_lengths_tie(spark):
    pages = spark.createDataFrame([(1, "http://a.example/b/c")], PAGES_SCHEMA)
    rules = [Rule(BLOCK, "example", "/b/"), Rule(ALLOW, "a.example", "/")]
    assert [
        match_rules(pages, ruleset).first().verdict
        for ruleset in (rules, rules[::-1], [])
    ] == [BLOCK, ALLOW, None]


def test_scores_match_reference_markov_model(spark, model):
    urls = [
        make_good_url(500),
        make_spam_url(500),
        "http://語😀.example/\n",
        "https://a.example/" + "ab/" * 3000,
    ]
    expected = [
        (log_likelihood(url, GOOD, 4) - log_likelihood(url, SPAM, 4)) / (len(url) + 1)
        for url in urls
    ]
    classified = filter_urls(
        spark.createDataFrame(list(enumerate(urls)), PAGES_SCHEMA), [], model
    )
    assert [
        score for _, score in sorted_rows(classified, "page_id", "score")
    ] == pytest.approx(expected, abs=1e-5)


def test_classifies_unseen_and_edge_case_rows_and_rules_override_model(spark, model):
    cases = [(seed, make_good_url(seed), ALLOW) for seed in range(300, 350)]
    cases += [(seed, make_spam_url(seed), BLOCK) for seed in range(350, 400)]
    cases += [
        (1, None, BLOCK),
        (2, "", BLOCK),
        (None, make_good_url(1), ALLOW),
        *[(3, make_spam_url(1), BLOCK)] * 2,
    ]
    cases += [
        (4, "http://free-bets.example/click?aff=1", ALLOW),
        (5, "https://bade.example/articles/private", BLOCK),
    ]
    rules = [
        Rule(ALLOW, "free-bets.example", "/"),
        Rule(BLOCK, "example", "/articles/private"),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame([case[:2] for case in cases], PAGES_SCHEMA)
    )
    actual = sorted_rows(filter_urls(pages, rules, model), "page_id", "verdict")
    assert Counter(actual) == Counter(
        (page_id, verdict) for page_id, _, verdict in cases
    )


def test_seed_examples(spark):
    urls = [
        "http://casino.example.net/en/",
        "http://roads.example/",
        "http://a.net/",
        None,
    ]
    examples = build_seed_examples(
        spark.createDataFrame(list(enumerate(urls)), PAGES_SCHEMA), URL_RULES
    )
    assert sorted_rows(examples) == [(urls[0], False), (urls[1], True)]


@pytest.mark.parametrize(
    "urls", [[], [make_good_url(1), make_good_url(2)]], ids=["empty table", "no spam"]
)
def test_model_with_missing_class_allows_all_urls(spark, urls):
    pages = spark.createDataFrame(list(enumerate(urls)), PAGES_SCHEMA)
    classified = filter_urls(pages, [], fit_url_model(build_seed_examples(pages, [])))
    assert sorted_rows(classified, "verdict", "accept_chance") == [(ALLOW, 0.5)] * len(
        urls
    )
