"""Tests for URL rules and character n-gram models. All URLs are fictitious."""

import re
from collections import Counter, defaultdict
from math import log
from statistics import mean

import pytest

from guildhall.llm import markov, queries
from guildhall.llm.url_filter import Rule, classify_urls
from tests.llm.corpus import (
    collect_sorted,
    get_query_plan,
    make_text,
    table,
    with_conflicting_columns,
)


def make_pages(spark, urls):
    return table(spark, "page_id long, url string", list(enumerate(urls)))


def mean_log_likelihood(examples, string, order):
    """Return the mean per-character log-likelihood with interpolated Witten-Bell smoothing."""

    def iter_ngrams(text):
        padded = markov.BEGIN * order + text + markov.END
        for i in range(order, len(padded)):
            yield [padded[i - length : i] for length in range(order + 1)], padded[i]

    counts_by_context = defaultdict(Counter)
    for contexts, character in (
        ngram for example in examples for ngram in iter_ngrams(example)
    ):
        for context in contexts:
            counts_by_context[context][character] += 1
    log_probs = []
    for contexts, character in iter_ngrams(string):
        prob = 1 / markov.NUM_CODE_POINTS
        for counts in filter(None, map(counts_by_context.get, contexts)):
            prob = (counts[character] + len(counts) * prob) / (
                counts.total() + len(counts)
            )
        log_probs.append(log(prob))
    return mean(log_probs)


def test_log_ratios_match_reference_for_broadcast_and_non_broadcast_ngrams(
    spark, capsys
):
    allowed = ["abab", "abc", "é😀a", ""]
    blocked = ["bca", "cc\nc", "😀😀"]
    strings = [*allowed, *blocked, "abca", "zz", "a😀😀b", "ab" * 20_000]
    training_df = table(
        spark,
        "string string, rejected boolean",
        [(s, s in blocked) for s in allowed + blocked],
    )
    input_df = table(spark, "row long, string string", list(enumerate(strings)))
    ratios_df = markov.compute_log_likelihood_ratios(
        training_df, input_df, order=2, common=5
    )
    expected = [
        mean_log_likelihood(blocked, s, 2) - mean_log_likelihood(allowed, s, 2)
        for s in strings
    ]
    assert [row.log_ratio for row in collect_sorted(ratios_df, "row")] == pytest.approx(
        expected
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(ratios_df, capsys))


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.ORG/es/1?x=/": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
        ),
        "http://example.org/en/17#top": ("example.org", "/en/17", "example.org/en/1"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/"),
        "x://com/de/?u=y://a.org/": ("com", "/de/", "com/de/"),
        "http://É.com/fr/\n": ("É.com", "/fr/\n", "com/fr/"),
        "http://a.org?/": ("a.org", "", None),
        "http://a.org:80/": ("a.org:80", "/", None),
        "http://borg/": ("borg", "/", None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages = table(
        spark, "page_id long, url string", 2 * [*enumerate(expected), (None, None)]
    )
    pages = with_conflicting_columns(pages, "host", "path", "rule", "verdict", "string")
    rows = collect_sorted(classify_urls(pages, queries.URL_RULES), "page_id")
    assert rows[::2] == rows[1::2]
    assert [row[1:4] for row in rows[::2]] == [*expected.values(), ("", "", None)]
    verdicts_by_rule = {rule.name: {rule.verdict} for rule in queries.URL_RULES}
    verdicts_by_rule[None] = {"allow", "block"}
    assert all(row.verdict in verdicts_by_rule[row.rule] for row in rows)


def test_models_generalize_rules_to_unmatched_hosts(spark):
    def make_url(topic, tld, n):
        return f"https://{make_text(1, n)}-{topic}.{tld}/{topic}/{n}"

    matched_urls = [make_url("library", "test", n) for n in range(300)]
    matched_urls += [make_url("jackpot", "invalid", n) for n in range(300, 400)]
    unmatched_urls = [
        make_url(topic, "example", n)
        for topic in ("library", "jackpot")
        for n in range(500, 550)
    ]
    rules = [Rule("allow", "test", "/"), Rule("block", "invalid", "/")]
    rows = collect_sorted(
        classify_urls(make_pages(spark, unmatched_urls + matched_urls), rules),
        "page_id",
    )[: len(unmatched_urls)]
    assert {row.rule for row in rows} == {None}
    assert [row.verdict for row in rows] == 50 * ["allow"] + 50 * ["block"]


def test_models_use_query_string_and_fragment(spark):
    allowed, blocked = ["?topic=library", "#reading-room"], [
        "?topic=jackpot",
        "#free-spins",
    ]
    matched_urls = [f"https://a.test/{n}{allowed[n % 2]}" for n in range(200)]
    matched_urls += [f"https://b.test/{n}{blocked[n % 2]}" for n in range(200)]
    unmatched_urls = [
        f"{page}{suffix}"
        for page in ("https://c.test/7", "c.test/7")
        for suffix in allowed + blocked
    ]
    rules = [Rule("allow", "a.test", "/"), Rule("block", "b.test", "/")]
    rows = collect_sorted(
        classify_urls(make_pages(spark, unmatched_urls + matched_urls), rules),
        "page_id",
    )[: len(unmatched_urls)]
    assert [row[1:4] for row in rows] == 4 * [("c.test", "/7", None)] + 4 * [
        ("", "", None)
    ]
    assert [row.verdict for row in rows] == 2 * ["allow", "allow", "block", "block"]


@pytest.mark.parametrize("urls", [[], ["http://a.example/"]])
def test_allows_all_urls_without_training_examples(spark, urls):
    rows = classify_urls(make_pages(spark, urls), []).collect()
    assert [(row.verdict, row.block_probability) for row in rows] == len(urls) * [
        ("allow", None)
    ]
