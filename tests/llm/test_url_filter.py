"""Tests for URL rules, and for the character n-gram models against a Witten-Bell reference. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, col, lit, xxhash64

from docketry.llm.queries import URL_RULES, url_verdicts
from docketry.llm.queries_sql import URL_PARTS_AND_RULES
from docketry.llm.url_filter import ALLOW, BLOCK, Rule, apply_rules, classify_urls
from tests.llm.support import (
    assert_agrees_with_sql,
    collect_by_id,
    with_conflicting_columns,
)
from tests.support import bag, create_df

PAGE_SCHEMA = "page_id bigint, url string"


def fit_witten_bell(urls, order):
    def extract_ngrams(url):
        padded = "\x02" * order + url + "\x03"
        return [
            ([padded[pos - n : pos] for n in range(order + 1)], padded[pos])
            for pos in range(order, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    for url in urls:
        for contexts, character in extract_ngrams(url):
            for context in contexts:
                counts_by_context[context][character] += 1

    def mean_log_prob(url):
        total = 0.0
        for contexts, character in extract_ngrams(url):
            prob = 1 / 256
            for counts in filter(None, map(counts_by_context.get, contexts)):
                prob = (counts[character] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
            total += math.log(prob)
        return total / (len(url) + 1)

    return mean_log_prob


def test_rule_ties_prefer_longer_host_then_block(spark):
    urls = create_df(spark, "url string, rule int", [("http://a.com/xy", 7)])
    rules = [Rule(BLOCK, "com", "/xy"), Rule(ALLOW, "a.com", "/")]
    for order in (1, -1):
        assert bag(apply_rules(urls, rules[::order]), "rule", "ruled") == {
            ("a.com/", ALLOW): 1
        }
        assert bag(
            apply_rules(urls, [*rules, Rule(BLOCK, "a.com", "/")][::order]), "ruled"
        ) == {(BLOCK,): 1}


def test_url_parsing_and_rule_matching(spark):
    expected = {
        None: ("", "", None),
        "": ("", "", None),
        "example.com/en/x": ("", "", None),
        "http://example.com": ("example.com", "", None),
        "http://example.com?a=/en/": ("example.com", "", None),
        "HTTP://WWW.Example.COM/en/x#a/b": (
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
        ),
        "://a.example.com/en/\n?u=ftp://b.net/es/": (
            "a.example.com",
            "/en/\n",
            "example.com/en/",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None),
        "http://É😀.net/fr/": ("É😀.net", "/fr/", "net/fr/"),
        "http://net/es/" + "x" * 100_000: ("net", "/es/" + "x" * 100_000, "net/es/"),
    }
    pages = with_conflicting_columns(
        create_df(spark, PAGE_SCHEMA, [(None, url) for url in expected] * 2)
    ).withColumn("host", lit(0))
    actual = bag(classify_urls(pages, URL_RULES), "host", "path", "rule", "verdict")
    assert Counter(row[:3] for row in actual.elements()) == Counter(
        [*expected.values()] * 2
    )
    verdicts = {rule.name: [rule.verdict] for rule in URL_RULES} | {
        None: [ALLOW, BLOCK]
    }
    assert all(verdict in verdicts[rule] for _, _, rule, verdict in actual)


def test_models_generalize_rules_to_unmatched_hosts(spark):
    rng = random.Random(0)
    words = {
        ALLOW: ["news", "science", "library", "article"],
        BLOCK: ["casino", "jackpot", "xxx", "pills"],
    }

    def make_url(verdict, domain):
        return f"http://{rng.choice(words[verdict])}.{domain}/{rng.choice(words[verdict])}/{rng.randrange(999)}"

    matched = {
        make_url(verdict, f"{verdict[0]}.test"): verdict
        for verdict in words
        for _ in range(80)
    }
    unmatched = {
        make_url(verdict, "example"): verdict for verdict in words for _ in range(20)
    }
    pages = create_df(
        spark, "page_id string, url string", [(url, url) for url in matched | unmatched]
    )
    rows_by_url = collect_by_id(
        classify_urls(pages, [Rule(ALLOW, "a.test"), Rule(BLOCK, "b.test")], order=3)
    )
    assert {url: row.verdict for url, row in rows_by_url.items()} == matched | unmatched

    train_urls = [row.url for row in pages.filter(xxhash64("url") % 5 != 0).collect()]
    allow_model, block_model = (
        fit_witten_bell([url for url in train_urls if matched.get(url) == verdict], 3)
        for verdict in words
    )
    for url, row in rows_by_url.items():
        assert row.log_ratio == pytest.approx(
            block_model(url) - allow_model(url), abs=1e-7
        )


def test_unmatched_urls_are_allowed_without_examples_of_both_classes(spark):
    pages = create_df(
        spark, PAGE_SCHEMA, [(1, "http://a.test/"), (2, "http://b.test/")]
    )
    assert bag(classify_urls(pages, [Rule(BLOCK, "a.test")]), "page_id", "verdict") == {
        (1, BLOCK): 1,
        (2, ALLOW): 1,
    }


def test_empty_input_and_no_rules(spark):
    assert classify_urls(create_df(spark, PAGE_SCHEMA, []), []).isEmpty()


def test_sample_pages(spark, data_dir):
    result = url_verdicts(spark, data_dir)
    assert_agrees_with_sql(result, URL_PARTS_AND_RULES, data_dir)
    model_agrees = (col("block_chance") > 0.5) == (col("verdict") == BLOCK)
    assert (
        result.dropna(subset="rule").agg(avg(model_agrees.cast("int"))).first()[0] > 0.8
    )
