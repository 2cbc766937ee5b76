"""Tests for URL filtering against brute-force rule matching. All URLs are synthetic."""

import random
import re
from collections import Counter

from swipewatch.llm.queries import URL_RULES, page_verdicts
from swipewatch.llm.urls import apply_url_rules
from tests.llm.corpora import run_specification
from tests.support import assert_same_rows

RULE_SCHEMA = "host string, path string, verdict string"


def reference_verdict(url, rules):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (re.sub("[A-Z]", lambda match: match[0].lower(), parts[1]), parts[2])
        if parts
        else ("", "")
    )
    matching_rules = [
        (
            len(domain + prefix),
            verdict == "block",
            len(domain),
            domain + prefix,
            verdict,
        )
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *(max(matching_rules)[3:] if matching_rules else (None, "allow"))


def assert_matches_reference(spark, urls, rules, input_rules=None, **options):
    pages = spark.createDataFrame(
        [(url, 1, 2) for url in urls], "url string, prefix int, Verdict int"
    )
    result = apply_url_rules(
        pages, spark.createDataFrame(input_rules or rules, RULE_SCHEMA), **options
    )
    assert result.columns == ["url", "prefix", "host", "path", "rule", "verdict"]
    assert Counter(map(tuple, result.collect())) == Counter(
        (url, 1, *reference_verdict(url, rules)) for url in urls
    )


def test_matches_specification_on_sample(spark, sample):
    assert_same_rows(
        page_verdicts(spark, sample),
        run_specification("page_verdicts", sample, "pages"),
    )


def test_handles_edge_case_urls_and_rules(spark):
    suffixes = [
        "example.org",
        "EXAMPLE.org/es/",
        "example.org/ES/",
        "example.org/en/1?x#y",
        "badexample.org/es/",
        ".org/",
    ]
    suffixes += [
        "a.com?/de/",
        "a.com:80/de/",
        "É.com/de/x://b.org/",
        "",
        "x.net",
        "a." * 50_000 + "com/de/" + "b" * 10**5,
    ]
    urls = [
        None,
        "",
        "example.org/es/",
        *(f"https://{suffix}" for suffix in suffixes * 2),
    ]
    edge_case_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("org", "/", None),
        ("NET", None, "block"),
        URL_RULES[0],
    ]
    assert_matches_reference(
        spark, urls, [*URL_RULES, ("net", "", "block")], [*URL_RULES, *edge_case_rules]
    )


def test_handles_many_rules_with_prefix_collisions_and_host_skew(spark, as_if_huge):
    rng = random.Random(5)

    def generate_host_and_path():
        return ".".join(rng.choices("abc", k=rng.randint(1, 4))), "/" + "".join(
            rng.choices("xy/", k=rng.randint(0, 4))
        )

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    urls = ["http://" + "".join(generate_host_and_path()) for _ in range(400)] + [
        "http://a.b.c/x"
    ] * 200
    assert_matches_reference(spark, urls, rules, prefix_bytes=1)


def test_handles_empty_pages_or_rules(spark):
    assert_matches_reference(spark, [], URL_RULES)
    assert_matches_reference(spark, ["http://a.org/"], [])
