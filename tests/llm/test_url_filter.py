"""Test exact Bloom filter cascade membership and longest-match URL classification."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from streetbook.llm.web.bloom_cascade import build_cascade
from streetbook.llm.web.url_filter import classify_urls
from tests.llm.corpora import collect_sorted, with_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan, create_df

RULES_SCHEMA = "host string, path string, verdict string"


def run_url_filter(spark, urls, rules, domains=()):
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id bigint, url string", enumerate(urls)), "host", "key"
    )
    blocklist_df = create_df(spark, "domain string", zip(domains))
    classified_df = classify_urls(
        pages_df, blocklist_df, create_df(spark, RULES_SCHEMA, rules)
    ).filter("key = 'mine'")
    return classified_df.drop("key")


def test_cascade_eliminates_false_positives_of_first_filter(spark):
    universe_df = spark.range(200_000).select(
        "id", F.col("id").cast("string").alias("key")
    )
    members_df = universe_df.filter("id % 97 = 0")
    cascade = build_cascade(members_df.union(members_df), universe_df)

    is_member = F.col("id") % 97 == 0
    assert len(cascade.filters) >= 3
    assert (
        universe_df.filter(
            cascade.filters[0].might_contain(F.col("key")) != is_member
        ).count()
        > 0
    )
    assert universe_df.filter(cascade.contains(F.col("key")) != is_member).count() == 0
    assert (
        sum(8 * len(bloom.words) for bloom in cascade.filters) < 5 * members_df.count()
    )
    with pytest.raises(ValueError, match="1000 bytes"):
        build_cascade(members_df, universe_df, max_bytes=1000)


def test_url_parsing_and_rule_precedence(spark):
    rules = [
        ("org", "/", "allow"),
        ("Example.org", "/es/", "block"),
        ("a.test", "/long", "allow"),
        ("bc.a.test", "/l", "block"),
        ("both.test", "/", "allow"),
        ("both.test", "/", "block"),
        ("spam.test", None, "block"),
        ("ne", "t/", "block"),
        ("net", "/", "maybe"),
        (None, "", "block"),
        ("", "", "block"),
    ]
    cases = {
        "X://W.Example.ORG/es/Ñ?a=/b#c": (
            "w.example.org",
            "/es/Ñ",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "x://É.net/a\nb://spam.test": ("É.net", "/a\nb://spam.test", None, "allow"),
        "http://bc.a.test/long": ("bc.a.test", "/long", "bc.a.test/l", "block"),
        "http://both.test/": ("both.test", "/", "both.test/", "block"),
        "://spam.test": ("spam.test", "", "spam.test", "block"),
        "://" + "a." * 50_000 + "org/": ("a." * 50_000 + "org", "/", "org/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = run_url_filter(spark, [*cases, *cases], rules * 2).drop(
        "page_id", "listed_domain"
    )
    assert_same_rows(
        classified_df, [(url, *expected) for url, expected in cases.items()] * 2
    )


def test_large_rule_set_matches_brute_force(spark):
    rng = random.Random(1)

    def generate_host_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abcdef", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xyz/", k=rng.randint(0, 4)))

    rules = {generate_host_path(): rng.choice(["allow", "block"]) for _ in range(400)}
    host_paths = [generate_host_path() for _ in range(3000)]
    urls = [f"https://{host}{path}" for host, path in host_paths]
    domains = [host for host, _ in host_paths[:60] if "." in host] + [None, ""]
    classified_df = run_url_filter(
        spark, urls, [(*rule, verdict) for rule, verdict in rules.items()], domains
    )

    for (host, path), row in zip(
        host_paths, collect_sorted(classified_df, "page_id"), strict=True
    ):
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        domain = max(
            (d for d in domains if f".{host}".endswith(f".{d}")), key=len, default=None
        )
        assert (row["rule"], row["listed_domain"]) == (
            longest_match and "".join(longest_match),
            domain,
        )
        assert row["verdict"] == rules.get(
            longest_match, "block" if domain else "allow"
        )
    assert not re.search("Join|Exchange|Python|Arrow", get_executed_plan(classified_df))


def test_handles_empty_rules_and_empty_pages(spark):
    assert run_url_filter(spark, [], [("org", "/", "block")], ["org"]).count() == 0
    assert_same_rows(
        run_url_filter(spark, ["a://b/"], []),
        [(0, "a://b/", "b", "/", None, None, "allow")],
    )
