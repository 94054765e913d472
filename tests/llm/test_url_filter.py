"""Tests for broadcast-trie and join-based URL rule matching against a brute-force reference."""

import itertools
import random

import pytest

from starcast.llm.url_filter import (
    MAX_TRIE_BYTES,
    RULE_SCHEMA,
    VERDICTS,
    RuleTrie,
    apply_url_rules,
)
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.corpus import create_df

HOSTS = [
    "test",
    "a.test",
    "b.a.test",
    "ba.test",
    "c.b.a.test",
    "a..test",
    "example",
    "test.",
]
PATHS = ["", "/", "/x", "/x/", "/xy", "/x/y", "/x/y/", "/x//y", "//", "/X/", "/a.test/"]


def brute_force_url_verdict(rules, host, path):
    matches = [
        (len(domain + prefix), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(matches, default=(0, "block", None))
    return f"http://{host.upper()}{path}?q=/x/#y", host, path, rule, verdict


@pytest.mark.parametrize("max_trie_bytes", [MAX_TRIE_BYTES, 0])
def test_applies_longest_matching_rule(spark, max_trie_bytes):
    rng = random.Random(4)
    host_paths = list(itertools.product(HOSTS, PATHS))
    rules = [
        (*host_path, rng.choice(VERDICTS))
        for host_path in rng.choices(host_paths, k=30)
    ]
    expected = [
        brute_force_url_verdict(rules, *host_path) for host_path in host_paths * 2
    ]
    expected += [(None, "", "", None, "block"), ("a.test/x/", "", "", None, "block")]
    pages_df = create_df(
        spark, [(row[0], "old") for row in expected], "url string, verdict string"
    )
    verdicts_df = apply_url_rules(
        pages_df,
        create_df(spark, rules, RULE_SCHEMA),
        default="block",
        max_trie_bytes=max_trie_bytes,
    )
    assert ("Join" in physical_plan(verdicts_df)) == (max_trie_bytes == 0)
    assert_same_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict").collect(), expected
    )


def test_block_takes_precedence_on_tie():
    trie = RuleTrie(
        [("a.test", "/", "allow"), ("test", "/x/", "block"), ("test", "/x/", "allow")]
    )
    assert trie.longest_match("a.test", "/x/1") == ("test/x/", "block")


def test_host_normalisation_and_edge_case_rules(spark):
    rules = [("A.test", None, "block"), (None, "/", "block"), ("b.test", "/", None)]
    pages_df = create_df(
        spark, [("http://me@a.test.:80",), ("http://b.test/",)], "url string"
    )
    verdicts_df = apply_url_rules(
        pages_df, create_df(spark, rules, RULE_SCHEMA), bare_hosts=True
    )
    assert verdicts_df.select("host", "verdict").collect() == [
        ("a.test", "block"),
        ("b.test", "allow"),
    ]
    assert (
        apply_url_rules(pages_df, create_df(spark, [], RULE_SCHEMA)).first().verdict
        == "allow"
    )
    with pytest.raises(Exception, match="verdict is one of"):
        apply_url_rules(
            pages_df, create_df(spark, [("a.test", "/", "deny")], RULE_SCHEMA)
        )
