"""URL allowlist and blocklist filtering, using a trie of reversed host labels and path segments.

A rule matches its host and all subdomains when the rule's path is a prefix of the URL's path. The
longest matching rule (host plus path) applies; on a tie, block takes precedence over allow.
"""

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm import batches
from starcast.operators.joins import lookup_join
from starcast.operators.sizing import measure_size_bytes
from starcast.session import scratch_table

VERDICTS = ("allow", "block")
RULE_SCHEMA = "host string, path string, verdict string"

# Each Python worker holds a copy of the trie, which uses about ten times the rules' size in memory.
MAX_TRIE_BYTES = 16 * 2**20

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
USER_PORT_OR_DOT = r"^.*@|\.?(:[0-9]*)?$"

ROOT = 0
MATCH_TYPE = pa.struct({"rule": pa.string(), "verdict": pa.string()})


class RuleTrie:
    """URL rule trie with integer node ids. Edges are host labels or slash-terminated path segments."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self._children = {}
        self._rules = defaultdict(list)
        for host, path, verdict in rules:
            node = ROOT
            for edge in [*_reversed_host_labels(host), *_path_segments(path)]:
                node = self._children.setdefault((node, edge), len(self._children) + 1)
            self._rules[node].append((path, (len(host + path), verdict, host + path)))

    def _walk(self, node: int, edges: list[str]) -> Iterator[int]:
        for edge in edges:
            node = self._children.get((node, edge))
            if node is None:
                return
            yield node

    def longest_match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """Return the longest matching rule and its verdict, or (None, None) if no rule matches."""
        segments = _path_segments(path)
        candidates = (
            rule
            for host_node in self._walk(ROOT, _reversed_host_labels(host))
            for node in (host_node, *self._walk(host_node, segments))
            for prefix, rule in self._rules.get(node, ())
            if path.startswith(prefix)
        )
        _, verdict, rule = max(candidates, default=(0, None, None))
        return rule, verdict

    def longest_matches(self, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        """Apply `longest_match` to each host and path pair in a batch."""
        return pa.array(
            list(map(self.longest_match, hosts.to_pylist(), paths.to_pylist())),
            MATCH_TYPE,
        )


def _reversed_host_labels(host: str) -> list[str]:
    return host.split(".")[::-1]


def _path_segments(path: str) -> list[str]:
    return [f"{segment}/" for segment in path.split("/")[:-1]]


def _lower_ascii(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _clean_rules(rules: DataFrame) -> DataFrame:
    invalid_verdict_error = F.raise_error(
        F.lit(f"a rule's verdict is one of {VERDICTS}")
    )
    return rules.filter((F.col("host") != "") & F.isnotnull("verdict")).select(
        _lower_ascii("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        F.when(F.col("verdict").isin(*VERDICTS), F.col("verdict"))
        .otherwise(invalid_verdict_error)
        .alias("verdict"),
    )


def _match_rules_by_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Match URLs by joining on domain and directory prefix, for rule sets too large to broadcast."""

    def directory_prefixes(path: str) -> Column:
        depths = F.sequence(F.lit(0), F.regexp_count(path, F.lit("/")))
        return F.transform(
            depths,
            lambda depth: F.call_function(
                "substring_index", F.col(path), F.lit("/"), depth
            ),
        )

    host_suffixes = F.transform(
        F.split("host", r"\."),
        lambda _, i: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -i - 1
        ),
    )
    keyed_rules = rules.select(
        F.col("host").alias("domain"),
        F.element_at(directory_prefixes("path"), -1).alias("folder"),
        F.col("path").alias("prefix"),
        F.concat("host", "path").alias("rule"),
        "verdict",
    ).distinct()
    keyed_urls = urls.withColumn("domain", F.explode(host_suffixes))
    keyed_urls = keyed_urls.withColumn(
        "folder", F.explode(F.array_distinct(directory_prefixes("path")))
    )
    candidates = lookup_join(keyed_urls, keyed_rules, ["domain", "folder"]).filter(
        F.startswith("path", "prefix")
    )
    longest_match = F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("best")
    matches = candidates.groupBy("host", "path").agg(longest_match)
    return scratch_table(matches.select("host", "path", "best.rule", "best.verdict"))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url: str = "url",
    default: str = "allow",
    bare_hosts: bool = False,
    max_trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Add each URL's `host`, `path`, longest matching `rule` (null if none) and `verdict`.

    `rules` must follow RULE_SCHEMA. The host extends from the first `://` to `/`, `?` or `#`, with
    A-Z lowercased; `bare_hosts` also strips the userinfo, port and trailing dot. The path extends to
    `?` or `#`. A null URL, or one without `://`, has an empty host and path and, like any unmatched
    URL, gets the `default` verdict. Rules without a host or verdict are ignored, and a null rule
    path matches every path. Duplicate rows are preserved. Other columns are passed through, except
    that any with the same name as an output column are overwritten.

    Rule sets up to `max_trie_bytes` are broadcast, which avoids shuffling the pages. Larger rule
    sets fall back to a join that produces the same result.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict is one of {VERDICTS}, not {default!r}")
    url_or_empty = F.coalesce(url, F.lit(""))
    host = _lower_ascii(F.regexp_extract(url_or_empty, HOST_AND_PATH, 1))
    parsed_pages = pages.withColumns(
        {
            "host": (
                F.regexp_replace(host, USER_PORT_OR_DOT, "") if bare_hosts else host
            ),
            "path": F.regexp_extract(url_or_empty, HOST_AND_PATH, 2),
        }
    ).drop("rule", "verdict")
    rules = _clean_rules(rules)
    if measure_size_bytes(rules) <= max_trie_bytes:
        trie = RuleTrie(rules.collect())
        return_type = "rule string, verdict string"
        match_udf = batches.make_text_udf(
            pages.sparkSession, trie.longest_matches, return_type
        )
        match = match_udf("host", "path")
        annotated_pages = parsed_pages.withColumns(
            {"rule": match["rule"], "verdict": match["verdict"]}
        )
    else:
        matches = _match_rules_by_join(
            parsed_pages.select("host", "path").distinct(), rules
        )
        annotated_pages = lookup_join(parsed_pages, matches, ["host", "path"], "left")
    return annotated_pages.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
