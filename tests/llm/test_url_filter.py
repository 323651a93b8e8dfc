"""Tests that hash-prefix matching gives the same verdicts as checking every rule against every URL."""

from itertools import product

import pyarrow as pa
import pytest

from tests.llm.corpora import collect_by_id, table, with_conflicting_columns
from wattmill.llm.queries import URL_RULES
from wattmill.llm.url_filter import classify_urls, create_rule_table

PAGES_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string()})
RULES_SCHEMA = pa.schema(
    {"verdict": pa.string(), "host": pa.string(), "path": pa.string()}
)

# The URLs are synthetic test data.
CASES = {
    "HTTP://WWW.Example.COM/en/a?b#c": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://a.net/es#/": ("a.net", "/es", None, "allow"),
    "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
    "x://Ä.net/fr/\n://b.com/": ("Ä.net", "/fr/\n://b.com/", "net/fr/", "block"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_classifies_example_urls(spark):
    pages_df = table(spark, list(enumerate(CASES)), PAGES_SCHEMA)
    result = collect_by_id(classify_urls(pages_df, create_rule_table(spark, URL_RULES)))
    assert {row.url: row[2:] for row in result.values()} == CASES


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_prefix_collisions_and_ties_match_brute_force(spark, crowded, prefix_bytes):
    hosts = [
        ".".join(labels) for size in (1, 2, 3) for labels in product("abc", repeat=size)
    ]
    paths = [
        "",
        *(
            "/" + "".join(chars)
            for size in range(4)
            for chars in product("x/", repeat=size)
        ),
    ]
    host_paths = list(product(hosts, paths))
    rules = [("block", *pair) for pair in host_paths[::5]] + [
        ("allow", *pair) for pair in host_paths[::7]
    ]
    pages_df = table(
        spark,
        [(n, f"https://{h}{p}") for n, (h, p) in enumerate(host_paths)],
        PAGES_SCHEMA,
    )
    result = collect_by_id(
        classify_urls(
            pages_df, table(spark, rules, RULES_SCHEMA), "review", prefix_bytes
        )
    )
    for page_id, (host, path) in enumerate(host_paths):
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for verdict, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected = max(matching_rules, default=("review", None))[-2:]
        assert (result[page_id].verdict, result[page_id].rule) == expected


def test_long_url_edge_case_rules_duplicate_rows_and_conflicting_columns(spark):
    url = "http://" + "a." * 100_000 + "org" + "/b" * 100_000
    pages_df = with_conflicting_columns(
        table(spark, [(None, url), (None, url)], PAGES_SCHEMA)
    )
    rules = [
        ("block", "ORG", None),
        ("allow", None, "/"),
        (None, "org", "/"),
        ("allow", "or", "g/"),
    ]
    result = classify_urls(pages_df, table(spark, rules * 2, RULES_SCHEMA)).collect()
    assert [(row.page_id, row.rule, row.verdict) for row in result] == [
        (None, "org", "block")
    ]


def test_empty_pages_or_rules(spark):
    assert (
        classify_urls(
            table(spark, [], PAGES_SCHEMA), create_rule_table(spark, URL_RULES)
        ).collect()
        == []
    )
    classified_df = classify_urls(
        table(spark, [(1, "http://a.b/")], PAGES_SCHEMA), create_rule_table(spark, [])
    )
    assert [(row.rule, row.verdict) for row in classified_df.collect()] == [
        (None, "allow")
    ]
