"""Test URL classification against a brute-force reference. All URLs are synthetic."""

import itertools
import re

import pytest

from alertsift.llm import plans, plans_sql
from alertsift.llm.urls import classify_urls, create_rules_df
from tests.support import assert_matches_sql, assert_rows_equal

PAGE_SCHEMA = "page_id long, url string"


def test_url_parsing_and_rule_precedence(spark, frame):
    expected = {
        "https://A.Example.ORG/es/x?y#z": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/123": (
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://É.example.com:80/de/": ("É.example.com:80", "/de/", None, "allow"),
        "a://example.net/\nb://example.com/de/": (
            "example.net",
            "/\nb://example.com/de/",
            None,
            "allow",
        ),
        f"http://{'a.' * 50_000}com/fr/": (
            f"{'a.' * 50_000}com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        **dict.fromkeys(("example.com/de/", "", None), ("", "", None, "allow")),
    }
    classified_df = classify_urls(
        frame(PAGE_SCHEMA, *enumerate(expected)),
        create_rules_df(spark, plans.URL_RULES),
    )
    assert_rows_equal(
        classified_df,
        [(page_id, *result) for page_id, result in enumerate(expected.values())],
    )


def test_resolves_prefix_collisions_without_broadcast(frame, as_if_large):
    hosts = [
        ".".join((*labels, "test"))
        for count in range(4)
        for labels in itertools.product("ab", repeat=count)
    ]
    paths = [
        "/" + "".join(letters)
        for count in range(4)
        for letters in itertools.product("xy/", repeat=count)
    ]
    host_paths = list(itertools.product(hosts, paths))
    rules = [
        (("allow", "block")[i % 2], *host_path)
        for i, host_path in enumerate(host_paths[5::3])
    ]
    skewed_host_paths = [*host_paths, *[host_paths[-1]] * 300]

    def reference_classify(host, path):
        matches = [
            (len(suffix + prefix), verdict, suffix + prefix)
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        return max(matches, default=(0, "block", None))[:0:-1]

    pages_df = frame(
        PAGE_SCHEMA,
        *((None, f"ftp://{host}{path}") for host, path in skewed_host_paths),
    )
    rules_df = frame("verdict string, host string, path string", *rules)
    classified_df = classify_urls(pages_df, rules_df, default="block", prefix_bytes=1)
    assert_rows_equal(
        classified_df,
        [(None, *pair, *reference_classify(*pair)) for pair in skewed_host_paths],
    )


def test_handles_malformed_rules_and_column_name_collisions(frame):
    rules = [
        ("allow", "A.test", None),
        ("block", "a.test", ""),
        ("block", None, "/"),
        ("maybe", "a.test", "/x"),
    ]
    pages_df = frame("url string, host int, digest int", ("http://a.test/x", 1, 2))
    classified_df = classify_urls(
        pages_df,
        frame("verdict string, host string, path string", *rules * 2),
        keep=["host", "digest"],
    )
    assert_rows_equal(classified_df, [(2, "a.test", "/x", "a.test", "block")])


def test_handles_empty_inputs_and_rejects_invalid_default(spark, frame):
    assert_rows_equal(
        classify_urls(frame(PAGE_SCHEMA, (1, "x://a/b")), create_rules_df(spark, [])),
        [(1, "a", "/b", None, "allow")],
    )
    assert (
        classify_urls(
            frame(PAGE_SCHEMA), create_rules_df(spark, plans.URL_RULES)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="default"):
        classify_urls(frame(PAGE_SCHEMA), create_rules_df(spark, []), default="ask")


def test_plan_matches_sql_without_python_udfs_or_html_column(spark, medium_dir, capsys):
    verdicts_df = plans.url_verdicts(spark, medium_dir)
    assert_matches_sql(verdicts_df, medium_dir, plans_sql.URL_VERDICTS)
    verdicts_df.explain()
    assert not re.search("Python|Arrow|NestedLoop|html", capsys.readouterr().out)
