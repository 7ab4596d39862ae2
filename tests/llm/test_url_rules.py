"""All URLs used in these tests are synthetic."""

import random

import pytest

from runframe.llm.url_rules import apply_url_rules
from tests.llm.corpora import collect_multiset, table, with_colliding_columns
from tests.support import NO_BROADCASTS, configured

RULES = [
    ("org", "/", "allow"),
    ("Example.org", "/en/1", "block"),
    ("a.test", "/xy", "allow"),
    ("test", "/xyzw", "block"),
    ("both.test", "/", "allow"),
    ("both.test", "/", "block"),
    ("bare.test", None, "block"),
    (None, "/", "block"),
]


def run_url_rules(spark, pages, rules=RULES, **options):
    rules_df = table(spark, rules, host="string", path="string", verdict="string")
    pages_df = with_colliding_columns(
        table(spark, pages, page_id="bigint", url="string")
    )
    return apply_url_rules(pages_df, rules_df, **options)


def test_applies_longest_matching_rule_to_each_url(spark):
    long_path = "/en/1" + "x" * 300_000
    cases = {
        "http://M.EXAMPLE.org/en/12?a#b": (
            "m.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "https://badexample.org/en/1": ("badexample.org", "/en/1", "org/", "allow"),
        "https://example.org?/en/1": ("example.org", "", None, "allow"),
        "https://example.org:80/en/1": ("example.org:80", "/en/1", None, "allow"),
        "x://É.org/a://b\nc#/": ("É.org", "/a://b\nc", "org/", "allow"),
        "https://a.test/xyzw": ("a.test", "/xyzw", "test/xyzw", "block"),
        "https://both.test/": ("both.test", "/", "both.test/", "block"),
        "https://bare.test": ("bare.test", "", "bare.test", "block"),
        f"http://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/en/1",
            "block",
        ),
        "example.org/en/1": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(None, url) for url in cases] * 2
    assert collect_multiset(run_url_rules(spark, pages)) == {
        (None, url, *cases[url]): 2 for url in cases
    }


def test_full_digests_resolve_one_byte_prefix_collisions(spark):
    rng = random.Random(4)

    def generate_host_and_path():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, 4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    host_paths = [generate_host_and_path() for _ in range(500)]

    def find_expected_match(host, path):
        matching_rules = (
            (len(rule_host + rule_path), verdict, len(rule_host), rule_host + rule_path)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        )
        _, verdict, _, rule = max(matching_rules, default=(0, "block", 0, None))
        return rule, verdict

    pages = [
        (page_id, f"http://{host}{path}")
        for page_id, (host, path) in enumerate(host_paths)
    ]
    with configured(spark, NO_BROADCASTS):
        verdicts_df = run_url_rules(
            spark, pages, rules, default="block", prefix_bytes=1
        )
        actual = collect_multiset(verdicts_df, "page_id", "rule", "verdict")
    assert actual == {
        (page_id, *find_expected_match(*host_path)): 1
        for page_id, host_path in enumerate(host_paths)
    }


def test_empty_tables(spark):
    assert run_url_rules(spark, []).count() == 0
    assert collect_multiset(
        run_url_rules(spark, [(1, "http://a.org/")], []), "rule", "verdict"
    ) == {(None, "allow"): 1}


def test_unknown_verdict_raises(spark):
    with pytest.raises(Exception, match="neither allow nor block"):
        run_url_rules(spark, [], [("org", "/", "deny")])
