"""Tests for URL rule matching against a brute-force reference."""

from random import Random

import pytest

from tallyloom.llm.url_filter import UrlFilter, extract_host_and_path
from tallyloom.sources.local import create_local_df
from tests.llm.support import table
from tests.support import plan_of, to_sorted_rows

RULES_SCHEMA = "host string, path string, verdict string"


def judge(spark, url_filter: UrlFilter, urls: list, **options) -> list[tuple]:
    pages_df = table(spark, "pages", enumerate(urls))
    verdicts_df = pages_df.select(
        "page_id",
        url_filter.judge(*extract_host_and_path("url"), **options).alias("it"),
    )
    assert "Exchange" not in plan_of(verdicts_df)
    return [row[1:] for row in to_sorted_rows(verdicts_df.select("page_id", "it.*"))]


@pytest.mark.parametrize("digest_bits", [64, 3])
def test_selects_longest_matching_rule_despite_hash_collisions(spark, digest_bits):
    rng = Random(0)

    def generate_host_and_path(max_labels: int, path_chars: int) -> tuple[str, str]:
        path = "/" + "".join(rng.choices("aé/", k=path_chars))
        return (
            ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels))),
            path[: rng.randint(0, 7)],
        )

    rules = {
        generate_host_and_path(3, 3): rng.choice(["allow", "block"]) for _ in range(60)
    }
    url_parts = [generate_host_and_path(5, 6) for _ in range(600)]

    def get_expected_match(host: str, path: str) -> tuple:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_rule = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        return (
            ("".join(longest_rule), rules[longest_rule])
            if longest_rule
            else (None, "allow")
        )

    rules_df = create_local_df(
        spark, [(*rule, verdict) for rule, verdict in rules.items()], RULES_SCHEMA
    )
    url_filter = UrlFilter.compile(rules_df, rules_per_file=16, digest_bits=digest_bits)
    urls = [f"https://{host.upper()}{path}?next=/a" for host, path in url_parts]
    assert judge(spark, url_filter, urls) == [
        get_expected_match(*parts) for parts in url_parts
    ]


def test_handles_edge_case_rules_and_urls(spark):
    rules = [
        ("A.org", None, "allow"),
        ("a.org", "/x", "allow"),
        ("a.org", "/x", "block"),
        ("a.org", "/x", "allow"),
    ]
    rules += [
        (None, "/", "allow"),
        ("", "", "allow"),
        ("b.or", "g", "allow"),
        ("b.org", "", None),
        ("b.org", "", "?"),
    ]
    url_filter = UrlFilter.compile(create_local_df(spark, rules, RULES_SCHEMA))
    urls = [
        "http://a.org",
        f"http://{'x.' * 50_000}a.org/{'x' * 100_000}",
        "http://b.org",
        "http://xa.org",
        "",
        None,
    ]
    expected = [("a.org", "allow"), ("a.org/x", "block"), *[(None, "review")] * 4]
    assert judge(spark, url_filter, urls, otherwise="review") == expected


def test_allows_all_urls_without_rules(spark):
    assert judge(
        spark,
        UrlFilter.compile(create_local_df(spark, [], RULES_SCHEMA)),
        ["http://a.org/"],
    ) == [(None, "allow")]
