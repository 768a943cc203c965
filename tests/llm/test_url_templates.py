"""Tests for URL rules, wildcards, branch merging and smoothing, using synthetic URLs."""

import random
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, collect_rows
from tickerloom.llm.url_templates import ALLOW, BLOCK, TemplateFilter
from tickerloom.workspace import create_local_df

RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/es/ok": ALLOW,
    "com/de/": BLOCK,
}


def judge(spark, rows, rules=None, **settings):
    """Run ``TemplateFilter`` on ``rows`` of (page ID, URL, label)."""
    conflicting_columns = dict.fromkeys(
        ["host", "path", "shape", "label", "rule", "n"], F.lit("extra")
    )
    pages_df = create_local_df(
        spark, rows, "page_id bigint, url string, bad int"
    ).withColumns(conflicting_columns)
    return TemplateFilter(**settings).judge(pages_df, pages_df, rules)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "HTTP://WWW.Example.ORG/es/x?q=/a#b": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/es/okay": (
            "example.org",
            "/es/okay",
            "example.org/es/ok",
            ALLOW,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "http://example.org?u=x://com/de/": ("example.org", "", None, ALLOW),
        "x://É.com/de/\n"
        + "/a" * 3000: ("É.com", "/de/\n" + "/a" * 3000, "com/de/", BLOCK),
        **dict.fromkeys(["example.org/es/", "", None], ("", "", None, ALLOW)),
    }
    rows = [(page_id, url, None) for url in cases for page_id in (1, 1, None)]
    verdicts_df = judge(spark, rows, RULES, depth=1).drop("template", "purity")
    assert_rows_equal(verdicts_df, [(page_id, *cases[url]) for page_id, url, _ in rows])
    with pytest.raises(ValueError, match="allow or block"):
        judge(spark, [], {"org": ALLOW})


def test_templates_generalise_to_unlabelled_urls(spark):
    slugs = [a + b for a in "ghijk" for b in "uvwx"]
    labelled = [
        (f"a.net/{section}/{n}", 0) for section in ("news", "blog") for n in range(20)
    ]
    labelled += [(f"a.net/ads/{slug}", 1) for slug in slugs] + [
        ("a.net/ads/about", 0)
    ] * 6
    labelled += [(f"b.net/ads/{n}", 0) for n in range(20)] + [("c.net/one", 1)]
    unlabelled = [
        "a.net/blog/777",
        "a.net/ads/new",
        "a.net/ads/about",
        "b.net/ads/5",
        "c.net/two",
    ]
    rows = [
        (n, f"https://{url}", label)
        for n, (url, label) in enumerate(labelled, len(unlabelled))
    ]
    rows += [(n, f"https://{url}", None) for n, url in enumerate(unlabelled)]
    verdicts_df = (
        judge(spark, rows).orderBy("page_id").select("template", "verdict", "purity")
    )
    actual = collect_rows(verdicts_df)[: len(unlabelled)]
    assert [row[:2] for row in actual] == [
        ("/{news+1}/{n}", ALLOW),
        ("/ads/*", BLOCK),
        ("/ads/about", ALLOW),
        ("/ads/{n}", ALLOW),
        ("/*", ALLOW),
    ]
    host_purity = (1 + 4 * 21 / len(labelled)) / 5
    assert actual[-1][2] == pytest.approx((1 + 4 * host_purity) / 5)


def test_empty_input_returns_no_verdicts(spark):
    assert judge(spark, [], RULES).isEmpty()


def build_reference_tree(pages, template, purity, level):
    """Recursively yield (ID, template, purity) for ``pages`` of (ID, segments, label)."""

    def count_labels(group):
        labels = [label for *_, label in group if label is not None]
        return len(labels), sum(labels)

    def differ_significantly(left, right):
        (n, left_bad), (m, right_bad) = count_labels(left), count_labels(right)
        if not n or not m:
            return False
        pooled_rate = (left_bad + right_bad) / (n + m)
        rate_diff = abs(left_bad / n - right_bad / m)
        return rate_diff > max(
            0.1, 2.58 * (pooled_rate * (1 - pooled_rate) * (1 / n + 1 / m)) ** 0.5
        )

    pages_by_segment = defaultdict(list)
    branches = defaultdict(list)
    for page in pages:
        pages_by_segment[page[1][level] if level < len(page[1]) else None].append(page)
    yield from ((page[0], template, purity) for page in pages_by_segment.pop(None, []))
    for segment, group in pages_by_segment.items():
        branches[segment if count_labels(group)[0] >= 5 else "*"] += group
    while branches:
        largest = max(branches, key=lambda name: (*count_labels(branches[name]), name))
        similar = [
            name
            for name in branches
            if not differ_significantly(branches[name], branches[largest])
        ]
        merged = [page for name in similar for page in branches.pop(name)]
        name = (
            "*"
            if "*" in similar
            else f"{{{largest}+{len(similar) - 1}}}" if similar[1:] else largest
        )
        n, n_bad = count_labels(merged)
        yield from build_reference_tree(
            merged, f"{template}/{name}", (n_bad + 4 * purity) / (n + 4), level + 1
        )


def test_tree_matches_recursive_reference(spark):
    rng, pages = random.Random(6), []
    for page_id in range(900):
        path = rng.choices("ghijklmn", [30, 20, 12, 8, 2, 1, 1, 1], k=rng.randint(0, 3))
        label = int(rng.random() < (0.85 if "h" in path else 0.1))
        pages.append(
            (page_id, [rng.choice("xy"), *path], rng.choice([label, label, None]))
        )
    expected = []
    labelled = [page for page in pages if page[2] is not None]
    for host in "xy":
        host_labels = [label for _, segments, label in labelled if segments[0] == host]
        purity = (sum(host_labels) + 4 * fmean(page[2] for page in labelled)) / (
            len(host_labels) + 4
        )
        expected += build_reference_tree(
            [page for page in pages if page[1][0] == host], "", purity, 1
        )
    verdicts_df = judge(
        spark,
        [(n, f"https://{'/'.join(segments)}", label) for n, segments, label in pages],
    )
    assert_rows_equal(verdicts_df.select("page_id", "template", "purity"), expected)
