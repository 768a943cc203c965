"""Tests that pages are labelled from their body text and the URL tree generalizes to unseen pages.

All pages and URLs are synthetic.
"""

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, labels, generate_text
from tests.support import assert_rows_equal, get_executed_plan
from tickerloom.llm import jobs
from tickerloom.llm.page_labels import extract_body_text, label_pages
from tickerloom.llm.quality import CoTraining
from tickerloom.workspace import create_local_df

PAGES_DDL = "page_id bigint, url string, html string"
GOOD, BAD = "ka lo mi", "nu pe ra"
BODIES = [
    (
        "<title>t</title><NAV id=1>menu</NAV><p>one <b>two</b><br/>three</p>",
        "one two\nthree",
    ),
    ('<script>var t="</p><!--";</script>kept<footer>site</footer>', "kept"),
    ("<!-- <nav> -->a &lt;p&gt; &amp;lt; 1 < 2", "a <p> &lt; 1 < 2"),
    (
        "<navigation>own</navigation><picture></picture> text<script>never closed",
        "own text",
    ),
    ("<nav>" * 50_000, ""),
    ("<p " * 50_000, ("<p " * 50_000).strip()),
    ("", ""),
    (None, ""),
]


def page(seed, syllables):
    boilerplate = generate_text(seed, 200, BAD)
    return f"<nav>{boilerplate}</nav><p>{generate_text(seed, 60, syllables)}</p><footer>{boilerplate}</footer>"


def examples(spark):
    docs = documents(
        spark,
        [(n, generate_text(n, 60, (BAD, GOOD)[n % 2])) for n in range(60)]
        + EDGE_CASE_ROWS,
    )
    return docs, labels(
        spark, "quality", [(n, n % 2) for n in range(60)] + [(-1, 0), (-8, 1)]
    )


def test_extract_body_text_strips_markup_and_boilerplate(spark):
    pages_df = create_local_df(spark, BODIES, "html string, body string")
    assert_rows_equal(
        pages_df.select("body", extract_body_text("html")),
        [(body, body) for _, body in BODIES],
    )


def test_labels_only_pages_with_confidently_classified_text(spark):
    htmls = [
        page(1, GOOD),
        page(2, BAD),
        None,
        "<nav>menu</nav>",
        page(3, GOOD) * 8_000,
    ]
    rows = [(n, None, html) for n, html in enumerate(htmls)] + [
        (None, None, htmls[1])
    ] * 2
    pages_df, (docs, labels_df) = create_local_df(spark, rows, PAGES_DDL), examples(
        spark
    )
    classifier = CoTraining().fit_content(docs, labels_df)
    labelled_df = label_pages(pages_df.withColumn("text", pages_df["url"]), classifier)
    assert_rows_equal(labelled_df, [(0, 0), (1, 1), (4, 0), (None, 1), (None, 1)])
    assert "Exchange" not in get_executed_plan(labelled_df)
    assert label_pages(pages_df.limit(0), classifier).isEmpty()
    assert label_pages(
        pages_df.limit(2), CoTraining().fit_content(docs, labels_df.limit(0))
    ).isEmpty()


def test_blocks_held_out_pages_under_low_quality_url_paths(spark, tmp_path):
    sections = {
        "a.test/news": GOOD,
        "a.test/deals": BAD,
        "b.test/news": BAD,
        "b.test/deals": GOOD,
    }
    page_sections = list(enumerate(list(sections) * 50))
    rows = [
        (n, f"https://{section}/{n}", page(n, sections[section]))
        for n, section in page_sections
    ]
    tables = *examples(spark), create_local_df(spark, rows, PAGES_DDL)
    for name, df in zip(("documents", "labels", "pages"), tables):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    held_out_rows = jobs.filter_urls(spark, str(tmp_path)).filter("held_out").collect()
    assert len(held_out_rows) > 20
    for row in held_out_rows:
        assert (row.verdict == "block") == (
            sections[page_sections[row.page_id][1]] == BAD
        )


def test_url_rules_take_precedence_over_tree(spark, data_dir):
    results = jobs.filter_urls(spark, data_dir).collect()
    assert len(results) == jobs.read(spark, data_dir, "pages").count()
    for row in results:
        host_parts = row.host.split(".")
        url_suffixes = [
            ".".join(host_parts[n:]) + row.path for n in range(len(host_parts))
        ]
        matching_rules = [
            rule
            for rule in jobs.URL_RULES
            for suffix in url_suffixes
            if suffix.startswith(rule)
        ]
        tree_verdict = "block" if row.purity >= 0.7 else "allow"
        assert row.rule == max(matching_rules, key=len, default=None)
        assert row.verdict == jobs.URL_RULES.get(row.rule, tree_verdict)
