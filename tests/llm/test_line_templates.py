"""Tests that lines matching recurring templates are removed and all other text is preserved."""

import random
from collections import Counter

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, words
from tests.support import assert_rows_equal
from tickerloom.llm.line_templates import TemplateTree
from tickerloom.workspace import create_local_df

NAMES = ["ann", "bob", "cy", "dee", "eve", "flo"]


def test_removes_only_lines_matching_recurring_templates(spark):
    content = [
        [generate_text(n, 12), "", f"{n} 44", f"Posted by {generate_text(10 + n, 7)}"]
        for n in range(6)
    ]
    boilerplate = [
        [
            f"Posted by {name} in the {name}club forum on {n}.5.2024",
            f"Write  to {name}@example.org\r",
            "Home",
        ]
        for n, name in enumerate(NAMES)
    ]
    rows = [
        (n, "\n".join([extra[0], *content[n], *extra[1:]]))
        for n, extra in enumerate(boilerplate)
    ]
    expected = [(n, "\n".join(lines), 7, 3) for n, lines in enumerate(content)]
    rows += [(None, "Home"), (0, "Home\nHome\n")]
    expected += [(None, "Home", 1, 0), (0, "", 3, 2)]
    unchanged_rows = [
        (10, "said often in one text\n" * 9),
        *[(11, "a row five times")] * 5,
        *EDGE_CASE_ROWS,
    ]
    unchanged_rows += [(20 + n, "only in four documents") for n in range(4)]
    expected += [
        (n, text, 0 if text is None else text.count("\n") + 1, 0)
        for n, text in unchanged_rows
    ]
    docs = documents(spark, rows + unchanged_rows)
    result = TemplateTree().find(docs.repartition(3))
    expected_templates = [
        ("Posted by <*> in the <*> forum on <*>", 6),
        ("Write to <*>", 6),
        ("Home", 8),
    ]
    assert_rows_equal(result.templates, expected_templates)
    assert_rows_equal(result.remove_from(docs), expected)


def test_empty_input_has_no_templates(spark):
    docs = documents(spark, [])
    result = TemplateTree().find(docs)
    assert result.templates.isEmpty() and result.remove_from(docs).isEmpty()


def test_finds_templates_with_wildcards_throughout_the_line(spark):
    sender_line = "Sent by {0} from {0} to {0} and {0} by the evening post"
    signature_line = "Kind regards {0} of the {0} desk at {0} and the {0} head office"
    docs = documents(
        spark,
        enumerate(f"{sender_line}\n{signature_line}".format(name) for name in NAMES),
    )
    expected = [
        (template.format("<*>"), 6) for template in (sender_line, signature_line)
    ]
    assert_rows_equal(TemplateTree().find(docs).templates, expected)


def brute_force_drop_flags(spark, lines):
    """Return a drop flag per line, assuming one line per document and no numbers other than 7."""
    patterns = [line.replace("7", "<*>") for line in lines]
    counts = Counter(patterns)
    patterns_df = create_local_df(spark, zip(counts), "form string")
    hashes = dict(
        patterns_df.selectExpr("form", "xxhash64(split(form, ' '))").collect()
    )
    ranked = sorted(
        counts,
        key=lambda pattern: (counts[pattern], hashes[pattern] % 2**64),
        reverse=True,
    )

    def is_similar(left, right):
        matching = [
            token for token, right_token in zip(left, right) if token == right_token
        ]
        same_leaf = len(left) == len(right) and left[:2] == right[:2]
        meets_threshold = (
            len(matching) >= 0.6 * len(left)
            and len(matching) - matching.count("<*>") >= 4
        )
        return left == right or same_leaf and meets_threshold

    seeds = {
        pattern: next(s for s in ranked if is_similar(pattern.split(), s.split()))
        for pattern in counts
    }
    groups = [seeds[pattern] for pattern in patterns]
    return [
        groups.count(seed) >= 5 and groups.index(seed) < i
        for i, seed in enumerate(groups)
    ]


@pytest.mark.parametrize("options", [{}, {"crowded_tokens": 0}])
def test_matches_brute_force_comparison_within_leaves(spark, options):
    rng = random.Random(8)
    # The frequent line shares the template's only wildcard-free segment but matches no other pattern.
    lines = [
        f"Sent by {name} of the {name} desk at {name} and the big head office"
        for name in NAMES
    ]
    lines += ["Sent by a b c d e f g h i big head office"] * 20
    lines += [" ".join(["In", "all", *rng.choices("abcd7", k=11)]) for _ in range(250)]
    for seed in range(20):
        base_words = words(seed, rng.choice([3, 8, 30]))
        for _ in range(8):
            edited = [
                w if rng.random() < 0.75 else rng.choice([*NAMES, "7"])
                for w in base_words
            ]
            lines.append(" ".join(["Read", "on", *edited]))
    docs = documents(spark, enumerate(lines))
    cleaned_df = TemplateTree(**options).find(docs).remove_from(docs)
    expected = enumerate(map(int, brute_force_drop_flags(spark, lines)))
    assert_rows_equal(cleaned_df.select("doc_id", "n_dropped"), list(expected))


def test_deduplicates_long_lines_across_documents(spark):
    in_two, in_three, in_one, common, dated = (
        generate_text(seed, 51) for seed in range(5)
    )
    short = generate_text(9, 50)
    numeric = " ".join(map(str, range(51)))
    cases = [
        (1, [in_two, short, in_two, numeric], [in_two, short, in_two, numeric]),
        (2, [short, in_two, in_three, numeric], [short, numeric]),
        *[(None, [in_three], [in_three])] * 2,
        *[(3, [in_one, in_one, in_three], [in_one, in_one])] * 2,
        *[(n, [f"{dated} {n}"], [f"{dated} {n}"] * (n == 4)) for n in (4, 5)],
        *[(n, [common], [common] * (n == 10)) for n in range(10, 15)],
    ]
    docs = documents(spark, [(n, "\n".join(lines)) for n, lines, _ in cases])
    cleaned_df = TemplateTree().find(docs).remove_from(docs)
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"),
        [(n, "\n".join(expected)) for n, _, expected in cases],
    )


def test_keeps_one_full_copy_of_duplicated_text_and_removes_all_boilerplate(spark):
    footer = "Follow us for more stories"
    lines = [generate_text(f"line {n}", 8) for n in range(5)]
    unique_rows = [(n, generate_text(n, 30)) for n in range(5)]
    duplicate_rows = [(n, "\n".join(lines) + f" {n % 3}") for n in range(10, 35)]
    docs = documents(
        spark, [(n, f"{text}\n{footer}") for n, text in unique_rows + duplicate_rows]
    )
    cleaned_df = TemplateTree().find(docs).remove_from(docs)
    assert_rows_equal(
        cleaned_df.filter("text <> ''").select("doc_id", "text"),
        [*unique_rows, duplicate_rows[0]],
    )
