"""Tests for line deduplication against an in-memory reference implementation."""

import random
from collections import defaultdict

import pytest

from groundtime.llm import jobs, jobs_sql, line_dedup
from groundtime.llm.line_dedup import (
    LineDedupRule,
    drop_common_lines,
    build_keep_bitmaps,
)
from groundtime.operators import lookup
from groundtime.session import create_small_dataframe
from tests.helpers import assert_matches_sql, assert_rows

DOCS_SCHEMA = "doc_id long, text string"


def reference_dedup(rows, rule):
    occurrences_by_line = defaultdict(list)
    for doc in set(rows):
        for position, line in enumerate((doc[1] or "").split("\n")):
            if len(key := line.encode().strip().lower().decode()) >= rule.min_chars:
                occurrences_by_line[key].append((doc, position))
    common_groups = (
        group
        for group in occurrences_by_line.values()
        if len({doc for doc, _ in group}) >= rule.min_documents
    )
    dropped = {
        occurrence
        for group in common_groups
        for occurrence in (sorted(group)[1:] if rule.keep_first else group)
    }
    for doc in rows:
        lines = (doc[1] or "").split("\n")
        kept_lines = [
            line
            for position, line in enumerate(lines)
            if (doc, position) not in dropped
        ]
        yield doc[0], doc[1] and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def make_skewed_rows():
    """Generate documents where one hot line is drawn a third of the time and the rest follow a Pareto distribution."""
    rng = random.Random(0)

    def random_line():
        text = (
            "Sign in"
            if rng.random() < 1 / 3
            else f"Zeile É{int(rng.paretovariate(0.4))}"
        )
        return rng.choice(
            [
                text,
                text,
                text.lower(),
                f" {text.upper()}\r",
                f"\v{text}\t\f",
                f"{text}\xa0",
                " ",
                "ab",
            ]
        )

    return [
        (
            doc_id,
            "\n".join(random_line() for _ in range(rng.choice([1, 3, 9, 64, 65, 200]))),
        )
        for doc_id in range(80)
    ]


@pytest.mark.parametrize(
    "rule",
    [
        LineDedupRule(),
        LineDedupRule(1, 3, keep_first=True),
        LineDedupRule(60, 0, keep_first=True),
    ],
)
def test_dedup_matches_reference(spark, many_partitions, rule):
    rows = make_skewed_rows()
    assert_rows(
        drop_common_lines(create_small_dataframe(spark, rows, DOCS_SCHEMA), rule),
        reference_dedup(rows, rule),
    )


def test_result_is_independent_of_salting_and_join_strategy(spark, monkeypatch):
    rows = make_skewed_rows()
    rule = LineDedupRule(2, keep_first=True)
    docs = create_small_dataframe(spark, rows, DOCS_SCHEMA)
    assert (
        1
        <= line_dedup._find_skewed_hashes(
            line_dedup._hash_lines(docs, rule, "doc_id", "text"), 8
        ).count()
        < 12
    )
    monkeypatch.setattr(line_dedup, "_MAX_CROWDED", 0)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    docs_with_map = docs.selectExpr("*", "map('a', 1) AS tags")
    assert_rows(
        drop_common_lines(docs_with_map, rule).drop("tags"), reference_dedup(rows, rule)
    )


def test_keeps_hot_line_below_min_documents(spark):
    rows = [(doc_id, "again\n" * 500 + "shared") for doc_id in range(9)] + [
        (9, "shared")
    ]
    counts = drop_common_lines(create_small_dataframe(spark, rows, DOCS_SCHEMA)).select(
        "n_lines", "n_dropped"
    )
    assert_rows(counts, [(501, 1)] * 9 + [(1, 1)])


def test_bitmaps_omit_words_and_documents_without_dropped_lines(spark):
    lines = [f"line {i}" for i in range(1000)]
    rows = [
        (1, "\n".join(lines)),
        (2, "line 1\nline 3\nline 703"),
        (3, "something else"),
    ]
    bitmaps = build_keep_bitmaps(
        create_small_dataframe(spark, rows, DOCS_SCHEMA), LineDedupRule(2)
    ).selectExpr("doc.id", "n_dropped", "keep")
    assert sorted(bitmaps.collect()) == [
        (1, 3, [(0, ~0b1010), (640, 2**63 - 1)]),
        (2, 3, [(0, ~0b111)]),
    ]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join("menu" if i % 3 == 0 else f"own {i}" for i in range(200_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (None, "Menu\nx"),
        (4, "MENU"),
        (4, "y\nmenu\n"),
        (5, long_text),
    ]
    rows += [(6, "copied")] * 3
    docs = create_small_dataframe(spark, rows, DOCS_SCHEMA).selectExpr(
        "*", "'k' AS keep", "1 AS `a.b`", "NULL AS N_Lines"
    )
    expected = [
        (doc_id, text, "k", 1, *counts)
        for doc_id, text, *counts in reference_dedup(rows, LineDedupRule(3))
    ]
    assert_rows(drop_common_lines(docs, LineDedupRule(3)), expected)
    assert_rows(drop_common_lines(docs.limit(0)), [])


def test_job_matches_sql(spark, small_tables):
    result = jobs.deduplicated_lines(spark, small_tables)
    assert_matches_sql(result, jobs_sql.DEDUPLICATED_LINES, small_tables)
    assert result.filter("n_dropped > 0").count() > 0
