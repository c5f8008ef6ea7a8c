"""Tests for phrase counts and collocations against a brute-force n-gram count."""

import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from groundtime.llm import collocations, jobs, jobs_sql, suffix_trees
from groundtime.llm.collocations import PhraseRule, count_phrases, mine_collocations
from groundtime.llm.suffix_trees import plan_prefix_groups
from groundtime.operators import lookup
from groundtime.session import create_small_dataframe
from tests.helpers import assert_matches_sql, assert_rows, configured

DOCS_SCHEMA = "lang string, text string"


def reference_ngram_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^ \t]+", segment))
            spans = (
                (i, i + n)
                for i in range(len(words))
                for n in range(max_words + 1)
                if i + n <= len(words)
            )
            counts.update(
                ("und" if lang is None else lang, words[start:stop])
                for start, stop in spans
            )
    return counts


def reference_collocations(rows, rule):
    counts = reference_ngram_counts(rows, rule.max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= rule.min_count
    }
    results = []
    for (lang, words), count in candidates.items():
        phrase = " ".join(words)
        other_phrases = (
            (" ".join(key[1]), n)
            for key, n in candidates.items()
            if key[0] == lang and key[1] != words
        )
        superphrase_counts = (
            n for other, n in other_phrases if f" {phrase} " in f" {other} "
        )
        if not any(
            100 * n >= rule.absorbing_percent * count for n in superphrase_counts
        ):
            splits = [
                (counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            left, right = min(
                splits, key=lambda split: 10**6 * count * count // (split[0] * split[1])
            )
            results.append(
                (
                    lang,
                    phrase,
                    count,
                    left,
                    right,
                    counts[lang, ()],
                    10**6 * count * count // (left * right),
                )
            )
    results.sort(key=lambda row: (row[0], -row[6], -row[2], row[1].encode()))
    for lang, ranked_rows in groupby(results, key=lambda row: row[0]):
        yield from (
            (lang, rank, *row[1:])
            for rank, row in enumerate(list(ranked_rows)[: rule.top], start=1)
        )


def make_skewed_rows():
    """Build documents in which a third of the tokens are one word, plus a long, unpunctuated repeat of one phrase."""
    rng = random.Random(0)
    rare_words = [
        "of",
        "Of",
        "É",
        "é",
        "New York",
        "New York City",
        "￮",
        "😀",
        "a-b",
        "x\xa0y",
        "\0",
        *"bcdfghjklm",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\r\n", "?!", "\v"]

    def generate_text():
        words = (
            "the" if rng.random() < 1 / 3 else rng.choice(rare_words)
            for _ in range(rng.randrange(150))
        )
        return "".join(word + rng.choice(separators) for word in words)

    return [
        *(
            (rng.choice(["en", "en", "fr", None, "und", ""]), generate_text())
            for _ in range(120)
        ),
        ("en", "ha " * 3000),
    ]


@pytest.mark.parametrize(
    "max_words, group_suffixes", [(1, 300), (3, 1 << 20), (3, 150), (5, 400)]
)
def test_counts_are_independent_of_group_size_and_passage_boundaries(
    spark, monkeypatch, max_words, group_suffixes
):
    monkeypatch.setattr(suffix_trees, "_PASSAGE_BYTES", 3 * group_suffixes)
    rows = make_skewed_rows()
    counts = count_phrases(
        create_small_dataframe(spark, rows, DOCS_SCHEMA).repartition(3),
        max_words,
        2,
        group_suffixes=group_suffixes,
    )
    expected = reference_ngram_counts(rows, max_words).items()
    assert_rows(
        counts,
        [
            (lang, " ".join(words), len(words), n)
            for (lang, words), n in expected
            if n >= 2
        ],
    )


def test_frequent_prefixes_are_extended_until_groups_fit_size_limit(spark):
    texts = create_small_dataframe(spark, make_skewed_rows(), DOCS_SCHEMA).selectExpr(
        "'en' AS lang", "binary(text) AS text"
    )
    plan = plan_prefix_groups(texts, 3, 600)
    [(lang, suffixes)] = suffix_trees._iter_suffixes(texts.toArrow().to_batches(), 3)
    group_ids, prefix_lengths = plan.route(lang, suffixes)
    assert set(prefix_lengths) == {1, 2, 3}
    group_sizes = np.bincount(group_ids[prefix_lengths < 3])
    assert group_sizes.max() <= 600 and group_sizes.mean() > 300
    leaves = np.unique(np.vstack([group_ids, suffixes.symbols]), axis=1)
    assert np.bincount(leaves[0]).max() <= 600


def test_leaf_shared_by_all_passages_is_merged_within_size_limit(spark, monkeypatch):
    original_encode = suffix_trees._encode

    def encode_with_size_check(texts):
        assert len(encoded := original_encode(texts)) < 3 * 100
        return encoded

    monkeypatch.setattr(suffix_trees, "_encode", encode_with_size_check)
    monkeypatch.setattr(suffix_trees, "_PASSAGE_BYTES", 30)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        counts = count_phrases(
            create_small_dataframe(spark, [("en", "ha " * 5000)], DOCS_SCHEMA),
            3,
            1,
            group_suffixes=50,
        )
    assert_rows(
        counts.select("phrase", "count"),
        [("", 5000), ("ha", 5000), ("ha ha", 4999), ("ha ha ha", 4998)],
    )


@pytest.mark.parametrize(
    "rule, max_broadcast_bytes",
    [
        (PhraseRule(min_count=3, top=40), lookup.MAX_BROADCAST_BYTES),
        (PhraseRule(4, 4, 30, None), 0),
    ],
    ids=["broadcast", "shuffled"],
)
def test_collocations_match_reference(
    spark, many_partitions, monkeypatch, rule, max_broadcast_bytes
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    rows = make_skewed_rows()
    assert_rows(
        mine_collocations(create_small_dataframe(spark, rows, DOCS_SCHEMA), rule),
        reference_collocations(rows, rule),
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_weakest_split(spark):
    base_count = 3 * 10**14 + 1
    large_count = 9 * 10**14 + 4
    phrase_counts = {
        "x y z": base_count,
        "x": large_count,
        "y z": base_count,
        "x y": base_count + 1,
        "z": large_count,
    }
    rows = [
        ("en", phrase, len(phrase.split()), count)
        for phrase, count in phrase_counts.items()
    ]
    counts = create_small_dataframe(
        spark, rows, "lang string, phrase string, n_words int, count long"
    )
    weakest_splits = collocations._find_weakest_splits(
        counts.filter("n_words = 3"), counts
    )
    assert_rows(
        weakest_splits, [("en", "x y z", base_count, 333_333, large_count, base_count)]
    )


def test_handles_edge_case_documents(spark):
    rows = [
        (None, None),
        ("en", ""),
        ("de", " .. \n"),
        ("fr", "seul"),
        *[(None, "Salt Lake")] * 10,
    ]
    rows += [("en", "to and fro " * 500_000)]
    docs = create_small_dataframe(spark, rows, DOCS_SCHEMA).selectExpr(
        "*", "1 AS count", "'x' AS phrase", "NULL AS rank"
    )
    assert_rows(mine_collocations(docs), reference_collocations(rows, PhraseRule()))
    assert_rows(mine_collocations(docs.limit(3)), [])
    assert_rows(mine_collocations(docs.limit(0)), [])


def test_top_collocations_matches_reference_sql(spark, medium_tables):
    result = jobs.top_collocations(spark, medium_tables)
    assert_matches_sql(result, jobs_sql.TOP_COLLOCATIONS, medium_tables)
    assert result.count() > 2000
