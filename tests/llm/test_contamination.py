"""Tests for spaced-seed overlap detection against a brute-force alignment reference."""

import random
import re
from itertools import combinations, groupby, product

import pyarrow.parquet as pq
import pytest

from groundtime.llm import jobs
from groundtime.llm.contamination import OverlapRule, drop_contaminated, find_overlaps
from groundtime.operators import lookup
from groundtime.session import create_small_dataframe
from tests.helpers import assert_rows, measured
from tests.llm.texts import generate_prose, words

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def reference_overlaps(docs, items):
    for doc_id, doc in ((doc_id, tokenize(text)) for doc_id, text in docs):
        for item_id, item in ((item_id, tokenize(text)) for item_id, text in items):
            width, min_matches = (
                (13, 11) if len(item) >= 13 else (len(item), max(len(item), 1))
            )
            item_starts, is_match = {}, {}
            for doc_start, item_start in product(
                range(len(doc) - width + 1), range(len(item) - width + 1)
            ):
                if (
                    sum(
                        matches := [
                            doc[doc_start + k] == item[item_start + k]
                            for k in range(width)
                        ]
                    )
                    >= min_matches
                ):
                    item_starts.setdefault(doc_start, item_start)
                    is_match |= {
                        doc_start + k: matches[k] or is_match.get(doc_start + k, False)
                        for k in range(width)
                    }
            for _, run in groupby(
                enumerate(sorted(is_match)), key=lambda pair: pair[1] - pair[0]
            ):
                span = [position for _, position in run]
                yield doc_id, item_id, span[0], item_starts[span[0]], len(span), sum(
                    map(is_match.get, span)
                ), len(item)


def test_window_tolerates_two_substitutions_but_not_three(spark):
    item = words(13, "item")
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("changed" if i in positions else word for i, word in enumerate(item))
        for positions in substitutions
    ]
    overlaps = find_overlaps(
        create_small_dataframe(spark, enumerate(texts), DOCS),
        create_small_dataframe(spark, [(1, " ".join(item))], ITEMS),
    )
    assert_rows(overlaps, [(doc_id, 1, 0, 0, 13, 11, 13) for doc_id in range(78)])


@pytest.mark.parametrize(
    "max_broadcast_bytes",
    [lookup.MAX_BROADCAST_BYTES, 0],
    ids=["broadcast", "shuffled"],
)
def test_overlaps_match_reference(spark, monkeypatch, max_broadcast_bytes):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    rng = random.Random(0)
    docs, items = (
        [
            (n, " ".join(rng.choices(["yes", "No,"], k=rng.randrange(40))))
            for n in range(size)
        ]
        for size in (30, 15)
    )
    expected = list(reference_overlaps(docs, items))
    assert len(expected) > 100
    assert_rows(
        find_overlaps(
            create_small_dataframe(spark, docs, DOCS),
            create_small_dataframe(spark, items, ITEMS),
        ),
        expected,
    )


def test_detects_short_items_and_scripts_without_spaces(spark):
    short = "Which river flows through the old town?"
    chinese = "下列哪一条河流经过这座古老的城市并且最终注入北方的大海"
    items = create_small_dataframe(
        spark, [(1, short), (2, chinese), (3, "Quite so"), (4, "?!")], ITEMS
    )
    texts = [
        f"Ask: {short.upper()}",
        short.replace("old", "new"),
        f"问题3{chinese.replace('北', '南')}吗",
        "Not quite so.",
    ]
    docs = create_small_dataframe(spark, enumerate(texts), DOCS)
    assert_rows(
        find_overlaps(docs, items),
        [(0, 1, 1, 0, 7, 7, 7), (2, 2, 3, 0, 27, 26, 27), (3, 3, 1, 0, 2, 2, 2)],
    )
    assert_rows(drop_contaminated(docs, items).select("doc_id"), [(1,), (3,)])


def test_repetitive_text_yields_one_span_at_cost_independent_of_item_length(spark):
    def count_processed_rows(doc_tokens, item_tokens):
        docs = create_small_dataframe(spark, [(1, "0 " * doc_tokens)], DOCS)
        items = create_small_dataframe(spark, [(2, "0 " * item_tokens)], ITEMS)
        with measured(spark) as metrics:
            assert_rows(
                find_overlaps(docs, items),
                [(1, 2, 0, 0, doc_tokens, doc_tokens, item_tokens)],
            )
        return sum(metrics.read) + sum(metrics.shuffled)

    assert count_processed_rows(50_000, 1000) == pytest.approx(
        10 * count_processed_rows(5000, 100), rel=0.05
    )


def test_drops_only_contaminated_rows_with_nulls_and_duplicates(spark):
    question = generate_prose(30, "question")
    items = create_small_dataframe(
        spark,
        [(1, question), (1, question), (None, question), (2, None), (3, "too short")],
        ITEMS,
    )
    clean = [
        (1, None, 0),
        (2, "", 0),
        (3, "too short", None),
        (4, generate_prose(90, 4), 1),
        (4, generate_prose(90, 4), 1),
        (None, "a", 2),
    ]
    contaminated = [
        (4, question.upper().replace(" ", " | "), 0),
        (None, question, 0),
        *[(5, f"{generate_prose(50_000, 5)} {question}", 0)] * 2,
    ]
    docs = create_small_dataframe(spark, clean + contaminated, f"{DOCS}, seed int")
    assert_rows(drop_contaminated(docs, items), clean)


def test_empty_tables(spark):
    rows = [(1, generate_prose(30, 1))]
    assert_rows(
        drop_contaminated(
            create_small_dataframe(spark, rows, DOCS),
            create_small_dataframe(spark, [], ITEMS),
        ),
        rows,
    )
    assert_rows(
        find_overlaps(
            create_small_dataframe(spark, [], DOCS),
            create_small_dataframe(spark, rows, ITEMS),
        ),
        [],
    )


@pytest.mark.parametrize("wrong", [{"masks": ("1111111",)}, {"max_substitutions": 3}])
def test_rejects_rule_whose_masks_would_miss_overlaps(wrong):
    with pytest.raises(ValueError, match="mask"):
        OverlapRule(**wrong)


def test_job_matches_substring_search(spark, small_tables):
    def read_normalized_texts(table_name):
        table = pq.read_table(f"{small_tables}/{table_name}.parquet")
        return [
            (key, f" {' '.join(tokenize(text))} ")
            for key, text in zip(
                table[0].to_pylist(), table["text"].to_pylist(), strict=True
            )
        ]

    items = read_normalized_texts("benchmark")
    expected = [
        (doc_id, item_id)
        for doc_id, doc in read_normalized_texts("documents")
        for item_id, item in items
        if item in doc
    ]
    assert expected
    assert_rows(
        jobs.benchmark_overlaps(spark, small_tables)
        .select("doc_id", "item_id")
        .distinct(),
        expected,
    )
