"""Tests for importance resampling against a reference implementation that materialises every n-gram."""

import hashlib
import math
import re
import tracemalloc
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from groundtime.llm import jobs
from groundtime.llm.resampling import SamplingConfig, HashedNgrams, ImportanceModel
from groundtime.session import create_small_dataframe
from tests.helpers import assert_rows
from tests.llm.texts import generate_prose, words

DOCS = "doc_id long, text string"
TARGET = "text string"


def reference_tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda m: m[0].lower(), text or ""),
    )


def reference_buckets(text, max_words=2, n_buckets=10_000):
    tokens = reference_tokenize(text)
    ngrams = (
        tokens[i : i + n]
        for n in range(1, max_words + 1)
        for i in range(len(tokens) - n + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams]


def reference_ranking(docs, targets, percent=25):
    raw_counts = Counter(
        bucket for _, text in docs for bucket in reference_buckets(text)
    )
    target_counts = Counter(
        bucket for text in targets for bucket in reference_buckets(text)
    )
    n_raw = raw_counts.total() + 10_000
    n_target = target_counts.total() + 10_000
    log_ratios = {
        k: math.floor(
            1000
            * math.log(
                (target_counts[k] + 1) * n_raw / ((raw_counts[k] + 1) * n_target)
            )
        )
        for k in raw_counts
    }
    rows = []
    for doc_id, text in docs:
        buckets = reference_buckets(text)
        weight = (
            sum(log_ratios[bucket] for bucket in buckets) // len(buckets)
            if buckets
            else 0
        )
        id_hash = int(
            hashlib.sha256(
                f"7:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        rows.append(
            (
                doc_id,
                len(reference_tokenize(text)),
                len(buckets),
                weight,
                weight + gumbel_noise,
            )
        )
    rows.sort(key=lambda row: (row[1] < 20, -row[4], row[0] is None, row[0]))
    sample_size = percent * sum(row[1] >= 20 for row in rows) // 100
    return [
        (*row, rank if rank <= sample_size else None)
        for rank, row in enumerate(rows, start=1)
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.text(st.characters(max_codepoint=0xFF) | st.sampled_from(" aZ語😀 İ")),
    st.integers(1, 4),
)
def test_incremental_checksums_match_checksums_of_joined_ngrams(text, max_words):
    passages = HashedNgrams(max_words, 97).passages(text.encode())
    assert [
        bucket for _, buckets in passages for bucket in buckets
    ] == reference_buckets(text, max_words, 97)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.text("  ,aZé語", max_size=40), st.integers(1, 4), st.integers(1, 9))
def test_splitting_into_passages_does_not_drop_or_duplicate_ngrams(
    text, max_words, passage_bytes
):
    passages = list(HashedNgrams(max_words).passages(text.encode(), passage_bytes))
    assert sum(n_words for n_words, _ in passages) == len(reference_tokenize(text))
    assert sorted(bucket for _, buckets in passages for bucket in buckets) == sorted(
        reference_buckets(text, max_words)
    )


def test_peak_memory_stays_below_twice_the_text_size():
    text = b"many different passages " * 200_000
    tracemalloc.start()
    n_features = sum(len(buckets) for _, buckets in HashedNgrams().passages(text))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_features == 2 * 600_000 - 1 and peak < 2 * len(text)


def test_handles_edge_case_rows(spark, many_partitions):
    rows = [(doc_id, generate_prose(15 + doc_id, doc_id)) for doc_id in range(30)]
    rows += [
        (30, None),
        (31, ""),
        (32, "?! \n"),
        (-33, "ÉCOLE école École_2 " * 9),
        (None, generate_prose(40, "no id")),
    ]
    rows += [
        (34, generate_prose(60_000, "long")),
        (5, generate_prose(50, "same id")),
        *[(35, generate_prose(25, "copy"))] * 3,
    ]
    targets = [generate_prose(30, 20), None, "", generate_prose(30, 20)]
    docs = (
        create_small_dataframe(spark, rows, DOCS)
        .selectExpr("*", "1 AS weight", "'x' AS doc", "NULL AS rank")
        .repartition(3)
    )
    model = ImportanceModel.fit(
        docs, create_small_dataframe(spark, zip(targets), TARGET)
    )
    assert_rows(
        model.rank(docs, SamplingConfig(percent=70)),
        reference_ranking(rows, targets, 70),
    )


def test_breaks_ties_by_smallest_id(spark, many_partitions):
    rows = [(doc_id, "word " * 20) for doc_id in range(2000)]
    docs = create_small_dataframe(spark, rows, DOCS)
    expected = reference_ranking(rows, [])
    assert len({score for *_, score, rank in expected if rank}) < 480
    assert_rows(ImportanceModel.fit(docs, docs.limit(0)).rank(docs), expected)


def test_sample_favours_target_distribution_and_preserves_columns(spark):
    topics = {
        name: " ".join(words(40, name)) for name in ("law", "sport", "food", "art")
    }
    rows = [
        (100 * i + n, text, name)
        for i, (name, text) in enumerate(topics.items())
        for n in range(100)
    ]
    docs = create_small_dataframe(spark, rows, f"{DOCS}, row string")
    model = ImportanceModel.fit(docs, docs.filter("row = 'law'"))
    sampled_ids = {
        row.doc_id
        for row in model.rank(docs, SamplingConfig(10))
        .filter("rank is not null")
        .collect()
    }
    assert len(sampled_ids) == 40 and sum(doc_id < 100 for doc_id in sampled_ids) > 34
    assert_rows(
        model.resample(docs, SamplingConfig(10)),
        [row for row in rows if row[0] in sampled_ids],
    )


def test_model_save_load_round_trip(spark, tmp_path):
    docs = create_small_dataframe(
        spark, [(1, generate_prose(30, 1)), (2, generate_prose(30, 2))], DOCS
    )
    model = ImportanceModel.fit(docs, docs.filter("doc_id = 1"), HashedNgrams(3, 50))
    model.save(spark, str(tmp_path / "gains.json"))
    assert ImportanceModel.load(spark, str(tmp_path / "gains.json")) == model


def test_empty_input_returns_no_rows(spark):
    docs = create_small_dataframe(spark, [], DOCS)
    model = ImportanceModel.fit(docs, docs)
    assert not any(model.gains)
    assert_rows(model.rank(docs), [])
    assert_rows(model.resample(docs), [])


@pytest.mark.parametrize(
    "wrong",
    [
        lambda: HashedNgrams(0),
        lambda: HashedNgrams(2, 2**30),
        lambda: SamplingConfig(101),
    ],
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        wrong()


def test_job_matches_reference(spark, small_tables):
    docs = pq.read_table(f"{small_tables}/documents.parquet").to_pylist()
    targets = pq.read_table(f"{small_tables}/benchmark.parquet")["text"].to_pylist()
    expected = reference_ranking(
        [(doc["doc_id"], doc["text"]) for doc in docs], targets
    )
    ranking = jobs.target_resample(spark, small_tables)
    assert ranking.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")
    ]
    assert_rows(ranking, [(doc_id, *rest) for doc_id, _, *rest in expected])
