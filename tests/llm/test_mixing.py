"""Tests for source mixing: targets against hand-computed and iterative references, sampling against a per-source sort."""

import math

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from groundtime.llm import jobs
from groundtime.llm.mixing import (
    cyclic_weights,
    named_weights,
    plan_mix,
    prose_quality_weight,
    expand_mix_plan,
    word_count,
)
from groundtime.session import create_small_dataframe
from tests.helpers import assert_rows

DOCS_SCHEMA = "doc_id long, source string, size long, quality double"


def build_mix_plan(docs, weights, **options):
    return plan_mix(docs, weights, size=col("size"), quality=col("quality"), **options)


def reference_targets(sizes, weights):
    targets, capped = {}, set()
    while True:
        budget = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        scale = budget / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: 3 * sizes[source] if source in capped else scale * weights[source]
            for source in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    rows = [
        (1, "B", 840, 1.0),
        (2, "a", 10, 1.0),
        (3, "é", 150, 1.0),
        (4, None, 0, 1.0),
    ]
    targets = build_mix_plan(
        create_small_dataframe(spark, rows, DOCS_SCHEMA), cyclic_weights([1, 2, 3])
    ).select("source", "target", "copies")
    assert_rows(
        targets, [("B", 520.0, 1), ("a", 30.0, 3), ("é", 450.0, 3), (None, 0.0, 0)]
    )


def test_partial_epoch_is_sampled_in_quality_weighted_key_order(spark):
    docs = spark.range(3000, numPartitions=3).selectExpr(
        "id AS doc_id",
        "if(id % 5 = 0, 'rare', 'hot') AS source",
        "1 + id % 7 AS size",
        "if(id % 2 = 0, 4D, 1D) AS quality",
    )
    plan = build_mix_plan(
        docs, named_weights({"hot": 1, "rare": 6}), budget_share=0.55, seed=7
    )
    pdf = plan.withColumn("draw", xxhash64(lit(7), "doc_id", "size")).toPandas()
    pdf["key"] = [
        -math.log((draw % 2**64 // 4096 + 0.5) / 2**52) for draw in pdf.draw.tolist()
    ] / pdf.quality
    for _, group in pdf.sort_values("key").groupby("source"):
        epochs, remainder = divmod(group.target.iloc[0], group["size"].sum())
        assert list(group.copies) == list(
            epochs + (group["size"].cumsum() - group["size"] / 2 <= remainder)
        )
    assert set(pdf[pdf.source == "rare"].copies) == {2, 3}
    sampling_rates = pdf[pdf.source == "hot"].groupby("quality").copies.mean()
    assert 2.5 < sampling_rates[4.0] / sampling_rates[1.0] < 5.5


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", 10, 1.0),
        (1, "a", 10, 1.0),
        (2, "a", 10, None),
        (3, "a", 10, math.nan),
        (None, "a", 10, -1.0),
    ]
    rows += [(4, "a", None, 1.0), (5, None, 10**15, 1.0), (6, "b", 5, 1.0)]
    docs = create_small_dataframe(spark, rows, DOCS_SCHEMA).selectExpr(
        "*", "'mine' AS key", "0 AS target"
    )
    mixed = expand_mix_plan(
        build_mix_plan(
            docs, named_weights({"a": 2, "b": 1}), budget_share=30 / (10**15 + 55)
        )
    )
    assert_rows(
        mixed.select("doc_id", "key", "epoch"),
        [(1, "mine", 0), (1, "mine", 0), (6, "mine", 0), (6, "mine", 1)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        build_mix_plan(
            create_small_dataframe(spark, [], DOCS_SCHEMA), cyclic_weights([1])
        ).count()
        == 0
    )


def test_word_count_and_prose_quality_weight(spark):
    texts = create_small_dataframe(
        spark,
        zip([None, "", "one\vtwo two, three.", "BUY!! NOW!!", "word " * 200_000]),
        "text string",
    )
    result = texts.select(word_count(col("text")), prose_quality_weight(col("text")))
    assert_rows(result, [(0, 1.0), (0, 1.0), (3, 1.0), (2, 0.05), (200_000, 1.0)])


def test_job_approximates_targets_and_is_deterministic(spark, tiny_tables):
    first_run = jobs.source_mix(spark, tiny_tables).toArrow()
    assert_rows(jobs.source_mix(spark, tiny_tables), first_run)
    pdf = first_run.to_pandas().merge(
        pd.read_parquet(f"{tiny_tables}/documents.parquet"), "outer"
    )
    assert list(pdf["size"]) == [len(text.encode().split()) for text in pdf.text]
    assert (pdf.taken <= 3 * pdf["size"]).all()

    by_source = pdf.groupby("source")
    sizes = by_source["size"].sum().to_dict()
    expected = reference_targets(
        sizes, {source: 1 + rank % 3 for rank, source in enumerate(sorted(sizes))}
    )
    assert by_source.target.max().to_dict() == pytest.approx(expected)
    assert (
        (by_source.taken.sum() - by_source.target.max()).abs()
        <= by_source["size"].max() / 2
    ).all()
