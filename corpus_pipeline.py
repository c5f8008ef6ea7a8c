"""Build a training mix from raw documents: quality filtering, deduplication, decontamination, redaction and mixing.

Each stage takes the Spark session, the previous stage's output, and the directory containing the auxiliary
tables. All stages except the last preserve their input columns, including extra ones. See each stage's
operator for how it handles null texts, null or duplicate ids, and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from groundtime.llm import jobs
from groundtime.llm.contamination import drop_contaminated
from groundtime.llm.mixing import (
    cyclic_weights,
    plan_mix,
    prose_quality_weight,
    expand_mix_plan,
    word_count,
)
from groundtime.llm.simhash import drop_near_duplicates
from groundtime.session import resolve_output_dir
from groundtime.sources.stages import save_stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model, including null and blank ones."""
    return jobs.fit_quality_model(spark, docs, sf_dir).keep(docs, jobs.MIN_QUALITY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Duplicate rows are reduced to one."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, jobs.BENCHMARK.read(spark, sf_dir))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. Preserves all rows and null values."""
    redacted = jobs.fit_secret_scanner(spark, sf_dir).redact(docs, path_col="source")
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per copy of a document in the mix, with ``size`` and ``epoch``. Drops documents with no words.

    Existing ``size`` and ``epoch`` columns are overwritten; ``source_size``, ``target`` and ``copies`` are dropped.
    """
    text = col("text")
    weights = cyclic_weights(jobs.SOURCE_WEIGHT_CYCLE)
    return expand_mix_plan(
        plan_mix(
            docs, weights, size=word_count(text), quality=prose_quality_weight(text)
        )
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage's output is written to Parquet and read by the next."""
    output_root = resolve_output_dir(spark, output_dir)
    docs = jobs.DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = save_stage(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
