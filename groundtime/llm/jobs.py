"""Corpus jobs, each of which applies one operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    zeroifnull,
)

from groundtime.llm.collocations import (
    MAX_SUFFIXES_PER_GROUP,
    PhraseRule,
    mine_collocations,
)
from groundtime.llm.contamination import OverlapRule, find_overlaps
from groundtime.llm.frames import materialise, text_or_empty
from groundtime.llm.html_text import BlockRules, extract_main_text
from groundtime.llm.line_dedup import LineDedupRule, drop_common_lines
from groundtime.llm.mixing import (
    cyclic_weights,
    plan_mix,
    prose_quality_weight,
    word_count,
)
from groundtime.llm.quality import QualityModel
from groundtime.llm.quotations import format_chats, thread_messages
from groundtime.llm.repeats import remove_repeats
from groundtime.llm.resampling import SamplingConfig, HashedNgrams, ImportanceModel
from groundtime.llm.secret_scan import SecretScanner
from groundtime.llm.simhash import find_near_duplicate_groups
from groundtime.llm.starter_findings import generate_starter_findings
from groundtime.llm.topk import quantise, top_inner_products
from groundtime.llm.warc import PAGE_ID_HEADER, ArchiveReadResult, write_archives
from groundtime.session import resolve_output_dir, make_timestamped_name
from groundtime.sources.catalog import Table
from groundtime.sources.files import exists
from groundtime.sources.stages import save_stage

DOCUMENTS = Table("documents", "doc_id bigint, text string, source string")
LABELS = Table("labels", "doc_id bigint, quality int")
BENCHMARK = Table("benchmark", "item_id bigint, text string")
PAGES = Table("pages", "page_id bigint, url string, html string")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>")
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)
LABELLED_FINDINGS = Table(
    "labelled_findings",
    "value string, before string, after string, path string, is_secret boolean",
)

MIN_QUALITY = 0.3
SOURCE_WEIGHT_CYCLE = (1, 2, 3)


def page_main_text(
    spark: SparkSession, data_dir: str, *, rules: BlockRules = BlockRules()
) -> DataFrame:
    """Extract the main text of each page, excluding menus, adverts, comments and markup."""
    pages = extract_main_text(PAGES.read(spark, data_dir), rules=rules)
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def threaded_chats(
    spark: SparkSession,
    data_dir: str,
    *,
    min_passage_chars: int = 1,
    part_messages: int = 256,
) -> DataFrame:
    """Format conversations as chat transcripts in reply order, removing quoted text and splitting long ones."""
    threaded = thread_messages(
        CONVERSATIONS.read(spark, data_dir), min_passage_chars=min_passage_chars
    )
    return format_chats(threaded, part_messages=part_messages)


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write all pages to WARC files, read them back, and return the record metadata for each page.

    Unreadable byte ranges are listed in ``quarantine/archive_gaps``. Raises ``OSError`` if a page is missing.
    """
    output_root = resolve_output_dir(spark, output_dir)
    archive_dir = f"{output_root}/{make_timestamped_name('archives')}"
    files = write_archives(
        PAGES.read(spark, data_dir), archive_dir, min_revisit_bytes=min_revisit_bytes
    )
    archives = ArchiveReadResult.read(spark, archive_dir).without_payloads()
    save_stage(archives.gaps, f"{output_root}/quarantine/archive_gaps")
    if (
        n_missing := files.agg(zeroifnull(F.sum("n_records"))).first()[0]
        - archives.records.count()
    ):
        raise OSError(
            f"{n_missing} pages could not be read back; see {output_root}/quarantine/archive_gaps"
        )

    headers = col("headers")
    records = archives.records.select(
        headers[PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "response"
        ),
    )
    responses = records.filter("record_type = 'response'")
    targets = materialise(
        responses.select(
            "response", "payload_bytes", col("page_id").alias("refers_to")
        ).distinct()
    )
    revisits = (
        records.filter("record_type = 'revisit'")
        .drop("payload_bytes")
        .join(targets, "response", "left")
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop("response")


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    scale: int = 256,
    query_every: int = 50,
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each vector whose id is a multiple of ``query_every``."""
    vectors = EMBEDDINGS.read(spark, data_dir).select(
        "vec_id", quantise(col("embedding"), scale).alias("embedding")
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Mix the sources with cyclic weights 1, 2 and 3, and report the number of words sampled from each document."""
    text = col("text")
    metric_cols = word_count(text).alias("size"), prose_quality_weight(text).alias(
        "quality"
    )
    plan = plan_mix(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "source", *metric_cols),
        cyclic_weights(SOURCE_WEIGHT_CYCLE),
        size=col("size"),
        quality=col("quality"),
        budget_share=budget_share,
        max_epochs=max_epochs,
        seed=seed,
    )
    sampled_words = col("copies") * col("size")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def document_quality(
    spark: SparkSession, data_dir: str, *, min_quality: float = MIN_QUALITY
) -> DataFrame:
    """Score each document's quality. One fifth of the ids are held out from training for model evaluation."""
    docs = DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    scored = fit_quality_model(spark, docs, data_dir).score(docs)
    predicted = (col("score") >= min_quality).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def repeated_spans(
    spark: SparkSession, data_dir: str, *, min_bytes: int = 200
) -> DataFrame:
    """Remove repeated spans, and report the bytes removed and a hash of the remaining text for each document."""
    return remove_repeats(DOCUMENTS.read(spark, data_dir), min_bytes=min_bytes).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate and classify candidate credentials in the documents, using the ``source`` column as the path."""
    return fit_secret_scanner(spark, data_dir).find(
        DOCUMENTS.read(spark, data_dir), path_col="source"
    )


def benchmark_overlaps(
    spark: SparkSession, data_dir: str, *, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find benchmark passages that occur in the documents, allowing for a few token substitutions."""
    return find_overlaps(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir), rule
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    docs = DOCUMENTS.read(spark, data_dir)
    groups = find_near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def target_resample(
    spark: SparkSession,
    data_dir: str,
    *,
    ngrams: HashedNgrams = HashedNgrams(),
    draw: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Compute each document's importance weight against the benchmark, then sample by weight and rank the sample."""
    docs = DOCUMENTS.read(spark, data_dir)
    return (
        ImportanceModel.fit(docs, BENCHMARK.read(spark, data_dir), ngrams)
        .rank(docs, draw)
        .drop("n_words")
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, *, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Remove lines shared by many documents, and report each document's line counts and remaining text hash."""
    deduplicated = drop_common_lines(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text"), rule
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty("text"), 256).alias("kept_sha256"),
    )


def top_collocations(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: PhraseRule = PhraseRule(),
    group_suffixes: int = MAX_SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Return each language's top collocations, with counts of the phrase (a), its two parts (l, r) and all words (n)."""
    phrases = mine_collocations(
        DOCUMENTS.read(spark, data_dir), rule, group_suffixes=group_suffixes
    )
    return phrases.withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r", "lang_words": "n"}
    )


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Fit the quality model on the labels in ``data_dir``, excluding the held-out set."""
    return QualityModel.fit(docs, LABELS.read(spark, data_dir).filter(~_is_held_out()))


def fit_secret_scanner(spark: SparkSession, data_dir: str) -> SecretScanner:
    """Fit the secret scanner on ``labelled_findings`` in ``data_dir``, falling back to the starter findings."""
    has_labelled_findings = exists(
        spark, f"{data_dir}/{LABELLED_FINDINGS.name}.parquet"
    )
    return SecretScanner.fit(
        LABELLED_FINDINGS.read(spark, data_dir)
        if has_labelled_findings
        else generate_starter_findings(spark)
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
