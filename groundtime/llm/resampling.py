"""Sample documents that resemble a target corpus, using importance resampling on hashed n-grams.

Both corpora are summarised as counts of word n-grams in a fixed number of hash buckets. A document's weight
is the mean log ratio of its buckets' probabilities. Adding Gumbel noise and taking the top scores gives a
sample without replacement (Xie et al., "Data Selection for Language Models via Importance Resampling",
2023). Text is never decoded: it is normalised with a byte table, and n-gram CRCs are computed incrementally.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice, repeat
from operator import mod
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    concat_ws,
    conv,
    desc,
    floor,
    lit,
    ln,
    sha2,
    struct,
    substring,
    when,
)

from groundtime.llm.frames import document_key, materialise, text_or_empty
from groundtime.operators.lookup import LookupTable
from groundtime.operators.ordering import with_row_number
from groundtime.session import run_concurrently
from groundtime.sources.files import read_file, write_new_file

# Log ratios, weights and scores are natural logs stored as integer thousandths, so sums are exact in any order.
_FIXED_POINT_SCALE = 1000
# Bucket counts are collected to the driver and their log ratios are broadcast; this limit keeps both small.
MAX_BUCKETS = 1 << 22
# Tokens and checksums use about 30 times the memory of the source text, so tokenise it in chunks of this size.
_PASSAGE_BYTES = 1 << 16

# Lower-cases A-Z, preserves digits and multi-byte UTF-8 sequences, and maps all other non-letter bytes to a space.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


@dataclass(frozen=True)
class HashedNgrams:
    """Feature extractor that hashes all n-grams of up to ``max_words`` words into buckets by CRC-32."""

    max_words: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 1 <= self.n_buckets <= MAX_BUCKETS:
            raise ValueError(
                f"max_words must be positive, and n_buckets from 1 to {MAX_BUCKETS}"
            )

    def passages(
        self, text: bytes, passage_bytes: int = _PASSAGE_BYTES
    ) -> Iterator[tuple[int, list[int]]]:
        """Split the text into passages and yield each one's word count and the buckets of the n-grams ending in it.

        A word is a sequence of ASCII letters, digits and non-ASCII UTF-8 characters, with A-Z lower-cased.
        """
        text = text.translate(_NORMALISATION_TABLE)
        start = 0
        overlap = []
        while start < len(text):
            stop = text.find(b" ", start + passage_bytes) + 1 or len(text)
            words = overlap + text[start:stop].split()
            yield len(words) - len(overlap), self.buckets(words, len(overlap))
            start = stop
            overlap = words[max(len(words) - self.max_words + 1, 0) :]

    def buckets(self, words: Sequence[bytes], n_overlap: int = 0) -> list[int]:
        """Return the bucket of each space-joined n-gram that ends after the first ``n_overlap`` words."""
        hashes_by_length = [list(map(crc32, words))]
        for offset in range(1, self.max_words):
            prefix_hashes = map(crc32, repeat(b" "), hashes_by_length[-1])
            hashes_by_length.append(list(map(crc32, words[offset:], prefix_hashes)))
        new_hashes = (
            islice(hashes, max(n_overlap - offset, 0), None)
            for offset, hashes in enumerate(hashes_by_length)
        )
        return list(map(mod, chain.from_iterable(new_hashes), repeat(self.n_buckets)))


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for sampling ``percent`` of the documents with at least ``min_words`` words, rounded down."""

    percent: int = 25
    min_words: int = 20
    seed: int = 7

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError("percent must lie from 0 to 100")

    def noise(self, doc_id: Column) -> Column:
        """Return Gumbel noise that depends only on the seed and the ID. A null ID is treated as an empty string."""
        digest = sha2(concat_ws("", lit(f"{self.seed}:"), doc_id.cast("string")), 256)
        uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
        return floor(-_FIXED_POINT_SCALE * ln(-ln(uniform)))


@dataclass(frozen=True)
class ImportanceModel:
    """Importance weighting model whose ``gains`` hold each bucket's log ratio of target to source probability.

    Null text is treated as empty, and text is never truncated. Duplicate rows are counted
    separately. Only the ID and text columns are used.
    """

    ngrams: HashedNgrams
    gains: Sequence[int]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        target: DataFrame,
        ngrams: HashedNgrams = HashedNgrams(),
        *,
        text_col: str = "text",
    ) -> ImportanceModel:
        """Fit the model on both corpora with add-one smoothing, so an empty corpus has a uniform distribution."""
        count_tasks = (
            partial(count_features, texts, ngrams, text_col) for texts in (docs, target)
        )
        source_counts, target_counts = run_concurrently(docs.sparkSession, *count_tasks)
        source_total, target_total = (
            float(counts.total() + ngrams.n_buckets)
            for counts in (source_counts, target_counts)
        )
        ratios = (
            (target_counts[k] + 1)
            * source_total
            / ((source_counts[k] + 1) * target_total)
            for k in range(ngrams.n_buckets)
        )
        return cls(
            ngrams,
            [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file, so later batches can be weighted consistently without refitting."""
        write_new_file(
            spark,
            path,
            json.dumps(
                {"max_words": self.ngrams.max_words, "gains": self.gains}
            ).encode(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ImportanceModel:
        """Load a saved model."""
        payload = json.loads(read_file(spark, path))
        return cls(
            HashedNgrams(payload["max_words"], len(payload["gains"])), payload["gains"]
        )

    def rank(
        self,
        docs: DataFrame,
        config: SamplingConfig = SamplingConfig(),
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return every row's ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

        The weight is the floored mean of the features' log ratios, or 0 if there are no features. The score is
        the weight plus Gumbel noise. Sampled rows are ranked from 1 by descending score, with ties broken by
        ascending ID, nulls last. All other rows have a null rank. Empty input returns no rows.
        """
        ranked = self._ranked(docs, config, id_col, text_col)
        return ranked.select(col("doc.id").alias("doc_id"), *ranked.columns[1:])

    def resample(
        self,
        docs: DataFrame,
        config: SamplingConfig = SamplingConfig(),
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return the rows sampled by :meth:`rank` and any with the same ID and text, preserving all columns."""
        sampled_keys = (
            self._ranked(docs, config, id_col, text_col)
            .filter("rank is not null")
            .select("doc")
            .distinct()
        )
        keyed_rows = docs.select(
            document_key(id_col, text_col).alias("doc"), struct("*").alias("row")
        )
        joined = LookupTable.of(sampled_keys, "doc").attach(
            keyed_rows, col("doc"), {"drawn": "doc"}, ["doc"]
        )
        return joined.filter("drawn is not null").select("row.*")

    def _ranked(
        self, docs: DataFrame, config: SamplingConfig, id_col: str, text_col: str
    ) -> DataFrame:
        ngrams = self.ngrams
        log_ratios = docs.sparkSession.sparkContext.broadcast(self.gains)
        field_names = ["n_words", "n_features", "weight"]

        def compute_stats(text: bytes) -> tuple[int, int, int]:
            n_words = n_features = total = 0
            for n_passage_words, buckets in ngrams.passages(text):
                n_words = n_words + n_passage_words
                n_features = n_features + len(buckets)
                total += sum(map(log_ratios.value.__getitem__, buckets))
            return n_words, n_features, total // max(n_features, 1)

        def compute_batch_stats(texts: pa.Array) -> pa.Array:
            return pa.array(
                [compute_stats(text.as_py()) for text in texts],
                pa.struct(dict.fromkeys(field_names, pa.int64())),
            )

        stats = arrow_udf(
            compute_batch_stats, ", ".join(f"{name} long" for name in field_names)
        )(_encode_utf8(text_col))
        weighted = docs.select(
            document_key(id_col, text_col).alias("doc"), stats.alias("of")
        ).select("doc", "of.*")
        scored = materialise(
            weighted.withColumn("score", col("weight") + config.noise(col("doc.id")))
        )

        is_too_short = col("n_words") < config.min_words
        sample_size = config.percent * scored.filter(~is_too_short).count() // 100
        sort_order = [
            is_too_short,
            desc("score"),
            asc_nulls_last("doc.id"),
            "doc.version",
        ]
        rank = col("rank")
        return with_row_number(scored, sort_order, "rank", start=1).withColumn(
            "rank", when(rank <= sample_size, rank)
        )


def count_features(
    texts: DataFrame, ngrams: HashedNgrams, text_col: str = "text"
) -> Counter[int]:
    """Count the features of all texts by bucket. Each task pre-aggregates to at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in batches:
            for text in batch[0]:
                for _, buckets in ngrams.passages(text.as_py()):
                    counts.update(buckets)
        if counts:
            yield pa.record_batch(
                {"bucket": list(counts), "count": list(counts.values())}
            )

    partial_counts = texts.select(_encode_utf8(text_col)).mapInArrow(
        count_partition, "bucket long, count long"
    )
    return Counter(dict(partial_counts.groupBy("bucket").sum("count").collect()))


def _encode_utf8(text_col: str) -> Column:
    return text_or_empty(text_col).cast("binary").alias("text")
