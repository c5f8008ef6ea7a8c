"""Document quality scoring with a conditional random field (CRF) over lines.

The CRF labels each line good or bad from surface features of the line and its two neighbours. A
document's score is the expected fraction of its characters in good lines. The features use no
vocabulary, so one model works for any language that separates words with spaces.
"""

from __future__ import annotations

import json
import math
import operator
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    length,
    size,
    struct,
    xxhash64,
)

from groundtime.functions.values import named
from groundtime.llm.crf import LinearChainCRF
from groundtime.llm.frames import positions_within_runs, sanitise_utf8, materialise
from groundtime.sources.files import read_file, write_new_file

LINE_FEATURES = (
    "is_line",
    "log_words",
    "ends_sentence",
    "starts_with_capital",
    "copies_in_document",
    "share_of_document",
    "long_words",
    "capitals",
    "digits",
    "symbols",
    "repeated_words",
    "doubled_words",
)
# Features from this index onward are per-word rates, which are more informative on longer lines.
_FIRST_RATE_INDEX = LINE_FEATURES.index("capitals")
_SYMBOLS = "".join(sorted(set(string.punctuation) - set(".,;:?'\"()-")))
_CHARACTER_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _SYMBOLS.encode(),
)
_DOCUMENT_BATCH_SIZE = 1000


@dataclass(frozen=True)
class QualityModel:
    """A fitted line-level CRF for scoring document quality."""

    chain: LinearChainCRF

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "quality",
        max_documents: int = 4000,
        max_lines: int = 100_000,
        penalty: float = 0.1,
        splice: bool = True,
    ) -> QualityModel:
        """Fit the model on documents labelled 1 (good) or 0 (bad). Each line inherits its document's label.

        Training uses a sample, selected by id hash, of at most ``max_documents`` labelled ids and
        ``max_lines`` lines. Rows with a null id or any other label are ignored, and an id with
        both labels counts as bad. With no training examples, every non-blank text scores 0.5.

        Document-level labels contain no label transitions. With ``splice``, the sample is augmented by pairing
        good and bad documents and inserting one into the other, so the CRF learns to detect junk within prose.
        """
        valid_labels = labels.select(
            named(id_col).alias("id"), named(label_col).cast("int").alias("label")
        )
        valid_labels = (
            valid_labels.filter("id is not null and label in (0, 1)")
            .groupBy("id")
            .agg(F.min("label").alias("label"))
        )
        id_hash = xxhash64("id")
        sampled_labels = materialise(
            valid_labels.orderBy(id_hash, "id").limit(max_documents)
        )

        @arrow_udf("array<double>")
        def extract_features(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    _extract_document_features(text)[1].ravel()
                    for text in texts.to_pylist()
                ],
                pa.list_(pa.float64()),
            )

        texts = docs.select(
            named(id_col).alias("id"), sanitise_utf8(text_col).alias("text")
        )
        # Deduplicate by id; otherwise repeated ids would make the sample size unbounded.
        examples = (
            texts.join(broadcast(sampled_labels), "id")
            .groupBy("id", "label")
            .agg(F.min("text").alias("text"))
        )
        feature_cols = extract_features("text").alias("values"), length("text").alias(
            "chars"
        )
        examples = materialise(examples.select("id", "label", *feature_cols))
        line_counts = examples.select(
            "id", (size("values") / len(LINE_FEATURES)).alias("lines")
        )
        cumulative_lines = F.sum("lines").over(Window.orderBy(id_hash, "id"))
        line_counts = (
            line_counts.filter(col("lines") <= max_lines)
            .withColumn("fits", cumulative_lines <= max_lines)
            .filter("fits")
        )
        sample = examples.join(broadcast(line_counts), "id").toArrow().sort_by("id")

        lengths = sample["lines"].to_numpy().astype(np.int64)
        features = (
            sample["values"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(LINE_FEATURES))
        )
        training_data = (
            features,
            np.repeat(sample["label"].to_numpy(), lengths),
            lengths,
        )
        if splice:
            spliced = _generate_spliced_examples(
                features,
                lengths,
                sample["label"].to_numpy(),
                sample["chars"].to_numpy().astype(float),
            )
            training_data = map(
                np.concatenate, zip(training_data, *spliced, strict=True)
            )
        features, line_labels, lengths = training_data
        return cls(
            LinearChainCRF.fit(
                _add_context_features(features, lengths), line_labels, lengths, penalty
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file, so that later runs can score without labels."""
        parameters = {
            "weights": self.chain.weights.tolist(),
            "transitions": self.chain.transitions.tolist(),
        }
        write_new_file(
            spark, path, json.dumps({"features": LINE_FEATURES, **parameters}).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a saved model. Raises ``ValueError`` if it was fitted on different features."""
        saved = json.loads(read_file(spark, path))
        if tuple(saved["features"]) != LINE_FEATURES:
            raise ValueError(f"The model in {path} was fitted on other line features")
        return cls(
            LinearChainCRF(np.array(saved["weights"]), np.array(saved["transitions"]))
        )

    def score(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Add ``line_scores``, each non-blank line's probability of being good, and their length-weighted mean ``score``.

        Every row and every line is scored, without a shuffle. A null, empty or blank text has
        no lines and scores 0. Other columns pass through, except that the two output columns are overwritten.
        Empty input returns no rows.
        """
        crf = self.chain

        @arrow_udf("score double, line_scores array<double>")
        def score_batch(texts: pa.Array) -> pa.Array:
            offsets = range(0, len(texts), _DOCUMENT_BATCH_SIZE)
            return pa.concat_arrays(
                [
                    _score_texts(crf, texts[i : i + _DOCUMENT_BATCH_SIZE].to_pylist())
                    for i in offsets
                ]
            )

        scores = score_batch(sanitise_utf8(text_col))
        return docs.withColumns(
            {"score": scores["score"], "line_scores": scores["line_scores"]}
        )

    def keep(
        self, docs: DataFrame, min_score: float, *, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least ``min_score``, with all columns unchanged."""
        rows = docs.select(struct("*").alias("row"), named(text_col).alias("text"))
        return self.score(rows).filter(col("score") >= min_score).select("row.*")


def _score_texts(crf: LinearChainCRF, texts: Sequence[str]) -> pa.StructArray:
    line_chars, features = zip(*map(_extract_document_features, texts), strict=True)
    lengths, line_chars = np.array(
        [len(lines) for lines in line_chars]
    ), np.concatenate(line_chars)
    good_probs = crf.marginals(
        _add_context_features(np.concatenate(features), lengths), lengths
    )
    doc_indices = np.repeat(np.arange(len(texts)), lengths)
    good_chars, total_chars = (
        np.bincount(doc_indices, weights, len(texts))
        for weights in (good_probs * line_chars, line_chars)
    )
    line_scores = pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), good_probs
    )
    scores = good_chars / np.maximum(total_chars, 1)
    return pa.StructArray.from_arrays([scores, line_scores], ["score", "line_scores"])


def _generate_spliced_examples(
    features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, doc_chars: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, list[int]]]:
    """Insert documents into ones with the opposite label, yielding each result's features, labels and line count.

    Each document is used at most once, so the spliced examples have no more lines in total than the originals.
    """
    line_indices = np.split(np.arange(len(features)), np.cumsum(lengths))
    line_labels = np.repeat(labels, lengths)
    doc_chars_by_line = np.repeat(doc_chars, lengths)
    rng = np.random.default_rng(0)
    good_docs, bad_docs = (
        rng.permutation(np.flatnonzero((labels == label) & (lengths > 0)))
        for label in (1, 0)
    )
    for outer_doc, inner_doc in map(
        rng.permutation, zip(good_docs, bad_docs, strict=False)
    ):
        order = np.insert(
            line_indices[outer_doc],
            rng.integers(lengths[outer_doc] + 1),
            line_indices[inner_doc],
        )
        spliced = features[order]
        spliced[:, LINE_FEATURES.index("share_of_document")] *= doc_chars_by_line[
            order
        ] / (doc_chars[outer_doc] + 1 + doc_chars[inner_doc])
        yield spliced, line_labels[order], [len(order)]


def _extract_document_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and the :data:`LINE_FEATURES` of each non-blank line."""
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    features_by_line = {
        line: _extract_line_features(line, count, len(text))
        for line, count in Counter(lines).items()
    }
    features = np.array([features_by_line[line] for line in lines], np.float64).reshape(
        -1, len(LINE_FEATURES)
    )
    return np.fromiter(map(len, lines), np.float64, len(lines)), features


def _extract_line_features(
    line: str, n_occurrences: int, doc_chars: int
) -> tuple[float, ...]:
    encoded, words = line.encode(), line.split()
    return (
        1,
        min(math.log(len(words)), 6) / 3,
        line[-1] in ".?\"')",
        line[0].isupper(),
        1 - 1 / n_occurrences,
        len(line) * n_occurrences / doc_chars,
        min(len(line) / len(words), 40) / 10,
        *[
            min(
                2
                * (len(encoded) - len(encoded.translate(None, char_class)))
                / len(words),
                1,
            )
            for char_class in _CHARACTER_CLASSES
        ],
        1 - len(set(words)) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
    )


def _add_context_features(features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Extend each line's features with its rates scaled by log word count and the features of adjacent lines."""
    is_first = positions_within_runs(lengths) == 0
    prev_features = np.roll(features, 1, axis=0) * ~is_first[:, None]
    next_features = np.roll(features * ~is_first[:, None], -1, axis=0)
    log_words = features[:, [LINE_FEATURES.index("log_words")]]
    rates = features[:, _FIRST_RATE_INDEX:]
    return np.hstack(
        [
            features,
            rates * log_words,
            np.square(rates) * log_words,
            prev_features,
            next_features,
        ]
    )
