"""Exact substring deduplication of a corpus using sharded suffix arrays.

A *window* is a substring of the minimum match length. Its *anchor* is its minimizer (the smallest hash
of its byte n-grams), so identical windows have the same anchor at any position. A *piece* is a document
segment covered by consecutive windows that share an anchor. Partitioning the pieces by anchor therefore
places all occurrences of a window in one small suffix array, with no cross-shard comparisons. Pieces
with a skewed anchor, which would overflow a shard, are split recursively using longer n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    substring,
)
from xxhash import xxh3_128_digest

from groundtime.llm.frames import (
    document_key,
    positions_within_runs,
    materialise,
    text_or_empty,
    rebatch_by_key,
)
from groundtime.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from groundtime.session import get_shuffle_partitions

# A piece is keyed by its anchor and the two halves of a 128-bit digest of its content.
_PIECE_KEY = ["anchor", "digest", "check"]
_PIECE_SCHEMA = ", ".join(f"{name} long" for name in _PIECE_KEY)
_WINDOW_BATCH_SIZE = 1 << 16
_SEPARATOR = 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def remove_repeats(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_bytes: int = 200,
    shard_pieces: int = 4096,
    max_anchor_pieces: int = 8192,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a document. Matches never cross
    document boundaries. Each suffix array covers about ``shard_pieces`` pieces. An anchor with more than
    ``max_anchor_pieces`` distinct pieces, such as one at the boundary of a very common passage, is
    split across additional shards. Neither setting affects the result.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, as byte
    offsets ``start`` and ``stop``) and ``kept`` (the remaining bytes; a span may split a multi-byte character).

    Null text is treated as empty, and text length is unlimited. IDs may be null or duplicated: every row is a
    document, so duplicate rows match each other. Other columns are ignored. Empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select(
        document_key(id_col, text_col), text_or_empty(text_col).cast("binary")
    ).toDF("doc", "data")
    doc_type = texts.schema["doc"].dataType.simpleString()
    config = _SearchConfig(min_bytes, shard_pieces, max_anchor_pieces)
    repeated_spans = config.repeated(
        texts.withColumn("copies", lit(1)), 1 << max(min_bytes.bit_length() - 2, 0)
    )
    spans_by_doc = repeated_spans.groupBy("doc").agg(
        collect_set(array("start", "stop")).alias("found")
    )
    schema = f"doc {doc_type}, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
    deduplicated = texts.join(materialise(spans_by_doc), "doc", "left").mapInArrow(
        _remove_spans, schema
    )
    return deduplicated.select(
        col("doc.id").alias("doc_id"), "n_bytes", "spans", "kept"
    )


class _SearchConfig(NamedTuple):
    """Size parameters passed to :func:`remove_repeats`."""

    min_bytes: int
    shard_pieces: int
    max_anchor_pieces: int

    def repeated(self, texts: DataFrame, anchor_bytes: int) -> DataFrame:
        """Return ``doc``, ``start`` and ``stop`` of repeated spans, counting each text ``copies`` times."""
        locate_pieces = partial(
            _locate_pieces, min_bytes=self.min_bytes, anchor_bytes=anchor_bytes
        )
        passthrough_schema = (
            f"doc {texts.schema['doc'].dataType.simpleString()}, copies int"
        )
        locations = materialise(
            texts.mapInArrow(
                locate_pieces,
                f"{passthrough_schema}, {_PIECE_SCHEMA}, at int, length int, recurs boolean",
            )
        )
        # A window whose anchor occurs only once has no duplicate, so most of the corpus skips suffix sorting.
        repeated_anchors = (
            locations.groupBy("anchor")
            .agg(expr("sum(copies) > 1 OR any(recurs) AS twice"))
            .filter("twice")
        )
        locations = materialise(
            locations.drop("recurs").join(
                materialise(repeated_anchors.select("anchor")), "anchor", "left_semi"
            )
        )

        # An anchor that hashes the whole window has a single piece and cannot be split further.
        pieces = _fetch_distinct_pieces(
            texts,
            locations,
            self.max_anchor_pieces if anchor_bytes < self.min_bytes else math.inf,
        )
        shards = (
            pieces.filter("not crowded")
            .drop("crowded")
            .repartition(get_shuffle_partitions(texts.sparkSession), "anchor")
        )
        search_shards = partial(
            _search_shards, min_bytes=self.min_bytes, shard_pieces=self.shard_pieces
        )
        spans = shards.sortWithinPartitions("anchor").mapInArrow(
            search_shards, f"{_PIECE_SCHEMA}, start int, stop int"
        )
        if not (skewed_pieces := pieces.filter("crowded")).isEmpty():
            skewed_texts = skewed_pieces.select(
                struct(_PIECE_KEY), "content", expr("int(least(copies, 2))")
            )
            next_anchor_bytes = self.min_bytes - (self.min_bytes - anchor_bytes) // 8
            skewed_spans = self.repeated(
                skewed_texts.toDF("doc", "data", "copies"), next_anchor_bytes
            )
            spans = spans.union(skewed_spans.select("doc.*", "start", "stop"))
        return locations.join(materialise(spans), _PIECE_KEY).selectExpr(
            "doc", "at + start AS start", "at + stop AS stop"
        )


def _fetch_distinct_pieces(
    texts: DataFrame, locations: DataFrame, max_anchor_pieces: float
) -> DataFrame:
    """Return each distinct piece with its content, its occurrence count and whether its anchor is skewed."""
    first_location = F.min(struct("doc", "at", "length"))
    pieces = materialise(
        locations.groupBy(*_PIECE_KEY).agg(
            F.sum("copies").alias("copies"), first_location.alias("first")
        )
    )
    skewed_anchors = (
        pieces.groupBy("anchor")
        .agg((count("*") > max_anchor_pieces).alias("crowded"))
        .filter("crowded")
    )
    pieces_by_doc = (
        pieces.join(materialise(skewed_anchors), "anchor", "left")
        .groupBy(col("first.doc").alias("doc"))
        .agg(
            collect_list(
                struct(*_PIECE_KEY, "copies", "crowded", "first.at", "first.length")
            ).alias("wanted")
        )
    )
    content = substring("data", col("at") + 1, col("length"))
    pieces_with_text = texts.join(pieces_by_doc, "doc").select("data", inline("wanted"))
    return materialise(
        pieces_with_text.select(
            *_PIECE_KEY,
            "copies",
            isnotnull("crowded").alias("crowded"),
            content.alias("content"),
        )
    )


def _locate_pieces(
    batches: Iterable[pa.RecordBatch], min_bytes: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    dtypes = dict.fromkeys(_PIECE_KEY, np.int64) | {
        "at": np.int32,
        "length": np.int32,
        "recurs": bool,
    }
    for batch in batches:
        row_indices, chunk_results = [], []
        for row_index, value in enumerate(batch["data"]):
            data = value.as_py()
            for offset in range(0, len(data) - min_bytes + 1, _WINDOW_BATCH_SIZE):
                chunk = data[offset : offset + _WINDOW_BATCH_SIZE + min_bytes - 1]
                anchors, starts, stops, is_repeated = _split_into_pieces(
                    chunk, min_bytes, anchor_bytes
                )
                digests = [
                    xxh3_128_digest(chunk[piece])
                    for piece in map(slice, starts.tolist(), stops.tolist())
                ]
                digest_halves = (
                    np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
                )
                chunk_results.append(
                    (
                        anchors,
                        *digest_halves,
                        starts + offset,
                        stops - starts,
                        is_repeated,
                    )
                )
                row_indices.extend([row_index] * len(anchors))
        if row_indices:
            columns = map(
                np.ndarray.astype,
                map(np.concatenate, zip(*chunk_results, strict=True)),
                dtypes.values(),
            )
            passthrough = batch.select(["doc", "copies"]).take(row_indices)
            yield pa.record_batch(
                [*passthrough.columns, *columns], [*passthrough.column_names, *dtypes]
            )


def _split_into_pieces(
    data: bytes, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each piece's anchor, start and stop, and whether the anchor occurs more than once in the text.

    An anchor can repeat within a single piece, in which case that piece's windows may duplicate each other.
    """
    width = 8 if anchor_bytes >= 8 else 1
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
        np.uint64
    )
    while step := min(width, anchor_bytes - width):
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[step:]
        hashes, width = mixed, width + step
    hashes *= _HASH_MULTIPLIER

    hashes_per_window = min_bytes - width + 1
    anchors, n_covered = hashes, 1
    while n_covered < hashes_per_window:
        step = min(n_covered, hashes_per_window - n_covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        n_covered = n_covered + step

    # Periodic text produces long runs of windows with the same anchor, which may need splitting into several pieces.
    boundaries = np.concatenate(
        ([0], (anchors[1:] != anchors[:-1]).nonzero()[0] + 1, [len(anchors)])
    )
    if (run_lengths := boundaries[1:] - boundaries[:-1]).max() > hashes_per_window:
        pieces_per_run = -(-run_lengths // hashes_per_window)
        boundaries = np.append(
            np.repeat(boundaries[:-1], pieces_per_run)
            + hashes_per_window * positions_within_runs(pieces_per_run),
            len(anchors),
        )
    anchors = anchors[boundaries[:-1]]
    candidate_hashes = np.sort(hashes[hashes <= anchors.max()])
    is_repeated = (
        candidate_hashes.searchsorted(anchors, side="right")
        - candidate_hashes.searchsorted(anchors)
        > 1
    )
    return anchors, boundaries[:-1], boundaries[1:] + (min_bytes - 1), is_repeated


def _search_shards(
    batches: Iterable[pa.RecordBatch], min_bytes: int, shard_pieces: int
) -> Iterator[pa.RecordBatch]:
    for shard in rebatch_by_key(batches, "anchor", shard_pieces):
        anchors = shard["anchor"].to_numpy()
        is_duplicate = shard["copies"].to_numpy() > 1
        # A duplicate piece is repeated in full. Index it only if a unique piece with the same anchor may match part of it.
        indexed_rows = np.flatnonzero(np.isin(anchors, anchors[~is_duplicate]))
        piece_indices, starts, stops = _find_repeated_spans(
            shard["content"].take(indexed_rows).to_pylist(), min_bytes
        )
        in_unique_piece = ~is_duplicate[indexed_rows[piece_indices]]

        lengths = pc.binary_length(shard["content"]).to_numpy()[is_duplicate]
        spans = shard.select(_PIECE_KEY).take(
            np.append(
                indexed_rows[piece_indices[in_unique_piece]],
                np.flatnonzero(is_duplicate),
            )
        )
        spans = spans.append_column(
            "start",
            pa.array(np.append(starts[in_unique_piece], 0 * lengths), pa.int32()),
        )
        yield from spans.append_column(
            "stop", pa.array(np.append(stops[in_unique_piece], lengths), pa.int32())
        ).to_batches()


def _find_repeated_spans(
    contents: Sequence[bytes], min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the piece index, start and stop of each run of windows that occur more than once among the pieces."""
    sizes = np.array([len(content) + 1 for content in contents] + [1])
    offsets = np.cumsum(sizes) - sizes
    text = (
        np.frombuffer(b" ".join([*contents, b" "]), np.uint8).astype(np.uint16)
        + _SEPARATOR
        + 1
    )
    text[offsets[1:] - 1] = _SEPARATOR
    text[-1] = 0

    previous_suffix, lcp = compute_permuted_lcp(text, build_suffix_array(text))
    bytes_to_piece_end = np.repeat(offsets + sizes - 1, sizes) - np.arange(len(text))
    is_repeated = np.minimum(lcp, bytes_to_piece_end) >= min_bytes
    is_repeated[previous_suffix[is_repeated]] = True

    run_starts, run_stops = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    piece_indices = np.searchsorted(offsets, run_starts, side="right") - 1
    return (
        piece_indices,
        run_starts - offsets[piece_indices],
        run_stops - 1 + min_bytes - offsets[piece_indices],
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, spans, cleaned_texts = [], [], []
        for value, doc_spans in zip(batch["data"], batch["found"], strict=True):
            data, merged_spans = value.as_py(), []
            for start, stop in sorted(doc_spans.as_py() or ()):
                if merged_spans and start <= merged_spans[-1][1]:
                    merged_spans[-1] = (
                        merged_spans[-1][0],
                        max(stop, merged_spans[-1][1]),
                    )
                else:
                    merged_spans.append((start, stop))
            boundaries = [
                0,
                *(offset for span in merged_spans for offset in span),
                len(data),
            ]
            sizes.append(len(data))
            spans.append(merged_spans)
            cleaned_texts.append(
                b"".join(
                    data[a:b]
                    for a, b in zip(boundaries[::2], boundaries[1::2], strict=True)
                )
            )
        columns = [
            batch["doc"],
            pa.array(sizes, pa.int64()),
            pa.array(spans, _SPANS_TYPE),
            pa.array(cleaned_texts, pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc", "n_bytes", "spans", "kept"])
