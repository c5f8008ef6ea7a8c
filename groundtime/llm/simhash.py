"""Near-duplicate detection using SimHash fingerprints, a byte-position index and count filtering.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. An
inverted index from (position, byte) to fingerprints counts the matching bytes of each pair, and the
exact distance is computed only for pairs that reach this threshold.

A single corpus-wide index would have only 2,048 posting lists, making the count quadratic. However, a
qualifying pair has at least half of its matching bytes in either the upper or the lower four. The index
is therefore partitioned into *cells*, one per combination of such byte positions and values, so every
near-duplicate pair shares a cell. Oversized cells are split on additional bytes, which keeps the work
linear in the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from groundtime.llm.components import connected_components
from groundtime.llm.frames import (
    document_key,
    positions_within_runs,
    materialise,
    text_or_empty,
    rebatch_by_key,
)
from groundtime.operators.lookup import LookupTable
from groundtime.session import get_shuffle_partitions

HASH_SEED = 42
_FINGERPRINT_BYTES = 8
_BYTE_MASKS = np.array(
    [0xFF << 8 * position for position in range(_FINGERPRINT_BYTES)], np.uint64
).view(np.int64)
_SHINGLE_BATCH_SIZE = 65_535
_COMPARISON_BATCH_ROWS = 2048


def compute_simhash(data: bytes, shingle_words: int = 3) -> int:
    """Return the unsigned SimHash of UTF-8 text: the bits set in more than half of its shingles' XXH64 hashes.

    A-Z are lower-cased, and words are split on ASCII whitespace. Text with fewer than ``shingle_words``
    words forms a single shingle; text with no words has a fingerprint of zero.
    """
    words = data.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(HASH_SEED),
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hash_batch)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes(), "little")


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row with ``doc_id``, ``fingerprint`` (64 bits as a signed long) and
    ``component_id``, the smallest ID in the group.

    Null and blank texts have a fingerprint of zero and are grouped normally; text length is unlimited.
    Duplicate rows are preserved. ``component_id`` is null only if all IDs in the group are null. Other
    columns are ignored. Empty input returns no rows.
    """
    groups = _assign_groups(docs, id_col, text_col, shingle_words, max_distance)
    return groups.select(
        col("doc.id").alias("doc_id"),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep the row with the smallest ID in each group from :func:`find_near_duplicate_groups`, preserving all columns.

    Exactly one row per group is kept, even when rows or IDs are duplicated.
    """
    groups = _assign_groups(docs, id_col, text_col, shingle_words, max_distance)
    keep_flags = groups.groupBy("doc", (col("doc") == col("first")).alias("stays")).agg(
        F.count("*").alias("n")
    )
    duplicate_lookup = LookupTable.of(
        keep_flags.filter("NOT stays OR n > 1").drop("n"), "doc"
    )
    keyed_rows = docs.select(
        document_key(id_col, text_col).alias("doc"), struct("*").alias("row")
    )
    keyed_rows = duplicate_lookup.attach(
        keyed_rows, col("doc"), {"stays": "stays"}, ["doc"]
    )
    deduplicated = keyed_rows.filter("stays IS NULL").select("row")
    # Only rows with the same ID and text need a shuffle to pick the one to keep.
    if not duplicate_lookup.table.filter("stays").isEmpty():
        deduplicated = deduplicated.union(
            keyed_rows.filter("stays")
            .groupBy("doc")
            .agg(min_by("row", to_json("row")))
            .drop("doc")
        )
    return deduplicated.select("row.*")


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, block_rows: int = 256
) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct ``fingerprint`` values, with the same components as all near-duplicate pairs.

    Each pair of blocks (a *tile*) in a cell from :func:`assign_index_cells` is indexed separately, so an index holds
    at most about twice ``block_rows`` fingerprints. Each task returns a spanning forest of the edges it verifies.
    """
    entries = assign_index_cells(fingerprints, max_distance, block_rows)
    n_blocks = col("blocks")
    block_id = pmod(xxhash64("fingerprint"), n_blocks)
    entries = entries.withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
    tile_id = xxhash64("cell", least(block_id, "other"), greatest(block_id, "other"))
    tiles = entries.select(tile_id.alias("tile"), "mask", "fingerprint")
    tiles = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), "tile"
    ).sortWithinPartitions(tiles.columns)
    return tiles.mapInArrow(
        partial(_find_links_in_tiles, max_distance=max_distance), "a long, b long"
    )


def assign_index_cells(
    fingerprints: DataFrame, max_distance: int = 3, block_rows: int = 256
) -> DataFrame:
    """Return one row per ``fingerprint`` and assigned ``cell``, with the cell's ``mask`` and number of ``blocks``.

    A near-duplicate pair matches in at least one of any ``max_distance + 1`` bytes. A cell that needs more
    than that many blocks of ``block_rows`` is therefore split into subcells, each keyed on one of
    ``max_distance + 1`` additional bytes. A cell key always has fewer bytes than a near-duplicate pair
    has in common, so the pair still shares a posting list.
    """
    if not 0 <= max_distance <= _FINGERPRINT_BYTES - 2:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BYTES - 2}")
    masks = _build_cell_masks(max_distance)
    finalised_entries = []
    entries = fingerprints.select("fingerprint", explode(lit(masks)).alias("mask"))
    mask = col("mask")
    is_oversized = col("blocks") > max_distance + 1
    unmasked_bytes = F.filter(lit(_BYTE_MASKS), lambda byte: byte.bitwiseAND(mask) == 0)
    subcell_mask = explode(
        transform(
            F.slice(unmasked_bytes, 1, max_distance + 1),
            lambda byte: byte.bitwiseOR(mask),
        )
    )
    for n_key_bytes in count(np.count_nonzero(masks[:1].view(np.uint8))):
        entries = entries.withColumn(
            "cell", xxhash64(mask, col("fingerprint").bitwiseAND(mask))
        )
        cell_sizes = entries.groupBy("cell").agg(
            ceil(F.count("*") / block_rows).alias("blocks")
        )
        large_cells = LookupTable.of(cell_sizes.filter("blocks > 1"), "cell")
        entries = large_cells.attach(
            entries, col("cell"), {"blocks": "blocks"}, ["fingerprint"]
        ).fillna({"blocks": 1})
        if (
            n_key_bytes + 1 >= _FINGERPRINT_BYTES - max_distance
            or not large_cells.n_bytes
            or large_cells.table.filter(is_oversized).isEmpty()
        ):
            return reduce(DataFrame.union, finalised_entries, entries)
        finalised_entries.append(entries.filter(~is_oversized))
        entries = materialise(
            entries.filter(is_oversized)
            .select("fingerprint", subcell_mask.alias("mask"))
            .distinct()
        )


def _assign_groups(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key (``doc``), its ``fingerprint`` and the smallest document key in its group (``first``)."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        unsigned_hashes = np.array(
            [compute_simhash(text.as_py(), shingle_words) for text in texts], np.uint64
        )
        return pa.array(unsigned_hashes.view(np.int64))

    text_bytes = text_or_empty(text_col).cast("binary")
    fingerprints = materialise(
        docs.select(
            document_key(id_col, text_col).alias("doc"),
            simhash_udf(text_bytes).alias("fingerprint"),
        )
    )
    roots = connected_components(
        link_similar_fingerprints(
            fingerprints.select("fingerprint").distinct(), max_distance
        )
    )
    fingerprints = fingerprints.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    fingerprints = fingerprints.withColumn("root", coalesce("root", "fingerprint"))
    nulls_last_key = struct(isnull("doc.id"), "doc")
    return fingerprints.join(
        materialise(
            fingerprints.groupBy("root").agg(
                F.min(nulls_last_key)["doc"].alias("first")
            )
        ),
        "root",
    )


def _build_cell_masks(max_distance: int) -> np.ndarray:
    """Return byte-aligned bit masks such that any two near-duplicate fingerprints match under at least one."""
    n_key_bytes = (_FINGERPRINT_BYTES - max_distance + 1) // 2
    key_positions = [
        positions
        for half in (range(4), range(4, 8))
        for positions in combinations(half, n_key_bytes)
    ]
    return np.bitwise_or.reduce(_BYTE_MASKS[np.array(key_positions)], axis=1)


def _find_links_in_tiles(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "tile", _COMPARISON_BATCH_ROWS):
        fingerprints, masks, tiles = (
            table[name].to_numpy() for name in ("fingerprint", "mask", "tile")
        )
        left, right, n_shared_bytes = _count_shared_bytes(fingerprints, masks, tiles)
        is_candidate = n_shared_bytes >= _FINGERPRINT_BYTES - max_distance
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        roots = _find_component_roots(
            len(fingerprints), left[is_match], right[is_match]
        )
        if (has_parent := roots != np.arange(len(fingerprints))).any():
            yield pa.record_batch(
                [fingerprints[has_parent], fingerprints[roots[has_parent]]], ["a", "b"]
            )


def _count_shared_bytes(
    fingerprints: np.ndarray, masks: np.ndarray, tiles: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row pairs that share a posting list in their tile's index, with their number of matching bytes."""
    index_ids = np.cumsum(
        np.append(False, (tiles[1:] != tiles[:-1]) | (masks[1:] != masks[:-1]))
    )
    is_unmasked = masks.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES) == 0
    rows, positions = is_unmasked.nonzero()
    posting_keys = (
        index_ids[rows] * _FINGERPRINT_BYTES + positions
    ) * 256 + fingerprints.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)[is_unmasked]
    order = np.argsort(posting_keys, kind="stable")
    posting_keys = posting_keys[order]
    rows = rows[order]

    n_following = (
        np.searchsorted(posting_keys, posting_keys, side="right")
        - np.arange(len(posting_keys))
        - 1
    )
    left_postings = np.repeat(np.arange(len(posting_keys)), n_following)
    right_postings = left_postings + 1 + positions_within_runs(n_following)
    pair_keys, match_counts = np.unique(
        rows[left_postings] * len(fingerprints) + rows[right_postings],
        return_counts=True,
    )
    left, right = np.divmod(pair_keys, len(fingerprints))
    return (
        left,
        right,
        match_counts + (_FINGERPRINT_BYTES - is_unmasked.sum(axis=1))[left],
    )


def _find_component_roots(
    n_rows: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    roots = np.arange(n_rows)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
