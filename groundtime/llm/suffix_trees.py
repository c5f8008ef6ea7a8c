"""Count all phrases in a corpus using a distributed word-level suffix tree, so no task holds the whole tree.

The tree is truncated at the maximum phrase length and partitioned vertically, as in ERA (Mansour et al.,
"ERA: Efficient Serial and Parallel Suffix Tree Construction for Very Long Strings", 2011). Suffixes are first
counted by one-word prefix. Prefixes that exceed the memory budget are extended by one word, and the rest
are bin-packed into groups within the budget. Each group's subtrees are then built independently, and a phrase's
count is the sum of the leaf counts below its node.

Prefixes are planned by hash bucket (*cell*), so the plan size is bounded regardless of vocabulary size. Hashes
are only used for partitioning: the trees compare the actual words.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, pairwise
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from groundtime.llm.frames import materialise
from groundtime.session import get_parallelism, get_shuffle_partitions

MAX_CELLS = 1 << 22
_CELLS_PER_GROUP = 64
_CELLS_PER_BLOCK = 1024
_GROUPS_PER_TASK = 8
_BYTES_PER_WORD = 6
_PASSAGE_BYTES = 1 << 21
_EXTEND_PREFIX = -1

# Words never contain a full stop, so it can mark the end of a text segment and pad short suffixes.
_TERMINATOR = b"."
_PIECE_DELIMITERS = b",;:!?\n\v\f\r"
_NORMALISATION_TABLE = bytes.maketrans(
    _PIECE_DELIMITERS + b"\t", _TERMINATOR * len(_PIECE_DELIMITERS) + b" "
).lower()

_LOADS_SCHEMA = "block long, loads binary"
_PACK_SCHEMA = (
    "group int, prefix_words int, lang string, words binary, totals array<long>"
)
_NODE_SCHEMA = "lang string, phrase binary, n_words int, count long"


class SuffixBatch(NamedTuple):
    """Equal-length suffixes. Row ``k`` of ``symbols`` holds each suffix's ``k``-th word as an index into ``words``."""

    words: pa.Array
    symbols: np.ndarray

    def spelt(self) -> pa.Array:
        """Return each suffix with its words joined by spaces."""
        return pc.binary_join_element_wise(*map(self.words.take, self.symbols), b" ")

    def prefix_hashes(self, lang: str) -> Iterator[np.ndarray]:
        """Yield a 32-bit hash of each suffix's first word, then of its first two, and so on."""
        word_hashes = np.fromiter(
            map(crc32, self.words.to_numpy(zero_copy_only=False)), np.uint64
        )
        state = np.uint64(crc32(lang.encode()) << 32)
        for symbols in self.symbols:
            state = (state + word_hashes[symbols]) * np.uint64(0x9E3779B97F4A7C15)
            yield (state >> 32).astype(np.int64)


class SuffixTree:
    """A trie of suffixes, optionally weighted by ``counts``. Each level stores its nodes' parents and symbols."""

    def __init__(self, suffixes: SuffixBatch, counts: np.ndarray | None = None):
        self.words, self.levels = suffixes.words, []
        node_ids = np.zeros(suffixes.symbols.shape[1], np.int64)
        for symbols in suffixes.symbols:
            edges, node_ids = np.unique(
                node_ids * len(self.words) + symbols, return_inverse=True
            )
            self.levels.append(np.divmod(edges, len(self.words)))
        self.leaf_totals = np.bincount(node_ids, counts).astype(np.int64)

    def totals(self, depth: int) -> np.ndarray:
        """Return the sum of the leaf counts below each node at ``depth``. The root has depth 0."""
        totals = self.leaf_totals
        for parents, _ in reversed(self.levels[depth:]):
            totals = np.bincount(parents, totals).astype(np.int64)
        return totals

    def paths(self, depth: int, nodes: np.ndarray | slice = slice(None)) -> SuffixBatch:
        """Return the words on the path from the root to each of the given nodes at ``depth``."""
        reversed_path = []
        for parents, symbols in reversed(self.levels[:depth]):
            reversed_path.append(symbols[nodes])
            nodes = parents[nodes]
        return SuffixBatch(self.words, np.stack(reversed_path[::-1]))


@dataclass(frozen=True)
class PrefixGroups:
    """A partitioning plan that assigns the subtrees of a tree ``depth`` words deep to groups.

    ``levels[k]`` maps each cell of ``k + 1``-word prefixes to a group, or to ``_EXTEND_PREFIX``. A prefix
    extended past the last level is a single leaf; these are hash-partitioned into ``leaf_groups`` extra groups.
    """

    depth: int
    n_cells: int
    levels: tuple[np.ndarray, ...] = ()
    n_groups: int = 0
    leaf_groups: int = 1

    def route(self, lang: str, suffixes: SuffixBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's group id and the length in words of the prefix used to assign it."""
        hashes = list(suffixes.prefix_hashes(lang))
        group_ids = self.n_groups + hashes[-1] % self.leaf_groups
        prefix_words = np.full(len(group_ids), self.depth)
        for level in reversed(range(len(self.levels))):
            level_groups = self.levels[level][hashes[level] % self.n_cells]
            is_assigned = level_groups != _EXTEND_PREFIX
            group_ids[is_assigned], prefix_words[is_assigned] = (
                level_groups[is_assigned],
                level + 1,
            )
        return group_ids, prefix_words

    def with_level(self, loads: np.ndarray, budget: int) -> PrefixGroups:
        """Return the plan with one more level, bin-packing the cells within ``budget`` into groups, largest first."""
        cells = np.flatnonzero(loads <= budget)
        cells = cells[np.argsort(-loads[cells], kind="stable")]
        cumulative_loads = np.append(0, np.cumsum(loads[cells]))
        groups = np.full(self.n_cells, _EXTEND_PREFIX, np.int32)
        n_groups = self.n_groups
        start = 0
        while start < len(cells):
            stop = (
                np.searchsorted(
                    cumulative_loads, cumulative_loads[start] + budget, side="right"
                )
                - 1
            )
            groups[cells[start:stop]] = n_groups
            n_groups, start = n_groups + 1, stop
        return replace(self, levels=(*self.levels, groups), n_groups=n_groups)


def plan_prefix_groups(
    texts: DataFrame, depth: int, group_suffixes: int
) -> PrefixGroups:
    """Count prefixes, with one pass per required prefix length, and pack them into groups within the budget."""
    n_cores = get_parallelism(texts.sparkSession)
    n_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    expected_groups = max(n_bytes // (_BYTES_PER_WORD * group_suffixes), n_cores)
    plan = PrefixGroups(depth, min(_CELLS_PER_GROUP * expected_groups, MAX_CELLS))
    loads = _count_next_level_suffixes(texts, plan)
    budget = min(group_suffixes, int(loads.sum()) // n_cores + 1)
    while True:
        plan = plan.with_level(loads, budget)
        n_unassigned = int(loads[loads > budget].sum())
        if not n_unassigned or len(plan.levels) >= depth - 1:
            return replace(
                plan, leaf_groups=max(math.ceil(2 * n_unassigned / budget), 1)
            )
        loads = _count_next_level_suffixes(texts, plan)


def count_tree_nodes(
    texts: DataFrame, depth: int, min_count: int, group_suffixes: int
) -> DataFrame:
    """Return ``lang, phrase, n_words, count`` for each language's root and all nodes with ``count >= min_count``.

    ``texts`` must have non-null columns ``lang`` and ``text`` (UTF-8 bytes). No task builds subtrees from more than
    about ``group_suffixes`` suffixes.
    """
    spark = texts.sparkSession
    plan = plan_prefix_groups(texts, depth, group_suffixes)
    levels = spark.sparkContext.broadcast(plan.levels)
    base_plan = replace(plan, levels=())

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _pack_suffixes_by_group(lang, suffixes, base_plan, levels)
            for lang, suffixes in _iter_suffixes(batches, depth)
        )

    def count_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        tree = _build_group_tree(chain([first_batch], batches), depth, group_suffixes)
        yield from _iter_frequent_nodes(
            tree,
            first_batch["lang"][0],
            first_batch["prefix_words"][0].as_py(),
            min_count,
        )

    n_groups = plan.n_groups + plan.leaf_groups
    n_tasks = max(
        min(n_groups, get_shuffle_partitions(spark)), n_groups // _GROUPS_PER_TASK
    )
    packed = texts.mapInArrow(partition_suffixes, _PACK_SCHEMA).withColumn(
        "task", col("group") % n_tasks
    )
    nodes = (
        packed.repartitionById(n_tasks, "task")
        .groupBy("task", "group", "lang")
        .applyInArrow(count_nodes, _NODE_SCHEMA)
    )
    counts = nodes.groupBy("lang", col("phrase").cast("string"), "n_words").agg(
        F.sum("count").alias("count")
    )
    return materialise(
        counts.filter((col("count") >= min_count) | (col("n_words") == 0))
    )


def _count_next_level_suffixes(texts: DataFrame, plan: PrefixGroups) -> np.ndarray:
    """Count the unassigned suffixes per cell, using prefixes one word longer than the plan's last level."""
    broadcast_levels = texts.sparkSession.sparkContext.broadcast(plan.levels)
    n_cells = plan.n_cells
    n_words = len(plan.levels) + 1

    def count_loads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loads = np.zeros(n_cells, np.int64)
        for lang, suffixes in _iter_suffixes(batches, n_words):
            *ancestor_cells, cells = (
                hashes % n_cells for hashes in suffixes.prefix_hashes(lang)
            )
            is_unassigned = np.ones(len(cells), bool)
            for groups, level_cells in zip(
                broadcast_levels.value, ancestor_cells, strict=True
            ):
                is_unassigned &= groups[level_cells] == _EXTEND_PREFIX
            loads += np.bincount(cells[is_unassigned], minlength=n_cells)
        blocks = [
            block.tobytes()
            for block in np.split(
                loads, range(_CELLS_PER_BLOCK, n_cells, _CELLS_PER_BLOCK)
            )
        ]
        yield pa.record_batch({"block": range(len(blocks)), "loads": blocks})

    def sum_loads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for record in (row for batch in batches for row in batch.to_pylist()):
            sums[record["block"]] += np.frombuffer(record["loads"], np.int64)
        return (
            pa.record_batch({"block": [block], "loads": [loads.tobytes()]})
            for block, loads in sums.items()
        )

    rows = (
        texts.mapInArrow(count_loads, _LOADS_SCHEMA)
        .repartition("block")
        .mapInArrow(sum_loads, _LOADS_SCHEMA)
        .collect()
    )
    return np.frombuffer(
        b"".join(row.loads for row in sorted(rows)) or bytes(8 * n_cells), np.int64
    )


def _iter_suffixes(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[tuple[str, SuffixBatch]]:
    """Yield the suffixes of every text segment, truncated to ``depth`` words, in single-language chunks."""
    lookahead_pattern = re.compile(rb"(?: +[^ ]+){0,%d}" % (depth - 1))
    for lang, text in _concat_texts_by_language(batches):
        text = (
            text.translate(_NORMALISATION_TABLE).replace(
                _TERMINATOR, b" %s " % _TERMINATOR
            )
            + b" "
        )
        start = 0
        while start < len(text) - 1:
            stop = text.find(b" ", min(start + _PASSAGE_BYTES, len(text) - 1))
            lookahead = [
                *lookahead_pattern.match(text, stop)[0].split(),
                *[_TERMINATOR] * depth,
            ][:depth]
            encoded = _encode(pa.array([b" ".join([text[start:stop], *lookahead])]))
            word_ids = encoded.indices.to_numpy()
            terminator_id = encoded.dictionary.index(_TERMINATOR).as_py()
            symbols = word_ids[
                np.flatnonzero(word_ids[:-depth] != terminator_id)
                + np.arange(depth)[:, None]
            ]
            for word, next_word in pairwise(symbols):
                next_word[word == terminator_id] = terminator_id
            if symbols.size:
                yield lang, SuffixBatch(encoded.dictionary, symbols)
            start = stop


def _concat_texts_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Concatenate texts by language, flushing the buffers every few chunks to bound memory use."""
    buffers, n_bytes = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            buffers[lang].append(text.as_py())
            if (n_bytes := n_bytes + len(buffers[lang][-1]) + 1) >= 4 * _PASSAGE_BYTES:
                yield from (
                    (lang, _TERMINATOR.join(texts)) for lang, texts in buffers.items()
                )
                buffers, n_bytes = defaultdict(list), 0
    yield from ((lang, _TERMINATOR.join(texts)) for lang, texts in buffers.items())


def _encode(texts: pa.Array) -> pa.DictionaryArray:
    words = pc.split_pattern(texts, " ").flatten()
    return words.filter(pc.greater(pc.binary_length(words), 0)).dictionary_encode()


def _pack_suffixes_by_group(
    lang: str, suffixes: SuffixBatch, base_plan: PrefixGroups, levels: Broadcast
) -> pa.RecordBatch:
    """Pre-aggregate a chunk's duplicate suffixes and return one row of suffixes and counts per group."""
    tree = SuffixTree(suffixes)
    leaves = tree.paths(base_plan.depth)
    group_ids, prefix_words = replace(base_plan, levels=levels.value).route(
        lang, leaves
    )
    order = np.argsort(group_ids, kind="stable")
    offsets = np.append(
        np.flatnonzero(np.diff(group_ids[order], prepend=-1)), len(order)
    )
    phrases = pa.ListArray.from_arrays(
        offsets, leaves._replace(symbols=leaves.symbols[:, order]).spelt()
    )
    first_indices = order[offsets[:-1]]
    return pa.record_batch(
        {
            "group": group_ids[first_indices].astype(np.int32),
            "prefix_words": prefix_words[first_indices].astype(np.int32),
            "lang": pa.repeat(lang, len(first_indices)),
            "words": pc.binary_join(phrases, b" "),
            "totals": pa.ListArray.from_arrays(offsets, tree.leaf_totals[order]),
        }
    )


def _build_group_tree(
    batches: Iterable[pa.RecordBatch], depth: int, budget: int
) -> SuffixTree:
    """Build a group's subtrees.

    A very frequent leaf appears in every chunk, so duplicates are merged whenever the buffer exceeds ``budget``.
    """
    words, totals = [], []

    def build_tree() -> SuffixTree:
        encoded = _encode(pa.concat_arrays(words))
        symbols = encoded.indices.to_numpy().reshape(-1, depth).T
        return SuffixTree(
            SuffixBatch(encoded.dictionary, symbols), np.concatenate(totals)
        )

    for batch in batches:
        if sum(map(len, totals[1:])) > budget:
            partial_tree = build_tree()
            words, totals = [partial_tree.paths(depth).spelt()], [
                partial_tree.leaf_totals
            ]
        words.append(batch["words"])
        totals.append(batch["totals"].flatten().to_numpy())
    return build_tree()


def _iter_frequent_nodes(
    tree: SuffixTree, lang: pa.Scalar, prefix_words: int, min_count: int
) -> Iterator[pa.RecordBatch]:
    """Yield the phrases and counts of the nodes that reach ``min_count``, one batch per depth.

    Nodes shallower than ``prefix_words`` also have leaves in other groups, so their partial counts are always emitted.
    """
    terminator_id = tree.words.index(_TERMINATOR).as_py()
    for n_words in range(len(tree.levels) + 1):
        totals = tree.totals(n_words)
        phrases = pa.array([b""])
        if n_words:
            threshold = min_count if n_words >= prefix_words else 1
            nodes = np.flatnonzero(
                (totals >= threshold) & (tree.levels[n_words - 1][1] != terminator_id)
            )
            totals = totals[nodes]
            phrases = tree.paths(n_words, nodes).spelt()
        langs = pa.repeat(lang, len(totals))
        lengths = np.full(len(totals), n_words, np.int32)
        yield pa.record_batch(
            {"lang": langs, "phrase": phrases, "n_words": lengths, "count": totals}
        )
