"""Suffix array and longest common prefix (LCP) construction for a single text shard.

Sorting uses SA-IS: Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting"
(2009). LCP lengths follow Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array"
(2009). The input text is an array of non-negative integers terminated by a unique zero sentinel.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_PENDING = -1
_STEP_BITS = 15
_MAX_COMPARISON_WIDTH = 64


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the text's suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffix_types(text)
    is_lms = is_s_type & ~np.concatenate(([True], is_s_type[:-1]))
    lms_positions = np.flatnonzero(is_lms)

    order = _induced_sort(
        text, is_s_type, lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    sorted_lms = order[is_lms[order]]
    ranks = _rank_lms_substrings(text, lms_positions, sorted_lms)
    all_unique = ranks.max() + 1 == len(ranks)
    return _induced_sort(
        text,
        is_s_type,
        sorted_lms if all_unique else lms_positions[build_suffix_array(ranks)],
    )


def compute_permuted_lcp(
    text: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, in text order, each suffix's predecessor in ``suffix_array`` and their LCP length.

    If both suffixes are preceded by the same symbol, the LCP is that of the previous position minus one.
    Only the remaining, irreducible values need a direct comparison. The smallest suffix has an LCP of zero.
    """
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    prev_symbols = np.roll(text, 1)
    irreducible = np.flatnonzero(
        (prev_symbols != prev_symbols[predecessors]) | (text == 0)
    )
    ends = np.zeros_like(suffix_array)
    ends[irreducible] = irreducible + _compute_lcp_lengths(
        text, irreducible, predecessors[irreducible], len(text) - irreducible
    )
    return predecessors, np.maximum.accumulate(ends) - np.arange(len(text))


def _classify_suffix_types(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes, which are smaller than the next suffix.

    All positions in a run of equal symbols have the same type, determined at the end of the run.
    """
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each leftmost S-type (LMS) substring, in text order."""
    by_position = np.empty(len(text), np.int32)
    by_position[lms_positions] = np.diff(lms_positions, append=len(text) - 1) + 1
    lengths = by_position[sorted_lms]
    differs = lengths[1:] != lengths[:-1]
    same_length = np.flatnonzero(~differs)
    lcp = _compute_lcp_lengths(
        text, sorted_lms[same_length], sorted_lms[same_length + 1], lengths[same_length]
    )
    differs[same_length] = lcp < lengths[same_length]
    by_position[sorted_lms] = np.concatenate(([0], np.cumsum(differs)))
    return by_position[lms_positions]


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Place the sorted LMS suffixes at the ends of their buckets, then induce the L-type and S-type suffixes."""
    sizes = np.bincount(text)
    bucket_ends = np.cumsum(sizes)
    l_counts = np.bincount(text[~is_s_type], minlength=len(sizes))
    is_l_slot = np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([l_counts, sizes - l_counts]).ravel(),
    )

    # Position zero has no predecessor, so it doubles as a placeholder for slots that the first pass skips.
    order = np.where(is_l_slot, _PENDING, 0)
    buckets = text[sorted_lms]
    lms_ends = np.cumsum(np.bincount(buckets, minlength=len(sizes)))
    order[(bucket_ends - lms_ends)[buckets] + np.arange(len(sorted_lms))] = sorted_lms
    _run_induction_pass(order, np.roll(text * ~is_s_type, 1), bucket_ends - sizes)

    descending = np.where(is_l_slot, order, _PENDING)[::-1].copy()
    descending[-1] = len(text) - 1
    _run_induction_pass(
        descending, np.roll(text * is_s_type, 1), len(text) - bucket_ends
    )
    return descending[::-1]


def _run_induction_pass(
    order: np.ndarray, predecessor_buckets: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Scan ``order`` once, appending each suffix's predecessor to its bucket in place. Bucket zero is skipped.

    All entries before the first pending slot are final, so each step processes them as one batch.
    """
    indices = np.arange(1 << _STEP_BITS)
    start, window_size = 0, 64
    while start < len(order):
        window = order[start : start + window_size]
        first_pending = window.argmin()
        ready = window[:first_pending] if window[first_pending] == _PENDING else window
        start += len(ready)
        window_size = min(4 * len(ready) + 256, len(indices))

        buckets = predecessor_buckets[ready]
        inducing = buckets.nonzero()[0]
        keys = buckets[inducing].astype(np.int64) << _STEP_BITS | inducing
        keys.sort()
        buckets = keys >> _STEP_BITS
        rank = indices[: len(keys)]
        bucket_starts = rank.copy()
        bucket_starts[1:] *= buckets[1:] != buckets[:-1]
        slots = bucket_heads[buckets] + rank - np.maximum.accumulate(bucket_starts)
        order[slots] = ready[keys & (len(indices) - 1)] - 1
        np.add.at(bucket_heads, buckets, 1)


def _compute_lcp_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each pair of positions, stopping early once it reaches or exceeds the pair's limit."""
    padded = np.pad(text, (0, _MAX_COMPARISON_WIDTH))
    lengths = np.zeros(len(left), np.int64)
    active, offset, width = np.arange(len(left)), 0, 8
    while len(active):
        windows = sliding_window_view(padded[offset:], width)
        differs = windows[left[active]] != windows[right[active]]
        first_mismatch = differs.argmax(axis=1)
        has_mismatch = (first_mismatch > 0) | differs[:, 0]
        lengths[active] = offset + np.where(has_mismatch, first_mismatch, width)
        offset = offset + width
        width = min(2 * width, _MAX_COMPARISON_WIDTH)
        active = active[~has_mismatch & (limits[active] > offset)]
    return lengths
