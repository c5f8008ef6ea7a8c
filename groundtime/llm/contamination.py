"""Detect benchmark contamination in training documents with spaced-seed hashing, using only DataFrame operations.

A *seed* is the hash of the tokens that a fixed mask selects from a token sequence; the positions it
ignores may differ. Document seeds are joined to the seeds of the test items' windows, and the tokens
around each hit are verified against the window. The masks are lossless: wherever the allowed substitutions
fall in a window, some mask placement avoids them all (Kucherov, Noé and Roytberg, "Multiseed Lossless
Filtration", 2005). Windows are deduplicated before indexing, so repetitive text, such as a table of zeros,
costs no more per token than any other overlap.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    greatest,
    inline,
    least,
    lit,
    lower,
    min_by,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from groundtime.llm.frames import (
    UNSPACED_SCRIPT_RANGES,
    document_key,
    materialise,
    text_or_empty,
)
from groundtime.operators.columns import with_pushdown_barrier
from groundtime.operators.lookup import LookupTable

# Maximum number of 64-bit words in the seed Bloom filter, which bounds its broadcast size.
_BLOOM_FILTER_WORDS = 1 << 21

_LETTER_OR_DIGIT = r"\p{L}\p{M}\p{N}"
_TOKEN_PATTERN = (
    rf"[a-z[{_LETTER_OR_DIGIT}&&[^{UNSPACED_SCRIPT_RANGES}]]]+|[{_LETTER_OR_DIGIT}]"
)


def _get_mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned tokens, of which at most ``max_substitutions`` differ.

    In ``masks``, 1 selects a position and 0 ignores it. An item shorter than the window requires an
    exact match and has no minimum length.
    """

    window: int = 13
    max_substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111000010111")

    def __post_init__(self) -> None:
        if self.window > 63:
            raise ValueError("A window may have at most 63 tokens")
        position_sets = [
            {shift + position for position in _get_mask_positions(mask)}
            for mask, shift in self.placements
        ]
        for changed in combinations(range(self.window), self.max_substitutions):
            if not any(positions.isdisjoint(changed) for positions in position_sets):
                raise ValueError(
                    f"The masks would miss a window with substitutions at {changed}"
                )

    @property
    def placements(self) -> list[tuple[str, int]]:
        """All ``(mask, shift)`` pairs that fit within a window."""
        return [
            (mask, shift)
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]

    def opening_mask(self, n_tokens: int) -> str:
        """Return the mask used to match the prefix of an item shorter than the window."""
        return next(
            (mask for mask in self.masks if len(mask) <= n_tokens), "1" * n_tokens
        )


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    rule: OverlapRule = OverlapRule(),
    *,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the maximal overlapping document spans for each pair of document and test item.

    Tokens are lower-cased runs of letters and digits, or single characters in scripts without spaces, and are
    compared by their 64-bit hashes. The output columns are ``doc_id``, ``item_id``, ``doc_token`` (the span's
    zero-based start), ``item_token`` (the first item position that matches there), ``n_tokens``, ``n_matching``
    (the number of span tokens that match in at least one overlap) and ``item_tokens``.

    Null and empty texts never match. Texts may be repetitive and of any length. Null ids are reported
    as null. Rows with the same id and text are deduplicated. Other columns are ignored. The result is
    empty if either input is empty.
    """
    offset = col("offset")
    position = col("start") + col("offset")
    exploded = _find_window_matches(
        docs, items, rule, id_col, item_col, text_col
    ).withColumn("offset", _explode_range(col("width")))
    covered_tokens = exploded.groupBy(
        "doc", "item", "item_tokens", position.alias("position")
    ).agg(
        F.max(bit_get("equal", offset)).alias("is_equal"),
        F.min(when(offset == 0, col("first"))).alias("first"),
    )
    span_id = col("position") - row_number().over(
        Window.partitionBy("doc", "item").orderBy("position")
    )
    spans = covered_tokens.withColumn("span", span_id).groupBy(
        "doc", "item", "item_tokens", "span"
    )
    agg_exprs = {
        "doc_token": F.min("position"),
        "item_token": min_by("first", "position"),
        "n_tokens": count("*"),
        "n_matching": F.sum("is_equal"),
    }
    span_stats = spans.agg(
        *(expr.cast("int").alias(name) for name, expr in agg_exprs.items())
    )
    return span_stats.selectExpr(
        "doc.id AS doc_id", "item.id AS item_id", *agg_exprs, "item_tokens"
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: OverlapRule = OverlapRule(),
    *,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
    min_item_tokens: int = 3,
) -> DataFrame:
    """Drop the documents for which :func:`find_overlaps` finds an overlap, preserving all columns.

    Items with fewer than ``min_item_tokens`` tokens are reported by :func:`find_overlaps` but ignored here,
    because a very short item such as "yes" can occur in any text.
    """
    overlaps = _find_window_matches(
        docs, items, rule, id_col, item_col, text_col
    ).filter(col("item_tokens") >= min_item_tokens)
    contaminated = LookupTable.of(overlaps.select("doc").distinct(), "doc")
    keyed_docs = docs.select(
        document_key(id_col, text_col).alias("doc"), struct("*").alias("row")
    )
    return (
        contaminated.attach(keyed_docs, col("doc"), {"found": "doc"}, ["doc"])
        .filter("found is null")
        .select("row.*")
    )


def _find_window_matches(
    docs: DataFrame,
    items: DataFrame,
    rule: OverlapRule,
    id_col: str,
    item_col: str,
    text_col: str,
) -> DataFrame:
    """Return each document ``start`` that matches an item window, with a bitmask of matching tokens in ``equal``."""
    item_windows = materialise(
        _build_item_windows(
            _tokenise(items, item_col, text_col, "item").distinct(), rule
        )
    )
    short_widths = [
        row.width
        for row in item_windows.select("width").distinct().collect()
        if row.width < rule.window
    ]
    window_lookup = LookupTable.of(
        item_windows.select("window", "width", "tokens").dropDuplicates(["window"]),
        "window",
    )
    seed_index = LookupTable.of(
        _build_seed_index(window_lookup.table, rule, short_widths), "seed"
    )

    masks = list(dict.fromkeys([*rule.masks, *map(rule.opening_mask, short_widths)]))
    hits = materialise(
        _find_candidate_seeds(
            _tokenise(docs, id_col, text_col, "doc"), seed_index.table, masks, rule
        )
    )
    candidates = seed_index.attach(
        hits, col("seed"), {"places": "places"}, ["doc", "at"]
    ).select("*", inline("places"))
    candidates = candidates.selectExpr(
        "doc", "at - shift AS start", "nearby_start", "nearby", "window"
    ).filter("start >= 0")
    pairs = window_lookup.attach(
        candidates, col("window"), {"tokens": "tokens"}, ["doc", "start"]
    )

    pairs = with_pushdown_barrier(
        pairs, found=F.expr("slice(nearby, start - nearby_start + 1, size(tokens))")
    )
    match_bits = (
        f"if(get(found, {k}) = get(tokens, {k}), {1 << k}L, 0L)"
        for k in range(rule.window)
    )
    width = size("tokens")
    min_matches = when(width < rule.window, width).otherwise(
        rule.window - rule.max_substitutions
    )
    pairs = with_pushdown_barrier(
        pairs.filter(size("found") == width), equal=F.expr(" | ".join(match_bits))
    )
    verified = pairs.filter(bit_count("equal") >= min_matches)
    return materialise(
        verified.select("doc", "start", "window", "equal").distinct()
    ).join(item_windows.drop("tokens"), "window")


def _explode_range(limit: Column) -> Column:
    return explode(sequence(lit(0), limit - 1))


def _tokenise(df: DataFrame, id_col: str, text_col: str, key_col: str) -> DataFrame:
    words = regexp_extract_all(lower(text_or_empty(text_col)), lit(_TOKEN_PATTERN), 0)
    return df.select(
        document_key(id_col, text_col), transform(words, lambda w: xxhash64(w))
    ).toDF(key_col, "tokens")


def _hash_seed(mask: str, start: Column) -> Column:
    tokens = col("tokens")
    return when(
        start + len(mask) <= size(tokens),
        xxhash64(lit(mask), *(tokens[start + k] for k in _get_mask_positions(mask))),
    )


def _build_item_windows(items: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return each item's distinct windows and their ``first`` positions. A short item forms a single window."""
    length = size("tokens")
    sized_items = items.withColumns(
        {"item_tokens": length, "width": least(length, lit(rule.window))}
    ).filter(length > 0)
    window_starts = sized_items.withColumn(
        "at", _explode_range(length - col("width") + 1)
    )
    windows = window_starts.groupBy(
        "item", "item_tokens", "width", F.expr("slice(tokens, at + 1, width) AS tokens")
    )
    return windows.agg(F.min("at").alias("first")).withColumn(
        "window", xxhash64("tokens")
    )


def _build_seed_index(
    windows: DataFrame, rule: OverlapRule, short_widths: Sequence[int]
) -> DataFrame:
    """Build an inverted index from each ``seed`` to its ``places``, the (window, shift) pairs where it occurs."""
    placements = [(rule.window, *placement) for placement in rule.placements]
    placements += [(width, rule.opening_mask(width), 0) for width in short_widths]
    seeds = (
        struct(
            when(col("width") == width, _hash_seed(mask, lit(shift))).alias("seed"),
            lit(shift).alias("shift"),
        )
        for width, mask, shift in placements
    )
    postings = windows.select("window", inline(array(*seeds))).filter(
        "seed is not null"
    )
    return postings.groupBy("seed").agg(
        collect_list(struct("window", "shift")).alias("places")
    )


def _find_candidate_seeds(
    docs: DataFrame, seed_index: DataFrame, masks: Sequence[str], rule: OverlapRule
) -> DataFrame:
    """Return the document seeds that pass a Bloom filter of the index, with the surrounding tokens in ``nearby``."""
    word_index = pmod(shiftright("seed", 24), lit(_BLOOM_FILTER_WORDS))
    bits = reduce(
        Column.bitwiseOR,
        (
            F.expr(f"shiftleft(1L, int(shiftright(seed, {6 * k}) & 63))")
            for k in range(4)
        ),
    )
    bloom = seed_index.groupBy(word_index.alias("word")).agg(bit_or(bits).alias("bits"))

    position = col("at")
    # Use the outer variant so that Spark doesn't tokenise each text a second time just to filter out empty arrays.
    exploded = docs.select(
        "doc", "tokens", posexplode_outer("tokens").alias("at", "token")
    )
    seeds = exploded.withColumn(
        "seed", explode_outer(array(*(_hash_seed(mask, position) for mask in masks)))
    )
    candidates = seeds.join(
        broadcast(bloom),
        (word_index == bloom.word) & (bloom.bits.bitwiseAND(bits) == bits),
        "left_semi",
    )
    start = greatest(position - max(shift for _, shift in rule.placements), lit(0))
    nearby = F.slice("tokens", start + 1, position - start + rule.window)
    return candidates.select(
        "doc", position, "seed", start.alias("nearby_start"), nearby.alias("nearby")
    )
