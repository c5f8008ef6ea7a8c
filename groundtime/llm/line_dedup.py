"""Line-level deduplication across documents, using only the DataFrame API.

Only line hashes are shuffled. They are range-partitioned and sorted by hash, document and position, so a single
pass over each hash finds the line's first occurrence in each document and in the corpus. A compressed bitmap
of the lines to keep is then joined back to each document, and the text is rebuilt locally.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_get,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    flatten,
    get,
    greatest,
    isnotnull,
    lag,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode_outer,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from groundtime.llm.frames import document_key, materialise, text_or_empty
from groundtime.operators.lookup import LookupTable
from groundtime.session import get_shuffle_partitions

_LINES_PER_BITMAP_WORD = 64
# Maximum number of skewed hashes to salt across partitions. This bounds the broadcast table of their totals.
_MAX_CROWDED = 1 << 16
# A hash is skewed if it fills this fraction of a partition. The sample is sized to expect this many hits for it.
_CROWDED_SHARE, _PROBE_HITS = 0.25, 32


@dataclass(frozen=True)
class LineDedupRule:
    """Criteria for dropping lines. Lines are compared after trimming ASCII whitespace and lowercasing A to Z.

    Attributes:
        min_documents: A line is common if it occurs in at least this many documents.
        min_chars: Lines with fewer code points are always kept.
        keep_first: Keep the first occurrence of a common line, by id and position, instead of dropping them all.
    """

    min_documents: int = 10
    min_chars: int = 1
    keep_first: bool = False


def build_keep_bitmaps(
    docs: DataFrame,
    rule: LineDedupRule = LineDedupRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the ``doc`` key, ``n_dropped`` and the ``keep`` bitmap for each document with lines to drop.

    Bit ``i`` of a bitmap word's ``bits`` is set if line ``first_line + i`` (zero-based) is kept. Words
    are sorted by ``first_line``, and words whose 64 lines are all kept are omitted.
    """
    dropped_lines = _find_lines_to_drop(
        materialise(_hash_lines(docs, rule, id_col, text_col)), rule
    )
    bitmap_words = dropped_lines.groupBy(
        "doc", expr(f"position - position % {_LINES_PER_BITMAP_WORD} AS first_line")
    ).agg(expr(f"~bit_or(shiftleft(1L, position % {_LINES_PER_BITMAP_WORD})) AS bits"))
    return bitmap_words.groupBy("doc").agg(
        expr("sum(bit_count(~bits)) AS n_dropped"),
        sort_array(collect_list(struct("first_line", "bits"))).alias("keep"),
    )


def drop_common_lines(
    docs: DataFrame,
    rule: LineDedupRule = LineDedupRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove common lines from each text, and add ``n_lines`` (the original line count) and ``n_dropped``.

    Texts may be of any length and are split on line feeds. A null or empty text counts as one empty line,
    and null stays null. Rows with the same id and text, even with a null id, count as one document and get
    the same result. All rows and other columns are preserved, except that existing ``n_lines`` and
    ``n_dropped`` columns are overwritten. Empty input returns no rows.
    """
    bitmaps = LookupTable.of(
        build_keep_bitmaps(docs, rule, id_col=id_col, text_col=text_col), "doc"
    )
    rows = docs.select(
        document_key(id_col, text_col).alias("doc"), struct("*").alias("row")
    )
    rows = bitmaps.attach(
        rows, col("doc"), {"keep": "keep", "n_dropped": "n_dropped"}, ["doc"]
    )

    row = col("row")
    text = row[text_col]
    is_changed = isnotnull("keep")
    deduped_text = when(
        is_changed, array_join(apply_keep_bitmap(col("lines"), col("keep")), "\n")
    ).otherwise(text)
    n_line_feeds = octet_length(text) - octet_length(replace(text, lit("\n")))
    counts = {
        "n_lines": zeroifnull(n_line_feeds).cast("long") + 1,
        "n_dropped": zeroifnull("n_dropped"),
    }
    columns = (
        {name: row[name] for name in docs.columns if name.lower() not in counts}
        | {text_col: deduped_text}
        | counts
    )
    with_lines = rows.withColumn("lines", when(is_changed, split(text, "\n")))
    return with_lines.select([value.alias(name) for name, value in columns.items()])


def apply_keep_bitmap(lines: Column, keep: Column) -> Column:
    """Filter ``lines`` with a bitmap from :func:`build_keep_bitmaps`, in a single pass over both arrays."""

    def slice_lines(start: Column, stop: Column) -> Column:
        return F.slice(lines, start + 1, greatest(stop - start, lit(0)))

    def filter_until_next_word(word: Column, index: Column) -> Column:
        end = word["first_line"] + _LINES_PER_BITMAP_WORD
        kept_lines = F.filter(
            slice_lines(word["first_line"], end),
            lambda _, bit: bit_get(word["bits"], bit) == 1,
        )
        return concat(
            kept_lines,
            slice_lines(end, coalesce(get(keep, index + 1)["first_line"], size(lines))),
        )

    return concat(
        slice_lines(lit(0), keep[0]["first_line"]),
        flatten(transform(keep, filter_until_next_word)),
    )


def _hash_lines(
    docs: DataFrame, rule: LineDedupRule, id_col: str, text_col: str
) -> DataFrame:
    """Return ``doc``, ``position`` and a 128-bit hash (``hash``, ``check``) for each line meeting ``min_chars``."""
    texts = docs.select(
        document_key(id_col, text_col).alias("doc"),
        text_or_empty(text_col).alias("text"),
    )
    lines = texts.select(
        "doc", posexplode_outer(split("text", "\n")).alias("position", "line")
    )
    line = col("line")
    trimmed = lines.withColumn("line", btrim(line, lit(whitespace))).filter(
        length(line) >= rule.min_chars
    )
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    is_ascii = octet_length(line) == length(line)
    key = when(is_ascii, lower(line)).otherwise(
        translate(line, ascii_uppercase, ascii_lowercase)
    )
    hashes = xxhash64("key").alias("hash"), xxhash64(lit("check"), "key").alias("check")
    return trimmed.withColumn("key", key).select(*hashes, "doc", "position")


def _find_lines_to_drop(lines: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return the ``doc`` and ``position`` of each line to drop.

    All occurrences of a line are normally contiguous within one range partition. Skewed hashes are salted by
    document (the ``stripe`` column), so only their partial aggregates are combined across partitions.
    """
    n_partitions = get_shuffle_partitions(lines.sparkSession)
    skewed_hashes = broadcast(materialise(_find_skewed_hashes(lines, n_partitions)))
    salted = (
        lines.join(skewed_hashes, "hash")
        .distinct()
        .withColumn("stripe", pmod(xxhash64("doc"), lit(n_partitions)))
    )
    all_lines = lines.join(skewed_hashes, "hash", "left_anti").unionByName(
        salted, allowMissingColumns=True
    )

    window = Window.partitionBy("hash", "stripe", "check")
    previous_doc = lag("doc").over(window.orderBy("doc", "position"))
    with_totals = (
        all_lines.repartitionByRange(n_partitions, "hash", "stripe")
        .withColumn("opens_document", ~col("doc").eqNullSafe(previous_doc))
        .withColumns({name: total.over(window) for name, total in _totals().items()})
    )
    candidates = materialise(
        with_totals.filter(
            isnotnull("stripe") | (col("n_documents") >= rule.min_documents)
        )
    )

    skewed_lines = candidates.filter("stripe is not null").drop(*_totals())
    skewed_totals = skewed_lines.groupBy("hash", "check").agg(
        *(total.alias(name) for name, total in _totals().items())
    )
    combined = candidates.filter("stripe is null").unionByName(
        skewed_lines.join(broadcast(skewed_totals), ["hash", "check"])
    )
    is_kept_first = lit(rule.keep_first) & (struct("doc", "position") == col("first"))
    return combined.filter(
        (col("n_documents") >= rule.min_documents) & ~is_kept_first
    ).select("doc", "position")


def _totals() -> dict[str, Column]:
    return {
        "n_documents": F.sum(col("opens_document").cast("long")),
        "first": F.min(struct("doc", "position")),
    }


def _find_skewed_hashes(lines: DataFrame, n_partitions: int) -> DataFrame:
    """Sample the lines to find hashes that would skew the partitions. This affects performance, never the result."""
    sample_interval = max(
        int(lines.count() / n_partitions * _CROWDED_SHARE / _PROBE_HITS), 1
    )
    sample_counts = lines.sample(1 / sample_interval, seed=0).groupBy("hash").count()
    return (
        sample_counts.filter(col("count") >= _PROBE_HITS)
        .orderBy(desc("count"))
        .limit(_MAX_CROWDED)
        .select("hash")
    )
