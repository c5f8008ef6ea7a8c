"""Mining collocations: phrases whose parts seldom occur without each other."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
)

from groundtime.functions.values import named
from groundtime.llm.frames import sanitise_utf8, materialise
from groundtime.llm.suffix_trees import count_tree_nodes
from groundtime.operators.lookup import LookupTable
from groundtime.operators.ordering import with_row_number

UNKNOWN_LANGUAGE = "und"
MAX_SUFFIXES_PER_GROUP = 1 << 19

# Counts of sixteen digits can be squared and scaled to millionths within the 38 digits of a decimal.
_EXACT_DECIMAL_TYPE = "decimal(16, 0)"


@dataclass(frozen=True)
class PhraseRule:
    """Which phrases are reported.

    Attributes:
        max_words: Candidates have from two words up to this many.
        min_count: Candidates occur at least this often.
        absorbing_percent: A candidate is dropped if one longer candidate holds this share of its occurrences.
        top: How many phrases to report for each language. None reports all.
    """

    max_words: int = 3
    min_count: int = 10
    absorbing_percent: int = 50
    top: int | None = 2000

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError("max_words must be at least 2, and min_count positive")


def count_phrases(
    docs: DataFrame,
    max_words: int,
    min_count: int,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    group_suffixes: int = MAX_SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Return ``lang``, ``phrase``, ``n_words`` and ``count`` for every phrase that occurs ``min_count`` times.

    A to Z are lower-cased. Texts are cut into pieces at line breaks and at ``.,;:!?``, and pieces into words
    at spaces and tabs. A phrase is a run of words within a piece, and overlapping occurrences all count. Each
    language also gets the empty phrase, whose count is the number of its words. ``group_suffixes`` is the memory
    budget of a task, at about 200 bytes a suffix; it never changes the result.

    A null language is ``und``. Null and empty texts have no words, and texts are read whole however long they
    are. Rows that repeat count each time. Other columns are ignored, and an empty table gives no rows.
    """
    lang = make_valid_utf8(
        coalesce(named(lang_col).cast("string"), lit(UNKNOWN_LANGUAGE))
    )
    texts = docs.select(
        lang.alias("lang"), sanitise_utf8(text_col).cast("binary").alias("text")
    )
    return count_tree_nodes(texts, max_words, min_count, group_suffixes)


def mine_collocations(
    docs: DataFrame,
    rule: PhraseRule = PhraseRule(),
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    group_suffixes: int = MAX_SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Rank each language's phrases by how firmly their parts hold together. Odd input: see :func:`count_phrases`.

    Cutting a phrase in two scores ``count² / (left_count * right_count)``, in whole millionths. Its weakest
    cut counts, and of equally weak ones the first. Returns ``lang``, ``rank`` from 1, ``phrase``, those three
    counts, ``lang_words`` and ``score``. Ties go to the higher count, then to the lower UTF-8 bytes.
    """
    counts = count_phrases(
        docs,
        rule.max_words,
        rule.min_count,
        text_col=text_col,
        lang_col=lang_col,
        group_suffixes=group_suffixes,
    )
    scored = materialise(
        _find_weakest_splits(
            _drop_subsumed_phrases(counts.filter("n_words >= 2"), rule), counts
        )
    )
    ranked = with_row_number(
        scored,
        [desc("score"), desc("count"), "phrase"],
        "rank",
        partition_by=["lang"],
        start=1,
    )
    best = ranked if rule.top is None else ranked.filter(col("rank") <= rule.top)
    sizes = LookupTable.of(counts.filter("n_words = 0").select("lang", "count"), "lang")
    reported = sizes.attach(best, col("lang"), {"lang_words": "count"}, ["rank"])
    return reported.select(
        "lang",
        "rank",
        "phrase",
        "count",
        "left_count",
        "right_count",
        "lang_words",
        "score",
    )


def _slice_phrase(first: Column | int, length: Column | int) -> Column:
    return array_join(F.slice(split("phrase", " "), first + 1, length), " ")


def _drop_subsumed_phrases(candidates: DataFrame, rule: PhraseRule) -> DataFrame:
    """Drop the candidates that mostly occur inside a longer one. The most frequent of those has just one more word."""
    shorter = col("n_words") - 1
    inner = explode(array(_slice_phrase(0, shorter), _slice_phrase(1, shorter))).alias(
        "phrase"
    )
    holders = candidates.filter("n_words > 2").select("lang", inner, "count")
    held = holders.groupBy("lang", "phrase").agg(F.max("count").alias("held"))
    compared = candidates.join(held, ["lang", "phrase"], "left")
    return compared.filter(
        isnull("held") | (100 * col("held") < rule.absorbing_percent * col("count"))
    )


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Look up both parts of every cut in one join, whose hot keys are the most frequent words, and keep the weakest."""
    cut = col("cut")
    phrase = ["lang", "phrase", "count"]
    cuts = candidates.withColumn("cut", explode(sequence(lit(1), col("n_words") - 1)))
    sides = posexplode(
        array(_slice_phrase(0, cut), _slice_phrase(cut, col("n_words") - cut))
    ).alias("side", "part")
    parts = materialise(cuts.select(*phrase, cut, sides))
    known = LookupTable.of(
        counts.select(array("lang", "phrase").alias("key"), "count"), "key"
    )
    parts = known.attach(
        parts, array("lang", "part"), {"part_count": "count"}, ["phrase"]
    )
    in_order = sort_array(collect_list(struct(cut, "side", "part_count")))["part_count"]

    def scored(number: Column) -> Column:
        left = col("parts")[2 * number]
        right = col("parts")[2 * number + 1]
        together = col("count").cast(_EXACT_DECIMAL_TYPE)
        apart = left.cast(_EXACT_DECIMAL_TYPE) * right.cast(_EXACT_DECIMAL_TYPE)
        score = call_function("div", together * together * 1_000_000, apart)
        return struct(
            score.alias("score"),
            number.alias("cut"),
            left.alias("left_count"),
            right.alias("right_count"),
        )

    weakest = array_min(
        transform(expr("sequence(0, int(size(parts) DIV 2) - 1)"), scored)
    )
    by_phrase = parts.groupBy(*phrase).agg(in_order.alias("parts"))
    return by_phrase.select(*phrase, inline(array(weakest))).drop("cut")
