"""Thread messages that quote each other into reply-ordered chats, using only the DataFrame API.

Lines that start with ``>`` are quotations, with one nesting level per marker. Quoted passages are
normalised, hashed and joined to the messages that first contained them to find each message's
parent. Quotations are then stripped, and messages are ordered by a depth-first traversal of the reply tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    format_string,
    inline,
    length,
    lit,
    lower,
    named_struct,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from groundtime.functions.values import named
from groundtime.llm.frames import materialise, text_or_empty
from groundtime.operators.ordering import with_row_number

_MESSAGE_KEY = ["conv", "message"]
_NO_MESSAGE = -1
_CODE_FENCE = "```"
_QUOTE_PREFIX_PATTERN = r"\A {0,3}>[> ]*+"
_ATTRIBUTION_PATTERN = r"(?imd)^[^\n]{0,200}\b(?:wrote|writes|schrieb|a écrit|escribió) ?: *\n++(?= {0,3}>)"
# A line break may end a passage or just wrap it, so text is split both ways.
_PASSAGE_DELIMITERS = (r"[.!?]\s|\n", r"[.!?]\s|\n\s*\n")


def thread_messages(
    messages: DataFrame,
    *,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    min_passage_chars: int = 1,
    row_messages: int = 1024,
) -> DataFrame:
    """Link each message to its parent, and number the messages of each conversation in reply order.

    A passage is a sentence, or the part of a sentence on one line. Matching ignores case, punctuation, line
    wrapping and passages with fewer than ``min_passage_chars`` letters and digits. The parent is the earlier
    message quoted at the shallowest level, with ties broken by longest quoted length, then by most recent.
    Without a match, the parent is the previous message. Reply order is depth-first, with siblings sorted by turn.
    Conversations of up to ``row_messages`` messages are collected into a single row (without their text) for
    ordering; longer ones are ordered with distributed joins. This threshold does not affect the result.

    Returns ``conv_id``, a zero-based ``position``, ``turn``, ``role``, ``reply_to`` (the parent's turn),
    ``quote_level`` (null without a matching quote) and ``text`` with quotations and attribution lines removed.

    Null is treated as a regular conversation id. Null turns sort last, and tied turns are ordered by a hash
    of role and text. Duplicate rows count once. Null text is treated as empty, texts may be of any length, and
    fenced code is never parsed as a quotation. Other columns are ignored. Empty input returns no rows.
    """
    turn = named(turn_col)
    text = text_or_empty(text_col)
    content_hash = xxhash64(named(role_col), text)
    keyed = messages.select(
        struct(named(conv_col).alias("id")).alias("conv"),
        struct(
            turn.isNull().alias("last"),
            turn.alias("turn"),
            content_hash.alias("version"),
        ).alias("message"),
        named(role_col).alias("role"),
        text.alias("text"),
    )
    parsed = materialise(_parse_messages(keyed, min_passage_chars))
    reply_links = materialise(
        parsed.select(_MESSAGE_KEY)
        .distinct()
        .join(_find_strongest_links(parsed), _MESSAGE_KEY, "left")
    )
    long_convs = materialise(
        reply_links.groupBy("conv").count().filter(col("count") > row_messages)
    )
    positions = _order_with_arrays(reply_links.join(long_convs, "conv", "left_anti"))
    if not long_convs.isEmpty():
        positions = positions.unionByName(
            _order_with_joins(reply_links.join(long_convs, "conv", "left_semi"))
        )
    return (
        parsed.select(*_MESSAGE_KEY, "role", "text")
        .dropDuplicates(_MESSAGE_KEY)
        .join(positions, _MESSAGE_KEY)
        .selectExpr(
            "conv.id AS conv_id",
            "position",
            "message.turn",
            "role",
            "reply_to",
            "quote_level",
            "text",
        )
    )


def format_chats(
    threaded: DataFrame,
    *,
    template: str = "<|%s|>\n%s<|end|>\n",
    part_messages: int = 256,
) -> DataFrame:
    """Format the output of :func:`thread_messages` as transcripts, filling ``template`` with each role and text.

    Returns ``conv_id``, ``part``, ``turns`` (each ``turn``, ``reply_to`` and ``quote_level`` in reply
    order) and ``text``. Conversations are split into parts of at most ``part_messages`` messages to bound
    the row size. Messages with no unquoted text are omitted from the transcript, and a null role is rendered as
    ``unknown``.
    """
    formatted = when(
        col("text") != "",
        format_string(template, coalesce("role", lit("unknown")), "text"),
    )
    entry = struct(
        "position",
        struct("turn", "reply_to", "quote_level").alias("link"),
        formatted.alias("line"),
    )
    parts = threaded.groupBy(
        "conv_id", floor(col("position") / part_messages).alias("part")
    )
    return parts.agg(sort_array(collect_list(entry)).alias("entries")).select(
        "conv_id",
        "part",
        col("entries.link").alias("turns"),
        array_join("entries.line", "").alias("text"),
    )


def _parse_messages(messages: DataFrame, min_passage_chars: int) -> DataFrame:
    """Strip quotations from ``text``, and add ``passages`` with each passage's quote level, hash and length."""
    lines = col("lines")

    def parse_section(section: Column, index: Column) -> Column:
        def parse_line(line: Column) -> Column:
            prefix = when(
                index % 2 == 0, regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0)
            ).otherwise("")
            level = regexp_count(prefix, lit(">"))
            body = substr(line, length(prefix) + 1)
            return struct(level.alias("level"), body.alias("body"))

        with_fence = concat(when(index > 0, _CODE_FENCE).otherwise(""), section)
        return transform(
            split(regexp_replace(with_fence, r"\n\z", ""), "\n"), parse_line
        )

    def extract_passages(level: Column) -> Column:
        def hash_passage(passage: Column) -> Column:
            return struct(
                level.alias("level"),
                xxhash64(passage).alias("hash"),
                length(passage).alias("chars"),
            )

        bodies = transform(
            lines, lambda line: when(line["level"] == level, line["body"]).otherwise("")
        )
        passages = array_union(
            *(
                split(array_join(bodies, "\n"), delimiter)
                for delimiter in _PASSAGE_DELIMITERS
            )
        )
        normalised = transform(
            passages, lambda raw: regexp_replace(lower(raw), r"[^\p{L}\p{N}]+", "")
        )
        valid_passages = F.filter(
            array_distinct(normalised),
            lambda passage: length(passage) >= min_passage_chars,
        )
        return transform(valid_passages, hash_passage)

    text = replace("text", lit("\r\n"), lit("\n"))
    text = when(
        col("text").contains(">"), regexp_replace(text, _ATTRIBUTION_PATTERN, "")
    ).otherwise(text)
    unquoted_text = array_join(
        F.filter(lines, lambda line: line["level"] == 0)["body"], "\n"
    )
    unquoted_text = btrim(
        regexp_replace(unquoted_text, r"\n{3,}", "\n\n"), lit(" \t\n")
    )
    return messages.withColumn(
        "lines", flatten(transform(split(text, f"(?md)^{_CODE_FENCE}"), parse_section))
    ).select(
        *_MESSAGE_KEY,
        "role",
        when(array_max(lines["level"]) > 0, unquoted_text)
        .otherwise(col("text"))
        .alias("text"),
        flatten(transform(array_distinct(lines["level"]), extract_passages)).alias(
            "passages"
        ),
    )


def _find_strongest_links(parsed: DataFrame) -> DataFrame:
    """Return the parent (``original``) of each quoting message, and the ``quote_level`` of that link.

    Passages are deduplicated to their first unquoted occurrence before the join, so common ones cause no fan-out.
    """
    passages = parsed.select(*_MESSAGE_KEY, inline("passages"))
    quoted = passages.filter("level > 0")
    unquoted = passages.filter("level = 0").join(
        quoted.select("conv", "hash").distinct(), ["conv", "hash"], "left_semi"
    )
    first_occurrences = materialise(
        unquoted.groupBy("conv", "hash").agg(F.min("message").alias("original"))
    )
    links = quoted.join(first_occurrences, ["conv", "hash"]).filter(
        col("original") < col("message")
    )
    links = links.groupBy(*_MESSAGE_KEY, "original", "level").agg(
        F.sum("chars").alias("chars")
    )
    strongest = F.max(struct((-col("level")).alias("nearness"), "chars", "original"))
    strongest_links = links.groupBy(_MESSAGE_KEY).agg(strongest.alias("link"))
    return strongest_links.select(
        *_MESSAGE_KEY, "link.original", (-col("link.nearness")).alias("quote_level")
    )


def _order_with_arrays(reply_links: DataFrame) -> DataFrame:
    """Return each message's ``position``, ``reply_to`` and ``quote_level``, for conversations of bounded length.

    The Euler tour of the reply tree is built as an array with an enter and an exit marker per message.
    Each reply's markers are inserted just before its parent's exit marker.
    """
    entries = col("entries")
    parents = col("parents")

    def find_parent_index(entry: Column, index: Column) -> Column:
        return (coalesce(array_position("keys", entry["original"]), index) - 1).cast(
            "int"
        )

    def encode_exit(index: Column) -> Column:
        return -index - 2

    def insert_reply(tour: Column, index: Column) -> Column:
        insert_pos = array_position(tour, encode_exit(parents[index])).cast("int")
        return concat(
            F.slice(tour, 1, insert_pos - 1),
            array(index, encode_exit(index)),
            F.slice(tour, insert_pos, size(tour)),
        )

    tour = aggregate(
        sequence(lit(0), size(entries) - 1),
        array(encode_exit(lit(_NO_MESSAGE))),
        insert_reply,
    )
    preorder = posexplode_outer(F.filter(tour, lambda marker: marker >= 0))
    return (
        reply_links.groupBy("conv")
        .agg(
            sort_array(
                collect_list(struct("message", "original", "quote_level"))
            ).alias("entries")
        )
        .withColumn("keys", entries["message"])
        .withColumn("parents", transform(entries, find_parent_index))
        .select("*", preorder.alias("position", "number"))
        .selectExpr(
            "conv",
            "keys[number] AS message",
            "bigint(position) AS position",
            "get(keys, parents[number]).turn AS reply_to",
            "entries[number].quote_level AS quote_level",
        )
    )


def _order_with_joins(reply_links: DataFrame) -> DataFrame:
    """Like :func:`_order_with_arrays`, but uses joins to avoid collecting a whole conversation in one task."""
    numbered = materialise(
        with_row_number(reply_links, ["message"], "number", partition_by=["conv"])
    )
    parent_numbers = numbered.selectExpr(
        "conv", "message AS original", "number AS parent"
    )
    tree = numbered.join(parent_numbers, ["conv", "original"], "left").drop("original")
    tree = materialise(tree.withColumn("parent", coalesce("parent", col("number") - 1)))
    parent_turns = numbered.selectExpr(
        "conv", "number AS parent", "message.turn AS reply_to"
    )
    positions = tree.join(parent_turns, ["conv", "parent"], "left").join(
        _compute_dfs_order(tree), ["conv", "number"], "left"
    )
    return positions.select(
        *_MESSAGE_KEY,
        coalesce("position", "number").alias("position"),
        "reply_to",
        "quote_level",
    )


def _compute_dfs_order(tree: DataFrame) -> DataFrame:
    """Return the depth-first ``position`` of each message ``number``, for branching conversations only.

    The Euler tour (Tarjan and Vishkin) visits a message on entry and again after each of its replies. Each
    visit points to its predecessor, and pointer doubling counts the messages entered up to that visit
    in a logarithmic number of joins.
    """

    def make_visit(message: Column | str, replies_done: Column) -> Column:
        return named_struct(
            lit("message"), message, lit("replies_done"), replies_done.cast("long")
        )

    branching_convs = tree.filter("parent != number - 1").select("conv")
    if branching_convs.isEmpty():
        return tree.select("conv", "number", col("number").alias("position")).limit(0)
    replies = materialise(
        tree.join(branching_convs.distinct(), "conv", "left_semi").select(
            "conv", "number", "parent"
        )
    )
    reply_counts = replies.groupBy("conv", col("parent").alias("number")).agg(
        count("*").alias("n_replies")
    )
    ranked = with_row_number(
        replies, ["number"], "rank", partition_by=["conv", "parent"]
    )
    ranked = ranked.join(reply_counts, ["conv", "number"], "left")

    rank = col("rank")
    enter_edges = ranked.select(
        "conv",
        make_visit("number", lit(0)),
        make_visit("parent", rank),
        lit(1).cast("long"),
    )
    exit_edges = ranked.select(
        "conv",
        make_visit("parent", rank + 1),
        make_visit("number", zeroifnull("n_replies")),
        lit(0),
    )
    tour = materialise(
        enter_edges.union(exit_edges).toDF("conv", "stop", "earlier", "entered")
    )
    points_to_start = (col("earlier.message") == _NO_MESSAGE) & (
        col("earlier.replies_done") == 0
    )
    resolved = tour.filter(points_to_start)
    while not (unresolved := tour.filter(~points_to_start)).isEmpty():
        pointers = resolved.union(unresolved).toDF("conv", "earlier", "further", "more")
        doubled = unresolved.join(pointers, ["conv", "earlier"])
        tour = materialise(
            doubled.selectExpr(
                "conv", "stop", "further AS earlier", "entered + more AS entered"
            )
        )
        resolved = resolved.union(tour.filter(points_to_start))
    first_visits = resolved.filter("stop.replies_done = 0")
    return first_visits.select(
        "conv",
        col("stop.message").alias("number"),
        (col("entered") - 1).alias("position"),
    )
