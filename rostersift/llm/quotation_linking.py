"""Reconstruct conversations from quoted replies using only DataFrame operations.

Email and forum replies quote their parent message in lines prefixed with ``>``. Quotes are noise in training
data, but they reveal the reply structure. They are hashed, joined to their source messages, and then dropped.

A short thread is shuffled once, to a task that links, orders and formats it. A long thread, such as a whole
mailing list, is distributed across many tasks at every step. Both code paths return the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    floor,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_replace,
    replace,
    reverse,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rostersift.operators.forest import line_ends
from rostersift.operators.ordered import max_before, sum_before, with_running_aggregates
from rostersift.operators.skew import (
    PARTS,
    HotKeys,
    find_hot_keys,
    get_hot_key_threshold,
)
from rostersift.workspace import frees_steps, materialize

TURNS_PER_PART = 64
# Up to about this length, scanning the whole thread for each message's ancestors is cheap enough.
SHORT_THREAD_TURNS = 512
# ChatML format string for one turn, with placeholders for role and content.
CHATML_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
DEFAULT_ROLE = "user"

_QUOTE_PREFIX_PATTERN = r"[ \t]*+>[> \t]*+"
# An attribution line before a quote, such as "On Monday, Kim wrote:", is treated as part of the quote.
_ATTRIBUTION_PATTERN = r".*+(?<=[: \t])(?<=\b(?i:wrote|writes|schrieb|a écrit|escribió) ?:[ \t]{0,9})\n\s*+(?=>)"
_SENTENCE_END_PATTERN = r"[.!?。！？](?!(?<=[.!?])\S)"
# Sentinel that preserves sentence boundaries when all other punctuation is removed.
_SENTENCE_END_MARKER = "\x01"


@frees_steps
def link_replies(messages: DataFrame, follow_previous: bool = True) -> DataFrame:
    """Find the parent message of each ``(conv_id, turn, role, text)`` row.

    ``conv_id`` identifies a thread or a whole mailing list, and ``turn`` orders its messages chronologically.
    Each quoted line or sentence is matched to the latest earlier message that contains it unquoted, ignoring
    case, punctuation and line wrapping. The parent is the message with the most matched text at the shallowest
    quote level, with ties going to the later message. A message with no matched quote is linked to the
    previous message, or starts a new conversation if ``follow_previous`` is false.

    Returns ``conv_id``, ``turn``, ``role``, the ``content`` without quotes, a unique and sortable
    message ``key``, the ``parent`` key, and the ``quote_level`` at which the parent was matched.

    Texts are not truncated, and null text is treated as empty. Identical rows are deduplicated, and distinct
    rows with the same turn are ordered by hash. Null turns sort first, a null ``conv_id`` forms its own thread,
    and a null role defaults to ``user``. Other columns are ignored, and empty input gives empty output.
    """
    short_threads, long_threads = _split_by_thread_length(messages)
    linked = _with_parents(short_threads, follow_previous)
    if long_threads is not None:
        linked = linked.unionByName(
            _link_long_threads(long_threads, follow_previous).join(
                _select_distinct_contents(long_threads), "key"
            )
        )
    return linked.select(
        "conv_id", "key.turn", "role", "content", "key", "parent", "quote_level"
    )


@frees_steps
def build_conversations(
    messages: DataFrame,
    follow_previous: bool = True,
    template: str = CHATML_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Group messages into conversations, each consisting of a root message and all its descendants.

    Parent matching and edge cases follow `link_replies`. Messages are ordered by depth and then by time,
    so parents precede their replies. Long conversations are split across rows, which bounds row size
    without truncation. Returns ``conv_id``, ``root_turn``, ``part``, ``n_turns``,
    ``n_quoting`` (the turns linked by a quote), ``messages``, and ``text``, which concatenates ``template``
    formatted with each message's role and content.
    """
    short_threads, long_threads = _split_by_thread_length(messages)
    parts = _group_into_parts(
        _order_short_threads(short_threads, follow_previous), turns_per_part
    )
    if long_threads is not None:
        parts = parts.unionByName(
            _group_into_parts(
                _order_long_threads(long_threads, follow_previous), turns_per_part
            )
        )
    formatted_turns = transform(
        "messages", lambda turn: format_string(template, turn["role"], turn["content"])
    )
    conversations = parts.select(
        "conv_id", col("root.turn").alias("root_turn"), *parts.columns[2:]
    )
    return conversations.withColumn("text", array_join(formatted_turns, ""))


def without_quotes(text: Column) -> Column:
    """Strip quoted lines, their attribution lines, and leading and trailing whitespace."""
    unquoted = regexp_replace(
        text, rf"(?dm)^(?:{_QUOTE_PREFIX_PATTERN}|{_ATTRIBUTION_PATTERN}).*+\n*+", ""
    )
    return btrim(unquoted, lit(" \t\n"))


def _split_by_thread_length(messages: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return parsed messages for short threads (partitioned by thread) and long threads (None if there are none)."""
    messages = messages.select("conv_id", "turn", "role", "text")
    hot_keys = find_hot_keys(
        messages,
        ["conv_id"],
        min(SHORT_THREAD_TURNS, get_hot_key_threshold(messages.sparkSession)),
    )
    if not hot_keys:
        return _parse_messages(messages).repartition("conv_id"), None
    tagged = hot_keys.tag(messages, ["conv_id"])
    short_threads, long_threads = (
        _parse_messages(tagged.where(condition))
        for condition in (isnull(PARTS), isnotnull(PARTS))
    )
    return short_threads.repartition("conv_id"), materialize(long_threads)


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Extract each message's ``content`` and hashed ``passages`` in a single pass."""
    text = coalesce(col("text").cast("string"), lit(""))
    text = when(text.contains("\r"), regexp_replace(text, r"\r\n?", "\n")).otherwise(
        text
    )
    role = coalesce(col("role").cast("string"), lit(DEFAULT_ROLE))
    normalized = messages.select(
        "conv_id", "turn", role.alias("role"), text.alias("text")
    )
    key = struct("conv_id", "turn", xxhash64("role", "text").alias("tie"))
    parsed = normalized.withColumns(
        {
            "key": key,
            "content": without_quotes(col("text")),
            "lines": _parse_lines(col("text")),
        }
    )
    passages = flatten(transform(array_distinct("lines.level"), _hash_passages))
    return parsed.select(
        "conv_id", "key", passages.alias("passages"), "role", "content"
    )


def _parse_lines(text: Column) -> Column:
    """Return each line's quote ``level`` (0 if unquoted) and ``letters``: lowercase alphanumerics and sentence ends."""
    marked = regexp_replace(lower(text), _SENTENCE_END_PATTERN, _SENTENCE_END_MARKER)
    without_spaces = replace(replace(marked, lit(" ")), lit("\t"))
    # Also strip any > that follows other punctuation, as in ->, so it is not mistaken for a quote prefix.
    normalized = regexp_replace(
        without_spaces, rf"[^\p{{L}}\p{{N}}>\n{_SENTENCE_END_MARKER}]++>*+", ""
    )

    def parse_line(line: Column) -> Column:
        level = octet_length(line) - octet_length(ltrim(line, lit(">")))
        return struct(level.alias("level"), replace(line, lit(">")).alias("letters"))

    return transform(split(normalized, "\n"), parse_line)


def _hash_passages(level: Column) -> Column:
    """Return the ``digest`` and ``length`` of each distinct line and sentence in ``lines`` at the given quote level.

    Line hashes match quotes that end mid-sentence, and sentence hashes match quotes that were rewrapped.
    """
    # Blank out lines at other levels. An empty line ends a sentence, so separate quotes are not merged.
    level_lines = transform(
        "lines",
        lambda line: when(line["level"] == level, line["letters"]).otherwise(""),
    )
    level_text = array_join(level_lines, "\n")
    lines = split(replace(level_text, lit(_SENTENCE_END_MARKER)), "\n")
    sentences = split(
        replace(replace(level_text, lit("\n\n"), lit(_SENTENCE_END_MARKER)), lit("\n")),
        _SENTENCE_END_MARKER,
    )

    def hash_passage(passage: Column) -> Column:
        return struct(
            level.alias("level"),
            xxhash64(passage).alias("digest"),
            length(passage).alias("length"),
        )

    return transform(array_remove(array_union(lines, sentences), ""), hash_passage)


def _with_parents(
    parsed: DataFrame, follow_previous: bool, is_long: bool = False
) -> DataFrame:
    """Return one row per distinct ``key``, replacing ``passages`` with ``parent`` and ``quote_level``.

    Every grouping key includes ``conv_id``, so input already partitioned by it needs no further shuffle.
    """

    def get_hot_keys(df: DataFrame, *keys: str) -> HotKeys:
        return find_hot_keys(df, keys) if is_long else HotKeys()

    # An extra row with a null passage represents the message itself. Only that row carries the payload columns.
    payload_cols = parsed.drop("conv_id", "key", "passages").columns
    exploded = parsed.withColumn("passage", explode(array_append("passages", None)))
    payload_exprs = (
        when(isnull("passage"), col(name)).alias(name) for name in payload_cols
    )
    # Sort quotes before unquoted text within a message, so that it cannot become its own parent.
    passages = exploded.select(
        "conv_id", "key", "passage.*", *payload_exprs
    ).withColumn("own_last", -col("level"))

    # This is an as-of join: a passage with many sources and many quotes still produces one row per quote.
    latest_source = max_before(when(col("level") == 0, col("key")))
    join_keys = ["conv_id", "digest"]
    matched = with_running_aggregates(
        passages,
        join_keys,
        ["key", "own_last"],
        get_hot_keys(passages, *join_keys),
        quoted=latest_source,
    )
    quotes = matched.where("level IS NULL OR (level > 0 AND quoted IS NOT NULL)")

    payload_aggs = [first(name, ignorenulls=True).alias(name) for name in payload_cols]
    score = struct("own_last", F.sum("length").alias("length"), "quoted").alias("vote")
    candidates = quotes.groupBy("conv_id", "key", "own_last", "quoted").agg(
        score, *payload_aggs
    )
    best_matches = candidates.groupBy("conv_id", "key").agg(
        F.max("vote").alias("vote"), *payload_aggs
    )
    if follow_previous:
        best_matches = with_running_aggregates(
            best_matches,
            ["conv_id"],
            ["key"],
            get_hot_keys(parsed, "conv_id"),
            previous=max_before(col("key")),
        )
    parent = (
        coalesce("vote.quoted", "previous") if follow_previous else col("vote.quoted")
    )
    quote_level = -col("vote.own_last")
    return best_matches.select(
        "conv_id",
        "key",
        parent.alias("parent"),
        quote_level.alias("quote_level"),
        *payload_cols,
    )


def _link_long_threads(long_threads: DataFrame, follow_previous: bool) -> DataFrame:
    """Find parents in long threads, dropping the text first to keep it out of the shuffles."""
    return materialize(
        _with_parents(
            long_threads.drop("role", "content"), follow_previous, is_long=True
        )
    )


def _select_distinct_contents(parsed: DataFrame) -> DataFrame:
    return parsed.select("key", "role", "content").dropDuplicates(["key"])


def _order_short_threads(short_threads: DataFrame, follow_previous: bool) -> DataFrame:
    """Add ``root``, ``depth`` and ``place``. Parents precede replies, so one reverse scan finds all ancestors."""

    def follow_parent(acc: Column, reply: Column) -> Column:
        ancestor = struct(
            reply["parent"].alias("root"), (acc["depth"] + 1).alias("depth")
        )
        return when(reply["key"] == acc["root"], ancestor).otherwise(acc)

    running_window = (
        Window.partitionBy("conv_id")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    replies = collect_list(when(isnotnull("parent"), struct("key", "parent"))).over(
        running_window
    )
    initial = struct(col("key").alias("root"), lit(0).cast("long").alias("depth"))
    linked = _with_parents(short_threads, follow_previous)
    with_roots = linked.withColumn("replies", replies).withColumn(
        "line", aggregate(reverse("replies"), initial, follow_parent)
    )
    position = (
        row_number()
        .over(Window.partitionBy("conv_id", "root").orderBy("depth", "key"))
        .cast("long")
        - 1
    )
    return with_roots.select(*linked.columns, "line.*").withColumn("place", position)


def _order_long_threads(long_threads: DataFrame, follow_previous: bool) -> DataFrame:
    """Add the same columns as `_order_short_threads`, using O(log depth) passes."""
    links = _link_long_threads(long_threads, follow_previous)
    roots = line_ends(links.selectExpr("key AS node", "parent")).selectExpr(
        "node AS key", "last AS root", "depth"
    )
    ordered = with_running_aggregates(
        materialize(roots), ["root"], ["depth", "key"], place=sum_before(lit(1))
    )
    return (
        ordered.fillna(0, "place")
        .join(links, "key")
        .join(_select_distinct_contents(long_threads), "key")
    )


def _group_into_parts(ordered: DataFrame, turns_per_part: int) -> DataFrame:
    message = struct(
        "place",
        "key.turn",
        col("parent.turn").alias("parent_turn"),
        "depth",
        "role",
        "content",
    )
    return ordered.groupBy(
        "conv_id", "root", floor(col("place") / turns_per_part).alias("part")
    ).agg(
        count("*").alias("n_turns"),
        count("quote_level").alias("n_quoting"),
        sort_array(collect_list(message)).alias("messages"),
    )
