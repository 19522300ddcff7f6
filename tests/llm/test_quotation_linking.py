"""Tests for quote-based reply trees against hand-computed results, using synthetic messages."""

import random

from rostersift.llm.quotation_linking import (
    SHORT_THREAD_TURNS,
    build_conversations,
    link_replies,
    without_quotes,
)
from tests.llm.support import with_conflicting_columns
from tests.support import assert_column_mapping, to_multiset, make_df, get_physical_plan

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"
MAILING_LIST = [
    "Which oil suits a bicycle chain? Mine squeaks in the rain.",
    "Is the library open today?",
    "On Monday, Kim wrote:\r\n> WHICH oil suits a\r\n> bicycle chain?\r\n\r\nA wet lubricant.",
    "> Is the library open today\nUntil six.",
    "> > Which oil suits a bicycle chain? Mine squeaks in the rain.\n> A wet lubricant.\nThanks.",
    ">Mine squeaks in the rain.\nWipe it dry.\n> Thanks.\nGladly.",
    ">> Until six.\n> A message that the archive lost.\nThanks.",
    "> Thanks.\nNot at all.",
    "> Nobody said this.\nNobody said this.",
]


def collect_reply_links(replies_df):
    return to_multiset(
        replies_df.select("conv_id", "turn", "parent.turn", "quote_level")
    )


def test_quotes_are_stripped(spark):
    cases = {
        "Kim wrote:\n\n> a\n > > b\n\nYes.\n> c\nNo, 2 > 1.\n": "Yes.\nNo, 2 > 1.",
        "Then Kim wrote:\nnothing.\n\n  Indented.": "Then Kim wrote:\nnothing.\n\n  Indented.",
        "> only a quote": "",
        ">" * 100_000 + "\nDeep.": "Deep.",
    }
    assert_column_mapping(spark, without_quotes, cases)


def test_separates_interleaved_threads(spark, any_size):
    messages_df = make_df(
        spark,
        [(1, turn, "user", text) for turn, text in enumerate(MAILING_LIST)],
        MESSAGE_SCHEMA,
    )
    replies_df = link_replies(messages_df, follow_previous=False)
    expected_parents = [
        (None, None),
        (None, None),
        (0, 1),
        (1, 1),
        (2, 1),
        (0, 1),
        (3, 2),
        (6, 1),
        (None, None),
    ]
    assert collect_reply_links(replies_df) == to_multiset(
        (1, turn, *parent) for turn, parent in enumerate(expected_parents)
    )

    conversations_df = build_conversations(
        messages_df, follow_previous=False, template="%2$s|", turns_per_part=3
    )
    assert to_multiset(conversations_df.drop("conv_id", "messages")) == to_multiset(
        [
            (0, 0, 3, 2, f"{MAILING_LIST[0]}|A wet lubricant.|Wipe it dry.\nGladly.|"),
            (0, 1, 1, 1, "Thanks.|"),
            (1, 0, 3, 2, "Is the library open today?|Until six.|Thanks.|"),
            (1, 1, 1, 1, "Not at all.|"),
            (8, 0, 1, 0, "Nobody said this.|"),
        ]
    )


def test_handles_edge_case_rows(spark, any_size):
    long_text = "word " * 200_000 + "end"
    rows = [
        *[(None, None, None, "Hello?")] * 2,
        (None, 1, "assistant", "> Hello?\n100%s yes."),
        (None, 2, "user", None),
        (2, 0, "user", "> Hello?"),
        (3, 0, "user", long_text),
        (3, 1, "user", f"> {long_text}\nToo long."),
        (4, 0, "user", "Tie"),
        (4, 0, "user", "tie"),
    ]
    messages_df = with_conflicting_columns(
        make_df(spark, rows, MESSAGE_SCHEMA), "parent", "content"
    )
    replies_df = link_replies(messages_df)
    root_links = [
        (None, None, None, None),
        *((conv_id, 0, None, None) for conv_id in (2, 3, 4)),
    ]
    assert collect_reply_links(replies_df) == to_multiset(
        [
            *root_links,
            (None, 1, None, 1),
            (None, 2, 1, None),
            (3, 1, 0, 1),
            (4, 0, 0, None),
        ]
    )
    texts = {
        row.conv_id: row.text for row in build_conversations(messages_df).collect()
    }
    assert texts[None] == (
        "<|im_start|>user\nHello?<|im_end|>\n<|im_start|>assistant\n100%s yes.<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert (
        texts[3]
        == f"<|im_start|>user\n{long_text}<|im_end|>\n<|im_start|>user\nToo long.<|im_end|>\n"
    )


def test_identical_quoting_messages_link_to_previous_turn(spark, as_if_large):
    messages_df = make_df(
        spark,
        [(1, turn, "user", "> Same.\nSame.") for turn in range(100)],
        MESSAGE_SCHEMA,
    )
    parts = sorted(build_conversations(messages_df).collect(), key=lambda row: row.part)
    assert [(row.n_turns, row.n_quoting) for row in parts] == [(64, 63), (36, 36)]
    assert [message.parent_turn for row in parts for message in row.messages] == [
        None,
        *range(99),
    ]


def test_reconstructs_random_trees_in_short_and_long_threads(spark):
    rng, rows, expected = random.Random(0), [], []
    for conv_id, length in {
        None: 2 * SHORT_THREAD_TURNS,
        1: SHORT_THREAD_TURNS // 2,
        2: 7,
    }.items():
        paths = {}
        for turn in range(length):
            parent = rng.randrange(max(turn - 9, 0), turn) if turn % 100 else None
            paths[turn] = [*paths.get(parent, []), turn]
            rows += [
                (conv_id, turn, "user", f"> Note {parent}.\nNote {turn}.")
            ] * rng.choice([1, 2])
        for root in range(0, length, 100):
            tree = sorted(
                (len(path) - 1, turn, [None, *path][-2])
                for turn, path in paths.items()
                if path[0] == root
            )
            for position, (depth, turn, parent) in enumerate(tree):
                expected.append(
                    (
                        conv_id,
                        root,
                        position,
                        turn,
                        parent,
                        depth,
                        "user",
                        f"Note {turn}.",
                    )
                )

    messages_df = make_df(spark, rows, MESSAGE_SCHEMA)
    conversations_df = build_conversations(messages_df, follow_previous=False)
    assert to_multiset(
        conversations_df.selectExpr("conv_id", "root_turn", "inline(messages)")
    ) == to_multiset(expected)
    replies_df = link_replies(messages_df, follow_previous=False).select(
        "conv_id", "turn", "parent.turn", "content"
    )
    assert to_multiset(replies_df) == to_multiset(
        (conv_id, turn, parent, text)
        for conv_id, _, _, turn, parent, _, _, text in expected
    )


def test_short_threads_are_shuffled_once(spark):
    messages_df = make_df(
        spark,
        [(1, turn, "user", text) for turn, text in enumerate(MAILING_LIST)],
        MESSAGE_SCHEMA,
    )
    plan = get_physical_plan(build_conversations(messages_df))
    assert (
        plan.count("Exchange") == get_physical_plan(messages_df).count("Exchange") + 1
        and "parquet" not in plan.lower()
    )


def test_handles_empty_input(spark):
    assert build_conversations(make_df(spark, [], MESSAGE_SCHEMA)).collect() == []
