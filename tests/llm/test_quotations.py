"""Tests for reconstructing reply trees from quoted text. All messages are synthetic."""

from collections import defaultdict
from random import Random
from textwrap import fill, indent

import pytest

from tallyhouse.llm.quotations import link_conversations, split_quotes
from tallyhouse.operators.frames import create_local_df
from tests.llm.support import generate_words, with_conflicting_columns
from tests.support.compare import assert_rows_equal


def messages(spark, rows):
    schema = "thread_id string, message_id bigint, text string, role string"
    return with_conflicting_columns(
        create_local_df(spark, [(*row, None) for row in rows], schema)
    ).repartition(3)


def compute_expected_reply_order(parents):
    """Yield (root ID, turn, depth, message ID, parent ID) for each message in depth-first order."""
    replies = defaultdict(list)
    for message_id, parent_id in enumerate(parents):
        replies[parent_id].append(message_id)
    for root_id in replies[None]:
        stack, turn = [(root_id, 0)], 0
        while stack:
            message_id, depth = stack.pop()
            yield root_id, turn, depth, message_id, parents[message_id]
            stack += [
                (reply_id, depth + 1) for reply_id in reversed(replies[message_id])
            ]
            turn += 1


def test_split_quotes_handles_nesting_attributions_and_code_blocks():
    text = "Hi.\nOn Monday, Bo wrote:\n\n> Al schrieb am Freitag:\n> > one\n>>two\n > three\n"
    text += "```\n>>> 1 + 1\n```\nI wrote:"
    assert split_quotes(text) == [
        (0, ["Hi."]),
        (1, []),
        (2, [" one", "two"]),
        (1, [" three"]),
        (0, ["```", ">>> 1 + 1", "```", "I wrote:"]),
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            '[QUOTE="Bo"][quote]one[/quote]two[/QUOTE]\nmine',
            [(2, "one"), (1, "two"), (0, "mine")],
        ),
        ("> [quote=Al]one[/quote] two\nmine", [(2, "one"), (1, "two"), (0, "mine")]),
        (
            "mine\n-----Original Message-----\nFrom: Bo\nTo: Al\n\ntwo\n> one",
            [(0, "mine"), (1, "two"), (2, "one")],
        ),
        (
            "> two\n> --- Mensaje original ---\n> De: Al\n> one\nmine",
            [(1, "two"), (2, "one"), (0, "mine")],
        ),
        (
            "[quote]two\n--Original Message--\none[/quote]mine",
            [(1, "two"), (2, "one"), (0, "mine")],
        ),
        ("[/quote] stray [quote] tags", [(0, "[/quote] stray [quote] tags")]),
        ("Type `[quote]a[/quote]`.", [(0, "Type `[quote]a[/quote]`.")]),
        (
            "```\n[quote]a[/quote]\n```",
            [(0, "```"), (0, "[quote]a[/quote]"), (0, "```")],
        ),
    ],
)
def test_bbcode_tags_and_email_separators_nest_with_quote_markers(text, expected):
    assert [
        (level, line.strip())
        for level, lines in split_quotes(text)
        for line in lines
        if line.strip()
    ] == expected


def test_links_thread_with_mixed_quote_styles(spark):
    reply = "[quote=Al]Is it raining?[/quote]\nIt pours."
    rows = [
        ("a", 1, "Is it raining?"),
        ("a", 2, reply),
        ("a", 3, "> Is it raining?\nNot here."),
        (
            "a",
            4,
            f"Then I stay.\r\n\r\n-----Original Message-----\r\nFrom: Bo\r\n\r\n{reply}",
        ),
    ]
    assert_rows_equal(
        link_conversations(messages(spark, rows)).select("turn", "parent_id", "text"),
        [
            (0, None, "Is it raining?"),
            (1, 1, "It pours."),
            (2, 2, "Then I stay."),
            (3, 1, "Not here."),
        ],
    )


def test_reconstructs_reply_trees_from_quotes(cluster_like):
    rng = Random(1)
    parents_by_thread = {
        "chain": [None, *range(70)],
        "star": [None, *[0] * 500],
        "forest": [
            None if rng.random() < 0.1 or not i else rng.randrange(i)
            for i in range(200)
        ],
        None: [None, 0, 0, 1],
    }
    rows, expected = [], []
    for thread_id, parents in parents_by_thread.items():
        bodies = [
            [" ".join(generate_words(rng, 8)) + "." for _ in range(3)] for _ in parents
        ]
        for msg_id, parent in enumerate(parents):
            quote = ""
            if parent is not None:
                nested = (
                    ""
                    if parents[parent] is None
                    else indent(bodies[parents[parent]][0].upper() + "\n", "> ")
                )
                quote = "Someone wrote:\n" + indent(
                    nested + fill(" ".join(bodies[parent][msg_id % 3 :]), 30), "> "
                )
            rows.append((thread_id, msg_id, f"{quote}\n{' '.join(bodies[msg_id])}"))
        expected += [
            (thread_id, *node, " ".join(bodies[node[3]]))
            for node in compute_expected_reply_order(parents)
        ]
    linked_df = link_conversations(messages(cluster_like, rows))
    assert_rows_equal(linked_df.drop("role", "quote_levels", "linked_levels"), expected)


def test_linking_handles_nested_quotes_ties_and_edge_cases(spark):
    long_text = "Word after word. " * 50_000 + "The very end."
    rows = [
        ("a", 1, "Is it raining?"),
        ("a", 2, "It pours."),
        ("a", 3, "> > is it raining\n> It pours!\nThen I stay."),
        ("a", 4, "> Is it raining? Said nobody here.\n> A later remark."),
        ("a", 5, "A later remark."),
        ("b", 1, "> Is it raining?\nWrong thread."),
        ("b", 2, None),
        ("b", 3, ""),
        ("b", 4, "Same size."),
        ("b", 5, "Size same."),
        ("b", 6, "> Same size. Size same.\nTie."),
        ("c", 1, long_text),
        ("c", None, "> The very end.\nNo id."),
        ("c", 2, "> The very end.\nTwice."),
        ("c", 2, "> The very end.\nTwice."),
    ]
    linked_df = link_conversations(messages(spark, rows))
    assert_rows_equal(
        linked_df.select(
            "thread_id",
            "message_id",
            "parent_id",
            "turn",
            "text",
            "quote_levels",
            "linked_levels",
        ),
        [
            ("a", 1, None, 0, "Is it raining?", 0, 0),
            ("a", 2, 1, 1, "It pours.", 0, 0),
            ("a", 3, 2, 2, "Then I stay.", 2, 2),
            ("a", 4, 1, 3, "", 1, 1),
            ("a", 5, None, 0, "A later remark.", 0, 0),
            ("b", 1, None, 0, "Wrong thread.", 1, 0),
            ("b", 2, None, 0, None, 0, 0),
            ("b", 3, None, 0, "", 0, 0),
            ("b", 4, None, 0, "Same size.", 0, 0),
            ("b", 5, None, 0, "Size same.", 0, 0),
            ("b", 6, 5, 1, "Tie.", 1, 1),
            ("c", 1, None, 0, long_text, 0, 0),
            ("c", 2, 1, 1, "Twice.", 1, 1),
            ("c", 2, 1, 2, "Twice.", 1, 1),
            ("c", None, 1, 3, "No id.", 1, 1),
        ],
    )
