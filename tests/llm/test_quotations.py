"""All messages in these tests are synthetic."""

from datetime import datetime, timedelta

import pytest

from glasshouse.llm.quotations import (
    thread_messages,
    hash_passages,
    split_by_quote_level,
)
from tests.llm.support import LONG_TEXT, random_text
from tests.support import values


def make_messages(spark, rows):
    start = datetime(2025, 1, 1)
    timestamped_rows = [
        (message_id, minute and start + timedelta(minutes=minute), None, text, "x")
        for message_id, minute, text in rows
    ]
    schema = "message_id long, sent_at timestamp_ntz, author string, text string, turn string"
    return spark.createDataFrame(timestamped_rows, schema)


def quote_text(text):
    return "\n".join(f"> {line}" for line in text.split("\n"))


def test_parses_quote_levels_and_drops_attributions():
    text = (
        "On Monday, Kim wrote:\r\n\r\n> Sam wrote:\n> > First\n>>  line\n>\n> Second\n"
        "Mine, as 2 > 1\n > Third\nAs I wrote:"
    )
    assert split_by_quote_level(text) == {
        2: "First\n line",
        1: "Second\n\nThird",
        0: "Mine, as 2 > 1\n\nAs I wrote:",
    }


def test_passage_hashes_ignore_line_wrapping_case_and_unicode_form():
    assert hash_passages("The café is open. Come in!") == hash_passages(
        "the CAFÉ\nis  open.\nCome\nin"
    )


def test_reconstructs_thread_from_quotes(spark):
    question = "Which tulips flower first? I have a north-facing bed."
    answer = f"Kim wrote:\n{quote_text(question)}\n\nTry the single early ones."
    missing_reply = f"They need sun, though.\n{quote_text(answer)}"
    rows = [
        (50, 1, question),
        (40, 2, answer),
        (30, 3, "> I have a north-\n> facing bed.\nThen plant ferns."),
        (20, 5, f"Not that much.\n{quote_text(missing_reply)}"),
        (
            10,
            4,
            "> Nobody ever wrote this long sentence in the archive. Then plant ferns.\nA new topic.",
        ),
    ]
    assert values(thread_messages(make_messages(spark, rows)).drop("author")) == [
        (10, 1, 10, None, None, 0, "A new topic."),
        (50, 1, 50, None, None, 0, question),
        (50, 2, 40, 50, 1, 1, "Try the single early ones."),
        (50, 3, 30, 50, 1, 1, "Then plant ferns."),
        (50, 4, 20, 40, 2, 2, "Not that much."),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_handles_common_greeting_long_chain_and_high_fan_out(spark):
    greetings = [
        (
            message_id,
            message_id + 1,
            f"> Hello there.\n{message_id}" if message_id % 2 else "Hello there.",
        )
        for message_id in range(40)
    ]
    reply_chain = [
        (
            message_id,
            message_id,
            f"{quote_text(random_text(message_id - 1, 5))}\n{random_text(message_id, 5)}",
        )
        for message_id in range(100, 120)
    ]
    sibling_replies = [
        (message_id, 200, f"{quote_text(random_text(100, 5))}\n+1")
        for message_id in range(200, 230)
    ]
    threaded_df = thread_messages(
        make_messages(spark, [*greetings, *reply_chain, *sibling_replies])
    )
    assert values(threaded_df, "message_id", "conversation_id", "turn", "depth") == [
        *(
            (
                message_id,
                message_id - message_id % 2,
                1 + message_id % 2,
                message_id % 2,
            )
            for message_id in range(40)
        ),
        *(
            (message_id, 100, message_id - 99, message_id - 100)
            for message_id in range(100, 120)
        ),
        *((message_id, 100, message_id - 179, 1) for message_id in range(200, 230)),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, LONG_TEXT),
        (2, None, quote_text(LONG_TEXT)),
        (2, None, quote_text(LONG_TEXT)),
        (3, 1, None),
        (4, 1, "> Me too.\nMe too."),
        (None, 1, "No id."),
    ]
    threaded_df = thread_messages(make_messages(spark, rows))
    assert values(threaded_df, "message_id", "parent_id", "text") == [
        (1, None, LONG_TEXT),
        (2, 1, ""),
        (3, None, ""),
        (4, None, "Me too."),
    ]
    assert thread_messages(make_messages(spark, [])).count() == 0
