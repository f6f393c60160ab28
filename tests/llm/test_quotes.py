"""Conversations rebuilt from quotations.  All messages are made up for the tests."""

from __future__ import annotations

from factorlens.llm.quotes import linked_messages


def test_replies_follow_what_they_quote(spark):
    messages = [
        (1, "Shall we meet on Monday?\nOr rather on Tuesday?"),
        (2, "> Shall we meet on  MONDAY\nMonday is fine."),
        (3, ">> Shall we meet on Monday?\n> Monday is fine.\nSee you then."),
        (4, "> Or rather on Tuesday?\nTuesday, please."),
        (5, None),
        (6, ""),
        (7, "> A line that nobody wrote\nHello"),
        (7, "> A line that nobody wrote\nHello"),
        (8, "Monday is fine."),
        (9, "> > Shall we meet on Monday?\n> Monday is fine.\nMe too."),
    ]
    frame = spark.createDataFrame([(*m, 0, "x") for m in messages], "message_id long, text string, level int, parent string")
    found = {row.message_id: row for row in linked_messages(frame).collect()}
    assert len(found) == 9
    assert {i: row.parent_id for i, row in found.items()} == {1: None, 2: 1, 3: 2, 4: 1, 5: None, 6: None, 7: None, 8: None, 9: 2}
    assert {i: row.depth for i, row in found.items()} == {1: 0, 2: 1, 3: 2, 4: 1, 5: 0, 6: 0, 7: 0, 8: 0, 9: 2}
    assert {found[i].conversation_id for i in (1, 2, 3, 4, 9)} == {1}
    assert (found[3].own_text, found[3].quote_levels, found[5].own_text) == ("See you then.", 2, None)


def test_long_threads_keep_their_first_message(spark):
    messages = [(i, f"message number {i}\n> message number {i - 1}") for i in range(1, 40)]
    found = linked_messages(spark.createDataFrame(messages, "message_id long, text string")).collect()
    assert {(row.conversation_id, row.depth - row.message_id) for row in found} == {(1, -1)}


def test_a_whole_message_outweighs_its_lines(spark):
    """Every line of message 3 stands in an earlier one, but only 3 has them all."""
    messages = [(1, "Hello all\nThe build is red"), (2, "Good morning\nKind regards"), (3, "Hello all\n\nKind regards"), (4, "> Hello all\n>\n> Kind regards\nHello.")]
    found = {row.message_id: row.parent_id for row in linked_messages(spark.createDataFrame(messages, "message_id long, text string")).collect()}
    assert found == {1: None, 2: None, 3: None, 4: 3}


def test_no_messages(spark):
    assert linked_messages(spark.createDataFrame([], "message_id long, text string")).count() == 0
