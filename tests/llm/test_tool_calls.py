"""The chat turns, tool calls and results here are synthetic test data."""

import json

from pyspark.sql.functions import array_contains

from tests.comparison import assert_rows_equal, max_partition_share, get_query_plan
from tests.llm.made_up import LONG_TEXT, with_conflicting_columns
from tests.made_up import table
from wellwarden.llm import tool_calls

CHAT_SCHEMA = "conv_id long, turn long, role string, text string"
TOOL_CALL_TYPE = (
    "struct<id: string, name: string, arguments: string, depends_on: array<string>>"
)
LOG_SCHEMA = f"{CHAT_SCHEMA}, tool_calls array<{TOOL_CALL_TYPE}>, tool_call_id string"
TOOLS = {"add": {"type": "object", "properties": {"a": {"type": "number"}}}}


def call(call_id, *depends_on, tool="add", arguments="{}"):
    return {
        "id": call_id,
        "name": tool,
        "arguments": arguments,
        "depends_on": list(depends_on) or None,
    }


def make_tool_call_turn(turn, *calls, conversation=1):
    return conversation, turn, "assistant", None, list(calls)


def make_tool_result_turn(turn, call_id, conversation=1):
    return conversation, turn, "tool", f"={call_id}", None, call_id


def summarize_entries(spark, log_rows):
    """Return one tuple per entry, in order: its call ID or content, followed by its validation errors."""
    entries = (
        tool_calls.link_tool_calls(table(spark, LOG_SCHEMA, log_rows), TOOLS)
        .orderBy("conv_id", "order")
        .collect()
    )
    parsed = [(json.loads(entry.json), entry.problems) for entry in entries]
    return [
        (entry.get("tool_call", {}).get("id") or entry.get("content"), *errors)
        for entry, errors in parsed
    ]


def test_transcript_is_canonical_json_in_dependency_order(spark):
    call_turn = make_tool_call_turn(
        2, call("y", "x"), call("x", arguments='{ "b": "é\\n", "a": 1.50 }')
    )
    log_rows = [
        (1, 5, "assistant", 'Say "3"'),
        make_tool_result_turn(1, "y"),
        call_turn,
        make_tool_result_turn(9, "x"),
        (1, 0, "user", "Sum?"),
    ]
    transcripts_df = tool_calls.format_transcripts(
        table(spark, LOG_SCHEMA, log_rows), TOOLS
    )
    expected = (
        '{"messages":[{"content":"Sum?","role":"user"},'
        '{"role":"assistant","tool_call":{"arguments":{"a":1.5,"b":"é\\n"},"id":"x","name":"add"}},'
        '{"content":"=x","name":"add","role":"tool","tool_call_id":"x"},'
        '{"role":"assistant","tool_call":{"arguments":{},"id":"y","name":"add"}},'
        '{"content":"=y","name":"add","role":"tool","tool_call_id":"y"},'
        '{"content":"Say \\"3\\"","role":"assistant"}]}'
    )
    assert_rows_equal(transcripts_df, [(1, 0, 6, 2, 2, [], expected)])
    assert "Python" not in get_query_plan(
        transcripts_df
    ) and "ShuffledHashJoin" in get_query_plan(transcripts_df)


def test_reports_all_validation_errors_without_dropping_entries(spark):
    log_rows = [
        make_tool_call_turn(
            1,
            call("after", "loop"),
            call("loop", "pool"),
            call("pool", "loop"),
            call("sound"),
            None,
        ),
        make_tool_call_turn(
            2,
            call("later", "sound"),
            call("early", "next"),
            call("lost", "nowhere"),
            call(None),
        ),
        make_tool_call_turn(
            3,
            call("next", tool="mul"),
            call("cut", arguments="{"),
            call("typed", arguments='{"a": "1"}'),
        ),
        make_tool_call_turn(4, call("twice"), call("twice"), call("silent")),
        *(
            make_tool_result_turn(5, call_id)
            for call_id in "after loop pool sound later early lost next cut typed twice sound".split()
        ),
        make_tool_result_turn(6, None),
        make_tool_result_turn(0, "silent", conversation=2),
    ]
    expected_errors = {
        "after": "dependency_cycle",
        "loop": "dependency_cycle",
        "pool": "dependency_cycle",
        "early": "unmet_dependency",
        "lost": "unmet_dependency",
        None: "missing_id",
        "next": "unknown_tool",
        "cut": "malformed_arguments",
        "typed": "$.a: type",
    }
    entries = summarize_entries(spark, log_rows)
    assert len(entries) == 28 and entries[0] == ("sound",)
    assert [entry for entry in entries if len(entry) > 1] == [
        *[("=sound", "duplicate_result")] * 2,
        *expected_errors.items(),
        *[("twice", "duplicate_call")] * 2,
        ("silent", "no_result"),
        ("=None", "no_call"),
        ("=silent", "no_call"),
    ]


def test_splits_long_conversations_and_preserves_edge_case_rows(spark):
    rows = [(1, turn, "user", str(turn)) for turn in (3, 1, None, 2, 2)]
    rows += [(None, None, None, None), (None, 0, "user", ""), (2, 0, "user", LONG_TEXT)]
    log_df = with_conflicting_columns(
        table(spark, CHAT_SCHEMA, rows), "order", "json", "content", "calls", "part"
    )
    transcripts = tool_calls.format_transcripts(log_df, {}, max_entries=2).collect()
    contents = {
        row[:2]: [
            entry.get("content") for entry in json.loads(row.transcript)["messages"]
        ]
        for row in transcripts
    }
    expected_parts = {(1, 0): ["1", "2"], (1, 1): ["2", "3"], (1, 2): ["None"]}
    assert contents == expected_parts | {(None, 0): ["", None], (2, 0): [LONG_TEXT]}


def test_message_order_within_turn_depends_only_on_content(spark):
    tied_rows = [(1, 0, "user", text) for text in "abcdef"]
    assert summarize_entries(spark, tied_rows) == summarize_entries(
        spark, tied_rows[::-1]
    )


def test_join_spreads_skewed_call_id_across_partitions(as_if_large):
    log_df = table(
        as_if_large,
        LOG_SCHEMA,
        [
            make_tool_call_turn(0, call("x")),
            *(make_tool_result_turn(turn, "x") for turn in range(2000)),
        ],
    )
    entries_df = tool_calls.link_tool_calls(log_df.repartition(16, "turn"), TOOLS)
    assert (
        max_partition_share(
            entries_df.filter(array_contains("problems", "duplicate_result"))
        )
        < 1 / 2
    )


def test_empty_log_returns_no_transcripts(spark):
    assert tool_calls.format_transcripts(table(spark, LOG_SCHEMA, []), TOOLS).isEmpty()
