"""Tests for chat formatting. All conversations are synthetic."""

import json

import pytest
from pyspark.sql.functions import col, lit, parse_json, sort_array

from eventloom.llm.chat import TOOL_CALLS_SCHEMA, format_chats, link_messages
from eventloom.llm.json_schema import find_violations
from tests.llm.corpus import LONG_TEXT, get_executed_plan

MESSAGE_SCHEMA = (
    "conv_id BIGINT, turn BIGINT, role STRING, text STRING,"
    f" tool_call_id STRING, tool_calls {TOOL_CALLS_SCHEMA}"
)
TOOLS = {
    "ping": {},
    "weather": {
        "type": "object",
        "properties": {"city": {"type": "string"}},
        "required": ["city"],
    },
}


def make_message(turn, role, text=None, tool_call_id=None, calls=None, conv_id=1):
    return (conv_id, turn, role, text, tool_call_id, calls)


def call(call_id, *depends_on, name="ping", arguments=None):
    return (call_id, name, arguments, list(depends_on))


def test_orders_calls_by_dependency_and_results_by_call(spark):
    arguments = '{ "z": [1.50, {"b": null, "a": "\\u00e9"}], "city": "Oslo" }'
    calls = [
        call("c", "b", "a"),
        call("b", "a"),
        call("a", name="weather", arguments=arguments),
    ]
    input_rows = [
        make_message(0, "tool", "third", "c"),
        make_message(1, "user", 'Is it "cold"?\n'),
        make_message(2, "assistant", calls=calls),
        make_message(3, "assistant", "Yes."),
        make_message(4, "tool", "second", "b"),
        make_message(5, "tool", "first", "a"),
    ]
    result_df = format_chats(spark.createDataFrame(input_rows, MESSAGE_SCHEMA), TOOLS)
    expected_calls = [
        {"id": "a", "name": "weather", "arguments": json.loads(arguments)},
        {"id": "b", "name": "ping", "arguments": {}, "depends_on": ["a"]},
        {"id": "c", "name": "ping", "arguments": {}, "depends_on": ["a", "b"]},
    ]
    expected_messages = [
        {"role": "user", "content": 'Is it "cold"?\n'},
        {"role": "assistant", "tool_calls": expected_calls},
        {"role": "tool", "content": "first", "tool_call_id": "a"},
        {"role": "tool", "content": "second", "tool_call_id": "b"},
        {"role": "tool", "content": "third", "tool_call_id": "c"},
        {"role": "assistant", "content": "Yes."},
    ]
    expected_json = json.dumps(
        {"messages": expected_messages},
        sort_keys=True,
        separators=",:",
        ensure_ascii=False,
    )
    assert result_df.collect() == [(1, 0, 6, 3, [], expected_json)]
    assert "Python" not in get_executed_plan(result_df)


def test_reports_all_problems_without_dropping_messages(spark):
    invalid_calls = [
        call("json", arguments="{} and more"),
        call("tool", name="teleport"),
        call("schema", name="weather", arguments='{"city": 7}'),
        call("hen", "egg"),
        call("egg", "hen"),
        call("early", "later", "never"),
    ]
    input_rows = [
        make_message(0, "assistant", calls=invalid_calls),
        *(make_message(1, "tool", "done", call_id) for call_id, *_ in invalid_calls),
        make_message(2, "assistant", calls=[call("later", "early"), call("json")]),
        make_message(3, "tool", "again", "hen"),
        make_message(3, "tool", "elsewhere", "later", conv_id=2),
    ]
    rows = link_messages(
        spark.createDataFrame(input_rows, MESSAGE_SCHEMA), TOOLS
    ).collect()
    assert len(rows) == len(input_rows)
    assert {
        (row.conv_id, row.position): row.problems for row in rows if row.problems
    } == {
        (1, 0): [
            "egg: cyclic_dependency",
            "hen: cyclic_dependency",
            "json: invalid_json",
            "later: unmet_dependency",
            "never: unmet_dependency",
            "schema: $.city type",
            "tool: unknown_tool",
        ],
        (1, 6): ["hen: duplicate_result"],
        (1, 8): ["json: duplicate_call", "later: unanswered_call"],
        (2, 0): ["later: orphan_result"],
    }


def test_finds_json_schema_violations(spark):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "exclusiveMaximum": 10},
            "it's.odd": {"enum": ["a", 1, {"x": 1, "b": 2}]},
            "tags": {
                "maxItems": 2,
                "items": {"type": "string", "minLength": 2, "pattern": "^t"},
            },
            "flags": {"additionalProperties": {"type": "boolean"}},
        },
    }
    cases = {
        '{"n": 2.0, "it\'s.odd": {"b": 2, "x": 1}, "tags": ["to"], "flags": {"x": false}}': [],
        '{"n": null, "tags": "no list", "flags": 3}': [],
        "[1]": ["$ type"],
        '{"N": 1}': ["$ additionalProperties", "$.n required"],
        '{"n": "5", "it\'s.odd": "1"}': ["$.it's.odd enum", "$.n type"],
        '{"n": 0.5}': ["$.n minimum", "$.n type"],
        '{"n": true, "flags": {"x": null}}': ["$.flags.* type", "$.n type"],
        '{"n": 10, "tags": ["t", "no", 3]}': [
            "$.n exclusiveMaximum",
            "$.tags maxItems",
            "$.tags[] minLength",
            "$.tags[] pattern",
            "$.tags[] type",
        ],
    }
    input_df = spark.createDataFrame([(text,) for text in cases], ["text"])
    violations_df = input_df.select(
        "text", sort_array(find_violations(parse_json("text"), schema))
    )
    assert dict(violations_df.collect()) == cases
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(col("text"), {"items": {"oneOf": []}})


def test_paginates_long_conversation_in_order(spark, strained):
    input_rows = [
        make_message(turn, "assistant", f"step {turn}", calls=[call("same")])
        for turn in range(300)
    ]
    pages = format_chats(
        spark.createDataFrame(input_rows, MESSAGE_SCHEMA), TOOLS, page_bytes=2_000
    )
    pages = [
        json.loads(row.chat_json)["messages"]
        for row in pages.orderBy("page_no").collect()
    ]
    assert len(pages) > 10
    assert [message["content"] for page in pages for message in page] == [
        m[3] for m in input_rows
    ]


def test_handles_edge_case_rows(spark):
    input_rows = [
        make_message(None, "user", "last"),
        make_message(0, "assistant", ""),
        make_message(0, "user", LONG_TEXT),
        make_message(0, "user", LONG_TEXT),
        make_message(1, None, calls=[None, (None, None, None, [None])]),
        make_message(2, "tool"),
        make_message(None, None, conv_id=None),
    ]
    conflicting_cols = {
        name: lit("clash")
        for name in ("message", "calls", "size", "position", "content")
    }
    messages_df = spark.createDataFrame(input_rows, MESSAGE_SCHEMA).withColumns(
        conflicting_cols
    )
    chats = {
        row.conv_id: row.chat_json for row in format_chats(messages_df, TOOLS).collect()
    }
    assert chats[None] == '{"messages":[{}]}'
    assert json.loads(chats[1])["messages"] == [
        {"role": "user", "content": LONG_TEXT},
        {"role": "assistant", "content": ""},
        {"tool_calls": [{"arguments": {}, "id": ""}]},
        {"role": "tool"},
        {"role": "user", "content": "last"},
    ]
    assert format_chats(
        messages_df.drop("tool_calls", "tool_call_id").limit(0), {}
    ).isEmpty()
