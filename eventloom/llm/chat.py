"""Format conversations with tool calls as canonical JSON, using only built-in Spark functions.

A message has a ``conv_id``, a ``turn``, a ``role`` and a ``text``. It may also have ``tool_calls``,
each with an ``id``, a tool ``name``, JSON ``arguments`` and the call ids that it ``depends_on``. A
message with the role ``tool`` holds the result of the call referenced by its ``tool_call_id``.

The output is in topological order. Messages are sorted by turn, and calls within a message follow
their dependencies. Results come directly after the calling message, in call order, wherever they
were logged. Invalid messages are not dropped. Instead, validation errors are listed in
``problems``, each as the call id, a colon and one of:

* ``invalid_json``, ``unknown_tool``, or a violation of the tool's schema, such as ``$.city type``;
* ``cyclic_dependency``, or ``unmet_dependency`` on a call that is missing or in a later message;
* ``duplicate_call``, ``unanswered_call``, ``duplicate_result`` or ``orphan_result``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
)

from eventloom.functions.json_text import is_json_object
from eventloom.llm.json_schema import Schema, find_violations
from eventloom.llm.prefix_sums import with_prefix_sums
from eventloom.operators.skew import lookup_join
from eventloom.workspace import materialize

PAGE_BYTES = 4 * 1024 * 1024
TOOL_CALLS_SCHEMA = (
    "ARRAY<STRUCT<id STRING, name STRING, arguments STRING, depends_on ARRAY<STRING>>>"
)

_MESSAGE_KEY_SQL = """
    struct(conv_id, turn IS NULL AS is_last, turn,
           array_position(array('system', 'user', 'assistant', 'tool'), role) AS role,
           xxhash64(content) AS hash)
"""
_NORMALIZED_CALLS_SQL = """
    transform(array_compact(coalesce(tool_calls, array())), call -> named_struct(
        'id', coalesce(call.id, ''),
        'name', call.name,
        'arguments', coalesce(call.arguments, '{}'),
        'depends_on', sort_array(array_distinct(array_compact(coalesce(call.depends_on, array()))))
    ))
"""
# Kahn's algorithm: each pass emits calls with no pending dependencies. Cycles block any left over.
_SORTED_CALLS_SQL = """
    aggregate(calls, named_struct('ready', slice(calls, 1, 0), 'stuck', calls), (sorted, pass) ->
        named_struct(
            'ready', sorted.ready || filter(
                sorted.stuck, call -> NOT arrays_overlap(call.depends_on, sorted.stuck.id)),
            'stuck', filter(
                sorted.stuck, call -> arrays_overlap(call.depends_on, sorted.stuck.id))))
"""
_LINK_ERROR_SQL = """
    link.id || ': ' || CASE
        WHEN kind = 'call' AND call != struct(message, step) THEN 'duplicate_call'
        WHEN kind = 'call' AND result IS NULL THEN 'unanswered_call'
        WHEN kind = 'need' AND (call IS NULL OR call.message > message) THEN 'unmet_dependency'
        WHEN kind = 'result' AND call IS NULL THEN 'orphan_result'
        WHEN kind = 'result' AND result != message THEN 'duplicate_result'
    END
"""


def link_messages(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Link tool results to their calls, then order, validate and serialise the messages.

    ``tools`` maps each tool name to the JSON Schema of its arguments. Returns one row per message
    with ``conv_id``, a zero-based ``position``, an approximate byte ``offset``, ``n_calls``,
    ``problems`` and ``message_json``. The JSON is compact, with sorted keys and no null fields.
    Arguments are embedded as an object, falling back to ``raw_arguments``.

    Rows are deduplicated. Messages within a turn are sorted by role, from system to tool, and then
    by content hash. Null turns sort last, and null ``conv_id`` values form one conversation. A null
    call id defaults to an empty string, and null arguments to ``{}``. If calls share an id, results
    are linked to the first. Texts are never truncated. Other columns are ignored, and empty input
    gives an empty result.

    Linking and ordering use only metadata, and no task needs to hold a whole conversation.
    """
    keyed_df = _with_message_key(messages)
    metadata_df = materialize(
        keyed_df.selectExpr(
            "message",
            "size",
            "if(role = 'tool' AND size(calls) = 0, coalesce(tool_call_id, ''), NULL) AS answers",
            "transform(calls, call -> struct(call.id, call.depends_on)) AS calls",
        ).distinct()
    )
    linked_df = materialize(
        metadata_df.join(
            _resolve_call_links(metadata_df), "message", "left"
        ).selectExpr(
            "message.conv_id",
            "message",
            "size",
            "link_problems",
            "coalesce(follows, struct(message, -1 AS step)) AS follows",
        )
    )
    numbered_df = with_prefix_sums(
        linked_df,
        ["follows", "message"],
        ["conv_id"],
        position=lit(1),
        offset=col("size"),
    )
    return numbered_df.join(
        _render_messages(keyed_df, tools).distinct(), "message"
    ).selectExpr(
        "conv_id",
        "position",
        "offset",
        "n_calls",
        "sort_array(array_union(own_problems, coalesce(link_problems, array()))) AS problems",
        "message_json",
    )


def format_chats(
    messages: DataFrame, tools: Mapping[str, Schema], page_bytes: int = PAGE_BYTES
) -> DataFrame:
    """Aggregate the output of :func:`link_messages` into one ``chat_json`` per conversation.

    A conversation larger than about ``page_bytes`` is split into several rows, ordered by
    ``page_no``, which may have gaps. Each row has its ``n_messages``, ``n_calls`` and ``problems``.
    """
    sorted_messages = sort_array(
        collect_list(struct("position", "message_json", "problems"))
    )
    return (
        link_messages(messages, tools)
        .groupBy("conv_id", expr(f"offset DIV {page_bytes}").alias("page_no"))
        .agg(sorted_messages.alias("parts"), F.sum("n_calls").alias("n_calls"))
        .selectExpr(
            "conv_id",
            "page_no",
            "bigint(size(parts)) AS n_messages",
            "n_calls",
            "flatten(parts.problems) AS problems",
            """'{"messages":[' || array_join(parts.message_json, ',') || ']}' AS chat_json""",
        )
    )


def _with_message_key(messages: DataFrame) -> DataFrame:
    """Topologically sort each message's calls and add a ``message`` key that sorts in log order."""
    optional_cols = {"tool_calls": TOOL_CALLS_SCHEMA, "tool_call_id": "STRING"}
    missing_cols = optional_cols.keys() - messages.columns
    content_sql = "to_json(struct(role, text, tool_call_id, calls))"
    return (
        messages.withColumns(
            {name: lit(None).cast(optional_cols[name]) for name in missing_cols}
        )
        .selectExpr(
            "conv_id",
            "turn",
            "role",
            "text",
            "tool_call_id",
            f"{_NORMALIZED_CALLS_SQL} AS calls",
        )
        .selectExpr("*", f"{content_sql} AS content", f"{_SORTED_CALLS_SQL} AS sorted")
        .selectExpr(
            f"{_MESSAGE_KEY_SQL} AS message",
            "octet_length(content) AS size",
            "role",
            "text",
            "tool_call_id",
            "sorted.ready || sorted.stuck AS calls",
            "sorted.stuck.id AS stuck_ids",
        )
    )


def _resolve_call_links(metadata_df: DataFrame) -> DataFrame:
    """Return each message's ``link_problems`` and, for a tool result, the call it ``follows``."""

    def build_join_key(id_sql: str) -> str:
        return f"struct(message.conv_id, {id_sql} AS id) AS link"

    exploded_df = metadata_df.selectExpr("message", "posexplode(calls) AS (step, call)")
    calls_df = exploded_df.selectExpr(
        build_join_key("call.id"), "message", "step", "'call' AS kind"
    )
    deps_df = exploded_df.selectExpr(
        "*", "explode(call.depends_on) AS needed"
    ).selectExpr(build_join_key("needed"), "message", "step", "'need' AS kind")
    results_df = metadata_df.where("answers IS NOT NULL").selectExpr(
        build_join_key("answers"), "message", "0 AS step", "'result' AS kind"
    )
    # Reduce both sides to one row per join key, so a heavily reused id causes no join fan-out.
    first_calls_df = calls_df.groupBy("link").agg(
        expr("min(struct(message, step)) AS call")
    )
    first_results_df = results_df.groupBy("link").agg(F.min("message").alias("result"))
    lookup_df = first_calls_df.join(
        first_results_df.hint("shuffle_hash"), "link", "left"
    )
    return (
        lookup_join(
            calls_df.union(deps_df).union(results_df), lookup_df, ["link"], "left"
        )
        .groupBy("message")
        .agg(
            expr(f"collect_set({_LINK_ERROR_SQL}) AS link_problems"),
            expr("min(if(kind = 'result', call, NULL)) AS follows"),
        )
    )


def _render_messages(keyed_df: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Serialise each message to JSON and list the errors that do not depend on other messages."""

    def parse_arguments(call: Column) -> Column:
        text = call["arguments"]
        return call.withField("value", when(is_json_object(text), try_parse_json(text)))

    def validate_call(call: Column) -> Column:
        errors = when(call["value"].isNull(), lit(["invalid_json"]))
        for name, schema in tools.items():
            errors = errors.when(
                call["name"] == name, find_violations(call["value"], schema)
            )
        errors = errors.otherwise(lit(["unknown_tool"]))
        return transform(errors, lambda error: concat_ws(": ", call["id"], error))

    def canonicalize_call(call: Column) -> Column:
        return struct(
            call["value"].alias("arguments"),
            _null_if_empty(call["depends_on"]).alias("depends_on"),
            call["id"].alias("id"),
            call["name"].alias("name"),
            when(call["value"].isNull(), call["arguments"]).alias("raw_arguments"),
        )

    cycle_errors = expr("transform(stuck_ids, id -> id || ': cyclic_dependency')")
    message = struct(
        col("text").alias("content"),
        "role",
        "tool_call_id",
        _null_if_empty(transform("calls", canonicalize_call)).alias("tool_calls"),
    )
    return keyed_df.withColumn("calls", transform("calls", parse_arguments)).select(
        "message",
        size("calls").alias("n_calls"),
        concat(flatten(transform("calls", validate_call)), cycle_errors).alias(
            "own_problems"
        ),
        to_json(message, {"ignoreNullFields": "true"}).alias("message_json"),
    )


def _null_if_empty(items: Column) -> Column:
    return when(size(items) > 0, items)
