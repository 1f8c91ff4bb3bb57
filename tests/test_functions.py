"""Unit tests for column expressions. The invalid bytes and malformed JSON are synthetic."""

import json
from datetime import UTC, date, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from eventloom.functions.json_text import is_json_object, on_one_line
from eventloom.functions.nested import (
    bytes_values,
    count_nulls,
    find_field,
    find_text_field,
    json_form,
    get_match_text,
)
from eventloom.functions.text import equals_ignore_case, utf8_text
from eventloom.functions.times import to_local_date, floor_div, parse_instant_ms
from eventloom.operators.envelopes import branches, payload_envelopes
from eventloom.settings import Settings


def evaluate_on_record(spark, fields, build_expr):
    """Evaluate ``build_expr(record, schema)`` on a struct with the given SQL fields."""
    df = spark.sql(f"SELECT * FROM VALUES (0, struct({fields})) AS t(n, record)")
    return df.select(build_expr(col("record"), df.schema["record"].dataType)).first()[0]


def evaluate_on_values(spark, values, build_expr):
    df = spark.createDataFrame(pa.table({"value": list(values)}))
    return dict(
        zip(values, (row[0] for row in df.select(build_expr(col("value"))).collect()))
    )


NULL_NAME_FIELD = "string(NULL) AS name"

LOOKUP_CASES = {
    "top level": ("'a' AS name", "a"),
    "earlier nested field wins": ("struct('in' AS name) AS h, 'top' AS name", "in"),
    "earlier direct field wins": ("'top' AS name, struct('in' AS name) AS h", "top"),
    "direct null stops the search": (
        f"{NULL_NAME_FIELD}, struct('in' AS name) AS h",
        None,
    ),
    "nested null does not": (f"struct({NULL_NAME_FIELD}) AS h, 'top' AS name", "top"),
    "null stops only its own record": (
        f"struct({NULL_NAME_FIELD}, struct('x' AS name) AS d) AS h, struct('y' AS name) AS g",
        "y",
    ),
    "first non-null element": (
        f"array(NULL, struct({NULL_NAME_FIELD}), struct('b' AS name), struct('c' AS name)) AS a",
        "b",
    ),
    "empty list": (
        "slice(array(struct('x' AS name)), 1, 0) AS a, 'top' AS name",
        "top",
    ),
    "empty text is a match": ("struct('' AS name) AS h, 'top' AS name", ""),
    "list of lists": ("array(array(struct('x' AS name))) AS a", None),
    "map": ("map('name', struct('x' AS name)) AS m", None),
    "wrong case": ("'x' AS Name", None),
    "both cases side by side": ("'x' AS Name, 'y' AS name", "y"),
    "dot in a field name": ("struct('in' AS name) AS `a.b`", "in"),
    "bytes": ("X'61FF' AS name", "a\ufffd"),
    "record inside a union": (
        "struct(int(NULL) AS member0, struct('in' AS name) AS member1) AS u",
        "in",
    ),
    "only a union's first member counts": (
        "struct(1 AS member0, struct('in' AS name) AS member1) AS u, 'top' AS name",
        "top",
    ),
}


@pytest.mark.parametrize(
    ("fields", "expected"), LOOKUP_CASES.values(), ids=LOOKUP_CASES
)
def test_lookup_order(spark, fields, expected):
    match = evaluate_on_record(
        spark, fields, lambda record, schema: find_field(record, schema, "name")
    )
    assert match == (None if expected is None else ("text", expected))
    text = evaluate_on_record(
        spark,
        fields,
        lambda r, schema: get_match_text(find_text_field(r, schema, "name")),
    )
    assert text == expected


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ("7", ("integer", "7")),
        ("true", ("boolean", "true")),
        ("array('a')", ("other", None)),
    ],
)
def test_find_field_returns_first_match_regardless_of_type(spark, value, expected):
    fields = f"struct({value} AS name) AS h, 'top' AS name"
    assert (
        evaluate_on_record(
            spark, fields, lambda r, schema: find_field(r, schema, "name")
        )
        == expected
    )


@pytest.mark.parametrize(
    ("fields", "expected", "nulls"),
    [
        ("X'6869' AS b, X'61FF62' AS B", {"b": "hi", "B": "a\ufffdb"}, 0),
        ("array(X'61', NULL) AS a", {"a": ["a", None]}, 1),
        (
            "map('k', struct(X'76' AS b), 'n', NULL) AS m",
            {"m": {"k": {"b": "v"}, "n": None}},
            1,
        ),
        ("map(1, 2) AS m", {"m": {"1": 2}}, 0),
        ("CAST(NULL AS STRUCT<b: BINARY>) AS r, 1.5D AS d", {"r": None, "d": 1.5}, 1),
        ("double('-Infinity') AS d", {"d": "-Infinity"}, 0),
        ("struct(string(NULL) AS member0, 7 AS member1) AS u", {"u": 7}, 0),
        ("struct(string(NULL) AS member0, int(NULL) AS member1) AS u", {"u": None}, 1),
        (
            f"struct(struct({NULL_NAME_FIELD}) AS member0, 1 AS member1) AS u",
            {"u": {"name": None}},
            1,
        ),
    ],
)
def test_json_serialization_and_null_count(spark, fields, expected, nulls):
    assert json.loads(evaluate_on_record(spark, fields, json_form)) == expected
    assert evaluate_on_record(spark, fields, count_nulls) == nulls


def test_extracts_binary_values_with_paths(spark):
    fields = "array(array(NULL, X'')) AS a, map('k', struct(X'76' AS member0)) AS m, 'text' AS t"
    assert evaluate_on_record(spark, fields, bytes_values) == [
        ("a[0][1]", b""),
        ("m.k", b"v"),
    ]


@pytest.mark.parametrize(
    ("name", "process_id", "stamp", "is_start", "reason"),
    [
        ("'StArT'", "'A'", "'t'", True, None),
        ("'ſtart'", "''", "'t'", True, None),
        ("binary('start')", "X'41'", "7", True, None),
        ("' start'", "'A'", "'t'", False, None),
        ("7", "'A'", "7", False, "timestamp_not_text"),
        ("string(NULL)", "'A'", "'t'", False, None),
        ("'start'", "string(NULL)", "'t'", False, None),
        ("'start'", "42", "7", False, "id_not_text"),
    ],
)
def test_routing(spark, name, process_id, stamp, is_start, reason):
    payload = f"struct({name} AS name, {process_id} AS bpiId, {stamp} AS timestamp)"
    df = spark.sql(
        f"SELECT * FROM VALUES (TIMESTAMP '2025', {payload}) AS t(event_time, payload)"
    )
    starts_df, others_df = branches(payload_envelopes(df, Settings(start_name="start")))
    routed_df, empty_df = (starts_df, others_df) if is_start else (others_df, starts_df)
    assert [row.reject_reason for row in routed_df.collect()] == [reason]
    assert not empty_df.collect()


def test_equals_ignore_case_compares_per_character(spark):
    expected = {
        "ß.\\e😀": True,
        "ẞ.\\E😀": True,
        "ss.\\E😀": False,
        "ßx\\E😀": False,
        "ß.\\E😀\n": False,
    }
    assert (
        evaluate_on_values(
            spark, expected, lambda text: equals_ignore_case(text, "ß.\\E😀")
        )
        == expected
    )


def test_utf8_text_replaces_each_invalid_sequence(spark):
    values = [
        b"",
        b"\xed\xa0\x80",
        b"\xe2\x82x",
        b"\xf0\x9f\x98",
        b"\xc0\xaf",
        "é".encode(),
    ]
    assert evaluate_on_values(spark, values, utf8_text) == {
        v: v.decode(errors="replace") for v in values
    }


def test_is_json_object_accepts_only_a_single_valid_object(spark):
    valid = ["{}", ' {"a": [1, {}]}\n', '{"a":1,"a":2}']
    invalid = [
        '{"a":1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":"\n"}',
        "[]",
        "",
        None,
    ]
    actual = evaluate_on_values(spark, valid + invalid, is_json_object)
    assert actual == {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}


def test_removing_line_breaks_preserves_json_value(spark):
    text = '{\r\n"a": "x y\\n"}'
    line = evaluate_on_values(spark, [text], on_one_line)[text]
    assert line.splitlines() == [line] and json.loads(line) == json.loads(text)


def test_timestamp_parsing(spark, strained):
    expected = {
        "1970-01-01T00:00:01.500Z": 1500,
        "1970-01-01T02:00:00.000+02:00": 0,
        "1970-01-01T00:00:00.000-00:30": 1_800_000,
        "0000000000042": 42,
        "2025-02-29T00:00:00.000Z": None,
        "2025-01-01T00:00:60.000Z": None,
        "2025-01-01T00:00:00Z": None,
        " 0000000000042": None,
        "١٢٣٤٥٦٧٨٩٠١٢٣": None,
    }
    assert evaluate_on_values(spark, expected, parse_instant_ms) == expected


def test_to_local_date_handles_daylight_saving(spark, strained):
    expected = {
        datetime(2025, 3, 29, 22, 59, 59, 999000, UTC): date(2025, 3, 29),
        datetime(2025, 3, 29, 23, tzinfo=UTC): date(2025, 3, 30),
        datetime(2025, 3, 30, 22, tzinfo=UTC): date(2025, 3, 31),
    }
    assert (
        evaluate_on_values(
            spark, expected, lambda ts: to_local_date(ts, "Europe/Berlin")
        )
        == expected
    )


def test_floor_division_is_exact(spark):
    values = [-8, -7, -1, 0, 6, 2**63 - 1]
    assert evaluate_on_values(spark, values, lambda n: floor_div(n, 7)) == {
        n: n // 7 for n in values
    }
