"""Tests on a manually verified day of events.

Covers window bounds, join fan-out, early events, overwrites and the midnight rollover.
"""

import json
from dataclasses import replace

import pytest

from eventloom.operators.writes import build_final_documents
from eventloom.plans.correlation import correlate_sessions_to_index
from eventloom.plans.pairing import interval_join_pairs
from eventloom.plans.write_history import write_log
from eventloom.settings import Settings
from eventloom.sinks.target import Target
from eventloom.sources.datasets import read_events
from tests.support import flat_event, write_rows

SIGNUP_SETTINGS = Settings(start_name="signup")

TIMELINE = [
    ("9:19:59.999", "1", "view"),  # 0: 1 ms before the lower bound
    ("9:20", "1", "view"),  # 1: on the lower bound
    ("10:00", "1", "signup"),
    ("10:40", "1", "click"),  # 3: on the upper bound
    ("10:40:00.001", "1", "click"),  # 4: 1 ms after the upper bound
    ("11:00", "2", "SIGNUP"),
    ("11:10", "2", "SignUp"),
    ("11:20", "2", "purchase"),  # 7: matches two start events
    ("12:00", "3", "view"),  # 8: no matching start event
    ("12:10", None, "signup"),  # 9: null ID, so not treated as a start event
    ("12:11", None, "view"),
    ("13:00", "4", "signup"),  # 11: no follow-up event
    ("14:00", "5", None),  # 12: null name, precedes its start event
    ("14:05", "5", "signup"),
    ("15:00", "6", "signup"),
    ("15:10", "6", "click"),
    ("18:00", "6", "signup"),  # 16: overwrites the follow-up event's document
    ("23:50", "7", "signup"),
    ("24:10", "7", "error"),  # 18: on the next day
]


@pytest.fixture(scope="module")
def day(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("timeline")
    rows = (flat_event(offset, *event) for offset, event in enumerate(TIMELINE))
    write_rows(data_dir / "flat_events.parquet", "flat_events", rows)
    return str(data_dir)


def test_interval_join_pairs(spark, day):
    pairs = (
        interval_join_pairs(spark, day, SIGNUP_SETTINGS)
        .select("msg_offset", "start_offset")
        .collect()
    )
    assert sorted(pairs) == [
        (1, 2),
        (3, 2),
        (7, 5),
        (7, 6),
        (12, 13),
        (15, 14),
        (18, 17),
    ]


def test_write_order(spark, day):
    writes = (
        write_log(spark, day, settings=SIGNUP_SETTINGS)
        .orderBy("doc_id", "write_no")
        .collect()
    )
    assert [w.msg_offset for w in writes] == [
        2,
        1,
        3,
        5,
        6,
        7,
        7,
        11,
        13,
        12,
        14,
        15,
        16,
        17,
        18,
    ]


@pytest.mark.parametrize("flag_starts", [False, True])
def test_final_documents(spark, day, flag_starts):
    settings = replace(SIGNUP_SETTINGS, index_prefix="", flag_starts=flag_starts)
    documents_df = build_final_documents(read_events(spark, day, settings), settings)
    actual = documents_df.orderBy("index_name", "doc_id").collect()
    assert [
        (d.index_name, d.doc_id, d.latest_update_timestamp, d.msg_offset)
        for d in actual
    ] == [
        ("2024-01-01", "1", "10:40", 3),
        ("2024-01-01", "2", "11:20", 7),
        ("2024-01-01", "4", None, 11),
        ("2024-01-01", "5", "14:00", 12),
        ("2024-01-01", "6", None, 16),
        ("2024-01-01", "7", None, 17),
        ("2024-01-02", "7", "24:10", 18),
    ]
    assert [d.msg_offset for d in actual if d.start_event_added] == [
        11,
        16,
        17,
    ] * flag_starts
    assert [json.loads(event) for event in actual[0].related_events] == [
        {"name": "click", "bpiId": "1", "timestamp": "10:40"}
        | dict.fromkeys(["eventId", "producer", "channel", "amount", "note"])
    ]


def test_daily_indexes_use_configured_time_zone(spark, day):
    settings = replace(SIGNUP_SETTINGS, index_prefix="", time_zone="Asia/Bangkok")
    documents_df = build_final_documents(
        read_events(spark, day, settings), settings
    ).where("doc_id >= '6'")
    assert sorted(documents_df.select("index_name", "msg_offset").collect()) == [
        ("2024-01-01", 15),
        ("2024-01-02", 16),
        ("2024-01-02", 18),
    ]


def test_session_events_preserve_write_order(spark, day, tmp_path):
    correlate_sessions_to_index(spark, day, str(tmp_path), SIGNUP_SETTINGS)
    pages = (
        Target(spark, str(tmp_path))
        .table("sessions")
        .read()
        .orderBy("window_start")
        .collect()
    )
    event_times = [event_time for event_time, _, _ in TIMELINE]
    session_offsets = [
        [event_times.index(json.loads(e)["timestamp"]) for e in p.related_events]
        for p in pages
    ]
    assert session_offsets == [
        [2, 1, 3],
        [5, 6, 7, 7],
        [11],
        [13, 12],
        [14, 15],
        [16],
        [17, 18],
    ]


def test_interval_join_prunes_columns_and_avoids_python_udfs(spark, day, capsys):
    interval_join_pairs(spark, day, SIGNUP_SETTINGS).explain("formatted")
    plan = capsys.readouterr().out
    assert "IsNotNull(bpi_id)" in plan
    assert not any(
        word in plan for word in ("note", "Python", "Cartesian", "NestedLoop")
    )
