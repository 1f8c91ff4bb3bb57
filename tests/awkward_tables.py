"""Small synthetic test tables that cover edge cases.

Timestamps use a coarse grid with 1 ms of jitter, producing ties and values on or next to window,
day and cutoff boundaries. Start events are skewed toward a few ids, and some clocks run hours ahead.
"""

import json
import math
from datetime import UTC, datetime, timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.avro_writer import SAMPLE_BYTES, encode_frame, random_value
from tests.support import table_rows

IDS = ["HOT"] * 7 + [
    "A",
    "A",
    "a",
    " A",
    "A\t",
    "B",
    "C",
    "D",
    "",
    "é",
    "😀",
    "\uffff",
    None,
]
NAMES = ["process_started"] * 4 + [
    "PROCESS_STARTED",
    "proceſs_started",
    "proceß_started",
    " process_started",
    "process_started\n",
    "process.started",
    "process_completed",
    "process_completed",
    "process_failed",
    "process_cancelled",
    "payment_requested",
    "Payment_Requested",
    "review_opened",
    "É>x",
    "",
    None,
]
TIMESTAMPS = [
    "2025-03-31T00:00:00.000Z",
    "2025-03-31T02:00:01.500+02:00",
    "2025-03-30T20:30:00.000-03:30",
    "1743379200007",
    "2025-02-30T00:00:00.000Z",
    "2025-03-31T24:00:00.000Z",
    "2025-03-31t00:00:00.000z",
    "2025-03-31T00:00:00.000Z\n",
    "174337920000",
    "",
    None,
]
ENTRIES = [
    '{"name":"a"}',
    '{"name":"b","x":[1,{"y":null}]}',
    ' {\n"header": {"name": "h"}, "name": 5}\r\n',
    '{"header":3,"Name":"c"}',
    '{"name":"line end"}',
    "{}",
] * 3 + ['{"name":"cut', '{"name":"a"} x', '{"a":1}{"b":2}', "[1]", "", None]
BASE_TIMES = [
    datetime(2025, 3, 30, 22, tzinfo=UTC),
    datetime(2025, 3, 31, tzinfo=UTC),
    datetime(2025, 4, 1, tzinfo=UTC),
    datetime(2025, 4, 2, tzinfo=UTC),
]
EXTRA_SCHEMAS = {
    "4000000000": {
        "type": "record",
        "name": "Odd",
        "fields": [
            {
                "name": "name",
                "type": {"type": "enum", "name": "N", "symbols": ["process_started"]},
            },
            {
                "name": "bpiId",
                "type": ["string", {"type": "fixed", "name": "F", "size": 2}],
            },
            {
                "name": "timestamp",
                "type": ["null", "bytes", "double", {"type": "array", "items": "F"}],
            },
        ],
    },
    "7": {
        "type": "record",
        "name": "Broken",
        "fields": [{"name": "x", "type": "Nowhere"}],
    },
}


def write_edge_case_tables(output_dir, reference_dir, seed=1, scale=1.0):
    """Write the tables using the schemas in ``reference_dir``. ``scale=0`` writes empty tables."""
    generator = _RowGenerator(Random(seed), reference_dir)
    table_specs = {
        "flat_events": (generator.flat_event, 600),
        "nested_events": (generator.nested_event, 250),
        "gateway_events": (generator.gateway_event, 200),
        "topic_frames": (generator.topic_frame, 600),
        "consumer_commits": (generator.commit, 80),
        "index_documents": (generator.index_document, 40),
        "pending_documents": (generator.pending_document, 200),
        "stored_sessions": (generator.stored_session, 40),
        "processed_keys": (generator.mark, 12),
    }
    tables = {
        name: [make_row() for _ in range(int(n * scale))]
        for name, (make_row, n) in table_specs.items()
    }
    for name in ("flat_events", "nested_events", "gateway_events", "pending_documents"):
        tables[name] += generator.random.choices(tables[name], k=len(tables[name]) // 3)
    tables["consumer_commits"] += tables["consumer_commits"][:10]
    tables["index_documents"] = _deduplicate(tables["index_documents"], "index_name")
    tables["stored_sessions"] = _deduplicate(
        tables["stored_sessions"], "window_start", "window_end"
    )
    tables["schema_registry"] = generator.registry if scale else []
    tables["app_settings"] = (
        list(table_rows(reference_dir, "app_settings")) if scale else []
    )
    for name, rows in tables.items():
        generator.random.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, generator.schema(name)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _deduplicate(rows, *key_cols):
    return list(
        {(row["doc_id"], *(row[k] for k in key_cols)): row for row in rows}.values()
    )


class _RowGenerator:
    def __init__(self, rng, reference_dir):
        self.random = rng
        self.pick = rng.choice
        self.like_dir = reference_dir
        self.offsets = {0: 0, 1: 4090, 7: 2**40}
        self.write_id = 2**33
        base_registry = table_rows(reference_dir, "schema_registry")
        self.registry = base_registry + [
            {
                **base_registry[0],
                "schema_id": schema_id,
                "subject": "odd/one",
                "schema_json": json.dumps(schema),
            }
            for schema_id, schema in EXTRA_SCHEMAS.items()
        ]

    def schema(self, name):
        return pq.read_schema(f"{self.like_dir}/{name}.parquet")

    def instant(self):
        offset = timedelta(minutes=20 * self.random.randint(-9, 9))
        return (
            self.pick(BASE_TIMES)
            + offset
            + timedelta(milliseconds=self.pick([0, 0, 0, 1, -1]))
        )

    def process_id(self):
        return (
            self.pick(IDS)
            if self.random.random() < 0.7
            else f"P{self.random.randrange(50)}"
        )

    def transport(self):
        partition = self.pick([0, 0, 1, 7])
        self.offsets[partition] += self.pick([1, 1, 1, 1, 2, 9])
        event_time = self.instant()
        delay = timedelta(
            minutes=self.pick([0, 0, 0, 0, 20, 40, 40, 60, 1500, -20, -600])
        )
        return {
            "partition_no": partition,
            "msg_offset": self.offsets[partition],
            "event_time": event_time,
            "received_at": event_time
            + delay
            + timedelta(milliseconds=self.pick([0, 0, 1])),
        }

    def flat_event(self):
        metadata = self.transport()
        short_lived_id = f"{metadata['event_time']:%d}-{self.random.randrange(5)}"
        return {
            **metadata,
            "msg_key": self.pick(["k1", "k2", None]),
            "event_name": self.pick(NAMES),
            "bpi_id": (
                short_lived_id if self.random.random() < 0.2 else self.process_id()
            ),
            "payload_timestamp": self.pick(TIMESTAMPS),
            "event_id": self.pick([None, 2**60 + self.random.randrange(25)]),
            "producer": self.pick(["p", "q", "", None]),
            "channel": self.pick(["web", "post", "", None]),
            "amount": self.pick([1.5, -2.0, 1e300, math.nan, math.inf, None]),
        }

    def nested_event(self):
        payload = self.any_value(self.schema("nested_events").field("payload"))
        if payload and self.random.random() < 0.5:
            node_index = self.random.randrange(45)
            refs = [
                ("self", f"L{node_index * 7 % 46}"),
                ("parent", f"L{(node_index + 1) * 7 % 46}"),
            ]
            payload["refs"] = [{"kind": kind, "bpiId": bpi_id} for kind, bpi_id in refs]
        return {**self.transport(), "payload": payload}

    def gateway_event(self):
        payload = self.any_value(self.schema("gateway_events").field("payload"))
        return {**self.transport(), "payload": payload}

    def any_value(self, field, logical_name=None):
        data_type = field.type
        logical_name = logical_name if field.name.startswith("member") else field.name
        if self.random.random() < (0.7 if field.name.startswith("member") else 0.15):
            return None
        length = self.random.randrange(3)
        if pa.types.is_struct(data_type):
            return {
                child.name: self.any_value(child, logical_name) for child in data_type
            }
        if pa.types.is_map(data_type):
            keys = self.random.sample(["name", "k", "K", "ü"], length)
            return [(key, self.any_value(data_type.item_field)) for key in keys]
        if pa.types.is_list(data_type):
            return [self.any_value(data_type.value_field) for _ in range(length)]
        if pa.types.is_string(data_type):
            candidates = {
                "name": NAMES,
                "bpiId": IDS,
                "kind": ["self", "parent", "Self", "related"],
            }
            return self.pick(candidates.get(logical_name, TIMESTAMPS))
        candidates = {
            pa.binary(): SAMPLE_BYTES,
            pa.bool_(): [True, False],
            pa.float64(): [0.1, 1e21, math.nan, -math.inf],
            pa.int64(): [0, 2**63 - 1],
        }
        return self.pick(candidates.get(data_type, [7]))

    def topic_frame(self):
        entry = self.pick(self.registry + self.registry[:2] * 3)
        _, body = random_value(json.loads(entry["schema_json"]), self.random)
        frame = encode_frame(entry["schema_id"], body)
        corrupt_frames = [
            None,
            b"",
            frame[:4],
            b"\1" + frame[1:],
            frame[:-1],
            encode_frame(99, body),
        ]
        return {
            **self.transport(),
            "msg_key": self.pick([*SAMPLE_BYTES, None]),
            "topic": "events",
            "time_type": 0,
            "msg_value": self.pick(
                [frame] * 40 + [frame + b"\xff"] * 4 + corrupt_frames
            ),
        }

    def commit(self):
        partition = self.pick([0, 1, 7, 9])
        return {
            "application_id": self.pick(["correlator-main", "correlator-idle", "gone"]),
            "partition_no": partition,
            "next_offset": self.pick(
                [None, self.offsets.get(partition, 0) - self.pick([-5, 9, 300])]
            ),
            "committed_at": self.pick(
                [self.instant(), BASE_TIMES[-1] + timedelta(hours=4)]
            ),
        }

    def document(self):
        entries = self.random.choices(ENTRIES, k=self.random.randrange(4))
        return {
            "doc_id": self.process_id() or "",
            "latest_update_timestamp": self.pick(TIMESTAMPS[:2] + [None]),
            "start_event_added": self.random.random() < 0.2,
            "related_events": self.pick([entries] * 4 + [None]),
        }

    def index_document(self):
        written_at = self.instant()
        index_name = (
            f"aggregated-info{written_at - timedelta(self.pick([0, 0, 0, 9])):%Y-%m-%d}"
        )
        return {**self.document(), "index_name": index_name, "written_at": written_at}

    def pending_document(self):
        self.write_id += self.pick([1, 3])
        return {
            **self.document(),
            "doc_id": self.process_id(),
            "start_event_added": self.pick([True, False, False, None, None]),
            "write_id": self.write_id,
            "written_at": self.instant(),
        }

    def stored_session(self):
        start = self.instant()
        end = start + timedelta(minutes=self.pick([0, 0, 20, 100, -20]))
        return {**self.document(), "window_start": start, "window_end": end}

    def mark(self):
        return {
            "doc_id": self.pick(IDS[6:]) or "",
            "processed": self.pick([True, False, None]),
        }
