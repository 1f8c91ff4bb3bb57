"""Reference SQL for the final output of the jobs in ``pairing``."""

from eventloom.plans.shared_sql import ON_TIME, PAIR_KEY, WINDOW_MS, WITH_PAIRS

STREAMED_PAIRS = f"""{WITH_PAIRS}
SELECT {PAIR_KEY}, o.t - s.t AS delay_ms, greatest(o.received_at, s.received_at) AS paired_at
FROM pairs WHERE {ON_TIME}
"""

_CUTOVER_MS = "epoch_ms(TIMESTAMP '2025-03-31 23:50:00')"

PAIRS_AFTER_CUTOVER = f"""{WITH_PAIRS}
SELECT {PAIR_KEY},
       CASE WHEN s.r < {_CUTOVER_MS} THEN 'start' WHEN o.r < {_CUTOVER_MS} THEN 'other'
            ELSE 'none' END AS archived_member
FROM pairs
WHERE (o.r < {_CUTOVER_MS} OR o.on_time) AND (s.r < {_CUTOVER_MS} OR s.on_time)
      AND greatest(o.r, s.r) >= {_CUTOVER_MS}
"""

TIMED_OUT_STARTS = f"""{WITH_PAIRS}
SELECT partition_no AS start_partition, msg_offset AS start_offset, bpi_id,
       epoch_ms(t + {WINDOW_MS}) AS deadline
FROM records
WHERE is_start AND on_time
      AND by_event NOT IN (SELECT s.by_event FROM pairs WHERE o.on_time AND o.t >= s.t)
"""
