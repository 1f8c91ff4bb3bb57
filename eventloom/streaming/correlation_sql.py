"""Reference SQL for the expected output of the ``correlation`` jobs at end of input."""

from eventloom.plans.shared_sql import ON_TIME, WITH_RECORDS, pairs, writes

UNINTERRUPTED_RUN_INDEXES = f"""{WITH_RECORDS}, {pairs(ON_TIME)}, {writes()}
SELECT index_name, doc_id, latest_update_timestamp, w.partition_no, w.msg_offset FROM documents
"""
