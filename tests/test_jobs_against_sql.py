"""Compare each job that can be expressed in SQL with its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from eventloom.catalog import all_jobs
from eventloom.plans import (
    capacity_sql,
    correlation_sql,
    fields_sql,
    indexing_sql,
    learning_sql,
    lineage_sql,
    merging_sql,
    offsets_sql,
    pairing_sql,
    payloads_sql,
    processes_sql,
    repairs_sql,
    sessions_sql,
    write_history_sql,
)
from eventloom.streaming import correlation_sql as stream_correlation_sql
from eventloom.streaming import hygiene_sql, live_sql, monitoring_sql
from eventloom.streaming import indexing_sql as stream_indexing_sql
from eventloom.streaming import pairing_sql as stream_pairing_sql
from tests.support import (
    STRESS_CONF,
    assert_same_rows,
    collect_rows,
    session_conf,
    query_duckdb,
)

REFERENCE_QUERIES = {
    "correlate_into_existing_index": correlation_sql.BACKFILLED_INDEXES,
    "correlate_sessions_to_index": correlation_sql.INDEXED_SESSIONS,
    "correlate_per_application": correlation_sql.INDEXES_PER_APPLICATION,
    "rebuild_index_day": repairs_sql.INDEXES_WITH_REBUILT_DAY,
    "repair_live_index": repairs_sql.LIVE_INDEX_CORRECTIONS,
    "index_reconciliation": repairs_sql.INDEX_FINDINGS,
    "pairs_lost_to_expired_state": repairs_sql.LOST_PAIRS,
    "nested_field_lookup": payloads_sql.NESTED_FIELDS,
    "resume_from_committed_offsets": offsets_sql.RECORDS_TO_RESUME,
    "consumer_lag_history": offsets_sql.DAILY_LAG,
    "archive_offset_audit": offsets_sql.OFFSET_ANOMALIES,
    "interval_join_pairs": pairing_sql.PAIRS,
    "nearest_start_per_event": pairing_sql.NEAREST_STARTS,
    "orphan_events": pairing_sql.ORPHANS,
    "start_window_summary": pairing_sql.START_SUMMARIES,
    "near_miss_correlations": pairing_sql.NEAR_MISSES,
    "write_log": write_history_sql.WRITE_LOG,
    "overwritten_events": write_history_sql.OVERWRITTEN_EVENTS,
    "join_window_sweep": capacity_sql.WINDOW_COMPARISON,
    "hot_process_ids": capacity_sql.HOTTEST_IDS,
    "open_windows_per_minute": capacity_sql.OPEN_WINDOWS,
    "lateness_sweep": capacity_sql.LATENESS_COMPARISON,
    "join_state_per_minute": capacity_sql.HELD_RECORDS,
    "schema_usage": fields_sql.SCHEMA_CENSUS,
    "daily_index_routing": indexing_sql.ROUTED_DOCUMENTS,
    "index_upsert": indexing_sql.UPSERTED_INDEXES,
    "accumulate_into_index": indexing_sql.ACCUMULATED_INDEXES,
    "latest_document_across_days": indexing_sql.CURRENT_DOCUMENTS,
    "indexed_events_by_name": indexing_sql.EVENTS_BY_NAME,
    "merge_pending_documents": merging_sql.MERGED_ENTRIES,
    "accumulated_process_documents": merging_sql.PROCESS_DOCUMENTS,
    "session_documents": sessions_sql.SESSION_SUMMARIES,
    "extend_stored_sessions": sessions_sql.EXTENDED_SESSIONS,
    "skip_processed_keys": sessions_sql.UNPROCESSED_SESSIONS,
    "flush_stored_sessions": sessions_sql.FLUSHED_INDEX,
    "process_outcomes_by_day": processes_sql.OUTCOMES_BY_DAY,
    "step_transitions": processes_sql.TRANSITIONS,
    "process_variants": processes_sql.ROUTES,
    "debounce_repeated_starts": processes_sql.DEBOUNCED_STARTS,
    "payload_clock_skew": processes_sql.CLOCK_SKEW,
    "ambiguous_process_ids": lineage_sql.AMBIGUOUS_EVENTS,
    "linked_process_groups": lineage_sql.LINKED_GROUPS,
    "process_ancestry": lineage_sql.ANCESTRY,
    "learn_join_windows": learning_sql.LEARNED_WINDOWS,
    "score_unusual_traces": learning_sql.TRACE_SURPRISES,
    "interval_join_stream": stream_pairing_sql.STREAMED_PAIRS,
    "stream_cutover_from_archive": stream_pairing_sql.PAIRS_AFTER_CUTOVER,
    "start_timeouts_stream": stream_pairing_sql.TIMED_OUT_STARTS,
    "correlate_resume_after_stop": stream_correlation_sql.UNINTERRUPTED_RUN_INDEXES,
    "correlate_backlog_after_outage": live_sql.BACKLOG_INDEX,
    "late_records_stream": hygiene_sql.LATE_RECORDS,
    "drop_producer_retries_stream": hygiene_sql.DEDUPLICATED_RECORDS,
    "branch_rates_stream": monitoring_sql.BRANCH_RATES,
    "process_status_stream": monitoring_sql.PROCESS_STATUSES,
    "index_upsert_stream": stream_indexing_sql.LATEST_DOCUMENTS,
    "session_documents_stream": stream_indexing_sql.EVENT_SESSIONS,
    "periodic_flush_stream": stream_indexing_sql.FLUSHES,
}


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, awkward_dir):
    """Run the selected tests' jobs in a thread pool, since no single job saturates the machine."""

    def run_case(name, tables):
        session = spark.newSession()
        data_dir = sample_dir if tables == "sample" else awkward_dir
        with session_conf(session, {} if tables == "sample" else STRESS_CONF):
            return collect_rows(jobs[name](session, data_dir)), query_duckdb(
                data_dir, REFERENCE_QUERIES[name]
            )

    jobs = all_jobs()
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_case, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_reference_query(results, name, tables):
    actual, expected = results[name, tables].result()
    assert expected, "the tables should give the job something to do"
    assert_same_rows(actual, expected)
