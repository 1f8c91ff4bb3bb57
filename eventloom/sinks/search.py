"""Sink that writes documents to a search cluster through its bulk API."""

import json
import sys
import time
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    create_map,
    expr,
    forall,
    lit,
    regexp_replace,
    struct,
    to_json,
    when,
)

from eventloom import endpoint
from eventloom.functions.json_text import (
    JSON_WRITE_OPTIONS,
    is_json_object,
    on_one_line,
)
from eventloom.operators.documents import events_or_empty

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(endpoint)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_REJECTIONS_PER_BATCH = 1000
_SERVICE_UNAVAILABLE = 503
_RETRYABLE_STATUSES = (429, 502, _SERVICE_UNAVAILABLE, 504)


def unindexable_reason() -> Column:
    """Return the reason a search cluster would reject a document, or null if there is none."""
    return when(col("doc_id").isNull(), "no_id").when(
        ~forall(events_or_empty(), is_json_object), "event_not_an_object"
    )


def with_bulk_lines(documents: DataFrame) -> DataFrame:
    """Add ``action_line`` and ``source_line``, embedding the events verbatim as JSON objects.

    Rows where the optional ``deleted`` column is true become delete actions with no source line.
    """
    is_deleted = expr("deleted IS TRUE" if "deleted" in documents.columns else "false")
    action = when(is_deleted, "delete").otherwise("index")
    action_metadata = create_map(
        action, expr("named_struct('_index', index_name, '_id', doc_id)")
    )
    # Alias the columns to the field names used in the search index.
    source_fields = struct(
        col("doc_id").alias("id"),
        col("latest_update_timestamp").alias("latestUpdateTimestamp"),
        expr("start_event_added IS TRUE").alias("startEventAdded"),
    )
    source_json = concat(
        regexp_replace(
            to_json(source_fields, JSON_WRITE_OPTIONS), r"\}\z", ',"relatedEvents":['
        ),
        array_join(events_or_empty(), ","),
        lit("]}"),
    )
    return documents.withColumns(
        {
            "action_line": on_one_line(to_json(action_metadata)),
            "source_line": when(~is_deleted, on_one_line(source_json)),
        }
    )


def write_request_files(bulk_lines: DataFrame, output_dir: str) -> None:
    """Write bulk lines to a new directory. Each file is a valid bulk request body."""
    _format_operations(bulk_lines).write.text(output_dir)


@dataclass(frozen=True)
class BulkWriter:
    """Sends documents to a search cluster in bulk requests.

    Index and delete operations are idempotent, so tasks and batches are safe to retry.

    Attributes:
        cluster: HTTP client for the search cluster.
        request_bytes: Size threshold at which buffered operations are sent as a request.
        attempts: Maximum attempts per document when the cluster is overloaded or unreachable.
        backoff_seconds: Initial delay for exponential backoff. Doubles with each retry.
    """

    cluster: endpoint.HttpClient
    request_bytes: int = 5 * 1024 * 1024
    attempts: int = 6
    backoff_seconds: float = 1.0

    def send(self, operations: Iterable[str]) -> Iterator[dict[str, str]]:
        """Send index and delete operations, and yield those that are permanently rejected."""
        for batch in self._requests(operations):
            yield from self._send_request(batch)

    def _send_request(self, operations: list[str]) -> list[dict[str, str]]:
        """Send one bulk request, retry transient failures, and return the permanent rejections."""
        rejections = []
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            results = list(zip(operations, self._post(operations), strict=True))
            operations = []
            for operation, result in results:
                if result["status"] in _RETRYABLE_STATUSES:
                    operations.append(operation)
                elif result["status"] == 400:
                    rejections.append(
                        {"operation": operation, "error": json.dumps(result["error"])}
                    )
                elif result["status"] >= 300:
                    raise ConnectionError(f"the search cluster answered {result}")
            if not operations:
                return rejections
        raise ConnectionError(
            f"{len(operations)} documents unsaved after {self.attempts} attempts"
        )

    def _post(self, operations: list[str]) -> list[dict]:
        body = "".join(f"{operation}\n" for operation in operations).encode()
        try:
            response = self.cluster.call("/_bulk", body)
        except OSError:
            return [{"status": _SERVICE_UNAVAILABLE}] * len(operations)
        if response.status in _RETRYABLE_STATUSES:
            return [{"status": response.status}] * len(operations)
        if response.status in (400, 413):
            # One bad document (e.g. an empty id) fails the whole request, so bisect to isolate it.
            if len(operations) == 1:
                return [
                    {"status": 400, "error": response.body.decode(errors="replace")}
                ]
            midpoint = len(operations) // 2
            return self._post(operations[:midpoint]) + self._post(operations[midpoint:])
        if response.status != 200:
            raise ConnectionError(
                f"the search cluster answered with status {response.status}"
            )
        return [_parse_item_result(item) for item in json.loads(response.body)["items"]]

    def _requests(self, operations: Iterable[str]) -> Iterator[list[str]]:
        batch, batch_bytes = [], 0
        for operation in operations:
            batch.append(operation)
            batch_bytes += len(operation.encode()) + 1
            if batch_bytes >= self.request_bytes:
                yield batch
                batch, batch_bytes = [], 0
        if batch:
            yield batch


def save_documents(documents: DataFrame, writer: BulkWriter) -> DataFrame:
    """Send one upsert or delete per index and id from the executors when the result is evaluated.

    The result contains the ``operation`` and ``error``, as JSON, for each permanently rejected
    document, such as one that conflicts with the index mapping. Any other error fails the task to
    prevent silent data loss.
    """

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        operations = (
            operation
            for batch in batches
            for operation in batch["operation"].to_pylist()
        )
        for rejections in batched(writer.send(operations), _REJECTIONS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rejections))

    operations = _format_operations(with_bulk_lines(documents))
    return operations.mapInArrow(send_partition, "operation string, error string")


def _parse_item_result(item: dict) -> dict:
    """Return the result of one bulk response item, treating a 404 on delete as success."""
    ((action, result),) = item.items()
    return {"status": 200} if (action, result["status"]) == ("delete", 404) else result


def _format_operations(bulk_lines: DataFrame) -> DataFrame:
    return bulk_lines.select(
        concat_ws("\n", "action_line", "source_line").alias("operation")
    )
