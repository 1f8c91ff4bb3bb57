"""Daily indexes: one partition per day, with one document per id."""

from collections.abc import Collection
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from eventloom.operators.latest import last_per_key, latest_version_per_key
from eventloom.operators.writes import DOCUMENT_KEY
from eventloom.sinks.table import Table

# Ordering columns that determine the latest document. Columns missing from the input are skipped.
_RECENCY_ORDER = ("written_at", "write_id", "write_order")


def newest(documents: DataFrame) -> DataFrame:
    """Return the latest document per index and id, including all pages if it has a ``page_no``.

    Pages belong to the same version if they share a ``commit`` or, if uncommitted, a ``written_at``.
    """
    recency_columns = [name for name in _RECENCY_ORDER if name in documents.columns]
    commit_columns = ["commit"] if "commit" in documents.columns else []
    if "page_no" not in documents.columns:
        return last_per_key(
            documents, DOCUMENT_KEY, [*recency_columns, *commit_columns]
        )
    if commit_columns:
        return latest_version_per_key(
            documents, DOCUMENT_KEY, "commit", recency_columns
        )
    return latest_version_per_key(documents, DOCUMENT_KEY, "written_at")


def collect_index_names(documents: DataFrame) -> set[str]:
    """Collect the distinct index names. The result stays small, as there is one index per day."""
    return {
        row.index_name for row in documents.select("index_name").distinct().collect()
    }


class DailyIndex(Table):
    """A table of documents keyed by ``index_name`` and ``doc_id``. Upserts replace whole documents.

    A large document is stored as one row per ``page_no``, and an upsert replaces all its pages
    together. Only the affected indexes are read or written.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, partition_by=["index_name"], merge=newest)

    def save(
        self, documents: DataFrame, affected_indexes: Collection[str] | None = None
    ) -> Self:
        """Upsert one document per index and id, even if the stored document is newer."""
        return self.amend(documents.withColumn("deleted", lit(False)), affected_indexes)

    def save_if_newer(self, documents: DataFrame) -> Self:
        """Upsert documents unless the stored version is newer. Idempotent and order-independent."""
        return self.append(newest(documents))

    def amend(
        self, changes: DataFrame, affected_indexes: Collection[str] | None = None
    ) -> Self:
        """Apply one change per index and id: a delete if ``deleted`` is true, otherwise an upsert.

        Pass ``affected_indexes``, if known, to avoid an extra scan of the changes.
        """
        affected_indexes = (
            collect_index_names(changes)
            if affected_indexes is None
            else affected_indexes
        )
        if self.exists():
            # Stored documents have a null ``deleted`` column, so any change takes precedence.
            combined = self.read(affected_indexes).unionByName(
                changes, allowMissingColumns=True
            )
            if "page_no" in combined.columns:
                flagged = combined.withColumn("is_change", isnotnull("deleted"))
                changes = latest_version_per_key(
                    flagged, DOCUMENT_KEY, "is_change"
                ).drop("is_change")
            else:
                changes = last_per_key(combined, DOCUMENT_KEY, ["deleted"])
        return self.overwrite(
            changes.where("deleted IS NOT TRUE").drop("deleted"), affected_indexes
        )

    def export(self, output_dir: str) -> None:
        """Export the current documents to a new directory as plain Parquet, partitioned by index."""
        self._arrange(self.read()).write.partitionBy("index_name").parquet(output_dir)

    def _arrange(self, df: DataFrame) -> DataFrame:
        # Rebalancing yields a few evenly sized files per index and splits skewed days across tasks.
        return df.hint("rebalance", "index_name")
