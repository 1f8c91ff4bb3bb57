"""Schema registry client."""

import json
import sys
from dataclasses import dataclass
from itertools import count
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from eventloom import endpoint

# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(endpoint)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class LiveRegistry:
    """Fetches schemas from a schema registry over HTTP."""

    service: endpoint.HttpClient
    page_size: int = 500

    def table(self, spark: SparkSession) -> DataFrame:
        """Fetch the ``schema_id`` and ``schema_json`` of every schema currently in the registry.

        Schemas of deleted subjects are included, since retained frames may still reference them.
        """
        schemas: dict[str, str] = {}
        for offset in count(0, self.page_size):
            page = (
                self._get(
                    f"/schemas?deleted=true&offset={offset}&limit={self.page_size}"
                )
                or []
            )
            schemas.update((str(entry["id"]), entry["schema"]) for entry in page)
            if len(page) < self.page_size:
                break
        columns = [
            pa.array(values, pa.string())
            for values in (schemas.keys(), schemas.values())
        ]
        return spark.createDataFrame(
            pa.table(columns, names=["schema_id", "schema_json"])
        )

    def schema_of(self, schema_id: str) -> str | None:
        """Fetch a schema by id, or return None if it does not exist."""
        entry = self._get(f"/schemas/ids/{schema_id}")
        return entry and entry["schema"]

    def _get(self, path: str) -> Any:
        response = self.service.call(path)
        if response.status not in (200, 404):
            raise ConnectionError(
                f"the schema registry answered with status {response.status}"
            )
        return json.loads(response.body) if response.status == 200 else None
