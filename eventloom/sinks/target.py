"""The root directory for all of a job's output."""

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from eventloom.filesystem import SharedPath
from eventloom.settings import Settings
from eventloom.sinks.daily_index import DailyIndex
from eventloom.sinks.search import BulkWriter, save_documents
from eventloom.sinks.table import Table
from eventloom.workspace import resolve_output_folder


class Target:
    """A job's output directory. Defaults to a new directory under the shared directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, output_dir)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def export_path(self, name: str) -> str:
        """Return a new directory path for plain files, so earlier exports are never overwritten."""
        last_export = SharedPath(self.spark, self.path(name)).last("export-*")
        export_id = int(last_export.removeprefix("export-")) + 1 if last_export else 1
        return self.path(f"{name}/export-{export_id:06d}")

    def checkpoint(self, settings: Settings, query_name: str = "main") -> str:
        """Return the checkpoint location for one of a deployment's streaming queries."""
        return self.path(
            f"checkpoints/{quote(settings.application_id, safe='')}/{query_name}"
        )

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        return Table(self.spark, self.path(name), partition_by)

    def index(self) -> DailyIndex:
        return DailyIndex(self.spark, self.path("indexes"))

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return a DataFrame that reads it back."""
        return self.table(name, partition_by).overwrite(df).read()

    def publish_checked(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> tuple[DataFrame, DataFrame]:
        """Overwrite a table in one pass, partitioned by whether a row has a ``reject_reason``.

        Returns DataFrames that read back the accepted rows and the rejected rows.
        """
        verdict_expr = "if(reject_reason IS NULL, 'accepted', 'rejected') AS verdict"
        table = self.table(name, ["verdict", *partition_by])
        table.overwrite(df.selectExpr("*", verdict_expr))
        return table.read({"accepted"}), table.read({"rejected"})

    def quarantine(self, rejected_df: DataFrame) -> DataFrame:
        """Overwrite the quarantine table with the rejected rows and their ``reject_reason``."""
        return self.publish("quarantine", rejected_df)

    def send(self, changes: DataFrame, search: BulkWriter | None) -> None:
        """Write changes to the ``search`` cluster, if any. Log rejected writes in ``refused``."""
        if search is not None:
            self.table("refused").append(save_documents(changes, search))
