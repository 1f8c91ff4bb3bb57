"""Archives stored as Avro container files, with one directory per schema."""

from pyspark.sql import DataFrame, SparkSession

from eventloom.filesystem import SharedPath
from eventloom.operators.envelopes import RECORD_KEY, payload_envelopes
from eventloom.settings import Settings
from eventloom.sources.datasets import union_sources

# The short name "avro" requires an external package; the format class itself ships with Spark.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` as Avro files with an embedded schema. ``output_dir`` must not exist yet."""
    df.write.format(AVRO_FORMAT).save(output_dir)


def read_avro_archive(
    spark: SparkSession, archive_dir: str, settings: Settings
) -> DataFrame:
    """Read each subdirectory of ``archive_dir`` as envelopes, using its embedded schema."""

    def read_envelopes(subdir: str) -> DataFrame:
        df = spark.read.format(AVRO_FORMAT).load(f"{archive_dir}/{subdir}")
        return payload_envelopes(df, settings).select(
            *RECORD_KEY,
            "event_time",
            "event_ms",
            "event_name",
            "bpi_id",
            "payload_timestamp",
            "event_json",
            "is_start",
            "reject_reason",
        )

    return union_sources(SharedPath(spark, archive_dir).glob("[^._]*"), read_envelopes)
