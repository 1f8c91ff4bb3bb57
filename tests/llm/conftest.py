import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import CONFLICTING_COLUMNS, DOCUMENT_SCHEMA, EDGE_CASE_ROWS
from tests.support import table_rows


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Documents with nulls, blanks, duplicate rows and ids, long text and column name conflicts."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    conflicting_cols = {
        name: lit("clash") for name in [*CONFLICTING_COLUMNS, "dotted.name"]
    }
    spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENT_SCHEMA).withColumns(
        conflicting_cols
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENT_SCHEMA)


@pytest.fixture(scope="session")
def documents(sample_dir):
    """Sample documents keyed by ``doc_id``."""
    return {row["doc_id"]: row for row in table_rows(sample_dir, "documents")}
