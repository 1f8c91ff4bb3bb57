"""Small synthetic corpora for the tests."""

import os
from pathlib import Path

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
LONG_TEXT = " ".join(
    f"Word{n % 977} of the {'long' * (n % 3)} text.\n" for n in range(25_000)
)

EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\r\n\x0b\x0c", "de", None),
    (4, "one", "en", None),
    (5, "Two WORDS", "en", ""),
    (6, "two words", "en", "Web"),
    (7, "the very same text as another", "en", "web"),
    (8, "the very same text as another", "fr", "books"),
    (8, "the very same text as another", "fr", "books"),
    (8, "one id with a second text", "en", "books"),
    (None, "a text without any id", "en", "books"),
    (None, None, None, None),
    (
        -9,
        "Größe, ÉTÉ\u00a0ΟΔΟΣ İi e\u0301 漢字 🙂 \x00\x1c\x85 don't 1234",
        "de",
        "ünï",
    ),
    (10, "12 + 34 = 46 !!!", "en", "web"),
    (2**62, LONG_TEXT, "en", "web"),
    (2**62, LONG_TEXT, "en", "web"),
]

# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMNS = """
    key row size turn label score count copies shard slot slice origin target quota fingerprint
    leader lang_pred ambiguous n_tokens token_ids data bucket owner sha256 document _partition
""".split()


def tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def create_documents_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
