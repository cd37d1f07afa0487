import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from {doc_id: text} or a list of (doc_id, text)."""

    def build(rows):
        rows = rows.items() if isinstance(rows, dict) else rows
        return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def small(spark):
    """A table of the smallest data set."""
    return lambda name: spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet"))
