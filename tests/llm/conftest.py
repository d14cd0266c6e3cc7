import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a two-partition documents DataFrame from (id, text) pairs."""

    def create_documents_df(rows):
        ids = [row[0] for row in rows]
        texts = [row[1] for row in rows]
        table = pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
        return spark.createDataFrame(table).repartition(2)

    return lambda rows: create_documents_df(list(rows))


@pytest.fixture(scope="session")
def corpus_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the sample corpus as (id, text) pairs."""
    return list(
        zip(
            *pq.read_table(
                f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"]
            )
            .to_pydict()
            .values()
        )
    )
