import os

import pytest


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts(spark):
    """Turn texts into documents; a column named like a result shows that names may clash."""
    def build(values):
        rows = [(i, t, "x") for i, t in enumerate(values)]
        return spark.createDataFrame(rows, "doc_id long, text string, row string")
    return build
