import os

import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Builds a document table with an extra column whose name an operator might use itself."""

    def build(texts, first=0):
        rows = [(first + i, t, "kept") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, score string")

    return build


@pytest.fixture(scope="session")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")
