import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents of texts, with ids from 0 and a column that no operator knows."""
    def build(texts, **columns):
        rows = [(i, t, "en", i) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_tokens int")
    return build
