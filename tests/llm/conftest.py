import os

import pytest

from eventyard.llm.stages import prepare_text


@pytest.fixture(scope="session")
def text_spark(spark):
    return prepare_text(spark)


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture
def documents(text_spark):
    """Makes a documents table from texts; ids count from 0."""
    def make(texts, **columns):
        rows = [(i, t, *(c[i] for c in columns.values())) for i, t in enumerate(texts)]
        kinds = "".join(f", {name} string" for name in columns)
        return text_spark.createDataFrame(rows, f"doc_id long, text string{kinds}")
    return make
