import os

import pytest

from quarterdeck.llm.storage import ship_code


@pytest.fixture(scope="session", autouse=True)
def shipped(spark):
    ship_code(spark)


@pytest.fixture(scope="session")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, blank, very long, repeated and tied texts, with columns that could clash."""
    rows = [
        (1, None), (2, ""), (3, "  \n\t "), (4, "12 !?"), (5, "word"), (6, "the same text here again"), (7, "the same text here again"),
        (8, "a" * 30_000), (9, "ab " * 9_000), (10, "é日本🎉 " * 300), (11, "x"), (11, "x"), (None, "no id"), (None, None),
    ]
    columns = "doc_id long, text string, shard string, hash string, score string, label string, component_id string"
    return spark.createDataFrame([(*row, *["clash"] * 5) for row in rows], columns)
