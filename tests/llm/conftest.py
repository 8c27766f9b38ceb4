from functools import partial

import pytest

from pacehouse.llm.tokenizer import BYTE_LEVEL_FILE, BpeTokenizer
from tests.llm.corpora import as_documents, make_edge_case_rows
from tests.support import configured


@pytest.fixture(scope="session")
def documents(spark, tmp_path_factory):
    """Return a factory that builds a documents DataFrame from ``(doc_id, text)`` pairs."""
    return partial(as_documents, spark, tmp_path_factory.mktemp("corpora"))


@pytest.fixture(scope="session")
def odd():
    return make_edge_case_rows()


@pytest.fixture(scope="session")
def tokenizer():
    return BpeTokenizer.load(BYTE_LEVEL_FILE)


@pytest.fixture
def in_small_pieces(spark, as_if_large):
    """Salt every join, and let groups of rows span partition and Arrow batch boundaries."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
    }
    with configured(spark, conf_overrides):
        yield
