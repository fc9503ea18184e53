import pytest

DOCS = "doc_id long, text string, lang string, source string"


@pytest.fixture()
def corpus(spark):
    """Builds a documents table from texts (ids from 1) or (id, text) pairs."""

    def build(*rows):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows, 1)]
        return spark.createDataFrame([(*r, "en", "made up") for r in rows], DOCS)

    return build
