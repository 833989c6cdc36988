import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Build a documents table from texts or (doc_id, text) pairs, with columns that operators must ignore."""

    def build(rows):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        schema = "doc_id long, text string, lang string, source string, id string, score string"
        return spark.createDataFrame([(*r, None, None, "a", "b") for r in rows], schema)

    return build
