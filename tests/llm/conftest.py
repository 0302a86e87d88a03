import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Builds a documents table from (doc_id, text) rows, with columns that operators must ignore."""
    def build(rows):
        schema = "doc_id long, text string, source string, n long, shingle string, term string, block int"
        return spark.createDataFrame([(i, t, None, 7, "x", "y", 1) for i, t in rows], schema)
    return build
