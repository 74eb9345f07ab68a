import pytest


@pytest.fixture(scope="session")
def frame(spark):
    """Build a documents frame from (id, text) pairs, with an extra column."""
    def build(rows):
        return spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_words int")
    return build
