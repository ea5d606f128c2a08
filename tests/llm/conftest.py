import pytest

DOCS = "doc_id bigint, text string, hits string, lines string, id int"


@pytest.fixture()
def documents(spark):
    """Make documents from (id, text) pairs, with extra columns whose names the operators might use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, text, "own", "own", 1) for i, text in rows], DOCS)

    return make
