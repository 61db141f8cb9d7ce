import pytest

TEXT_ROWS = "doc_id long, text string, lang string, id string, block int"


@pytest.fixture(scope="session")
def texts(spark):
    """Builds a documents table whose extra columns clash with names used inside operators."""
    def build(rows):
        return spark.createDataFrame([(i, t, None, "x", 7) for i, t in rows], TEXT_ROWS).repartition(3)
    return build


def words(start, n):
    """``n`` different words, made up for the test."""
    return " ".join(f"w{i}" for i in range(start, start + n))
