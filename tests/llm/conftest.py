import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """A documents table from (id, text) pairs, with extra columns named like the operators' own."""

    def make(rows, extra=True):
        df = spark.createDataFrame([(i, t) for i, t in rows], "doc_id long, text string")
        return df.selectExpr("*", "'x' as id", "1 as row", "2 as digest", "3 as _n", "4 as _id", "5 as _lost") if extra else df

    return make
