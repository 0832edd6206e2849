import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Builds a documents table from texts, or from (doc_id, text) pairs."""
    def build(*rows, **columns):
        rows = [r if isinstance(r, tuple) else (k, r) for k, r in enumerate(rows)]
        out = spark.createDataFrame(rows, "doc_id long, text string")
        for name, value in columns.items():
            out = out.withColumn(name, value)
        return out
    return build
