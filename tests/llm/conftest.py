import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, id string, words int, text2 string, component_id long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, long, repeated and unnamed rows, with columns whose names the operators use themselves."""
    long = " ".join(f"w{k % 9973}" for k in range(60_000))
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (5, long), (5, long), (6, long + " more"), (7, "One  TWO"),
            (None, "no name here at all today"), (None, None), (8, "é ü 漢字 😀 <|endoftext|>"), (9, "x" * 50_000)]
    return spark.createDataFrame([(i, t, "x", 1, "y", 0) for i, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA).where(F.lit(True))
