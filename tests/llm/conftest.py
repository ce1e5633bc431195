import os

import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, long and repeated texts, a null id, and columns with names that operators use."""
    rows = [(1, None), (2, ""), (3, "a " * 60000), (4, "same words here again"), (5, "same words here again"), (5, "same words here again"), (None, "no id at all"), (6, "123 --- !!!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.withColumns({name: F.lit("x") for name in ("lang", "source", "node", "fp", "score", "row", "items", "rate", "part")})


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
