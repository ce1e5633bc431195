import pytest
from pyspark.sql import functions as F

from logtide.llm.samples import in_reach


@pytest.mark.parametrize("size", [0, 1, 30, 20000])
def test_the_first_rows_are_in_reach(spark, size):
    rows = spark.range(size)
    first = lambda df: [r.id for r in df.orderBy(F.xxhash64("id")).limit(20).collect()]
    early = rows.where(in_reach("id", 20, size))
    assert first(early) == first(rows) and early.count() <= 300
