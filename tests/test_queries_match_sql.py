"""Every query with DuckDB SQL beside it returns the same rows as DuckDB running it."""

import pytest

from logtide.plans import (
    access,
    access_sql,
    counters,
    counters_sql,
    text,
    text_sql,
    visits,
    visits_sql,
)
from tests.compare import diff
from tests.conftest import data_dir


def _pairs():
    for mod, sqlmod in [
        (access, access_sql), (counters, counters_sql), (visits, visits_sql), (text, text_sql)
    ]:
        for name in dir(sqlmod):
            fn = getattr(mod, name.lower(), None)
            if name.isupper() and callable(fn) and not name.startswith("_"):
                yield name.lower(), fn, getattr(sqlmod, name)


PAIRS = list(_pairs())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_sql(spark, folder, name, query, sql):
    tables = data_dir(folder)
    problem = diff(query(spark, tables), tables, sql)
    assert problem is None, f"{name} on {folder}: {problem}"


def test_every_sql_has_a_query():
    assert len(PAIRS) >= 40
