"""Every query that has DuckDB SQL equals it, on regular and on dirty tables."""

import pytest

from quadrangle.jobs import catalog
from quadrangle.operators import sql
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql.available())
def test_query_matches_sql(spark, data_dir, folder, name):
    base = f"{data_dir}/{folder}"
    df = catalog.JOBS[name](spark, base)
    assert_same(df, sql.load(name), base)
