"""Each query with reference SQL returns the same bag of rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from dealsmith.plans import catalogue, events, jobs, oracle_queries
from tests.compare import as_bag, bag_diff, spark_rows

# Queries whose SQL states exact counts where the query may estimate within a stated error.
ESTIMATED = {"approx_distinct_subscribers": 0.05, "heavy_hitter_categories": 0.01}


def plan_for(name):
    for module in (catalogue, events, jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_matches_reference_sql(spark, duck, base_dir, name):
    sql = oracle_queries()[name]
    result = duck.execute(sql)
    names = [d[0] for d in result.description]
    expected = result.fetchall()
    df = plan_for(name)(spark, base_dir)
    got = spark_rows(df)
    assert df.columns == names
    if name in ESTIMATED:
        tolerance = ESTIMATED[name]
        truth = {tuple(r[:-1]): r[-1] for r in expected}
        est = {tuple(r[:-1]): r[-1] for r in got}
        assert truth.keys() == est.keys()
        for k, v in truth.items():
            assert abs(est[k] - v) <= tolerance * v, (k, est[k], v)
        return
    assert as_bag(got) == as_bag(expected), bag_diff(got, expected)
