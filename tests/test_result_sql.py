"""Each job with a SQL statement of its result must match it on real and odd tables."""

import pytest

from tests.compare import assert_same, duck
from threatlens import jobs
from threatlens.plans.sql import result_sql

STATEMENTS = result_sql()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql_sf001(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df.collect(), duck(sf001, STATEMENTS[name]))


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql_odd(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_same(df.collect(), duck(odd, STATEMENTS[name]))
