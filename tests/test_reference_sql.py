"""Every job that has a SQL statement of its result must return exactly those rows,
on the regular tables and on the small tables with nulls, repeats and repeated keys."""

import pytest

from tidepool.plans import reference_sql, reference_sql_names
from tidepool.plans.registry import JOBS
from tests.compare import assert_same, duck_views

NAMES = [n for n in reference_sql_names() if n in JOBS]


@pytest.fixture(scope="module")
def duck_sf(sf_dir):
    return duck_views(sf_dir)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_views(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf_dir, duck_sf, name):
    assert_same(JOBS[name](spark, sf_dir), duck_sf, reference_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_odd(spark, odd_dir, duck_odd, name):
    assert_same(JOBS[name](spark, odd_dir), duck_odd, reference_sql(name))
