"""Every query with reference SQL returns the same rows as DuckDB."""

import pytest

from sketchgrade.catalog import JOBS
from sketchgrade.plans.reference_sql import available, reference_sql

from .compare import assert_same


@pytest.mark.parametrize("name", available())
def test_small_scale(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), sf001, reference_sql(name))


@pytest.mark.parametrize("name", available())
def test_odd_rows(spark, odd, name):
    assert_same(JOBS[name](spark, odd), odd, reference_sql(name))
