"""Loading a warehouse that sets rows aside.  Rows are made up for the test."""

import datetime as dt

import pytest

from tallyhouse.plans import accepted
from tests.oracle import assert_same_bag


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, scratch, sf):
    src = f"{data_root}/{sf}"
    assert_same_bag(accepted.report_from_published_warehouse(spark, src, root=scratch), src, accepted.REPORT_FROM_PUBLISHED_WAREHOUSE_SQL)
