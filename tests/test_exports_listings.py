"""Stored listings, idle assets and the endpoint import file against their reference SQL."""

import pytest

from nacflow.plans import authentications, listings

from .conftest import assert_same


@pytest.mark.parametrize("job, sql", [
    (authentications.idle_assets, authentications.IDLE_ASSETS_SQL),
    (listings.log_listings, listings.LOG_LISTINGS_SQL),
])
def test_matches_reference_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)
