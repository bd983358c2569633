from fleetlake.plans import cohorts
from tests.oracle import assert_same


def test_cohorts_match_sql(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        assert_same(cohorts.customer_cohorts(spark, folder), folder, cohorts.CUSTOMER_COHORTS_SQL)
