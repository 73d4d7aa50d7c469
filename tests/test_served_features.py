"""The feature log against plain SQL."""

from tests.conftest import check_against_sql
from txlab.plans import served_features as sf


def test_log_volume_and_consistency_match_sql(spark, tables):
    check_against_sql(sf.feature_log_by_day(spark, tables), tables, sf.FEATURE_LOG_BY_DAY_SQL)
    check_against_sql(sf.served_feature_consistency(spark, tables), tables, sf.SERVED_FEATURE_CONSISTENCY_SQL)
