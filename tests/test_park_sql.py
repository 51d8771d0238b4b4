"""Park operation jobs agree with their plain-SQL statements on clean and dirty tables."""

import pytest

from tests.helpers import assert_matches_sql
from trailpulse.plans import park


def test_refresh_trail_counts_matches_sql(spark, tables_dir):
    assert_matches_sql(park.refresh_trail_counts(spark, tables_dir, store=False), tables_dir,
                       park.REFRESH_TRAIL_COUNTS_SQL)
