"""Test JDBC publishing with the embedded Derby database that ships with Spark. No server is required."""

import pytest
from reelmart.schemas import WAREHOUSE_TABLES
from reelmart.sources.database import URL_SETTING, JdbcDatabase


def test_publishing_requires_jdbc_url(spark):
    with pytest.raises(RuntimeError, match=URL_SETTING):
        JdbcDatabase.from_session(spark)
