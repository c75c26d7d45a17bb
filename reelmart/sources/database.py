"""Publish tables atomically to a relational database over JDBC.

Spark's JDBC writer commits per task, so the executors first load staging tables in parallel. A single
database transaction then copies the staged rows into the target tables.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing, suppress
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from reelmart.concurrency import run_concurrently
from reelmart.session import is_local_mode

SETTINGS_PREFIX = "spark.reelmart.jdbc"
URL_SETTING = f"{SETTINGS_PREFIX}.url"
MAX_CONNECTIONS_PER_TABLE = 8
INSERT_BATCH_SIZE = 10_000
MAX_STAGING_ATTEMPTS = 3


class JdbcDatabase:
    """A database reachable from the executors. ``properties`` holds connection settings such as user and password."""

    def __init__(
        self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})

    @classmethod
    def from_session(cls, spark: SparkSession) -> JdbcDatabase:
        """Return the database configured by ``spark.reelmart.jdbc.url`` and optional ``.user`` and ``.password``."""
        if not (url := spark.conf.get(URL_SETTING, None)):
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that all executors can reach"
            )
        credentials = {
            key: spark.conf.get(f"{SETTINGS_PREFIX}.{key}", None)
            for key in ("user", "password")
        }
        return cls(
            spark,
            url,
            {key: value for key, value in credentials.items() if value is not None},
        )

    @classmethod
    def for_rehearsal(cls, spark: SparkSession) -> JdbcDatabase:
        """Return the configured database, falling back to a new embedded one in local mode.

        The fallback uses Derby, which ships with Spark and needs neither a server nor a port.
        """
        if spark.conf.get(URL_SETTING, None) or not is_local_mode(spark):
            return cls.from_session(spark)
        db_dir = tempfile.mkdtemp(prefix="reelmart-database-")
        spark._jvm.System.setProperty("derby.stream.error.file", f"{db_dir}/derby.log")
        return cls(spark, f"jdbc:derby:{db_dir}/dashboard;create=true")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.option("preferTimestampNTZ", True).jdbc(
            self.url, name, properties=self.properties
        )

    def row_count(self, name: str) -> DataFrame:
        """Return a table's row count, pushing the aggregation down to the database."""
        count_query = f"(SELECT COUNT(*) AS n FROM {name}) counted"
        return self.spark.read.jdbc(
            self.url, count_query, properties=self.properties
        ).selectExpr("bigint(n) AS n")

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Atomically replace the contents of the given tables. List parent tables before those that reference them.

        Missing tables are created; existing ones keep their indexes, constraints, grants and views.
        """
        run_id = uuid.uuid4().hex[:8]
        staging_names = {name: f"{name}_staged_{run_id}" for name in tables}
        try:
            run_concurrently(
                self.spark,
                *[
                    partial(self._stage, df, name, staging_names[name])
                    for name, df in tables.items()
                ],
            )
            self.execute(
                [f"DELETE FROM {name}" for name in reversed(staging_names)]
                + [
                    self._copy_statement(staging_names[name], name, df.columns)
                    for name, df in tables.items()
                ]
            )
        finally:
            for name in staging_names.values():
                # Some staging tables may not exist after a failure.
                with suppress(Py4JJavaError):
                    self.execute([f"DROP TABLE {name}"])

    def execute(self, statements: Sequence[str]) -> None:
        """Execute SQL statements in a single transaction."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as cursor:
                    for statement in statements:
                        cursor.execute(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def _stage(self, df: DataFrame, target_name: str, staging_name: str) -> None:
        """Load a staging table and verify its row count, since a task retried after committing writes duplicates."""
        df.filter("false").write.jdbc(self.url, target_name, "ignore", self.properties)
        expected_count = df.count()
        writer = df.write.options(
            numPartitions=MAX_CONNECTIONS_PER_TABLE, batchsize=INSERT_BATCH_SIZE
        )
        for _ in range(MAX_STAGING_ATTEMPTS):
            writer.jdbc(self.url, staging_name, "overwrite", self.properties)
            if self.row_count(staging_name).first().n == expected_count:
                return
        raise RuntimeError(
            f"{staging_name} does not hold the {expected_count} rows of {target_name}"
        )

    def _copy_statement(self, source: str, target: str, columns: Sequence[str]) -> str:
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        column_list = ", ".join(map(dialect.quoteIdentifier, columns))
        return (
            f"INSERT INTO {target} ({column_list}) SELECT {column_list} FROM {source}"
        )
