"""Relational database tables accessed over JDBC.

Spark commits JDBC writes per partition, so an interrupted job leaves a partial load and a retried
task can insert duplicates. Rows are therefore written to a staging table, validated by row count, and
moved to the target in one transaction. A table is treated as missing only if the database reports it so.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, year
from pyspark.sql.types import DateType, StructType

from rostersift.functions.conditions import any_of
from rostersift.operators.skew import prefilter
from rostersift.session import is_single_process
from rostersift.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

SETTING_PREFIX = "spark.rostersift.jdbc."
STAGING_ATTEMPTS = 3
DEFAULT_CONNECTIONS = 8
# SQLSTATE codes for a missing table or schema in Derby, PostgreSQL, MySQL, SQL Server and Db2.
NOT_FOUND_STATES = frozenset({"42X05", "42Y07", "42P01", "42S02", "S0002", "42704"})
# Taking ids modulo a prime first avoids partition skew when all ids are round numbers.
_PARTITION_HASH_PRIME = 10_007


class DatabaseError(RuntimeError):
    """Raised when the database is unreachable, a table is missing, or a write is rejected."""


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``properties`` holds the user, the password and any other JDBC options.

    ``connections`` is the number of tasks that read or write a table in parallel.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS
    batch_size: int = 2000

    def options(self) -> dict[str, str]:
        """Return the settings as options for Spark's JDBC data source."""
        tuning = {
            "numPartitions": self.connections,
            "batchsize": self.batch_size,
            "fetchsize": self.batch_size,
        }
        options = {
            "url": self.url,
            "preferTimestampNTZ": "true",
            **tuning,
            **self.properties,
        }
        return {name: str(value) for name, value in options.items()}


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database configured by the ``spark.rostersift.jdbc.*`` settings, or None if no URL is set."""
    if not spark.conf.get(f"{SETTING_PREFIX}url", None):
        return None
    settings = {
        name.removeprefix(SETTING_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTING_PREFIX)
    }
    url = settings.pop("url")
    connections = int(settings.pop("connections", DEFAULT_CONNECTIONS))
    return Database(url, settings, connections)


def get_embedded_database(spark: SparkSession, name: str = "rostersift") -> Database:
    """Return an in-memory Derby database for a local session. It opens no port, so a cluster cannot use it."""
    if not is_single_process(spark):
        raise DatabaseError(
            f"Executors cannot see an in-process database; name one in {SETTING_PREFIX}url."
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(f"jdbc:derby:memory:{name};create=true")


class DatabaseTable:
    """A database table that is read and written over parallel JDBC connections."""

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        split_by: str | None = None,
        keep_definition: bool = False,
    ):
        """``split_by`` names an integer column used to partition parallel reads by modulo.

        With ``keep_definition``, an overwrite replaces only the rows, preserving the table's constraints,
        defaults, indexes and extra columns. Otherwise the table is recreated from the DataFrame's schema.
        """
        self.spark = spark
        self.database = database
        self.name = name
        self.split_by = split_by
        self.keep_definition = keep_definition
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            database.url
        )

    def exists(self) -> bool:
        """Return whether the table exists; raise `DatabaseError` if this cannot be determined."""
        return self._exists(self.name)

    def schema(self) -> StructType:
        """Return the table schema reported by the database."""
        self._require()
        return self._load(dbtable=self.name).schema

    def count(self) -> int:
        """Return the row count, computed in the database."""
        self._require()
        return self._count(self.name)

    def read(self) -> DataFrame:
        """Read the table using the schema reported by the database."""
        self._require()
        num_partitions = self.database.connections
        if not self.split_by or num_partitions == 1:
            return self._load(dbtable=self.name)
        # Unlike range partitioning between the min and max id, modulo partitioning is not skewed by outliers.
        [column] = self._declared([self.split_by])
        partition_expr = f"{{fn MOD({{fn MOD({column}, {_PARTITION_HASH_PRIME})}}, {num_partitions})}}"
        predicates = [
            f"{partition_expr} IN ({index}, {-index})"
            for index in range(num_partitions)
        ]
        predicates[0] += f" OR {column} IS NULL"
        return self.spark.read.jdbc(
            self.database.url,
            self.name,
            predicates=predicates,
            properties=self.database.options(),
        )

    def read_around(self, keys_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return all rows matching ``keys_df`` on ``join_keys``, possibly with a few false positives."""
        return prefilter(self.read(), keys_df, join_keys)

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``. If it already exists, raise `DatabaseError` and leave it unchanged."""
        with self._staged(df) as staging_table:
            self.execute(self._rename_from(staging_table))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Existing rows are preserved on failure."""
        if not self.exists():
            self.create(df)
            return
        with self._staged(df) as staging_table:
            if self.keep_definition:
                self.execute(
                    f"DELETE FROM {self.name}",
                    self._insert_from(staging_table, df.columns),
                )
            else:
                self.execute(
                    f"DROP TABLE {self.name}", self._rename_from(staging_table)
                )

    def merge(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert ``df``, replacing all rows with matching keys. Existing rows are preserved on failure."""
        if not self.exists():
            self.create(df)
            return
        staging_keys = [self._dialect.quoteIdentifier(name) for name in key_cols]
        key_pairs = zip(self._declared(key_cols), staging_keys, strict=True)
        match_condition = " AND ".join(
            f"{self.name}.{target_col} = staged.{staging_col}"
            for target_col, staging_col in key_pairs
        )
        with self._staged(df) as staging_table:
            self.execute(
                f"CREATE INDEX {_get_unqualified_name(staging_table)}_key ON {staging_table} ({', '.join(staging_keys)})",
                f"DELETE FROM {self.name} WHERE EXISTS (SELECT 1 FROM {staging_table} staged WHERE {match_condition})",
                self._insert_from(staging_table, df.columns),
            )

    def execute(self, *statements: str) -> None:
        """Run SQL statements against the table's database in a single transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Load ``df`` into a new staging table, yield its name, and drop it on exit."""
        # Materialize first, or the connection limit would also cap the parallelism of the upstream computation.
        df, metrics = materialize_with_metrics(
            df, rows=F.count("*"), odd_days=count_if(_has_unsupported_date(df.schema))
        )
        if unsupported_count := metrics["odd_days"]:
            log.warning(
                "%d rows for %s have a day that JDBC's calendar lacks and will shift",
                unsupported_count,
                self.name,
            )
        staging_table = f"{self.name}_{uuid.uuid4().hex[:8]}"
        try:
            with _translate_jvm_errors(f"Could not load {self.name}"):
                self._fill(staging_table, df, metrics["rows"])
                yield staging_table
        finally:
            if self._exists(staging_table):
                self.execute(f"DROP TABLE {staging_table}")

    def _fill(self, staging_table: str, df: DataFrame, expected_count: int) -> None:
        writer = (
            df.repartition(self.database.connections)
            .write.format("jdbc")
            .mode("overwrite")
        )
        for _ in range(STAGING_ATTEMPTS):
            writer.options(**self.database.options(), dbtable=staging_table).save()
            staged_count = self._count(staging_table)
            if staged_count == expected_count:
                return
        raise DatabaseError(
            f"Staged {staged_count} rows for {self.name} instead of {expected_count}."
        )

    def _insert_from(self, staging_table: str, columns: Sequence[str]) -> str:
        select_list = ", ".join(map(self._dialect.quoteIdentifier, columns))
        return f"INSERT INTO {self.name} ({', '.join(self._declared(columns))}) SELECT {select_list} FROM {staging_table}"

    def _rename_from(self, staging_table: str) -> str:
        if self.database.url.startswith("jdbc:derby"):
            return f"RENAME TABLE {staging_table} TO {_get_unqualified_name(self.name)}"
        return (
            f"ALTER TABLE {staging_table} RENAME TO {_get_unqualified_name(self.name)}"
        )

    def _declared(self, columns: Sequence[str]) -> list[str]:
        """Resolve ``columns`` case-insensitively against the table and return their quoted identifiers."""
        declared_names = {
            name.lower(): name for name in self._load(dbtable=self.name).columns
        }
        if missing_cols := [
            name for name in columns if name.lower() not in declared_names
        ]:
            raise DatabaseError(f"{self.name} has no column {', '.join(missing_cols)}.")
        return [
            self._dialect.quoteIdentifier(declared_names[name.lower()])
            for name in columns
        ]

    def _require(self) -> None:
        if not self.exists():
            raise DatabaseError(f"The database has no readable table {self.name}.")

    def _exists(self, table: str) -> bool:
        with self._connection() as connection, _translate_jvm_errors(
            f"Could not look for {table}"
        ):
            try:
                connection.createStatement().executeQuery(
                    self._dialect.getTableExistsQuery(table)
                ).close()
            except Py4JJavaError as error:
                if error.java_exception.getSQLState() in NOT_FOUND_STATES:
                    return False
                raise
        return True

    def _count(self, table: str) -> int:
        return int(self._first(f"SELECT COUNT(*) AS total FROM {table}")[0])

    def _first(self, query: str) -> Row:
        return self._load(query=query).first()

    def _load(self, **options: str | int) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**self.database.options(), **options)
            .load()
        )

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        """Connect through Spark's JDBC connection factory, so that the same JARs and credentials apply."""
        jvm = self.spark._jvm
        with _translate_jvm_errors("Could not connect to the database"):
            settings = jvm.PythonUtils.toScalaMap(
                {**self.database.options(), "dbtable": self.name}
            )
            options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
                settings
            )
            connection = self._dialect.createConnectionFactory(options).apply(-1)
        try:
            yield connection
        finally:
            connection.close()


def _has_unsupported_date(schema: StructType) -> Column:
    """Flag rows with a date JDBC cannot represent: before year 1 or in the ten-day Gregorian cutover gap."""
    date_cols = (
        col(field.name) for field in schema if isinstance(field.dataType, DateType)
    )
    return any_of(
        (year(date_col) < 1) | date_col.between("1582-10-05", "1582-10-14")
        for date_col in date_cols
    )


def _get_unqualified_name(table: str) -> str:
    return table.rpartition(".")[2]


@contextmanager
def _translate_jvm_errors(problem: str) -> Iterator[None]:
    """Re-raise JVM exceptions as `DatabaseError` with a one-line message."""
    try:
        yield
    except Py4JJavaError as error:
        raise DatabaseError(
            f"{problem}: {error.java_exception.toString().splitlines()[0]}"
        ) from error
    except PySparkException as error:
        raise DatabaseError(f"{problem}: {str(error).splitlines()[0]}") from error
