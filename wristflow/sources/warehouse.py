"""Parallel, idempotent JDBC writes to SQL tables with primary keys.

Spark's JDBC writer commits one transaction per task, so an interrupted job leaves a partial write
and a retried task may send duplicate rows. Every table here has a primary key, which the database
must enforce, and any write that may be a retry inserts only the rows that are still missing.
"""

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from math import ceil
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from wristflow.operators.ordering import get_latest_per_key
from wristflow.operators.sizing import collect_bounded
from wristflow.sources import storage
from wristflow.sources.workspace import Workspace

log = logging.getLogger(__name__)

JDBC_URL_SETTING = "spark.wristflow.jdbc.url"

_SQL_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "double": "DOUBLE PRECISION",
    "float": "REAL",
    "int": "INTEGER",
    "timestamp": "TIMESTAMP",
}
_MAX_WRITE_ATTEMPTS = 3
_JDBC_BATCH_SIZE = 5_000
_MAX_KEY_RANGES = 100_000


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, with limits on concurrent connections and transaction size."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 32
    rows_per_transaction: int = 250_000

    @property
    def _is_like_db2(self) -> bool:
        return self.url.startswith(("jdbc:derby:", "jdbc:db2:"))

    @property
    def text_type(self) -> str:
        """The SQL column type for unbounded text."""
        return "CLOB" if self._is_like_db2 else "TEXT"

    def rename_sql(self, old_name: str, new_name: str) -> str:
        """Return the SQL statement that renames a table within its schema."""
        template = (
            "RENAME TABLE {} TO {}"
            if self._is_like_db2
            else "ALTER TABLE {} RENAME TO {}"
        )
        return template.format(old_name, new_name.rpartition(".")[2])

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator:
        """Yield a JDBC statement, committing on success and rolling back on error."""
        jdbc_properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            jdbc_properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, jdbc_properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def embedded_database(spark: SparkSession, folder: str) -> Database:
    """Return a Derby database in ``folder``. Local mode only, as it runs in the driver JVM."""
    if not storage.runs_in_one_process(spark):
        raise RuntimeError(
            f"Executors cannot reach an embedded database; set {JDBC_URL_SETTING}"
        )
    storage.make_folder(spark, folder)
    path = storage.qualify_path(spark, folder).removeprefix("file:")
    system = spark._jvm.java.lang.System
    if system.getProperty("derby.stream.error.file") is None:
        system.setProperty("derby.stream.error.file", f"{path}/derby.log")
    return Database(f"jdbc:derby:{path}/derby;create=true", connections=4)


def session_database(spark: SparkSession, folder: str) -> Database:
    """The database that ``spark.wristflow.jdbc.url`` names, else an embedded one in ``folder``."""
    url = spark.conf.get(JDBC_URL_SETTING, None)
    return Database(url) if url else embedded_database(spark, folder)


def scratch_table_name(prefix: str) -> str:
    """Generate a unique table name so that a run cannot collide with a table in use."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _quote_columns(columns: Sequence[str], qualifier: str = "") -> str:
    return ", ".join(f'{qualifier}"{name}"' for name in columns)


class _KeyRange(NamedTuple):
    """An inclusive range of the last key column.

    ``subject`` is that column, preceded by any predicates on the leading key columns.
    """

    subject: str
    low: int
    high: int
    n_rows: int = 0

    @property
    def condition(self) -> str:
        return f"{self.subject} BETWEEN {self.low} AND {self.high}"


def _balance_key_ranges(
    ranges: list[_KeyRange],
    fetch_range_stats: Callable[[_KeyRange], _KeyRange],
    n_partitions: int,
) -> list[_KeyRange]:
    """Bisect every range whose row count is well above the per-partition average.

    Each half is narrowed to its actual min and max keys, so an outlier key costs only one split.
    """
    max_rows = 1.25 * ceil(sum(r.n_rows for r in ranges) / n_partitions)
    balanced, pending = [], list(ranges)
    while pending:
        key_range = pending.pop()
        if key_range.n_rows > max_rows and key_range.low < key_range.high:
            mid = (key_range.low + key_range.high) // 2
            pending += map(
                fetch_range_stats,
                [key_range._replace(high=mid), key_range._replace(low=mid + 1)],
            )
        elif key_range.n_rows:
            balanced.append(key_range)
    return balanced


@dataclass(frozen=True)
class WarehouseTable:
    """A database table whose primary key consists of integer columns.

    Reads are range-partitioned on the last key column. Leading key columns, such as a topic
    partition, should have low cardinality.
    """

    database: Database
    name: str
    key: tuple[str, ...]

    def create(self, spark: SparkSession, schema: StructType) -> bool:
        """Create the table if it does not exist, and return whether it is empty."""
        has_rows = self._holds_rows(spark)
        if has_rows is None:
            sql_types = {**_SQL_TYPES, "string": self.database.text_type}
            column_defs = ", ".join(
                f'"{column.name}" {sql_types[column.dataType.simpleString()]}'
                + (" NOT NULL" if column.name in self.key else "")
                for column in schema
            )
            with self.database.transaction(spark) as statement:
                statement.executeUpdate(
                    f"CREATE TABLE {self.name} ({column_defs}, PRIMARY KEY ({_quote_columns(self.key)}))"
                )
        return not has_rows

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full table over parallel JDBC connections."""
        *leading_keys, range_key = self.key
        bounds_sql = f'MIN("{range_key}") AS "low", MAX("{range_key}") AS "high" FROM {self.name}'
        group_by = _quote_columns(leading_keys)
        query = (
            f"SELECT {group_by}, {bounds_sql} GROUP BY {group_by}"
            if leading_keys
            else f"SELECT {bounds_sql}"
        )
        return self._read_ranges(self._scan(spark, f"({query}) key_ranges"))

    def insert_missing(self, df: DataFrame) -> None:
        """Create the table if needed and insert the rows whose keys are not already present."""
        self._insert(df, is_empty=self.create(df.sparkSession, df.schema))

    def upsert_latest(self, df: DataFrame, order_by: Sequence[str]) -> None:
        """Upsert ``df``, keeping the latest existing or incoming row per key by ``order_by``."""
        value_columns = [name for name in df.columns if name not in self.key]
        merge_condition = " AND ".join(f't."{name}" = s."{name}"' for name in self.key)
        is_newer = f's."{order_by[-1]}" > t."{order_by[-1]}"'
        for name in reversed(order_by[:-1]):
            is_newer = (
                f's."{name}" > t."{name}" OR (s."{name}" = t."{name}" AND ({is_newer}))'
            )
        assignments = ", ".join(f'"{name}" = s."{name}"' for name in value_columns)
        latest_df = get_latest_per_key(df, self.key, order_by).select(*df.columns)
        with self._loaded(latest_df) as (staging_name, statement):
            statement.executeUpdate(
                f"MERGE INTO {self.name} t USING {staging_name} s ON {merge_condition} "
                f"WHEN MATCHED AND ({is_newer}) THEN UPDATE SET {assignments} "
                f"WHEN NOT MATCHED THEN INSERT ({_quote_columns(df.columns)}) "
                f"VALUES ({_quote_columns(df.columns, 's.')})"
            )

    def replace_all(self, df: DataFrame) -> None:
        """Load ``df`` into a staging table and swap it in. A failure leaves the old table intact.

        The swap transaction copies no data. The old table's grants and indexes are dropped with it.
        """
        with self._loaded(df) as (staging_name, statement):
            statement.executeUpdate(f"DROP TABLE {self.name}")
            statement.executeUpdate(self.database.rename_sql(staging_name, self.name))

    @contextmanager
    def _loaded(self, df: DataFrame) -> Iterator[tuple]:
        """Load ``df`` into a staging table, then yield its name and a transactional statement."""
        spark = df.sparkSession
        staging_table = replace(self, name=scratch_table_name(self.name))
        self.create(spark, df.schema)
        staging_table.create(spark, df.schema)
        try:
            staging_table._insert(df, is_empty=True)
            with self.database.transaction(spark) as statement:
                yield staging_table.name, statement
        finally:
            if staging_table._holds_rows(spark) is not None:
                with self.database.transaction(spark) as statement:
                    statement.executeUpdate(f"DROP TABLE {staging_table.name}")

    def _holds_rows(self, spark: SparkSession) -> bool | None:
        """Return whether the table has any rows, or None if it does not exist."""
        try:
            with self.database.transaction(spark) as statement:
                statement.setMaxRows(1)
                return statement.executeQuery(f"SELECT 1 FROM {self.name}").next()
        except Py4JJavaError as error:
            # A missing table is reported under SQLSTATE class 42.
            if not str(error.java_exception.getSQLState()).startswith("42"):
                raise
            return None

    def _insert(self, df: DataFrame, is_empty: bool) -> None:
        """Append the missing rows in chunks, each with one bounded transaction per connection."""
        rows_per_chunk = self.database.connections * self.database.rows_per_transaction
        with Workspace(df.sparkSession, "warehouse") as workspace:
            materialized = workspace.save(df)
            for chunk_df in workspace.cut(
                materialized, self.key, ceil(materialized.count / rows_per_chunk)
            ):
                self._send(chunk_df, is_empty)

    def _send(self, df: DataFrame, is_empty: bool) -> None:
        """Append the missing rows of one chunk, retrying on failure.

        If an executor is lost just after committing, Spark's task retry fails with a primary key
        violation. The next attempt here skips the rows that were already committed.
        """
        for attempt in range(1, _MAX_WRITE_ATTEMPTS + 1):
            missing_df = df if is_empty and attempt == 1 else self._not_stored(df)
            # Insert in key order so that each connection fills index pages sequentially.
            partitioned_df = missing_df.repartitionByRange(
                self.database.connections, *self.key
            )
            sorted_df = partitioned_df.sortWithinPartitions(*self.key)
            writer = sorted_df.write.option("batchsize", _JDBC_BATCH_SIZE)
            try:
                writer.jdbc(
                    self.database.url,
                    self.name,
                    "append",
                    dict(self.database.properties),
                )
                return
            except (Py4JJavaError, PySparkException):
                if attempt == _MAX_WRITE_ATTEMPTS:
                    raise
                log.warning(
                    "Writing to %s failed; sending the missing rows again", self.name
                )

    def _not_stored(self, df: DataFrame) -> DataFrame:
        """Anti-join ``df`` against existing keys, reading only the key ranges that it covers."""
        *leading_keys, range_key = self.key
        bounds_df = df.groupBy(*leading_keys).agg(
            F.min(range_key).alias("low"), F.max(range_key).alias("high")
        )
        return df.join(
            self._read_ranges(bounds_df).select(*self.key), list(self.key), "left_anti"
        )

    def _read_ranges(self, bounds_df: DataFrame) -> DataFrame:
        """Read the ``low`` to ``high`` ranges of the last key column into balanced partitions."""
        spark, (*leading_keys, range_key) = bounds_df.sparkSession, self.key
        bounds = collect_bounded(
            bounds_df.dropna(), _MAX_KEY_RANGES, f"key ranges in {self.name}"
        )
        with self.database.transaction(spark) as statement:

            def fetch_range_stats(key_range: _KeyRange) -> _KeyRange:
                result = statement.executeQuery(
                    f'SELECT MIN("{range_key}"), MAX("{range_key}"), COUNT(*) FROM {self.name} '
                    f"WHERE {key_range.condition}"
                )
                result.next()
                return _KeyRange(
                    key_range.subject, *(result.getLong(n) for n in (1, 2, 3))
                )

            def build_predicate_prefix(row: Row) -> str:
                key_filters = (f'"{name}" = {int(row[name])}' for name in leading_keys)
                return " AND ".join([*key_filters, f'"{range_key}"'])

            ranges = [
                fetch_range_stats(
                    _KeyRange(build_predicate_prefix(row), row.low, row.high)
                )
                for row in bounds
            ]
            balanced_ranges = _balance_key_ranges(
                ranges, fetch_range_stats, self.database.connections
            )
        predicates = [key_range.condition for key_range in balanced_ranges] or ["1 = 0"]
        return self._scan(spark, self.name, predicates).coalesce(
            self.database.connections
        )

    def _scan(
        self, spark: SparkSession, source: str, predicates: list[str] | None = None
    ) -> DataFrame:
        properties = {"fetchsize": str(_JDBC_BATCH_SIZE), **self.database.properties}
        return spark.read.jdbc(
            self.database.url, source, predicates=predicates, properties=properties
        )


def overwrite_numbered_table(
    df: DataFrame, database: Database, table_name: str
) -> WarehouseTable:
    """Overwrite a table with rows that have no natural key, adding a ``row_no`` surrogate key."""
    table = WarehouseTable(database, table_name, ("row_no",))
    table.replace_all(df.select(monotonically_increasing_id().alias("row_no"), "*"))
    return table


def read_numbered_table(
    spark: SparkSession, database: Database, table_name: str
) -> DataFrame:
    """Read a table written by ``overwrite_numbered_table``, dropping the surrogate key."""
    return WarehouseTable(database, table_name, ("row_no",)).read(spark).drop("row_no")
