"""The event table in a relational database.

Spark's JDBC writer can only append, and commits each task separately. Executors therefore load a
batch into a staging table in parallel, and a single database transaction then merges it. Counts
and lookups are pushed down to the database as SQL, so only their results are transferred.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from datetime import datetime, timedelta
from itertools import pairwise
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventquay.functions.rules import Rules
from eventquay.functions.utc import to_epoch_micros, from_utc_ntz, to_utc_ntz
from eventquay.operators.ranking import newest
from eventquay.operators.upsert import latest_by_key
from eventquay.schema import ARRIVAL, ARRIVAL_TYPE, EVENT_COLUMNS, EVENT_KEY
from eventquay.sources.dialects import dialect_for
from eventquay.storage.filesystem import java_class
from eventquay.storage.workspace import is_local

# Prefix of the session config keys for the database table: url, table, user and password.
JDBC_CONFIG_PREFIX = "spark.eventquay.jdbc"

_TABLE_NAME_PATTERN = re.compile(r"([A-Za-z]\w*\.)?[A-Za-z]\w{0,39}", re.ASCII)
_TIME_COLUMNS = ("timestamp", "ingestion_timestamp")
_QUOTED_KEY = f'"{EVENT_KEY}"'

# Hex-encode the arrival so it sorts the same in every collation. A zero byte terminates the file
# name so it sorts before longer names with the same prefix. A null arrival sorts first.
_ARRIVAL_TEXT = f"""coalesce(
    lpad(hex(unix_micros({ARRIVAL}.landed_at)), 16, '0') || hex({ARRIVAL}.file_name) || '00'
    || lpad(hex({ARRIVAL}.split_start), 16, '0') || lpad(hex({ARRIVAL}.record_no), 16, '0'), '')"""
_ARRIVAL_TEXT_TYPE = "VARCHAR(2100)"

# Unlike uuid(), this generates different values when a task is retried.
_COPY_ID = "java_method('java.util.UUID', 'randomUUID')"


class JdbcEventTable:
    """The 15-column event table `name` in the database at `url`, with primary key `event_id`.

    `properties` are JDBC connection properties, such as `user` and `password`. At most
    `connections` tasks access the database concurrently. Timestamps are stored in UTC without a
    time zone.

    The table `<name>_arrivals` tracks each row's source file and position. This prevents an
    out-of-order or replayed record from overwriting a newer one.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str = "events",
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"not a plain table name of up to 40 characters: {name!r}")
        self.spark = spark
        self.url = url
        self.name = name
        self.connections = connections
        self.dialect = dialect_for(url)
        self._properties = {"driver": self.dialect.jdbc_class, **(properties or {})}
        self._arrivals = f"{name}_arrivals"
        self._types = self.dialect.column_types()
        self._arrival_types = {
            EVENT_KEY: self._types[EVENT_KEY],
            ARRIVAL: _ARRIVAL_TEXT_TYPE,
        }

    def exists(self) -> bool:
        """Return whether the table exists."""
        with self._connect() as database:
            return database.has_table(self.name)

    def create(self) -> "JdbcEventTable":
        """Create the event table with its indexes and the arrivals table, each only if missing."""
        primary_key = f"PRIMARY KEY ({_QUOTED_KEY})"
        with self._connect() as database:
            statements = []
            if not database.has_table(self.name):
                statements.append(
                    _create_table_sql(self.name, self._types, primary_key)
                )
                statements += [
                    _create_index_sql(self.name, column)
                    for column in self.dialect.indexed_columns
                ]
            if not database.has_table(self._arrivals):
                statements.append(
                    _create_table_sql(self._arrivals, self._arrival_types, primary_key)
                )
            database.transact(*statements)
        return self

    def storage_rules(self) -> Rules:
        """Return the database-specific validation rules that apply on top of the common ones."""
        return self.dialect.storage_rules()

    def upsert(self, events: DataFrame, label: str = "") -> None:
        """Upsert typed `events` in one transaction, rolling back and raising on failure.

        `events` must have an `arrival` column and may contain duplicate ids. The upsert is
        idempotent, so the batch `label` is unused.
        """
        staging_table = f"{self.name}_stage_{uuid4().hex[:8]}"
        staging_types = (
            self.dialect.staging_types() | self._arrival_types | {"copy_id": "CHAR(36)"}
        )
        with self._connect() as database:
            database.transact(_create_table_sql(staging_table, staging_types))
            try:
                self._load(events, staging_table)
                database.transact(
                    *self._merge_statements(
                        staging_table, database.has_repeats(staging_table)
                    )
                )
            finally:
                database.transact(f"DROP TABLE {staging_table}")

    def load(self, events: DataFrame) -> None:
        """Upsert typed `events` with a null arrival. Records with an arrival take precedence."""
        self.upsert(events.withColumn(ARRIVAL, F.lit(None).cast(ARRIVAL_TYPE)))

    def tidy(self) -> None:
        """Do nothing, since the database manages its own storage."""

    def read(self) -> DataFrame:
        """Read the current events in parallel, partitioned by primary key range."""
        # Most ids are UUIDs, so hex prefixes give even partitions; other ids are still covered.
        bounds = sorted(
            {f"'{256 * i // self.connections:02x}'" for i in range(self.connections)}
        )
        ranges = [
            f"{_QUOTED_KEY} >= {low} AND {_QUOTED_KEY} < {high}"
            for low, high in pairwise(bounds)
        ]
        return self._where(
            [*ranges, f"{_QUOTED_KEY} >= {bounds[-1]} OR {_QUOTED_KEY} < {bounds[0]}"]
        )

    def count(self) -> int:
        """Return the event count, computed in the database."""
        with self._connect() as database:
            return database.number(f"SELECT COUNT(*) FROM {self.name}")

    def newest(self, k: int = 5) -> DataFrame:
        """Return the `k` latest events by event time, breaking ties by ascending id."""
        return newest(self._where([self.dialect.among_newest(self.name, max(k, 1))]), k)

    def between(self, start: datetime, end: datetime) -> DataFrame:
        """Read the events in [`start`, `end`) in parallel, partitioned by time range."""
        start_micros = to_epoch_micros(start)
        span_micros = max(to_epoch_micros(end) - to_epoch_micros(start), 0)
        bounds = (
            start_micros + span_micros * i // self.connections
            for i in range(self.connections + 1)
        )
        format_predicate = '"timestamp" >= {} AND "timestamp" < {}'.format
        return self._where(
            [
                format_predicate(*interval)
                for interval in pairwise(map(_time_literal, bounds))
            ]
        )

    def of_session(self, session_id: str | None) -> DataFrame:
        """Return the events for a session."""
        return self._having("session_id", session_id)

    def of_category(self, category: str | None) -> DataFrame:
        """Return the events for a product category."""
        return self._having("product_category", category)

    def _having(self, column: str, value: str | None) -> DataFrame:
        # Spark pushes the equality filter down to the database, which may ignore trailing spaces.
        has_same_length = F.col(column).rlike(rf"(?s)^.{{{len(value or '')}}}\z")
        return self.read().filter((F.col(column) == value) & has_same_length)

    def _where(self, predicates: Sequence[str]) -> DataFrame:
        """Read the events matching disjoint SQL `predicates`, with one partition per predicate."""
        options = {
            "fetchsize": "10000",
            **self._properties,
            "preferTimestampNTZ": "true",
        }
        df = self.spark.read.jdbc(
            self.url, self.name, predicates=predicates, properties=options
        )
        decoded = {name: from_utc_ntz(name) for name in _TIME_COLUMNS}
        return df.withColumns({**decoded, EVENT_KEY: F.expr(self.dialect.plain_key)})

    def _load(self, events: DataFrame, staging_table: str) -> None:
        """Write the latest record for each event, by arrival, to the staging table."""
        records = events.select(*EVENT_COLUMNS, ARRIVAL)
        # Wrap the arrival in a struct so a null sorts lowest instead of excluding the row.
        latest = latest_by_key(records, [EVENT_KEY], f"struct({ARRIVAL})")
        encoded = latest.withColumns(
            {
                **{name: to_utc_ntz(name) for name in _TIME_COLUMNS},
                EVENT_KEY: F.expr(self.dialect.stored_key),
                ARRIVAL: F.expr(_ARRIVAL_TEXT),
                "copy_id": F.expr(_COPY_ID),
            }
        )
        writer = encoded.write.options(numPartitions=self.connections, batchsize=5000)
        writer.jdbc(self.url, staging_table, mode="append", properties=self._properties)

    def _merge_statements(self, staging_table: str, has_duplicates: bool) -> list[str]:
        """Build the SQL that merges the staging table into the event and arrivals tables."""

        def delete_superseded_sql(other_table: str, column: str) -> str:
            predicate = f'rival.{_QUOTED_KEY} = {staging_table}.{_QUOTED_KEY} AND rival."{column}" > {staging_table}."{column}"'
            return f"DELETE FROM {staging_table} WHERE EXISTS (SELECT 1 FROM {other_table} rival WHERE {predicate})"

        # If an executor is lost just after a task commits, the retry stages duplicate rows.
        dedupe_statements = [
            _create_index_sql(staging_table, EVENT_KEY),
            delete_superseded_sql(staging_table, "copy_id"),
        ]
        return [
            *(dedupe_statements if has_duplicates else []),
            delete_superseded_sql(self._arrivals, ARRIVAL),
            *self.dialect.upsert_statements(self.name, staging_table, self._types),
            *self.dialect.upsert_statements(
                self._arrivals, staging_table, self._arrival_types
            ),
        ]

    @contextmanager
    def _connect(self) -> Iterator["_Database"]:
        registry = "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry"
        java_class(self.spark, registry).register(self._properties["driver"])
        properties = java_class(self.spark, "java.util.Properties")()
        for key, value in self._properties.items():
            properties.setProperty(key, value)
        manager = java_class(self.spark, "java.sql.DriverManager")
        with closing(manager.getConnection(self.url, properties)) as connection:
            yield _Database(connection)


class _Database:
    """A JDBC connection for running SQL inside the database. It transfers no event data."""

    def __init__(self, connection):
        connection.setAutoCommit(False)
        self._connection = connection

    def transact(self, *statements: str) -> None:
        """Run `statements` as one transaction."""
        with self._transaction() as cursor:
            for statement in statements:
                cursor.execute(statement)

    def has_table(self, table: str) -> bool:
        """Return whether `table` is readable. Errors other than absence surface on creation."""
        try:
            self.transact(f"SELECT 1 FROM {table} WHERE 1 = 0")
        except Py4JJavaError:
            return False
        return True

    def has_repeats(self, table: str) -> bool:
        """Return whether `table` contains duplicate event ids."""
        return (
            self.number(f"SELECT COUNT(*) - COUNT(DISTINCT {_QUOTED_KEY}) FROM {table}")
            > 0
        )

    def number(self, query: str) -> int:
        """Run a scalar `query` and return its integer result."""
        with self._transaction() as cursor:
            result = cursor.executeQuery(query)
            result.next()
            return result.getLong(1)

    @contextmanager
    def _transaction(self):
        try:
            with closing(self._connection.createStatement()) as cursor:
                yield cursor
            self._connection.commit()
        except BaseException:
            self._connection.rollback()
            raise


def get_configured_table(spark: SparkSession) -> JdbcEventTable:
    """Return the table configured by the session's `spark.eventquay.jdbc.*` settings.

    A local session with no URL configured falls back to an empty in-memory database.
    """

    def get_setting(name: str) -> str | None:
        return spark.conf.get(f"{JDBC_CONFIG_PREFIX}.{name}", None)

    credentials = {
        name: value for name in ("user", "password") if (value := get_setting(name))
    }
    url = get_setting("url") or create_in_memory_database(spark)
    return JdbcEventTable(spark, url, get_setting("table") or "events", credentials)


def create_in_memory_database(spark: SparkSession) -> str:
    """Return the URL of a new in-memory Derby database in this JVM, for experiments and tests."""
    if not is_local(spark):
        raise RuntimeError(
            "executors can't reach an in-process database; give a JDBC URL"
        )
    # Derby writes a log file to the working directory unless its log is redirected.
    system_properties = java_class(spark, "java.lang.System").getProperties()
    system_properties.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:events_{uuid4().hex};create=true"


def _time_literal(micros: int) -> str:
    timestamp = datetime(1970, 1, 1) + timedelta(microseconds=micros)
    return f"CAST('{timestamp.isoformat(' ')}' AS TIMESTAMP)"


def _create_table_sql(
    name: str, column_types: Mapping[str, str], *constraints: str
) -> str:
    columns = [f'"{column}" {sql_type}' for column, sql_type in column_types.items()]
    return f"CREATE TABLE {name} ({', '.join([*columns, *constraints])})"


def _create_index_sql(table: str, column: str) -> str:
    return f'CREATE INDEX {table.rpartition(".")[2]}_{column} ON {table} ("{column}")'
