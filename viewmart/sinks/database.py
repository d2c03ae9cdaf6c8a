"""JDBC-backed warehouse in an SQL database.

Executors write each batch to a staging table in parallel. One statement then loads it into the
target table, in a transaction that also records the batch in `loaded_batches`. The statements
support PostgreSQL 10 or later and Apache Derby, and are safe for concurrent writers.

Missing tables are created. Dimensions get a `key_digest` column as their upsert key, because
databases limit the length of indexed text and some ignore trailing spaces or case. Other tables get
a `row_no` column for partitioned reads. Existing tables are used as is, except that a column is
added for each new field, with nested fields stored as JSON text. Dimension dates are transferred as
strings, because the JDBC calendar skips ten days in October 1582.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from itertools import pairwise
from typing import NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    spark_partition_id,
    to_json,
    when,
)

from viewmart.files import HadoopDirectory
from viewmart.operators.events import drop_null_keys
from viewmart.operators.ranking import dedup_by_key
from viewmart.schemas import (
    DIMENSION_FIELDS,
    DIMENSION_KEYS,
    FACT_FIELDS,
    FACT_TABLE,
    LINEAGE_FIELDS,
    Fields,
    to_ddl,
)
from viewmart.sinks.versions import BatchId
from viewmart.sinks.warehouse import Warehouse, load_order
from viewmart.workspace import new_output_path, get_conf_by_prefix, run_concurrently

ROW_NO = "row_no"
KEY_DIGEST = "key_digest"
BATCH_LOG = "loaded_batches"

_JDBC_CONF_PREFIX = "spark.viewmart.jdbc."
_STAGED_PART = "staged_part"
_MAX_ATTEMPTS = 3
_DATE_TEXT_TYPE = "VARCHAR(10)"
# SQLSTATE class reported when a transaction is rolled back on a conflict, such as a deadlock.
_ROLLBACK_SQLSTATE_CLASS = "40"
_DEFAULT_PROPERTIES = {"numPartitions": "8", "batchsize": "10000", "fetchsize": "10000"}
_TABLE_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")


class Dialect(NamedTuple):
    """Database-specific type mappings, NUL character support and upsert syntax."""

    types: Mapping[str, str]
    dimension_date: str
    stores_nul: bool
    has_on_conflict: bool

    def type_of(self, dtype: str) -> str:
        """Return the SQL type for a Spark data type."""
        return self.types.get(dtype, dtype.upper())

    def storable(self, df: DataFrame) -> DataFrame:
        """Replace NUL characters with U+FFFD if the database would otherwise reject the batch."""
        string_cols = (
            []
            if self.stores_nul
            else [name for name, dtype in df.dtypes if dtype == "string"]
        )
        nul, replacement = lit("\0"), lit("\ufffd")
        return df.withColumns(
            {name: replace(name, nul, replacement) for name in string_cols}
        )


DERBY = Dialect(
    {"string": "CLOB"}, _DATE_TEXT_TYPE, stores_nul=True, has_on_conflict=False
)
POSTGRESQL = Dialect(
    {"string": "TEXT", "timestamp": "TIMESTAMPTZ", "double": "FLOAT8"},
    dimension_date="DATE",
    stores_nul=False,
    has_on_conflict=True,
)


class Database:
    """Executes SQL that Spark's JDBC source cannot. Does not transfer table data."""

    def __init__(self, spark: SparkSession, url: str, properties: Mapping[str, str]):
        # Spark's connection factory finds JDBC jars that were added with --jars or --packages.
        jvm = spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {**properties, "url": url, "dbtable": BATCH_LOG}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
        self._factory = dialect.createConnectionFactory(options)

    def execute(self, *statements: str) -> None:
        """Run the statements in one transaction, which is rolled back if any fails.

        Retries if the database aborts the transaction because of a conflict with another writer.
        """
        for attempts_left in reversed(range(_MAX_ATTEMPTS)):
            try:
                with self._connection() as connection:
                    with closing(connection.createStatement()) as stmt:
                        for sql in statements:
                            stmt.executeUpdate(sql)
                    return connection.commit()
            except Py4JJavaError as error:
                cause = error.java_exception
                sql_state = cause.getSQLState() if "getSQLState" in dir(cause) else None
                if not (
                    attempts_left
                    and (sql_state or "").startswith(_ROLLBACK_SQLSTATE_CLASS)
                ):
                    raise

    def numbers(self, query: str) -> list[int]:
        """Run a single-row query and return its values as integers, with 0 for null."""
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as stmt:
            result = stmt.executeQuery(query)
            result.next()
            return [
                result.getLong(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]

    def columns(self, table: str) -> list[str]:
        """Return the column names of a table in the current schema, or [] if it does not exist."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            identifier = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            column_names = []
            with closing(
                metadata.getColumns(None, connection.getSchema(), identifier, "%")
            ) as result:
                while result.next():
                    if result.getString("TABLE_NAME") == identifier:
                        column_names.append(result.getString("COLUMN_NAME"))
            return column_names

    @contextmanager
    def _connection(self):
        with closing(self._factory.apply(-1)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            finally:
                if not connection.isClosed():
                    connection.rollback()


class DatabaseWarehouse(Warehouse):
    """A warehouse that stores all its tables in the database at `url`.

    `properties` are Spark JDBC options, such as `user`, `password` and `numPartitions`, the
    maximum number of tasks that read or write one table concurrently.
    """

    def __init__(
        self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self.url = url
        self._properties = {**_DEFAULT_PROPERTIES, **(properties or {})}
        self._connections = int(self._properties.pop("numPartitions"))
        self._dialect = DERBY if url.startswith("jdbc:derby:") else POSTGRESQL
        self._columns: dict[str, list[str]] = {}
        self.database = Database(spark, url, self._properties)
        self._create_missing_tables()

    def load(
        self, tables: Mapping[str, DataFrame], batch: BatchId | None = None
    ) -> None:
        """Stage all tables concurrently, then commit them sequentially, dimensions first."""
        pending = [
            name for name in load_order(tables) if not self._has_loaded(name, batch)
        ]
        prepared_dfs = {name: self._shaped(name, tables[name]) for name in pending}
        with ExitStack() as stack:
            staging_tables = {
                name: stack.enter_context(self._staging(name, prepared_dfs[name]))
                for name in pending
            }
            run_concurrently(
                self._spark,
                lambda name: self._stage(staging_tables[name], prepared_dfs[name]),
                pending,
            )
            for name in pending:
                statements = self._moving(
                    name, staging_tables[name], prepared_dfs[name].columns
                )
                self.database.execute(*statements, *_batch_log_statements(name, batch))

    def upsert(self, name: str, df: DataFrame, batch: BatchId | None = None) -> None:
        self.load({name: df.select(*DIMENSION_FIELDS[name])}, batch)

    def append(self, name: str, df: DataFrame, batch: BatchId | None = None) -> None:
        self.load({name: df}, batch)

    def last_batch(self, name: str, writer: str) -> int | None:
        batch_count, max_batch_no = self.database.numbers(
            f"SELECT COUNT(*), MAX(batch_no) FROM {BATCH_LOG}"
            f" WHERE table_name = {_quote_literal(name)} AND writer = {_quote_literal(writer)}"
        )
        return max_batch_no if batch_count else None

    def read(self, name: str, partition_column: str = ROW_NO) -> DataFrame:
        """Read a table in parallel, range-partitioned by the key digest or `partition_column`.

        `partition_column` must be an integer column. Set it for large, externally created tables.
        """
        columns = self.database.columns(_validate_table_name(name))
        partition_options = {}
        if KEY_DIGEST in columns:
            partition_options = {
                "predicates": _digest_range_predicates(self._connections)
            }
        elif partition_column in columns:
            min_value, max_value = self.database.numbers(
                f"SELECT MIN({_quote_identifier(partition_column)}), MAX({_quote_identifier(partition_column)}) FROM {name}"
            )
            partition_options = {
                "column": partition_column,
                "lowerBound": min_value,
                "upperBound": max_value + 1,
                "numPartitions": self._connections,
            }
        date_casts = {
            column: col(column).cast("date") for column in _date_columns(name)
        }
        reader = self._spark.read.option(
            "customSchema", to_ddl(dict.fromkeys(date_casts, "string"))
        )
        df = reader.jdbc(
            self.url, name, properties=self._properties, **partition_options
        )
        return df.withColumns(date_casts).drop(ROW_NO, KEY_DIGEST)

    def _create_missing_tables(self) -> None:
        for name, fields in DIMENSION_FIELDS.items():
            self._ensure_table(name, fields)
        self._ensure_table(FACT_TABLE, {**FACT_FIELDS, **LINEAGE_FIELDS})
        if not self.database.columns(BATCH_LOG):
            self.database.execute(
                f"CREATE TABLE {BATCH_LOG} (table_name VARCHAR(128) NOT NULL,"
                " writer VARCHAR(1024) NOT NULL, batch_no BIGINT NOT NULL,"
                " PRIMARY KEY (table_name, writer, batch_no))"
            )

    def _ensure_table(self, name: str, fields: Fields) -> None:
        if name in self._columns:
            return
        if not self.database.columns(_validate_table_name(name)):
            self.database.execute(create_statement(name, fields, self._dialect))
        self._columns[name] = self.database.columns(name)

    def _add_missing_columns(self, name: str, fields: Fields) -> None:
        for column, dtype in fields.items():
            if column not in self._columns[name]:
                column_def = (
                    f"{_quote_identifier(column)} {self._dialect.type_of(dtype)}"
                )
                self.database.execute(f"ALTER TABLE {name} ADD COLUMN {column_def}")
                self._columns[name].append(column)

    def _has_loaded(self, name: str, batch: BatchId | None) -> bool:
        last_batch_no = batch and self.last_batch(name, batch.writer)
        return last_batch_no is not None and last_batch_no >= batch.number

    def _shaped(self, name: str, df: DataFrame) -> DataFrame:
        """Align `df` with the target schema. Dimensions are also deduplicated by key."""
        if name not in DIMENSION_KEYS:
            nested_cols = [column for column, dtype in df.dtypes if dtype.endswith(">")]
            df = df.withColumns({column: to_json(column) for column in nested_cols})
            self._ensure_table(name, dict(df.dtypes))
            df = df.drop(*(LINEAGE_FIELDS.keys() - self._columns[name]))
            self._add_missing_columns(name, dict(df.dtypes))
            return self._dialect.storable(df)
        keys = DIMENSION_KEYS[name]
        attribute_cols = _attribute_columns(name)
        valid_df = self._dialect.storable(
            drop_null_keys(df, keys).select(*keys, *attribute_cols)
        )
        df = dedup_by_key(valid_df, keys, [desc(column) for column in attribute_cols])
        if KEY_DIGEST in self._columns[name]:
            df = df.withColumn(KEY_DIGEST, sha2(concat_ws("|", *keys), 256))
        return df.withColumns(
            {column: col(column).cast("string") for column in _date_columns(name)}
        )

    def _moving(
        self, name: str, staging_table: str, columns: Sequence[str]
    ) -> list[str]:
        """Build the statements that insert or upsert the staged rows into the target table."""
        if name not in DIMENSION_KEYS:
            return [insert_statement(name, staging_table, columns)]
        keys = [KEY_DIGEST] if KEY_DIGEST in columns else DIMENSION_KEYS[name]
        if self._dialect.has_on_conflict:
            return [
                on_conflict_statement(
                    name, staging_table, columns, keys, _attribute_columns(name)
                )
            ]
        # Without the lock, two merges could both find a key missing and both insert it.
        lock = f"LOCK TABLE {name} IN EXCLUSIVE MODE"
        return [
            lock,
            *merge_statements(
                name, staging_table, columns, keys, _attribute_columns(name)
            ),
        ]

    @contextmanager
    def _staging(self, name: str, df: DataFrame) -> Iterator[str]:
        """Create an empty staging table for `df`, yield its name and drop it on exit."""
        staging_table = f"staging_{uuid4().hex}"
        date_exprs = {
            column: f"CAST(NULL AS {_DATE_TEXT_TYPE}) AS {_quote_identifier(column)}"
            for column in _date_columns(name)
        }
        select_exprs = (
            date_exprs.get(column, _quote_identifier(column)) for column in df.columns
        )
        self.database.execute(
            f"CREATE TABLE {staging_table} AS SELECT {', '.join(select_exprs)},"
            f" CAST(NULL AS INT) AS {_quote_identifier(_STAGED_PART)} FROM {name} WITH NO DATA"
        )
        try:
            yield staging_table
        finally:
            self.database.execute(f"DROP TABLE {staging_table}")

    def _stage(self, staging_table: str, df: DataFrame) -> None:
        """Write `df` to a staging table exactly once.

        If an executor is lost after committing a partition, Spark writes it again. The first row of
        each partition is tagged with the partition ID to detect such duplicates, in which case the
        staging table is cleared and the write is retried.
        """
        is_first_row = monotonically_increasing_id() % (1 << 33) == 0
        partition_id = when(is_first_row, spark_partition_id())
        marker_col = _quote_identifier(_STAGED_PART)
        tagged_df = df.repartition(self._connections).withColumn(
            _STAGED_PART, partition_id
        )
        for _ in range(_MAX_ATTEMPTS):
            self._fill(staging_table, tagged_df)
            marker_count, distinct_count = self.database.numbers(
                f"SELECT COUNT(*), COUNT(DISTINCT {marker_col}) FROM {staging_table} WHERE {marker_col} >= 0"
            )
            if marker_count == distinct_count:
                return
            self.database.execute(f"DELETE FROM {staging_table}")
        raise RuntimeError(
            f"Tasks kept being repeated while {staging_table} was filled."
        )

    def _fill(self, staging_table: str, df: DataFrame) -> None:
        df.write.jdbc(
            self.url, staging_table, mode="append", properties=self._properties
        )


def create_embedded_warehouse(spark: SparkSession) -> DatabaseWarehouse:
    """Create an empty warehouse in an embedded Derby database, for experiments and tests.

    The database is only visible to this process, so the session must run in local mode.
    """
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Name a database that all executors can reach in {_JDBC_CONF_PREFIX}url."
        )
    # Without this, Derby writes a log file to the working directory. Errors are raised anyway.
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", null_stream_method
    )
    scheme, _, db_path = HadoopDirectory(
        spark, new_output_path(spark, "database")
    ).path.partition(":")
    subprotocol = "directory" if scheme == "file" else "memory"
    return DatabaseWarehouse(spark, f"jdbc:derby:{subprotocol}:{db_path};create=true")


def get_session_warehouse(spark: SparkSession) -> DatabaseWarehouse:
    """Return the warehouse configured by `spark.viewmart.jdbc.*`, or create an embedded one."""
    properties = get_conf_by_prefix(spark, _JDBC_CONF_PREFIX)
    if "url" not in properties:
        return create_embedded_warehouse(spark)
    return DatabaseWarehouse(spark, properties.pop("url"), properties)


def create_statement(name: str, fields: Fields, dialect: Dialect) -> str:
    """Build the CREATE TABLE statement for a warehouse table."""
    sql_types = {column: dialect.type_of(dtype) for column, dtype in fields.items()}
    sql_types |= dict.fromkeys(_date_columns(name), dialect.dimension_date)
    column_defs = [
        f"{_quote_identifier(column)} {sql_type}"
        for column, sql_type in sql_types.items()
    ]
    if name in DIMENSION_KEYS:
        column_defs.append(f"{_quote_identifier(KEY_DIGEST)} VARCHAR(64) PRIMARY KEY")
    else:
        column_defs.append(
            f"{_quote_identifier(ROW_NO)} BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY"
        )
    return f"CREATE TABLE {name} ({', '.join(column_defs)})"


def merge_statements(
    name: str,
    staging_table: str,
    columns: Sequence[str],
    keys: Sequence[str],
    update_cols: Sequence[str],
) -> list[str]:
    """Build standard SQL statements that upsert the staged rows by `keys`.

    New keys use a separate INSERT, because Derby's MERGE checks constraints on its last row only.
    """
    join_condition = " AND ".join(
        f"t.{_quote_identifier(key)} = s.{_quote_identifier(key)}" for key in keys
    )
    set_clause = ", ".join(
        f"{_quote_identifier(column)} = s.{_quote_identifier(column)}"
        for column in update_cols
    )
    is_new = f"NOT EXISTS (SELECT 1 FROM {name} t WHERE {join_condition})"
    return [
        f"MERGE INTO {name} t USING {staging_table} s ON {join_condition}"
        f" WHEN MATCHED THEN UPDATE SET {set_clause}",
        f"{insert_statement(name, staging_table, columns)} s WHERE {is_new}",
    ]


def on_conflict_statement(
    name: str,
    staging_table: str,
    columns: Sequence[str],
    keys: Sequence[str],
    update_cols: Sequence[str],
) -> str:
    """Build a PostgreSQL upsert. Rows are ordered by key to prevent deadlocks between writers."""
    date_cols = _date_columns(name)
    select_exprs = (
        (
            f"CAST({_quote_identifier(c)} AS DATE)"
            if c in date_cols
            else _quote_identifier(c)
        )
        for c in columns
    )
    set_clause = ", ".join(
        f"{_quote_identifier(column)} = EXCLUDED.{_quote_identifier(column)}"
        for column in update_cols
    )
    return (
        f"INSERT INTO {name} ({_format_column_list(columns)})"
        f" SELECT {', '.join(select_exprs)} FROM {staging_table} s ORDER BY {_format_column_list(keys, 's.')}"
        f" ON CONFLICT ({_format_column_list(keys)}) DO UPDATE SET {set_clause}"
    )


def insert_statement(name: str, staging_table: str, columns: Sequence[str]) -> str:
    """Build the INSERT statement that appends the staged rows."""
    return f"INSERT INTO {name} ({_format_column_list(columns)}) SELECT {_format_column_list(columns)} FROM {staging_table}"


def _attribute_columns(name: str) -> list[str]:
    return [
        column
        for column in DIMENSION_FIELDS[name]
        if column not in DIMENSION_KEYS[name]
    ]


def _date_columns(name: str) -> list[str]:
    return [
        column
        for column, dtype in DIMENSION_FIELDS.get(name, {}).items()
        if dtype == "date"
    ]


def _digest_range_predicates(num_partitions: int) -> list[str]:
    bounds = [
        "0",
        *(f"{0x10000 * i // num_partitions:04x}" for i in range(1, num_partitions)),
        "g",
    ]
    digest = _quote_identifier(KEY_DIGEST)
    return [
        f"{digest} >= '{lower}' AND {digest} < '{upper}'"
        for lower, upper in pairwise(bounds)
    ]


def _batch_log_statements(name: str, batch: BatchId | None) -> list[str]:
    if batch is None:
        return []
    values = f"{_quote_literal(name)}, {_quote_literal(batch.writer)}, {batch.number:d}"
    return [f"INSERT INTO {BATCH_LOG} VALUES ({values})"]


def _validate_table_name(table: str) -> str:
    if not _TABLE_NAME_PATTERN.fullmatch(table):
        raise ValueError(
            f"Table names consist of lower-case letters, digits and _, not {table!r}."
        )
    return table


def _quote_identifier(column: str) -> str:
    return '"' + column.replace('"', '""') + '"'


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _format_column_list(columns: Iterable[str], prefix: str = "") -> str:
    return ", ".join(prefix + _quote_identifier(column) for column in columns)
