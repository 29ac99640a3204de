"""Read and write SQL database tables over JDBC."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from kithnet.sources.scratch import is_local

URL_SETTING = "spark.kithnet.jdbcUrl"


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its connection properties and the maximum number of concurrent connections."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the session's configured database, defaulting to in-memory Derby in local mode."""
        if url := spark.conf.get(URL_SETTING, None):
            return cls(url)
        if not is_local(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        system = spark.sparkContext._jvm.java.lang.System
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls("jdbc:derby:memory:kithnet;create=true")

    def options(self, table: str) -> dict[str, str]:
        return {
            "batchsize": "10000",
            "fetchsize": "10000",
            **self.properties,
            "url": self.url,
            "dbtable": table,
        }

    @contextmanager
    def connect(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Yield a JDBC connection in autocommit mode and close it on exit."""
        java = spark.sparkContext._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


def _append(df: DataFrame, database: Database, table: str) -> None:
    options = database.options(table)
    df.write.format("jdbc").options(
        **options, numPartitions=database.max_connections
    ).save(mode="append")


def _catalog_name(connection: JavaObject, table: str) -> tuple[str | None, str]:
    stores_upper_case = connection.getMetaData().storesUpperCaseIdentifiers()
    schema, _, name = (
        table.upper() if stores_upper_case else table.lower()
    ).rpartition(".")
    return schema or None, name


def _has_unique_index(connection: JavaObject, table: str) -> bool:
    return (
        connection.getMetaData()
        .getIndexInfo(None, *_catalog_name(connection, table), True, True)
        .next()
    )


def has_table(spark: SparkSession, database: Database, table: str) -> bool:
    with database.connect(spark) as connection:
        schema, name = _catalog_name(connection, table)
        # getTables treats the name as a LIKE pattern, where "_" matches any character, so check for an exact match.
        matches = connection.getMetaData().getTables(None, schema, name, None)
        return any(
            matches.getString("TABLE_NAME") == name for _ in iter(matches.next, False)
        )


def _format_columns(
    template: str, columns: Sequence[str], separator: str = ", "
) -> str:
    return separator.join(template.format(f'"{name}"') for name in columns)


def _merge_statement(
    table: str,
    staging_table: str,
    columns: Sequence[str],
    keys: Sequence[str],
    insert_only: Sequence[str],
) -> str:
    update_columns = [name for name in columns if name not in (*keys, *insert_only)]
    clauses = [
        f"MERGE INTO {table} t USING {staging_table} s ON {_format_columns('t.{0} = s.{0}', keys, ' AND ')}",
        (
            f"WHEN MATCHED THEN UPDATE SET {_format_columns('{0} = s.{0}', update_columns)}"
            if update_columns
            else ""
        ),
        f"WHEN NOT MATCHED THEN INSERT ({_format_columns('{0}', columns)}) VALUES ({_format_columns('s.{0}', columns)})",
    ]
    return " ".join(clauses)


def write_jdbc(
    df: DataFrame,
    database: Database,
    table: str,
    keys: Sequence[str] = (),
    insert_only: Sequence[str] = (),
) -> None:
    """Append rows to a table, or upsert them if `keys` is given. Create the table if it doesn't exist.

    Rows are written to a staging table in parallel, then applied atomically in a single statement. Columns in
    `insert_only` are set on insert and never updated.
    """
    staging_table = f"{table}_{uuid4().hex[:12]}"
    _append(df.limit(0), database, table)
    _append(df.limit(0), database, staging_table)
    with database.connect(df.sparkSession) as connection:
        statement = connection.createStatement()
        try:
            _append(df, database, staging_table)
            if not keys:
                column_list = _format_columns("{0}", df.columns)
                statement.execute(
                    f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging_table}"
                )
                return
            if not _has_unique_index(connection, table):
                statement.execute(
                    f"CREATE UNIQUE INDEX key_{uuid4().hex} ON {table} ({_format_columns('{0}', keys)})"
                )
            statement.execute(
                _merge_statement(table, staging_table, df.columns, keys, insert_only)
            )
        finally:
            statement.execute(f"DROP TABLE {staging_table}")


def key_range(
    spark: SparkSession, database: Database, table: str, key: str
) -> tuple[int | None, int | None]:
    """Return the minimum and maximum of an integer column, or (None, None) if the table is missing or empty."""
    if not has_table(spark, database, table):
        return None, None
    bounds_query = (
        f'(SELECT MIN("{key}") AS lowest, MAX("{key}") AS highest FROM {table}) bounds'
    )
    return tuple(
        spark.read.format("jdbc").load(**database.options(bounds_query)).first()
    )


def read_jdbc(
    spark: SparkSession, database: Database, table: str, partition_column: str
) -> DataFrame:
    """Read a table in parallel, range-partitioned on an integer column."""
    lower_bound, upper_bound = (
        bound or 0 for bound in key_range(spark, database, table, partition_column)
    )
    range_options = {
        "lowerBound": lower_bound,
        "upperBound": upper_bound,
        "numPartitions": database.max_connections,
    }
    return spark.read.format("jdbc").load(
        **database.options(table), partitionColumn=partition_column, **range_options
    )
