"""Export stored features or signals to a database for downstream consumers.

Spark's JDBC writer only inserts, and each task commits independently. An upsert therefore loads a
staging table in parallel, then merges it into the target with a single statement. This makes the
upsert atomic and idempotent.
"""

import uuid
from collections.abc import Mapping, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerloom.errors import InvalidKeyError
from tickerloom.schemas import require_columns
from tickerloom.sinks.stores import NewsFeatureStore, SignalStore
from tickerloom.workspace import materialized_for_now


@dataclass(frozen=True)
class DatabaseTable:
    """A target table with a primary ``key``. ``set_once`` columns are inserted but never updated.

    ``widths`` maps each string column to its ``VARCHAR`` length.
    """

    name: str
    schema: str
    key: Sequence[str]
    set_once: Sequence[str] = ()
    widths: Mapping[str, int] = field(default_factory=dict)


NEWS_FEATURES_TABLE = DatabaseTable(
    "news_daily_features",
    NewsFeatureStore.schema,
    ("ticker", "date"),
    widths={"ticker": 16},
)
SIGNALS_TABLE = DatabaseTable(
    "signals",
    SignalStore.schema,
    ("date", "ticker", "strategy"),
    set_once=("created_at",),
    widths={"ticker": 16, "strategy": 32},
)


def export(
    rows: DataFrame,
    url: str,
    table: str,
    options: Mapping[str, str] | None = None,
    connections: int = 8,
    append: bool = False,
) -> None:
    """Insert ``rows`` using at most ``connections`` connections, into a new table by default."""
    jdbc_options = {
        "batchsize": "10000",
        **(options or {}),
        "url": url,
        "dbtable": table,
    }
    writer = (
        rows.write.format("jdbc")
        .options(**jdbc_options)
        .option("numPartitions", connections)
    )
    writer.mode("append" if append else "errorifexists").save()


def upsert(
    rows: DataFrame,
    url: str,
    table: DatabaseTable,
    options: Mapping[str, str] | None = None,
    connections: int = 8,
) -> None:
    """Insert new rows and update changed ones, creating the table if it does not exist.

    Null and duplicate keys are rejected before anything is written. Databases ignore trailing
    spaces when comparing strings, so keys that differ only in trailing spaces count as duplicates.
    """
    schema = StructType.fromDDL(table.schema)
    require_columns(rows, schema.names, f"rows for {table.name}")
    typed_df = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema])
    with ExitStack() as stack:
        batch = stack.enter_context(materialized_for_now(typed_df))
        n_rows = _validate_keys_and_count(batch, table)
        session = stack.enter_context(
            closing(_JdbcSession(rows.sparkSession, url, table, options))
        )

        def create_staging_table() -> str:
            name = f"{table.name}_stage_{uuid.uuid4().hex[:12]}"
            session.create(name)
            stack.callback(session.run, f"DROP TABLE {name}")
            return name

        staging_table = create_staging_table()
        export(batch, url, staging_table, options, connections, append=True)
        if session.count(staging_table) > n_rows:
            # Deduplicate: a task retried after committing has inserted its rows twice.
            raw_table, staging_table = staging_table, create_staging_table()
            session.run(
                f"INSERT INTO {staging_table} SELECT DISTINCT * FROM {raw_table}"
            )
        if not session.has_table():
            session.create(table.name, table.key)
        session.run(build_merge_statement(url, table, staging_table))


def build_merge_statement(url: str, table: DatabaseTable, staging_table: str) -> str:
    """Build a standard ``MERGE``, or ``INSERT ... ON DUPLICATE KEY UPDATE`` for MySQL/MariaDB."""
    all_cols = StructType.fromDDL(table.schema).names
    update_cols = [
        name for name in all_cols if name not in (*table.key, *table.set_once)
    ]

    def render(template: str, columns: Sequence[str], separator: str = ", ") -> str:
        return separator.join(
            template.format(_quote_identifier(url, name)) for name in columns
        )

    if _is_mysql(url):
        return (
            f"INSERT INTO {table.name} ({render('{}', all_cols)})"
            f" SELECT {render('s.{}', all_cols)} FROM {staging_table} s ON DUPLICATE KEY UPDATE"
            f" {render(table.name + '.{0} = s.{0}', update_cols or table.key)}"
        )
    change_predicate = "t.{0} <> s.{0} OR t.{0} IS NULL AND s.{0} IS NOT NULL"
    change_predicate += " OR t.{0} IS NOT NULL AND s.{0} IS NULL"
    update_clause = (
        f" WHEN MATCHED AND ({render(change_predicate, update_cols, ' OR ')})"
        f" THEN UPDATE SET {render('{0} = s.{0}', update_cols)}"
    )
    return (
        f"MERGE INTO {table.name} t USING {staging_table} s"
        f" ON {render('t.{0} = s.{0}', table.key, ' AND ')}{update_clause if update_cols else ''}"
        f" WHEN NOT MATCHED THEN INSERT ({render('{}', all_cols)}) VALUES ({render('s.{}', all_cols)})"
    )


def _is_mysql(url: str) -> bool:
    return url.startswith(("jdbc:mysql", "jdbc:mariadb"))


def _quote_identifier(url: str, name: str) -> str:
    return f"`{name}`" if _is_mysql(url) else f'"{name}"'


def _validate_keys_and_count(batch: DataFrame, table: DatabaseTable) -> int:
    key_cols = [
        F.rtrim(name).alias(name) if name in table.widths else name
        for name in table.key
    ]
    n_rows = batch.count()
    if batch.select(*key_cols).dropna().distinct().count() < n_rows:
        raise InvalidKeyError(
            f"rows for {table.name} have a null or repeated key {list(table.key)}"
        )
    return n_rows


class _JdbcSession:
    """A single connection using Spark's JDBC options, for statements Spark cannot issue itself."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: DatabaseTable,
        options: Mapping[str, str] | None,
    ):
        jvm_sql = spark._jvm.org.apache.spark.sql
        self._url = url
        jdbc_options = {**(options or {}), "url": url, "dbtable": table.name}
        if column_types := [
            f"{name} VARCHAR({width})" for name, width in table.widths.items()
        ]:
            jdbc_options["createTableColumnTypes"] = ", ".join(column_types)
        scala_map = spark._jvm.PythonUtils.toScalaMap(
            {k: str(v) for k, v in jdbc_options.items()}
        )
        self._options = jvm_sql.execution.datasources.jdbc.JdbcOptionsInWrite(scala_map)
        self._helpers = jvm_sql.execution.datasources.jdbc.JdbcUtils
        dialect = jvm_sql.jdbc.JdbcDialects.get(url)
        self._columns = self._helpers.schemaString(
            dialect,
            jvm_sql.types.StructType.fromDDL(table.schema),
            False,
            self._options.createTableColumnTypes(),
        )
        self._connection = dialect.createConnectionFactory(self._options).apply(-1)

    def has_table(self) -> bool:
        return self._helpers.tableExists(self._connection, self._options)

    def create(self, name: str, key: Sequence[str] = ()) -> None:
        pk_clause = f", PRIMARY KEY ({', '.join(_quote_identifier(self._url, col) for col in key)})"
        self.run(f"CREATE TABLE {name} ({self._columns}{pk_clause if key else ''})")

    def count(self, name: str) -> int:
        with closing(self._connection.createStatement()) as statement:
            result = statement.executeQuery(f"SELECT COUNT(*) FROM {name}")
            result.next()
            return result.getLong(1)

    def run(self, sql: str) -> None:
        with closing(self._connection.createStatement()) as statement:
            statement.executeUpdate(sql)

    def close(self) -> None:
        self._connection.close()
