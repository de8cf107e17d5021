"""Run one SQL statement per row on the executors, using DB-API connections."""

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from importlib import import_module
from itertools import chain
from typing import Any
from urllib.parse import quote, quote_plus

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Pickle by value so that executors need only the database client, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keep output batches small because a single response can be very large.
_STATEMENTS_PER_BATCH = 256


class ConnectionFailure(RuntimeError):
    """Raised when a connection cannot be opened or is lost. Fails the whole run, not one row."""


@dataclass(frozen=True, repr=False)
class Credentials:
    """Database credentials that are masked in ``repr`` and can be redacted from messages."""

    user: str
    password: str

    def __repr__(self) -> str:
        return "Credentials(***)"

    def redact(self, text: str) -> str:
        """Mask the username and password in ``text``, including their URL-encoded forms."""
        secrets = [secret for secret in (self.user, self.password) if secret]
        variants = {
            encode(secret) for secret in secrets for encode in (str, quote, quote_plus)
        }
        for variant in sorted(variants, key=len, reverse=True):
            text = text.replace(variant, "***")
        return text


@dataclass(frozen=True)
class DbApiConnectionFactory:
    """Opens connections by calling ``connect`` on a DB-API module imported on the executors.

    ``arguments`` are passed along with ``user`` and ``password``, and can include the host,
    database, authentication mechanism or any other client option.
    """

    name: str
    arguments: Mapping[str, Any] = field(default_factory=dict)

    def __call__(self, credentials: Credentials) -> Any:
        auth_kwargs = {"user": credentials.user, "password": credentials.password}
        return import_module(self.name).connect(**self.arguments, **auth_kwargs)


@dataclass(frozen=True)
class JdbcBridge:
    """Opens connections through a JDBC driver, for sources without a Python client.

    ``module`` is a DB-API bridge on the executors whose ``connect`` takes the driver class, URL,
    connection properties and JARs. Credentials are passed as properties, never in the URL.
    """

    class_name: str
    url: str
    jars: Sequence[str] = ()
    properties: Mapping[str, str] = field(default_factory=dict)
    module: str = "jaydebeapi"

    def __call__(self, credentials: Credentials) -> Any:
        properties = {
            **self.properties,
            "user": credentials.user,
            "password": credentials.password,
        }
        bridge = import_module(self.module)
        return bridge.connect(self.class_name, self.url, properties, list(self.jars))


def is_broken_connection(error: Exception) -> bool:
    """Return whether ``error`` is a socket error, a timeout or a DB-API ``InterfaceError``."""
    class_names = {cls.__name__ for cls in type(error).__mro__}
    return isinstance(error, OSError) or "InterfaceError" in class_names


@dataclass(frozen=True)
class Connector:
    """Executes statements against a database with bounded concurrency.

    ``connect`` takes the credentials and returns a DB-API 2.0 connection; it is pickled and
    called on the executors. At most ``max_sessions`` connections are open at a time.

    ``is_fatal`` identifies errors that always indicate a lost connection. Others, such as
    ``OperationalError``, can mean either a rejected statement or a disconnect. These trigger the
    lightweight ``probe`` query and are recorded as row-level errors only if that query succeeds.
    """

    connect: Callable[[Credentials], Any]
    credentials: Credentials
    max_sessions: int = 16
    is_fatal: Callable[[Exception], bool] = is_broken_connection
    probe: str = "SELECT 1"

    @contextmanager
    def cursor(self) -> Iterator[Any]:
        """Yield a cursor on a new connection, close both on exit and mask credentials in errors."""
        try:
            with closing(self.connect(self.credentials)) as connection:
                with closing(connection.cursor()) as cursor:
                    yield cursor
        except Exception as error:
            message = self.credentials.redact(f"{type(error).__name__}: {error}")
            raise ConnectionFailure(message) from None

    def execute_each(self, df: DataFrame, statement: Column) -> DataFrame:
        """Run ``statement`` for every row and add ``reply_rows`` and ``error_text``.

        Statements are hash-partitioned across sessions regardless of their target database, and
        each partition runs in sorted order over one connection. Statements should be idempotent,
        because they run again if Spark retries a task after losing an executor.
        """
        response_fields = [
            StructField("reply_rows", ArrayType(StringType())),
            StructField("error_text", StringType()),
        ]
        return (
            df.withColumn("_statement", statement)
            .repartition(self.max_sessions, "_statement")
            .sortWithinPartitions("_statement")
            .mapInArrow(self._run_session, StructType([*df.schema, *response_fields]))
        )

    def _run_session(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        with self.cursor() as cursor:
            for batch in chain([first_batch], batches):
                for offset in range(0, batch.num_rows, _STATEMENTS_PER_BATCH):
                    yield self._run_batch(
                        cursor, batch.slice(offset, _STATEMENTS_PER_BATCH)
                    )

    def _run_batch(self, cursor: Any, batch: pa.RecordBatch) -> pa.RecordBatch:
        statements = batch.column("_statement").to_pylist()
        responses, errors = zip(
            *(self._run_statement(cursor, sql) for sql in statements)
        )
        return (
            batch.drop_columns("_statement")
            .append_column("reply_rows", pa.array(responses, pa.list_(pa.string())))
            .append_column("error_text", pa.array(errors, pa.string()))
        )

    def _run_statement(
        self, cursor: Any, statement: str
    ) -> tuple[list | None, str | None]:
        try:
            cursor.execute(statement)
            rows = cursor.fetchall() if cursor.description else []
        except Exception as error:
            if self.is_fatal(error):
                raise
            cursor.execute(self.probe)
            cursor.fetchall()
            return None, self.credentials.redact(str(error))
        return [row[0] for row in rows], None
