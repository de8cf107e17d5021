"""Live warehouse access: system views over JDBC or DB-API, and definitions over DB-API."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from schemaferry.functions.names import build_show_statement
from schemaferry.model import (
    DATABASES_SCHEMA,
    DICTIONARY_SCHEMA,
    OBJECT_KEY,
    KIND_TO_OBJECT_TYPE,
)
from schemaferry.sources.connections import Connector, Credentials
from schemaferry.sources.warehouse import Warehouse

# System views that list the source's databases and objects.
DATABASES_VIEW = "DBC.DatabasesV"
DICTIONARY_VIEW = "DBC.TablesV"

# SQL predicates that partition the data dictionary read across tasks. They are sent to the source
# as raw SQL, because Spark does not push down filters on padded CHAR columns.
EXTRACTABLE_KINDS = tuple(f"tablekind = '{kind}'" for kind in KIND_TO_OBJECT_TYPE)
ALL_KINDS = (*EXTRACTABLE_KINDS, f"NOT ({' OR '.join(EXTRACTABLE_KINDS)})")

_FETCH_SIZE = 10_000


@dataclass(frozen=True)
class LiveDefinitions:
    """Fetches each definition from the source with a SHOW statement."""

    connector: Connector

    def answer(self, objects_df: DataFrame, few: bool = False) -> DataFrame:
        return self.connector.execute_each(
            objects_df, build_show_statement(*map(F.col, OBJECT_KEY))
        )


@dataclass(frozen=True)
class JdbcListings:
    """Reads system views with Spark's JDBC source. The driver JAR must be on the classpath.

    ``properties`` are JDBC connection properties, such as the logon mechanism. Credentials are
    also passed as properties, so they never appear in the URL.
    """

    url: str
    credentials: Credentials
    properties: Mapping[str, str] = field(default_factory=dict)

    def read(
        self,
        spark: SparkSession,
        view: str,
        schema: StructType,
        predicates: Sequence[str],
    ) -> DataFrame:
        """Read ``view`` with one partition per SQL predicate."""
        properties = {
            "fetchsize": str(_FETCH_SIZE),
            **self.properties,
            "user": self.credentials.user,
            "password": self.credentials.password,
        }
        df = spark.read.jdbc(
            self.url, view, predicates=predicates, properties=properties
        )
        return df.select([F.col(c.name).cast(c.dataType).alias(c.name) for c in schema])


@dataclass(frozen=True)
class CursorListings:
    """Reads system views through the DB-API client, for clusters without the JDBC driver.

    Timezone-naive timestamps returned by the client are interpreted as UTC.
    """

    connector: Connector

    def read(
        self,
        spark: SparkSession,
        view: str,
        schema: StructType,
        predicates: Sequence[str],
    ) -> DataFrame:
        """Read ``view`` with one query per SQL predicate, fetching the results in batches."""
        connector = self.connector
        fetch_size = _FETCH_SIZE
        arrow_schema = to_arrow_schema(schema)
        columns = ", ".join(schema.fieldNames())
        queries = [
            f"SELECT {columns} FROM {view} WHERE {predicate}"
            for predicate in predicates
        ]

        def execute_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for query_id in (
                n for batch in batches for n in batch.column("id").to_pylist()
            ):
                with connector.cursor() as cursor:
                    cursor.execute(queries[query_id])
                    while rows := cursor.fetchmany(fetch_size):
                        yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

        # Spark estimates the output size from the input query IDs. Use an RDD, whose size is unknown;
        # with ``spark.range``, even the largest result would be broadcast.
        num_partitions = min(len(predicates), connector.max_sessions) or 1
        query_ids_rdd = spark.sparkContext.parallelize(
            [(n,) for n in range(len(predicates))], num_partitions
        )
        return spark.createDataFrame(query_ids_rdd, "id long").mapInArrow(
            execute_queries, schema
        )


def create_live_warehouse(
    spark: SparkSession,
    connector: Connector,
    view_reader: JdbcListings | CursorListings | None = None,
    predicates: Sequence[str] = EXTRACTABLE_KINDS,
    databases_view: str = DATABASES_VIEW,
    dictionary_view: str = DICTIONARY_VIEW,
) -> Warehouse:
    """Create a ``Warehouse`` backed by ``connector``.

    A pass reads each view once, regardless of the number of databases and wildcards. ``predicates``
    partition the dictionary read; for a very large dictionary, use finer ones such as name ranges.
    """
    view_reader = view_reader or CursorListings(connector)
    return Warehouse(
        databases=view_reader.read(spark, databases_view, DATABASES_SCHEMA, ["1 = 1"]),
        dictionary=view_reader.read(
            spark, dictionary_view, DICTIONARY_SCHEMA, predicates
        ),
        definitions=LiveDefinitions(connector),
    )
