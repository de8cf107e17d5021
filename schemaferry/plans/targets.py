"""The target catalog that converted objects are deployed to."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemaferry.operators.deployment import HELD_UP, Release
from schemaferry.operators.skew import join_skewed
from schemaferry.sources.connections import Connector
from schemaferry.workspace import materialize, materialize_counting


@dataclass(frozen=True)
class ConnectedTarget:
    """A SQL endpoint. Its connections must use autocommit and default to ``catalog``.

    Objects are deployed in waves. An object is skipped if any of its dependencies failed.
    """

    catalog: str
    connector: Connector

    def create(self, release: Release) -> Iterator[DataFrame]:
        """Create the planned objects and yield results per wave, with ``error_message`` on failure."""
        self._create_databases(release.planned.select("target_db").distinct())
        blocked = release.links.select("node").limit(0)
        for wave in range(
            release.planned.agg(F.zeroifnull(F.max("wave") + 1)).first()[0]
        ):
            outcomes, counts = materialize_counting(
                self._create_unless(
                    blocked, release.planned.where(F.col("wave") == wave)
                ),
                failures=F.col("error_message").isNotNull(),
            )
            yield outcomes
            if counts["failures"]:
                failed_nodes = outcomes.where("error_message IS NOT NULL").selectExpr(
                    "node AS via"
                )
                dependents = join_skewed(
                    release.links, failed_nodes, ["via"], "left_semi"
                )
                blocked = materialize(
                    blocked.unionByName(dependents.select("node")).distinct()
                )

    def _create_databases(self, target_dbs: DataFrame) -> None:
        # A failure to create a database surfaces later as errors on its objects.
        statement = F.format_string("CREATE SCHEMA IF NOT EXISTS `%s`", "target_db")
        responses = self.connector.execute_each(target_dbs, statement)
        responses.write.format("noop").mode("append").save()

    def _create_unless(self, blocked: DataFrame, objects: DataFrame) -> DataFrame:
        skipped = objects.join(blocked, "node", "left_semi")
        executed = self.connector.execute_each(
            objects.join(blocked, "node", "left_anti"), F.col("ddl_output")
        )
        return skipped.withColumn("error_message", F.lit(HELD_UP)).unionByName(
            executed.withColumn("error_message", F.col("error_text")).select(
                objects.columns
            )
        )
