"""The stages after extraction: converting definitions and deploying them to a target."""

from collections.abc import Callable
from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemaferry.functions.times import utc_now
from schemaferry.model import APPLY, HISTORY_COLUMNS, OBJECT_KEY, TRANSPILE
from schemaferry.operators.conversion import convert_definitions
from schemaferry.operators.definitions import get_current_definitions
from schemaferry.operators.deployment import Release, plan_release
from schemaferry.operators.inventory import get_databases_and_users
from schemaferry.operators.progress import get_stage_backlog
from schemaferry.operators.skew import join_skewed
from schemaferry.operators.status import next_pass
from schemaferry.plans.targets import ConnectedTarget
from schemaferry.sources.history_table import HistoryTable, RunMetadata, RunReport
from schemaferry.workspace import materialize

# Result for objects that are ready but not deployed. Reports count it as neither success nor failure.
STAGED = "Staged"


def transpile(
    history: HistoryTable,
    pending_only: bool = False,
    clock: Callable[[], datetime] = utc_now,
    earlier: DataFrame | None = None,
) -> RunReport:
    """Convert the current definitions, and log the results as the next transpile pass.

    ``pending_only`` skips objects whose current DDL has already been converted successfully.
    ``earlier`` overrides the input history; results are still written to ``history``.
    """
    history_df = history.read() if earlier is None else earlier
    run = RunMetadata(TRANSPILE, next_pass(history_df, TRANSPILE), clock())
    if pending_only:
        pending = get_stage_backlog(history_df).where(
            F.col("next_process") == TRANSPILE
        )
        history_df = join_skewed(
            history_df, materialize(pending), OBJECT_KEY, "left_semi"
        )
    return history.log(run, convert_definitions(get_current_definitions(history_df)))


def deploy(
    history: HistoryTable,
    target: ConnectedTarget,
    databases: DataFrame | None = None,
    clock: Callable[[], datetime] = utc_now,
) -> RunReport:
    """Convert the current definitions and create them in ``target``, in dependency order.

    Logs one row per object with a definition, as soon as its outcome is known. Undeployable
    objects are never submitted. Pass the source's ``databases`` listing to also detect references
    to databases and users that were never extracted.
    """
    history_df = history.read()
    run = RunMetadata(APPLY, next_pass(history_df, APPLY), clock(), target.catalog)
    release = _plan_release_from_history(history_df, databases)
    wave_comment = F.when(
        F.col("error_message").isNull(),
        F.format_string("-- created in wave %d", "wave"),
    )
    outcomes = chain([release.left_out], target.create(release))
    return history.log_in_parts(
        run, (batch.withColumn("ddl_output", wave_comment) for batch in outcomes)
    )


def stage_release(
    history: DataFrame,
    catalog: str,
    path: str,
    databases: DataFrame | None = None,
    clock: Callable[[], datetime] = utc_now,
) -> DataFrame:
    """Write the DDL that ``deploy`` would run to a new folder, for review or a deployment tool.

    ``statements`` is a Parquet table partitioned by wave. The returned ``log`` table has the
    history schema and one row per object: Failure if it is undeployable, otherwise ``STAGED``.
    Nothing runs on a target, so there are no Success rows and the history is not modified.
    """
    release = _plan_release_from_history(history, databases)
    columns = ["wave", "target_db", "target_name", "object_type", "ddl_output"]
    release.planned.select(columns).write.partitionBy("wave").parquet(
        f"{path}/statements"
    )

    is_ready = F.col("error_message").isNull()
    outcome_columns = {
        "ddl_output": F.when(
            is_ready, F.format_string("-- to be created in wave %d", "wave")
        ),
        "result": F.when(is_ready, STAGED).otherwise(F.col("result")),
    }
    run = RunMetadata(APPLY, next_pass(history, APPLY), clock(), catalog)
    log = (
        run.history_rows(release.objects)
        .withColumns(outcome_columns)
        .select(HISTORY_COLUMNS)
    )
    log.write.parquet(f"{path}/log")
    return history.sparkSession.read.schema(log.schema).parquet(f"{path}/log")


def _plan_release_from_history(
    history: DataFrame, databases: DataFrame | None
) -> Release:
    dbs = history.select("db")
    if databases is not None:
        dbs = dbs.unionByName(get_databases_and_users(databases).select("db"))
    return plan_release(get_current_definitions(history), dbs)
