"""CLI command handlers. Each takes the Spark session and the parsed arguments."""

import os
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from schemaferry.model import DICTIONARY_SCHEMA, HISTORY_SCHEMA
from schemaferry.operators.definitions import get_current_definitions
from schemaferry.operators.status import get_latest_rows
from schemaferry.plans import deployment, exports, maintenance
from schemaferry.plans.extraction import Extraction
from schemaferry.plans.targets import ConnectedTarget
from schemaferry.sources.connections import (
    DbApiConnectionFactory,
    Connector,
    Credentials,
    JdbcBridge,
)
from schemaferry.sources.history_table import HistoryTable
from schemaferry.sources.list_files import read_list
from schemaferry.sources.live import (
    ALL_KINDS,
    EXTRACTABLE_KINDS,
    JdbcListings,
    create_live_warehouse,
)
from schemaferry.sources.snapshot import Snapshot
from schemaferry.sources.warehouse import Warehouse
from schemaferry.streaming.change_queue import ChangeQueue
from schemaferry.streaming.failure_monitor import FailureMonitor
from schemaferry.streaming.handoffs import HandoffTracker
from schemaferry.streaming.history_ingest import HistoryIngest
from schemaferry.streaming.list_desk import ListFileProcessor
from schemaferry.streaming.runner import read_parquet_stream
from schemaferry.streaming.status_board import StatusTracker

LIVE_VIEWS = {
    "status": StatusTracker,
    "failure-rates": FailureMonitor,
    "handoffs": HandoffTracker,
}


def extract(spark: SparkSession, options: Namespace) -> None:
    """Fetch definitions from the source and log one history row per object."""
    if options.include and options.mode != "next":
        raise SystemExit(f"--include does not go with --mode {options.mode}")
    warehouse = _warehouse(spark, options)
    history = _history(spark, options)
    job = Extraction(warehouse, history, options.whole_text, options.instalments)
    match options.mode:
        case "next":
            print(job.run(options.include, options.exclude))
        case "resume":
            print(job.first_pass(options.exclude))
        case "incremental":
            print(job.incremental_pass(options.exclude))
        case "repair":
            print(job.repair_pass())
        case "settle":
            print(*job.rerun_until_settled() or ["nothing to retry"], sep="\n")


def transpile(spark: SparkSession, options: Namespace) -> None:
    """Convert the stored definitions to Spark SQL."""
    print(deployment.transpile(_history(spark, options), options.pending))


def deploy(spark: SparkSession, options: Namespace) -> None:
    """Create the converted objects in a target in dependency order."""
    history = _history(spark, options)
    if options.out:
        log = deployment.stage_release(history.read(), options.catalog, options.out)
        log.groupBy("result").count().orderBy("result").show()
    else:
        target = ConnectedTarget(options.catalog, _build_connector(options, "TARGET"))
        print(deployment.deploy(history, target))


def preview(spark: SparkSession, options: Namespace) -> None:
    """Show the latest rows of the history table."""
    get_latest_rows(_history(spark, options).read(), options.rows).show(options.rows)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the history table into fewer files."""
    result = maintenance.compact(_history(spark, options))
    print(f"{result.files_before} files became {result.files_after}")
    _print_unused(result.retired_folder)


def archive(spark: SparkSession, options: Namespace) -> None:
    """Move old failures resolved by a later success to the <history>_archive table."""
    table = maintenance.Archive(_history(spark, options))
    _print_unused(table.take_resolved_failures(options.before))


def audit(spark: SparkSession, options: Namespace) -> None:
    """Quarantine history rows that fail validation and write a clean copy."""
    outputs = maintenance.audit(_history(spark, options).read(), options.out)
    outputs.quarantine.groupBy("problem").count().orderBy("problem").show()


def export_scripts(spark: SparkSession, options: Namespace) -> None:
    """Write the stored definitions as one SQL script per database."""
    export = exports.ScriptExport(spark, options.out)
    export.write(get_current_definitions(_history(spark, options).read()))
    print(export.scripts_folder)


def export_retry_list(spark: SparkSession, options: Namespace) -> None:
    """Write all unresolved extraction failures as an include list."""
    exports.export_retry_list(_history(spark, options).read(), options.out)


def export_renamed(spark: SparkSession, options: Namespace) -> None:
    """Write unique target names and the stored definitions rewritten to use them."""
    exports.export_renamed(_history(spark, options).read(), options.out)


def serve_lists(spark: SparkSession, options: Namespace) -> None:
    """Run a selective extraction for every include list that arrives in a directory."""
    processor = ListFileProcessor(
        _warehouse(spark, options), _history(spark, options), options.state
    )
    processor.start(options.inbox, options.every).awaitTermination()


def queue_changes(spark: SparkSession, options: Namespace) -> None:
    """Queue new and altered objects from a Parquet stream of data dictionary rows."""
    databases = _warehouse(spark, options).databases
    history = _history(spark, options).read()
    stream = read_parquet_stream(spark, options.inbox, DICTIONARY_SCHEMA)
    ChangeQueue(databases, history, options.state).start(
        stream, options.every
    ).awaitTermination()


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate rows from a Parquet stream and append them to the history table."""
    job = HistoryIngest(_history(spark, options), options.state)
    job.start(
        read_parquet_stream(spark, options.inbox, HISTORY_SCHEMA), options.every
    ).awaitTermination()


def watch(spark: SparkSession, options: Namespace) -> None:
    """Update a live view from a Parquet stream of history rows."""
    view = LIVE_VIEWS[options.view](spark, options.state)
    stream = read_parquet_stream(spark, options.inbox, HISTORY_SCHEMA)
    view.start(stream, options.every).awaitTermination()
    view.read().show(options.rows)


def snapshot(spark: SparkSession, options: Namespace) -> None:
    """Save source metadata, include/exclude lists and history to a new directory for querying."""
    Snapshot(spark, options.out).save(
        _warehouse(spark, options, ALL_KINDS),
        _history(spark, options).read(),
        read_list(spark, options.include),
        read_list(spark, options.exclude),
    )


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a report or dry-run a job against a snapshot."""
    result = options.query(spark, options.snapshot)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(options.rows, truncate=60)


def _history(spark: SparkSession, options: Namespace) -> HistoryTable:
    return HistoryTable(spark, options.history, options.format)


def _warehouse(
    spark: SparkSession,
    options: Namespace,
    kind_filters: Sequence[str] = EXTRACTABLE_KINDS,
) -> Warehouse:
    if options.snapshot:
        return Snapshot(spark, options.snapshot).warehouse()
    connector = _build_connector(options, "SOURCE")
    listings = None
    if options.jdbc_url and options.client:
        listings = JdbcListings(
            options.jdbc_url, connector.credentials, dict(options.jdbc)
        )
    return create_live_warehouse(spark, connector, listings, kind_filters)


def _build_connector(options: Namespace, endpoint: str) -> Connector:
    env_vars = [f"SCHEMAFERRY_{endpoint}_{suffix}" for suffix in ("USER", "PASSWORD")]
    if missing := [env_var for env_var in env_vars if env_var not in os.environ]:
        raise SystemExit(f"set {' and '.join(missing)}")
    credentials = Credentials(*(os.environ[env_var] for env_var in env_vars))
    if options.client:
        connection_factory = DbApiConnectionFactory(
            options.client, dict(options.connect)
        )
    elif options.jdbc_url:
        jdbc_args = (
            options.jdbc_url,
            options.jdbc_jar,
            dict(options.jdbc),
            options.jdbc_bridge,
        )
        connection_factory = JdbcBridge(options.jdbc_class, *jdbc_args)
    else:
        raise SystemExit("--jdbc-class needs --jdbc-url")
    return Connector(connection_factory, credentials, options.max_sessions)


def _print_unused(path: str | None) -> None:
    if path:
        print(f"no longer used: {path}")
