"""CLI argument definitions. Each command's help text comes from its handler's docstring."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable
from datetime import UTC, datetime

from schemaferry.cli import commands
from schemaferry.queries.index import all_queries
from schemaferry.sources.connections import Connector, JdbcBridge

_DESCRIPTION = """Extract, track and analyse the object definitions of a data warehouse.
Log-ins come from the environment, never from arguments, which other users can see:
SCHEMAFERRY_SOURCE_USER and SCHEMAFERRY_SOURCE_PASSWORD, and likewise for TARGET."""

_MODES = {
    "next": "a first pass, re-run or selective run, whichever is due",
    "resume": "finish a first pass that stopped",
    "incremental": "what is new or altered",
    "repair": "stored texts that differ from the source",
    "settle": "re-run until nothing more is cured",
}


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Invoke the selected handler as ``options.command(spark, options)``."""
    parser = ArgumentParser(prog="schemaferry", description=_DESCRIPTION)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    _add_key_value_arg(parser, "--conf", "a Spark setting")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, argument_groups in [
        (commands.extract, [_history, _source, _lists, _extraction]),
        (commands.transpile, [_history, _conversion]),
        (commands.deploy, [_history, _target]),
        (commands.preview, [_history, _rows]),
        (commands.compact, [_history]),
        (commands.archive, [_history, _before]),
        (commands.audit, [_history, _out]),
        (commands.export_scripts, [_history, _out]),
        (commands.export_retry_list, [_history, _out]),
        (commands.export_renamed, [_history, _out]),
        (commands.serve_lists, [_history, _source, _stream]),
        (commands.queue_changes, [_history, _source, _stream]),
        (commands.ingest, [_history, _stream]),
        (commands.watch, [_view, _stream, _rows]),
        (commands.snapshot, [_history, _source, _lists, _out]),
        (commands.query, [_queries]),
    ]:
        command = _add_command(subparsers, handler.__name__.replace("_", "-"), handler)
        command.set_defaults(command=handler)
        for add_arguments in argument_groups:
            add_arguments(command)
    return parser


def _history(command: ArgumentParser) -> None:
    command.add_argument("--history", required=True, help="[catalog.]database.table")
    command.add_argument(
        "--format", default="parquet", help="format of a new history table"
    )


def _source(command: ArgumentParser) -> None:
    _add_client_args(
        command, "--snapshot", "ask a snapshot folder instead of the live source"
    )


def _target(command: ArgumentParser) -> None:
    _add_client_args(command, "--out", "only write the release to this folder")
    command.add_argument("--catalog", required=True, help="name of the target catalog")


def _lists(command: ArgumentParser) -> None:
    command.add_argument("--include", help="CSV list of the objects to take")
    command.add_argument("--exclude", help="CSV list of the objects to leave out")


def _extraction(command: ArgumentParser) -> None:
    mode_help = "; ".join(
        f"{mode}: {description}" for mode, description in _MODES.items()
    )
    command.add_argument("--mode", choices=_MODES, default="next", help=mode_help)
    command.add_argument(
        "--whole-text", action="store_true", help="store all rows of a reply"
    )
    command.add_argument(
        "--instalments", type=int, default=1, help="appends of a first pass"
    )


def _conversion(command: ArgumentParser) -> None:
    command.add_argument(
        "--pending", action="store_true", help="skip what is converted already"
    )


def _before(command: ArgumentParser) -> None:
    help_text = "ISO date or time; UTC unless it has a zone"
    command.add_argument("--before", required=True, type=_instant, help=help_text)


def _stream(command: ArgumentParser) -> None:
    command.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    command.add_argument(
        "--state", required=True, help="folder for the job's progress and tables"
    )
    command.add_argument(
        "--every", help='keep running, and look again after, say, "5 minutes"'
    )


def _view(command: ArgumentParser) -> None:
    command.add_argument("view", choices=commands.LIVE_VIEWS)


def _out(command: ArgumentParser) -> None:
    command.add_argument("--out", required=True, help="folder to write to")


def _rows(command: ArgumentParser) -> None:
    command.add_argument("--rows", type=int, default=10, help="how many rows to show")


def _queries(command: ArgumentParser) -> None:
    subparsers = command.add_subparsers(required=True, metavar="NAME")
    for name, query in all_queries().items():
        query_parser = _add_command(subparsers, name, query)
        query_parser.set_defaults(query=query)
        query_parser.add_argument("snapshot", help="folder of the snapshot")
        query_parser.add_argument(
            "--out", help="write the whole result to this folder as Parquet"
        )
        _rows(query_parser)


def _add_command(subparsers, name: str, handler: Callable) -> ArgumentParser:
    docstring = inspect.getdoc(handler)
    return subparsers.add_parser(
        name, help=docstring.splitlines()[0], description=docstring
    )


def _add_client_args(
    command: ArgumentParser, offline_flag: str, help_text: str
) -> None:
    group = command.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--client", metavar="MODULE", help="DB-API module on the executors"
    )
    group.add_argument(
        "--jdbc-class", help="JDBC class to connect through, instead of a client"
    )
    group.add_argument(offline_flag, help=help_text)
    command.add_argument(
        "--jdbc-url", help="beside --client, it serves only the source's listings"
    )
    command.add_argument(
        "--jdbc-jar", action="append", default=[], help="jar on the executors"
    )
    command.add_argument(
        "--jdbc-bridge", default=JdbcBridge.module, help="DB-API module for JDBC"
    )
    _add_key_value_arg(command, "--jdbc", "a property of the JDBC connection")
    _add_key_value_arg(
        command, "--connect", "an argument of the client's connect(), such as the host"
    )
    command.add_argument("--max-sessions", type=int, default=Connector.max_sessions)


def _add_key_value_arg(command: ArgumentParser, flag: str, help_text: str) -> None:
    command.add_argument(
        flag,
        type=_pair,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
