"""The ``schemaferry`` CLI for running jobs and reports from a shell or job scheduler."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from schemaferry.cli.arguments import build_parser
from schemaferry.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Per-object failures are logged; only a job failure exits with an error."""
    options = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        options.master, dict(options.conf)
    )
    options.command(spark, options)
