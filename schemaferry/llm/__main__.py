"""Run one corpus query on a folder of Parquet tables and write its result."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from schemaferry.llm import queries
from schemaferry.session import build_session

QUERIES = [
    queries.near_duplicates,
    queries.personal_data,
    queries.benchmark_leaks,
    queries.license_scan,
    queries.piece_encoding,
    queries.language_model_scores,
    queries.quality_scores,
    queries.languages,
    queries.nearest_vectors,
    queries.web_archive,
]


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m schemaferry.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        command = commands.add_parser(
            query.__name__, help=inspect.getdoc(query).replace("%", "%%")
        )
        command.set_defaults(query=query)
        command.add_argument(
            "folder", help="folder that holds each table as <name>.parquet"
        )
        command.add_argument("out", help="new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    args.query(build_session(), args.folder).write.parquet(args.out)


if __name__ == "__main__":
    main()
