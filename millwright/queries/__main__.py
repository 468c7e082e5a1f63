"""Command-line entry point for running a predefined query with `python -m millwright.queries`."""

import argparse
from collections.abc import Sequence

from millwright.cli import OUTPUT_HELP, show_or_write
from millwright.queries.catalog import all_queries
from millwright.session import build_session


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one query on a snapshot and show or write its result."""
    parser = argparse.ArgumentParser(
        prog="python -m millwright.queries", description=main.__doc__
    )
    subcommands = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in all_queries().items():
        subparser = subcommands.add_parser(
            name, help=query.__doc__.splitlines()[0].replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "snapshot",
            help="a folder with one <table>.parquet for each table that the query reads",
        )
        subparser.add_argument("--output", help=OUTPUT_HELP)
    options = parser.parse_args(arguments)
    show_or_write(options.query(build_session(), options.snapshot), options.output)


if __name__ == "__main__":
    main()
