"""Apply a corpus operator to the tables of a folder, and save the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from hirelake.llm import queries
from hirelake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(prog="hirelake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
            subparser.set_defaults(query=query)
            subparser.add_argument("data_dir", help="folder of the input tables")
            subparser.add_argument("result_dir", help="new folder for the result")
    args = parser.parse_args(argv)
    args.query(build_session(), args.data_dir).write.parquet(args.result_dir)


if __name__ == "__main__":
    main()
