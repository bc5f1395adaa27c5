"""Apply one corpus operator, with its standard parameters, to a data folder and write the result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from starloom.llm import queries
from starloom.session import build_session
from starloom.sources.scratch import passing_scratch
from starloom.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = ArgumentParser(prog="python -m starloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__.replace("%", "%%")
            )
            subparser.add_argument("data", help="a folder with the corpus tables")
            subparser.add_argument("output", help="the folder to write the result to")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session()
    with passing_scratch(spark):
        write_table(args.query(spark, args.data), args.output)


if __name__ == "__main__":
    main()
