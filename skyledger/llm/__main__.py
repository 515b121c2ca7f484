"""Command-line entry point: ``python -m skyledger.llm <query> <data_dir> <output>``."""

import argparse
from collections.abc import Sequence

from skyledger.llm import queries
from skyledger.scratch import clear_scratch
from skyledger.session import get_or_create_session
from skyledger.sinks.tables import write_result_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="skyledger.llm", description="Run a corpus operator over a whole table."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in queries.QUERIES:
        subparser = subparsers.add_parser(
            query.__name__,
            help=query.__doc__.splitlines()[0],
            description=query.__doc__,
        )
        subparser.add_argument(
            "data_dir", help="folder with the tables as <name>.parquet"
        )
        subparser.add_argument("output", help="folder for the result as Parquet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = get_or_create_session(args.query.__name__)
    try:
        write_result_table(args.query(spark, args.data_dir), args.output)
    finally:
        clear_scratch(spark)


if __name__ == "__main__":
    main()
