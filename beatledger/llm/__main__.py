"""Run one corpus query over a data folder and write its result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from beatledger.llm import queries
from beatledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m beatledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "data_dir",
                help="the folder with the tables documents, labels and embeddings",
            )
            subparser.add_argument("output", help="a new folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
