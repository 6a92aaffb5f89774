"""Run one of the corpus queries and save its result: python -m answermill.llm NAME --corpus FOLDER --out FOLDER."""

import argparse
import inspect
from collections.abc import Sequence

from answermill.llm import queries
from answermill.session import get_or_create_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m answermill.llm", description="Prepare a corpus for training."
    )
    subcommands = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subcommands.add_parser(
                name, help=inspect.getdoc(query).partition("\n")[0]
            )
            subparser.add_argument(
                "--corpus",
                required=True,
                help="folder with documents, labels and pages as Parquet",
            )
            subparser.add_argument(
                "--out",
                required=True,
                help="folder of a new Parquet table for the result",
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(get_or_create_session(), args.corpus).write.parquet(args.out)


if __name__ == "__main__":
    main()
