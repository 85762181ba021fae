"""Run a corpus query on a directory of tables: ``python -m carelake.llm QUERY FOLDER OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from carelake.llm import queries
from carelake.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "folder"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="carelake.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(name, help=query.__doc__)
        subparser.add_argument(
            "folder", help="holds the documents, embeddings or pages table"
        )
        subparser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
