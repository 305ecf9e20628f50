"""Command-line interface for the corpus queries."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from touchline.llm import queries
from touchline.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "corpus_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="touchline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="query", metavar="query")
    for name, function in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(function).replace("%", "%%")
        )
        subparser.add_argument(
            "--corpus", required=True, help="folder of corpus tables"
        )
        subparser.add_argument("--output", help="new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    result = QUERIES[args.query](spark, args.corpus)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
