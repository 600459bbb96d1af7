"""Run a predefined corpus query from the command line."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from txn_risk.llm import queries
from txn_risk.session import build_session

QUERIES = (
    queries.page_texts,
    queries.document_languages,
    queries.near_copies,
    queries.repeated_passages,
    queries.source_sketches,
    queries.benchmark_leaks,
    queries.language_model_scores,
    queries.quality_scores,
    queries.stored_tokens,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m txn_risk.llm", description=queries.__doc__
    )
    subcommands = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subcommand = subcommands.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__
        )
        subcommand.add_argument(
            "--data",
            required=True,
            help="folder of input tables, each as <table>.parquet",
        )
        subcommand.add_argument(
            "--output", help="write the result here as Parquet instead of showing it"
        )
        subcommand.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(spark or build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
