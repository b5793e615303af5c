"""Command-line interface: ``python -m deedmill.llm QUERY TABLES OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from deedmill.llm import queries
from deedmill.session import build_session

QUERIES = (
    queries.secret_scan,
    queries.license_scan,
    queries.quality_classifier,
    queries.exact_dedup,
    queries.simhash_near_dedup,
    queries.line_dedup,
    queries.suffix_array_dedup,
    queries.benchmark_decontamination,
    queries.hilbert_sharding,
    queries.sequence_packing,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one operator on a directory of tables and write its report as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m deedmill.llm", description=main.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "tables", help="the folder with documents, labels and benchmark"
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.query(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
