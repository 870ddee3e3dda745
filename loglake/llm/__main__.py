"""Run one corpus query and write its result as Parquet: ``python -m loglake.llm --help``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from loglake.llm import queries
from loglake.session import open_session

QUERIES = (
    queries.html_extraction,
    queries.toxicity,
    queries.line_dedup,
    queries.simhash_dedup,
    queries.embedding_dedup,
    queries.personal_data,
    queries.exact_top_k,
    queries.bpe_round_trip,
    queries.token_files,
    queries.sequence_packing,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query named on the command line, opening a session if ``spark`` is not given."""
    parser = argparse.ArgumentParser(
        "python -m loglake.llm", description="Run a corpus query."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__
        )
        subparser.add_argument(
            "--corpus", required=True, help="the folder of Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = spark or open_session(f"loglake {args.query.__name__}")
    args.query(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
