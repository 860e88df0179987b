"""Command-line interface: ``python -m shiftguard.llm <query> --tables <folder> --output <folder>``."""

import argparse
import sys

from shiftguard.errors import ShiftguardError
from shiftguard.llm import queries
from shiftguard.runtime import build_session
from shiftguard.sources.location import Location

COMMANDS = (
    queries.document_languages,
    queries.document_quality,
    queries.exact_copy_groups,
    queries.near_copy_groups,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.document_secrets,
    queries.document_token_counts,
    queries.token_round_trip,
    queries.source_divergence,
    queries.compressed_vectors,
    queries.document_fingerprints,
)


def main() -> None:
    """Run a query and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="shiftguard.llm")
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--tables",
            required=True,
            help="folder with one <name>.parquet per input table",
        )
        subparser.add_argument("--output", required=True, help="folder for the result")
        subparser.set_defaults(query=query)
    options = parser.parse_args()
    spark = build_session()
    try:
        Location(spark, options.output).write_table(
            options.query(spark, options.tables)
        ).show(truncate=40)
    except ShiftguardError as error:
        sys.exit(f"error: {error}")


if __name__ == "__main__":
    main()
