"""Command-line interface for the corpus queries. Arguments are validated before Spark starts."""

import argparse
import sys
from collections.abc import Sequence

from daybook.errors import ConcurrentWriteError, SettingsError
from daybook.llm import queries
from daybook.session import build_session
from daybook.sources.scratch import discarding_intermediates
from daybook.sources.stored import SnapshotTable

QUERIES = (
    queries.quality_verdicts,
    queries.near_duplicate_groups,
    queries.benchmark_contamination,
    queries.personal_data,
    queries.token_digests,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.document_languages,
    queries.url_verdicts,
    queries.document_shards,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query."""
    parser = argparse.ArgumentParser(
        prog="python -m daybook.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        name = query.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data",
            required=True,
            help="folder with the input tables, each as NAME.parquet",
        )
        subparser.add_argument(
            "--output", required=True, help="folder of the stored result"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Publish a query's result, print the path to its Parquet files and return the exit code.

    Publishing is atomic, so an interrupted run leaves the previous snapshot readable.
    """
    options = build_parser().parse_args(argv)
    spark = build_session(f"daybook {options.query.__name__}")
    try:
        output_table = SnapshotTable(spark, options.output)
        with discarding_intermediates(spark):
            output_table.publish(options.query(spark, options.data))
    except (SettingsError, ConcurrentWriteError, FileNotFoundError) as exc:
        print(f"daybook: {exc}", file=sys.stderr)
        return 1
    print(output_table.location)
    return 0
