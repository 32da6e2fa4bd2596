"""Run a training-data operator on the tables in a data directory."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quotemill.llm import queries
from quotemill.session import start_session

QUERIES = (
    queries.main_texts,
    queries.document_languages,
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.benchmark_leaks,
    queries.packed_pieces,
    queries.token_boundaries,
    queries.balanced_shards,
    queries.archived_pages,
    queries.nearest_vectors,
    queries.near_duplicate_vectors,
    queries.vector_clusters,
    queries.conversation_repairs,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quotemill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data",
            required=True,
            help="folder with the input tables, each as NAME.parquet",
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result; without it the first rows are shown",
        )
    args = parser.parse_args(argv)
    result_df = args.query(
        SparkSession.getActiveSession() or start_session(args.query.__name__), args.data
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
