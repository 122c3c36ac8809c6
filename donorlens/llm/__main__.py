"""Run one corpus operator with its production settings on a data folder, and show or save the result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from donorlens.llm import queries
from donorlens.session import build_session

_QUERIES = (
    queries.toxicity_scores,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.similar_embeddings,
    queries.secret_findings,
    queries.pseudonymized_documents,
    queries.source_mixture,
    queries.packed_sequences,
    queries.document_shards,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="donorlens.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__,
            help=query.__doc__.splitlines()[0],
            description=query.__doc__,
        )
        subparser.add_argument("--data", required=True, help="folder of input tables")
        subparser.add_argument(
            "--save", help="new folder to write the result to, as Parquet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(
        SparkSession.getActiveSession() or build_session(args.master), args.data
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
