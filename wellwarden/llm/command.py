"""Command-line entry point for corpus queries."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wellwarden.llm import queries
from wellwarden.session import get_or_create_session

Query = Callable[[SparkSession, str], DataFrame]

QUERIES = (
    queries.toxicity_scores,
    queries.document_languages,
    queries.quality_scores,
    queries.simhash_duplicates,
    queries.embedding_duplicates,
    queries.source_mix,
    queries.document_shards,
    queries.token_digests,
)


def main(
    available_queries: Sequence[Query] = QUERIES, arguments: Sequence[str] | None = None
) -> None:
    """Write a query's result to a new Parquet directory. The query name is required only if several are available."""
    queries_by_name = {query.__name__: query for query in available_queries}
    parser = argparse.ArgumentParser(
        description="Prepare a text corpus for training language models."
    )
    parser.set_defaults(query=available_queries[0].__name__)
    if len(available_queries) > 1:
        parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--data",
        required=True,
        help="a folder with documents, labels and embeddings as Parquet",
    )
    parser.add_argument(
        "--output", required=True, help="the folder to write, which must not exist"
    )
    options = parser.parse_args(arguments)
    queries_by_name[options.query](get_or_create_session(), options.data).write.parquet(
        options.output
    )
