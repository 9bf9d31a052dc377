"""Run one corpus query on a data folder, and write its rows as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from chartlake.llm import queries
from chartlake.session import build_session

_QUERIES = (
    queries.document_languages,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.deduplicated_lines,
    queries.deduplicated_paragraphs,
    queries.deduplicated_substrings,
    queries.near_duplicate_groups,
    queries.benchmark_contamination,
    queries.packed_documents,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    queries_by_name = {query.__name__: query for query in _QUERIES}
    parser = ArgumentParser(prog="chartlake.llm", description=__doc__)
    parser.add_argument("query", choices=list(queries_by_name))
    parser.add_argument("data", help="folder of the tables that the query reads")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.query](spark or build_session(), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
