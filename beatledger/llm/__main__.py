"""Run a corpus query over the tables of a data folder, and save its result as a Parquet table."""

import argparse
from collections.abc import Sequence

from beatledger.llm import queries
from beatledger.session import build_session
from beatledger.sources.files import require_not_exists

QUERIES = (
    queries.source_mix,
    queries.jaccard_join,
    queries.toxicity,
    queries.personal_data,
    queries.embedding_dedup,
    queries.license_scan,
    queries.packing,
    queries.warc_round_trip,
    queries.chat_texts,
    queries.exact_dedup,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query selected on the command line."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m beatledger.llm", description=__doc__
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data_dir", help="the folder with the Parquet tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session()
    require_not_exists(spark, args.output)
    queries_by_name[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
