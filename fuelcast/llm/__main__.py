"""`python -m fuelcast.llm <query> <data_dir> <output>` runs one corpus operator on a folder."""

import argparse
import inspect
from collections.abc import Sequence

from fuelcast.llm import queries
from fuelcast.session import build_session

QUERIES = (
    queries.document_languages,
    queries.token_counts,
    queries.benchmark_contamination,
    queries.quality_scores,
    queries.quality_rule_report,
    queries.chat_texts,
    queries.document_shards,
    queries.toxicity_scores,
    queries.bpe_round_trip,
    queries.similar_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="python -m fuelcast.llm")
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        help_text = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            query.__name__, help=help_text, description=help_text
        )
        subparser.add_argument("data_dir", help="folder with the corpus tables")
        subparser.add_argument("output", help="new folder for the result, as Parquet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
