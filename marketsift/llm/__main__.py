"""Apply one text operator to the tables of an input folder and save its result as Parquet."""

import argparse
from collections.abc import Sequence

from marketsift.llm import queries
from marketsift.session import get_session

COMMANDS = {
    "chats": queries.formatted_chats,
    "near-duplicates": queries.simhash_groups,
    "languages": queries.languages,
    "quality": queries.quality_scores,
    "repeated-passages": queries.repeated_passages,
    "benchmark-overlap": queries.benchmark_overlap,
    "toxicity": queries.toxicity_scores,
    "neighbours": queries.nearest_vectors,
    "tokens": queries.token_round_trips,
    "likelihood": queries.language_model_scores,
    "phrases": queries.top_phrases,
    "exact-copies": queries.exact_copies,
    "search": queries.benchmark_search,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = argparse.ArgumentParser(
        prog="python -m marketsift.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="the folder of tables to read"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder to write to"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(get_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
