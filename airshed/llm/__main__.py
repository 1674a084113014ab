"""Run one corpus query from the command line: ``python -m airshed.llm QUERY DATA_DIR OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from airshed.llm.queries import QUERIES
from airshed.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv`` (the command-line arguments by default) and write the result to Parquet."""
    query_help = "\n".join(
        f"{name:21}{query.__doc__}" for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        "airshed.llm", epilog=query_help, formatter_class=argparse.RawTextHelpFormatter
    )
    parser.add_argument("query", choices=QUERIES, metavar="query")
    parser.add_argument("data_dir", help="folder of the corpus tables")
    parser.add_argument("output", help="new Parquet folder for the result")
    parser.add_argument(
        "--master",
        help="Spark master; by default the one given to spark-submit, or local",
    )
    options = parser.parse_args(argv)
    QUERIES[options.query](
        build_session(options.master), options.data_dir
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
