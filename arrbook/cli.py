"""Run any named query from the command line or through ``spark-submit``."""

import argparse
import inspect
from collections.abc import Sequence

from arrbook.plans import QUERIES
from arrbook.session import session_builder
from arrbook.warehouse.review import review_warehouse


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with ``review`` and one subcommand per query, using its docstring's first line as help text."""
    parser = argparse.ArgumentParser(
        prog="arrbook", description="Subscription analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="query", metavar="QUERY", required=True)
    for name, query_fn in sorted(QUERIES.items()):
        help_text = inspect.getdoc(query_fn).splitlines()[0]
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "source_dir", help="folder that holds the source tables as Parquet or CSV"
        )
        if "output_dir" in inspect.signature(query_fn).parameters:
            subparser.add_argument(
                "output_dir",
                help="warehouse folder in which the job keeps what it writes",
            )
    help_text = (
        "Run the checks and questions on a built warehouse, without any source table."
    )
    review_parser = subparsers.add_parser(
        "review", help=help_text, description=help_text
    )
    review_parser.add_argument(
        "source_dir",
        metavar="warehouse_dir",
        help="warehouse folder, which is only read",
    )
    review_parser.add_argument(
        "output_dir", help="folder for the answers and the offending rows"
    )
    for subparser in subparsers.choices.values():
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="how many rows to print",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query, then save the result or print its first rows."""
    args = build_parser().parse_args(argv)
    dirs = (
        [args.source_dir, args.output_dir]
        if "output_dir" in args
        else [args.source_dir]
    )
    spark = session_builder(f"arrbook {args.query}").getOrCreate()
    result_df = {**QUERIES, "review": review_warehouse}[args.query](spark, *dirs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=40)
