"""Command-line interface. See ``python -m footfall <command> --help``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from footfall.cli import batch, live, reports
from footfall.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="footfall", description="Web-traffic analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command in (*live.COMMANDS, *batch.COMMANDS, *reports.COMMANDS):
        subparser = subparsers.add_parser(
            command.name, help=command.summary, description=command.summary
        )
        for add_option in command.options:
            add_option(subparser)
        subparser.set_defaults(run=command.run)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. All errors, including write failures, propagate so that the process exits non-zero."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    args.run(spark or build_session(f"footfall {args.command}"), args)
