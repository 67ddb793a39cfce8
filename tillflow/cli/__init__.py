"""Event-time analytics for point-of-sale records. Each command runs one Spark job."""

import argparse
from collections.abc import Sequence

from tillflow.cli import streams, tables


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillflow", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    streams.add_commands(subparsers)
    tables.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.job(args)
