"""CLI options shared by multiple commands."""

import argparse
import inspect
import re
import signal
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from tillflow.functions.times import DAY, HOUR, MINUTE, SECOND
from tillflow.operators.windows import LATENESS
from tillflow.session import get_session
from tillflow.sources.topics import SALES_TOPIC, START_POSITIONS
from tillflow.streaming.run import StreamRun

ADDRESS_HELP = "kafka://HOST:PORT, or a folder of envelopes"

_STOP_SIGNALS = (signal.SIGINT, signal.SIGTERM)
_DURATION_UNITS = {"seconds": SECOND, "minutes": MINUTE, "hours": HOUR, "days": DAY}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``5 minutes`` or ``1 hour``."""
    if match := re.fullmatch(r"(\d+) ?([a-z]+)", text):
        for name, unit in _DURATION_UNITS.items():
            if name.startswith(match[2]):
                return int(match[1]) * unit
    raise argparse.ArgumentTypeError(
        f"{text!r} is not a number of {', '.join(_DURATION_UNITS)}"
    )


def add_command(
    subparsers,
    job: Callable[[Namespace], None],
    *option_groups: Callable[[ArgumentParser], None],
) -> ArgumentParser:
    """Register a subcommand with the given option groups, using ``job``'s name and docstring."""
    description = inspect.getdoc(job)
    name = job.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(job=job)
    for add_group in option_groups:
        add_group(parser)
    return parser


def progress(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="folder in which progress is saved"
    )
    parser.add_argument(
        "--until-caught-up",
        action="store_true",
        help="work off the input that exists and end, instead of running until interrupted",
    )
    parser.add_argument(
        "--state-partitions",
        type=int,
        help="tasks that hold state; fixed at the first start",
    )


@contextmanager
def stream_run(options: Namespace) -> Iterator[StreamRun]:
    """Yield a ``StreamRun`` built from the ``progress`` options. Ctrl-C or SIGTERM stops it gracefully."""
    run = StreamRun(
        options.checkpoint, not options.until_caught_up, options.state_partitions
    )
    # A new SparkSession installs its own signal handler, so create it before registering ours.
    get_session()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: run.ask_to_stop())
        for signum in _STOP_SIGNALS
    }
    try:
        with run:
            yield run
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def topic(parser: ArgumentParser) -> None:
    parser.add_argument("--topic", default=SALES_TOPIC, help="default: %(default)s")


def subscription(parser: ArgumentParser) -> None:
    parser.add_argument("--source", required=True, help=ADDRESS_HELP)
    topic(parser)
    parser.add_argument(
        "--start",
        choices=START_POSITIONS,
        default="latest",
        help="where to begin if no progress is saved (default: %(default)s)",
    )


def window(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--window", type=duration, default=MINUTE, help="default: 1 minute"
    )


def lateness(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lateness", type=duration, default=LATENESS, help="default: 5 minutes"
    )


def till_input(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input", required=True, help="Parquet file or folder of till records"
    )


def output(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="folder of the result")
