"""Command-line interface. Run ``spatewatch COMMAND --help`` for details on each job."""

import argparse
import logging
from collections.abc import Sequence

from spatewatch.cli.commands import COMMANDS
from spatewatch.cli.options import OPTIONS
from spatewatch.plans.source_chain import NoSourceError
from spatewatch.session import build_session

log = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spatewatch",
        description="Flood risk analytics on Spark.",
        epilog="@FILE stands for the arguments in FILE, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command, option_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in option_names:
            subparser.add_argument(name, **OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. On invalid configuration or input, log a one-line error and return exit code 1."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        options.command(build_session(), options)
    except (FileNotFoundError, NoSourceError, ValueError) as exc:
        log.error("%s", exc)
        return 1
    return 0
