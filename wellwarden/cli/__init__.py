"""Command-line interface.

The exit status is 0 on success, 1 when quality rules fail, and 2 when an input is missing or an option is invalid.
"""

import argparse
import logging
from collections.abc import Sequence

from wellwarden.cli import asking, building, checking, exploring, streaming
from wellwarden.cli.options import add_options, call

log = logging.getLogger("wellwarden")

EXIT_RULES_FAILED = 1
EXIT_BAD_INPUT = 2

COMMANDS = (
    building.COMMANDS
    + checking.COMMANDS
    + asking.COMMANDS
    + streaming.COMMANDS
    + exploring.COMMANDS
)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(
        prog="wellwarden", description="Equipment reliability analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        add_options(subparser, command)
    options = parser.parse_args(arguments)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return EXIT_RULES_FAILED if call(options.command, options) is False else 0
    except (FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return EXIT_BAD_INPUT
