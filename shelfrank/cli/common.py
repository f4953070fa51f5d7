"""Shared helpers for defining subcommands."""

from __future__ import annotations

from argparse import (
    SUPPRESS,
    ArgumentDefaultsHelpFormatter,
    ArgumentParser,
    Namespace,
    _SubParsersAction,
)
from collections.abc import Callable

from pyspark.sql import SparkSession

SubParsers = _SubParsersAction

QUARANTINE_HELP = "where malformed lines are written"


def add_command(
    subparsers: SubParsers,
    name: str,
    run: Callable[[SparkSession, Namespace], None],
    **path_options: str,
) -> ArgumentParser:
    """Add a subcommand with required path options, using ``run``'s docstring as its help text."""
    parser = subparsers.add_parser(
        name,
        help=run.__doc__,
        description=run.__doc__,
        formatter_class=ArgumentDefaultsHelpFormatter,
    )
    parser.set_defaults(run=run)
    for option, help_text in path_options.items():
        flag = "--" + option.replace("_", "-")
        parser.add_argument(
            flag, required=True, default=SUPPRESS, metavar="PATH", help=help_text
        )
    return parser
