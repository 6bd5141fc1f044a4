"""Shared argparse helpers for defining job subcommands."""

import argparse
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

Job = Callable[[SparkSession, argparse.Namespace], None]


def add_job(subparsers: Any, job_fn: Job) -> argparse.ArgumentParser:
    """Register a subcommand named after ``job_fn``, using its docstring as the help text."""
    parser = subparsers.add_parser(
        job_fn.__name__.replace("_", "-"), help=job_fn.__doc__
    )
    parser.description = job_fn.__doc__
    parser.set_defaults(run=job_fn)
    parser.add_argument(
        "--output", required=True, help="folder in which to publish the results"
    )
    return parser


def add_log_arguments(parser: argparse.ArgumentParser, *names: str) -> None:
    for name in names:
        parser.add_argument(f"--{name}", required=True, help="location of a click log")


def name_value_type(convert: Callable[[str], Any]) -> Callable[[str], tuple[str, Any]]:
    """Return an argparse type that parses ``NAME=VALUE``.

    Paths can contain ``=``, so split on the last ``=`` for numeric values and the first otherwise.
    """

    def parse_name_value(text: str) -> tuple[str, Any]:
        name, value = (
            text.rsplit("=", 1) if convert in (int, float) else text.split("=", 1)
        )
        return name, convert(value)

    return parse_name_value
