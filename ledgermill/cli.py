"""Command-line interface: ``ledgermill <job> --source <folder> [options]``.

Each job's options are generated from its function signature, and its help text from the docstring.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from ledgermill.catalog import Job, jobs
from ledgermill.session import create_session
from ledgermill.sinks.reports import IncompleteRunError

logger = logging.getLogger(__name__)

_CONVERTERS = {
    str: str,
    int: int,
    float: float,
    Decimal: Decimal,
    date: date.fromisoformat,
}


def build_parser(available: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="ledgermill", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in available.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--master", help="Spark master; by default that of spark-submit"
        )
        subparser.add_argument(
            "--save", help="new folder for the result, which is otherwise shown"
        )
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    option_type = next(
        iter(typing.get_args(parameter.annotation)), parameter.annotation
    )
    if option_type is bool:
        subparser.add_argument(flag, action="store_true")
    elif option_type in _CONVERTERS:
        subparser.add_argument(
            flag,
            type=_CONVERTERS[option_type],
            nargs="+" if typing.get_origin(parameter.annotation) is tuple else None,
            required=parameter.default is parameter.empty,
            default=argparse.SUPPRESS,
        )


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Job] | None = None
) -> int:
    """Run one of the ``available`` jobs, by default the ledger jobs, and return the exit status."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    available = available or jobs()
    options = vars(build_parser(available).parse_args(argv))
    job = available[options.pop("job")]
    master = options.pop("master")
    output_path = options.pop("save")
    try:
        result_df = job(create_session(master), **options)
    except IncompleteRunError as error:
        logger.error("%s", error)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
    return 0
