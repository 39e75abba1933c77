"""Run any job from the command line: `python -m gapledger JOB SOURCE OUTPUT`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from gapledger.plans.feeds import jobs as feeds
from gapledger.plans.gaps import jobs as gaps
from gapledger.plans.incremental import jobs as incremental
from gapledger.plans.mapping import jobs as mapping
from gapledger.plans.models import jobs as models
from gapledger.plans.reconciliation import jobs as reconciliation
from gapledger.plans.workbooks import jobs as workbooks
from gapledger.session import build_session
from gapledger.sources.aliases import ALIASES_SETTING
from gapledger.sources.tables import Days, InputError
from gapledger.storage.location import Location
from gapledger.storage.runs import RunError
from gapledger.storage.workspace import written
from gapledger.streaming import jobs as streaming

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    reconciliation,
    workbooks,
    feeds,
    mapping,
    gaps,
    incremental,
    streaming,
    models,
)


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run the selected job. If it has no outputs of its own, write its result to `output` as Parquet."""
    jobs = discover_jobs(modules)
    parser = _build_parser(jobs)
    options = vars(parser.parse_args(argv))
    job = jobs[options.pop("job")]
    result_dir = options.pop("result")
    parameters = inspect.signature(job).parameters
    spark = build_session()
    if "days" in parameters:
        options["days"] = Days(
            *map(options.pop, ("first_day", "last_day", "date_format"))
        )
    if "alias_file" not in parameters and (alias_file := options.pop("alias_file")):
        spark.conf.set(ALIASES_SETTING, Location(spark, alias_file).read_text())
    try:
        result = job(spark, **options)
        if result_dir:
            written(result, result_dir)
    except (InputError, RunError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each keyword-only parameter."""
    parser = argparse.ArgumentParser(prog="gapledger")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        command.add_argument("source", help="the folder with the inputs")
        parameters = inspect.signature(job).parameters
        if "output" in parameters:
            command.add_argument("output", help="the folder for what the job writes")
            command.add_argument(
                "--result", help="a new folder for the table that the job returns"
            )
        else:
            command.add_argument(
                "result", metavar="output", help="a new folder for the result"
            )
        command.add_argument(
            "--alias-file",
            help="a JSON file of other names for sheets, tables and headers",
        )
        for parameter in parameters.values():
            if (
                parameter.kind is parameter.KEYWORD_ONLY
                and parameter.name != "alias_file"
            ):
                _add_option(command, parameter.name, parameter.default)
    return parser


def _add_option(command: argparse.ArgumentParser, name: str, default: object) -> None:
    if isinstance(default, Days):
        command.add_argument("--first-day", help="leave out earlier days; yyyy-MM-dd")
        command.add_argument("--last-day", help="leave out later days; yyyy-MM-dd")
        command.add_argument(
            "--date-format",
            action="append",
            default=[],
            help="a further spelling, as d-MMM-yyyy",
        )
    else:
        arg_type = str if default is None else type(default)
        kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if arg_type is bool
            else {"type": arg_type}
        )
        command.add_argument(
            "--" + name.replace("_", "-"),
            default=default,
            help="default: %(default)s",
            **kwargs,
        )
