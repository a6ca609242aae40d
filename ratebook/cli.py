"""Command-line interface: ``ratebook <job> --source <tables> [--target <warehouse>] ...``.

Every public function in ``plans``, ``streaming.jobs`` and ``upkeep`` is exposed as a subcommand,
with its parameters as options.
"""

import argparse
import inspect
import json
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from types import ModuleType

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from ratebook import upkeep
from ratebook.functions.times import time_literal
from ratebook.plans import (
    archives,
    charges,
    history,
    loads,
    monitoring,
    replays,
    site,
    staged,
)
from ratebook.publisher import Publisher
from ratebook.schemas import LOAD_ERRORS
from ratebook.session import build_session
from ratebook.sources.warehouse import Warehouse
from ratebook.streaming import jobs as streams
from ratebook.streaming.feeds import Feed


def _public_functions(*modules: ModuleType) -> list[Callable]:
    """Return the public functions defined in the given modules, in definition order."""
    return [
        member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    ]


BATCH_JOBS = _public_functions(
    loads, site, archives, staged, history, charges, monitoring, replays
)
STREAMS = _public_functions(streams)

# These jobs return the history even if a release fails; the command then exits with status 1.
_FAIL_ON_ERROR_JOBS = (
    loads.load_new_releases,
    loads.merge_staged_releases,
    loads.merge_by_load_group,
)

# Maximum number of errors to print. The warehouse error log has the full list.
_MAX_ERRORS_SHOWN = 20

_HELP = {
    "source": "folder of <table>.parquet, or catalog:<database>",
    "target": "root folder of the warehouse",
    "table": "name of a table of the warehouse",
    "folder": "landing folder of archives",
    "load_time": "stamp for new versions, like 2024-01-01T06:00",
    "as_of": "act as at this time",
    "streamed_codes": "take the billed codes that keep_billed_codes keeps, not the charges",
    "as_files": "the feed is a landing folder of archives",
    "own_staging": "merge what stage_releases left in the warehouse",
    "cutoff": "undo the loads after this time",
    "publisher": "JSON file with the fields in which the publisher differs from the default",
    "url": "JDBC address of the database",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_parser().parse_args(argv))
    runner = options.pop("run")
    job = options.pop("job")
    return runner(build_session(), job, **options)


def _run_batch(
    spark: SparkSession, job: Callable, output: str | None, **options: object
) -> int:
    started_at = datetime.now()
    result = job(spark, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)
    if not options.get("target"):
        return 0

    is_current_run = (col("source_name") == job.__name__) & (
        col("logged_at") >= time_literal(started_at)
    )
    errors_df = (
        Warehouse(spark, options["target"]).read(LOAD_ERRORS).filter(is_current_run)
    )
    errors = errors_df.select("error_desc").take(_MAX_ERRORS_SHOWN)
    for error in errors:
        print(error.error_desc, file=sys.stderr)
    if len(errors) == _MAX_ERRORS_SHOWN and (
        n_omitted := errors_df.count() - _MAX_ERRORS_SHOWN
    ):
        print(f"and {n_omitted} more, in the table {LOAD_ERRORS.name}", file=sys.stderr)
    return 1 if errors and job in _FAIL_ON_ERROR_JOBS else 0


def _run_stream(
    spark: SparkSession,
    job: Callable,
    feed: str,
    target: str,
    interval: str | None,
    **options: object,
) -> int:
    job(
        Feed(spark, feed, interval), Warehouse(spark, target), **options
    ).awaitTermination()
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratebook")
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(job: Callable, runner: Callable) -> argparse.ArgumentParser:
        doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        command.set_defaults(job=job, run=runner)
        for parameter in inspect.signature(job).parameters.values():
            is_keyword_only = parameter.kind is parameter.KEYWORD_ONLY
            if (
                parameter.annotation not in (SparkSession, Feed, Warehouse)
                and not is_keyword_only
            ):
                _add_option(command, parameter)
        return command

    for job in BATCH_JOBS + _public_functions(upkeep):
        command = add_command(job, _run_batch)
        command.add_argument(
            "--output", help="write the result to this new folder, as Parquet"
        )
    for job in STREAMS:
        command = add_command(job, _run_stream)
        command.add_argument(
            "--feed", required=True, help="folder in which files arrive"
        )
        command.add_argument("--target", required=True, help=_HELP["target"])
        command.add_argument(
            "--interval", help='keep running and look this often, like "1 hour"'
        )
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    help_text = _HELP.get(parameter.name, "default: %(default)s")
    param_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    if parameter.default is parameter.empty:
        command.add_argument(flag, required=True, help=help_text)
    elif param_type is bool:
        command.add_argument(flag, action="store_true", help=help_text)
    else:
        converter = {datetime: datetime.fromisoformat, Publisher: _read_publisher}.get(
            param_type, param_type
        )
        command.add_argument(
            flag, type=converter, default=parameter.default, help=help_text
        )


def _read_publisher(path: str) -> Publisher:
    return Publisher(**json.loads(Path(path).read_text()))
