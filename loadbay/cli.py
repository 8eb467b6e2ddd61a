"""The command line. Every job is a command, with its parameters as options."""

import argparse
import inspect
import itertools
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import NoneType
from typing import Any, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loadbay.errors import CheckFailed, JobError
from loadbay.jobs import JOB_MODULES, Job
from loadbay.plans.ingest.event_deliveries import append_event_deliveries
from loadbay.plans.ingest.order_files import load_order_files
from loadbay.plans.ingest.order_inbox import load_order_inbox
from loadbay.plans.ingest.payment_files import load_payment_files
from loadbay.session import build_session
from loadbay.sinks.workspace import materialise, scratch_space
from loadbay.streaming.live import STREAMS, follow

# Jobs that take delivered files instead of the landing folder.
FILE_JOBS = (
    load_order_files,
    load_order_inbox,
    load_payment_files,
    append_event_deliveries,
)
JOB_GROUPS = {
    **{area.__doc__: area.JOBS for area in JOB_MODULES},
    "Jobs that read files as they are delivered.": (*FILE_JOBS, follow),
}


def main(
    arguments: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    groups: Mapping[str, Sequence[Job]] = JOB_GROUPS,
) -> None:
    """Run one of the jobs in ``groups``, in a new session unless one is given."""
    options = vars(_build_parser(groups).parse_args(arguments))
    if options.pop("command") == "list":
        print(_format_job_list(groups))
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    job = options.pop("job")
    handling = {name: options.pop(name) for name in ("output_dir", "show", "fail_if")}
    spark = spark or build_session()
    try:
        with scratch_space(spark):
            _output_result(job(spark, **options), **handling)
    except (JobError, AnalysisException) as error:
        sys.exit(f"{job.__name__}: {error}")


def _output_result(
    result: DataFrame, output_dir: str | None, show: int, fail_if: str | None
) -> None:
    """Write or print the result, then fail if any of its rows meets the condition."""
    if output_dir:
        result.write.parquet(output_dir)
        result = result.sparkSession.read.parquet(output_dir)
    elif show:
        result = materialise(result, "result") if fail_if else result
        result.show(show, truncate=False)
    if fail_if and (count := result.filter(fail_if).count()):
        raise CheckFailed(f"{count} rows have {fail_if}")


def _build_parser(groups: Mapping[str, Sequence[Job]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loadbay",
        description="ETL jobs for an order warehouse.",
        epilog="See 'loadbay list' for the jobs, and 'loadbay JOB --help' for one of them.",
    )
    commands = parser.add_subparsers(
        dest="command", required=True, metavar="list | JOB"
    )
    commands.add_parser("list", description="List the jobs.")
    for job in itertools.chain(*groups.values()):
        command = commands.add_parser(
            job.__name__,
            description=inspect.getdoc(job).replace("``", ""),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(command, parameter)
        command.add_argument(
            "--output-dir", help="write the result to this new Parquet folder"
        )
        command.add_argument(
            "--show", type=int, default=20, help="or else print this many rows"
        )
        command.add_argument(
            "--fail-if", help="fail if a result row meets this SQL condition"
        )
    return parser


def _add_parameter(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    kind, settings = parameter.annotation, {}
    is_required = parameter.default is parameter.empty
    if get_origin(kind) is Sequence:
        kind = get_args(kind)[0]
        settings = {"nargs": "+" if is_required else "*"}
    if parameter.name == "stream":
        settings["choices"] = STREAMS
    if is_required:
        command.add_argument(parameter.name, type=_get_type_parser(kind), **settings)
        return
    defaults = parameter.default if "nargs" in settings else [parameter.default]
    command.add_argument(
        "--" + parameter.name.replace("_", "-"),
        type=_get_type_parser(kind),
        default=parameter.default,
        help="default: " + " ".join(map(str, defaults)),
        **settings,
    )


def _get_type_parser(annotation: Any) -> Callable[[str], Any]:
    """How to read a value of an annotated type. Where it is optional, ``None`` is spelt out."""
    kind, *alternatives = get_args(annotation) or [annotation]

    def read(text: str) -> Any:
        if text == "None" and NoneType in alternatives:
            return None
        try:
            return date.fromisoformat(text) if kind is date else kind(text)
        except ValueError:
            raise argparse.ArgumentTypeError(
                f"{text!r} is no valid {kind.__name__}"
            ) from None

    return read


def _format_job_list(groups: Mapping[str, Sequence[Job]]) -> str:
    return "\n\n".join(
        "\n".join([title, *map(_summary, jobs)]) for title, jobs in groups.items()
    )


def _summary(job: Job) -> str:
    return f"  {job.__name__:29}{inspect.getdoc(job).splitlines()[0].replace('``', '')}"
