"""Command-line interface: one subcommand per job, with options generated from its keyword-only parameters."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tallygraph import scratch
from tallygraph.plans import (
    catalogue,
    graph,
    ingest,
    models,
    refresh,
    reports,
    similarity,
    streams,
    summaries,
)
from tallygraph.session import build_session
from tallygraph.sources import files
from tallygraph.sources.sinks import write_table
from tallygraph.sources.store import Store

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    reports, ingest, catalogue, summaries, similarity, graph, refresh, streams, models
)


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = JOBS,
    program: str = "tallygraph",
) -> None:
    """Run one job. If it does not write its own output, write its result to ``output/table``.

    Changes reported by a refresh job are written to ``output/changes/<version>``.
    """
    options = vars(_build_parser(jobs, program).parse_args(argv))
    job_name = options.pop("job")
    output = options.pop("output")
    show_rows = options.pop("show")
    input_dir = options.pop("input")
    tables = options.pop("table")
    job = jobs[job_name]
    inputs = input_dir or dict(tables)
    spark = build_session(f"tallygraph {job_name}", dict(options.pop("conf")))
    with scratch.temporary(spark):
        if "output" in inspect.signature(job).parameters:
            result = job(spark, inputs, output, **options)
        else:
            result = write_table(job(spark, inputs, **options), f"{output}/table")
        if job in refresh.REPORTING_CHANGES:
            result = _write_changes(result, output)
        if show_rows:
            result.show(show_rows, truncate=False)


def _write_changes(changes: DataFrame, output: str) -> DataFrame:
    """Write the change log for the current store version, unless one already exists.

    A no-op run creates no new version, so it must not overwrite the latest version's change log.
    """
    spark = changes.sparkSession
    path = f"{output}/changes/{Store(spark, output).version}"
    already_written = files.exists(spark, path) and not files.is_empty_folder(
        spark, path
    )
    return changes if already_written else write_table(changes, path)


def _build_parser(jobs: Mapping[str, Job], program: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run one analytics job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        epilog = inspect.getdoc(inspect.getmodule(job)).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=epilog,
        )
        input_group = subparser.add_mutually_exclusive_group(required=True)
        input_group.add_argument(
            "--input", metavar="FOLDER", help="the folder that holds the input tables"
        )
        input_group.add_argument(
            "--table",
            nargs=2,
            action="append",
            metavar=("NAME", "PATH"),
            help="one input table; repeat as needed",
        )
        subparser.add_argument(
            "--output", required=True, metavar="FOLDER", help="where the results go"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="N",
            help="also print N rows of the result",
        )
        subparser.add_argument(
            "--conf",
            nargs=2,
            action="append",
            default=[],
            metavar=("KEY", "VALUE"),
            help="one Spark setting",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_get_argument_options(parameter),
                )
    return parser


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    return {
        "type": next(iter(get_args(annotation)), annotation),
        "nargs": "+" if get_origin(annotation) is Sequence else None,
        "default": parameter.default,
        "help": "default: %(default)s",
    }
