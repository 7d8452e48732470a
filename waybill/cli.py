"""Run a migration job from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
import os
import sys
from collections.abc import Sequence

from waybill.jobs import Job, all_jobs
from waybill.keys import KEYS_ENV_VAR, Keyring
from waybill.session import build_session
from waybill.sources.relational import JdbcSource
from waybill.storage import staged, new_work_folder, write_table


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        flag = "--" + name.replace("_", "-")
        if name == "keys":
            # The public rehearsal keys are opt-in, so they are never used on real data by default.
            group = parser.add_mutually_exclusive_group(
                required=KEYS_ENV_VAR not in os.environ
            )
            group.add_argument(
                flag,
                type=Keyring.from_secret,
                metavar="HANDLE",
                help="env:VARIABLE or file:PATH",
            )
            group.add_argument(
                "--rehearsal-keys",
                dest=name,
                action="store_const",
                const=Keyring.for_rehearsal("v1"),
            )
        elif name == "source":
            parser.add_argument(
                flag,
                type=lambda text: JdbcSource(**json.loads(text)),
                help="a JdbcSource as JSON",
            )
        elif (
            parameter.kind is parameter.KEYWORD_ONLY
            and "DataFrame" not in parameter.annotation
        ):
            is_text = parameter.annotation.startswith("str")
            converter, metavar = (str, "TEXT") if is_text else (json.loads, "JSON")
            parser.add_argument(
                flag,
                type=converter,
                metavar=metavar,
                required=parameter.default is parameter.empty,
            )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    parser = argparse.ArgumentParser(prog="waybill", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument("data_dir", help="the folder that holds the tables")
        subparser.add_argument(
            "--report",
            metavar="PATH",
            help="store the whole report instead of showing its start",
        )
        subparser.set_defaults(job=job)
        _add_job_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then print its report or write it to storage."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    report_path = options.pop("report", None)
    spark = build_session()
    if "out" not in options and "out" in inspect.signature(job).parameters:
        options["out"] = new_work_folder(spark, job.__name__)
        print(f"storing this run in {options['out']}", file=sys.stderr)
    report = job(spark, **options)
    if report_path:
        with staged(spark, report_path) as staging_path:
            write_table(report, staging_path)
    else:
        report.show(50, truncate=60)
