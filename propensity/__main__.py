"""Run a job from the command line: ``python -m propensity JOB INPUT_DIR [--output DIR]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from propensity.plans import (
    cleaning,
    explanations,
    exports,
    features,
    fitting,
    outcomes,
    profiling,
    score_log,
    scoring,
    studies,
    training_data,
)
from propensity.runtime import SESSION_SETTINGS
from propensity.sources.output import OutputFolder
from propensity.streaming import calls, monitors
from propensity.streaming import outcomes as outcome_streams

JOB_MODULES = (
    exports,
    profiling,
    cleaning,
    training_data,
    features,
    fitting,
    explanations,
    studies,
    scoring,
    outcomes,
    score_log,
    calls,
    monitors,
    outcome_streams,
)
JOBS = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}


def build_parser(jobs: Mapping[str, Callable], program: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run one of the jobs below."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        parameters = inspect.signature(job).parameters
        input_kind = "CSV files" if "csv_dir" in parameters else "Parquet tables"
        subparser.add_argument("input_dir", help=f"the folder of {input_kind}")
        subparser.add_argument(
            "--output", help="where to write the job's tables and models"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        for option in parameters.values():
            if isinstance(option.default, bool):
                subparser.add_argument(
                    f"--{option.name}", action=argparse.BooleanOptionalAction
                )
            elif isinstance(option.default, str):
                subparser.add_argument(f"--{option.name}")
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "propensity",
) -> None:
    args = build_parser(jobs, program).parse_args(argv)
    job = jobs[args.job]
    builder = SparkSession.builder.appName(f"{program} {args.job}")
    spark = (
        SparkSession.getActiveSession()
        or builder.config(map=SESSION_SETTINGS).getOrCreate()
    )

    parameters = inspect.signature(job).parameters
    provided_args = {
        name: value for name, value in vars(args).items() if value is not None
    }
    options = {
        name: provided_args[name] for name in parameters if name in provided_args
    }
    if "output_dir" in parameters:
        options["output_dir"] = OutputFolder(spark, args.output).path
        print(f"Writing to {options['output_dir']}")

    result_df = job(spark, args.input_dir, **options)
    if args.output and "output_dir" not in parameters:
        result_df = OutputFolder(spark, args.output).publish(args.job, result_df)
    result_df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
