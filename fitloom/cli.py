"""Run a built-in job from the command line."""

import argparse
import ast
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from fitloom.plans import ingest
from fitloom.plans.cars import fuel_economy
from fitloom.plans.digits import recognition
from fitloom.plans.passengers import features, survival
from fitloom.plans.passengers import profiles as passenger_profiles
from fitloom.plans.reviews import bags, bayes, cleaning, corpus, forests, vectors
from fitloom.plans.reviews import scoring as review_scoring
from fitloom.plans.taxi import baselines, clusters, lines, rides, scoring, tips
from fitloom.plans.taxi import profiles as taxi_profiles
from fitloom.session import get_session
from fitloom.sources.sinks import write_table
from fitloom.sources.tables import QUOTED_REVIEWS_KEY, SINGLE_LINE_PASSENGERS_KEY
from fitloom.streaming import jobs as streams

JOB_MODULES = (
    ingest,
    *(lines, taxi_profiles, rides, baselines, clusters, tips, scoring),
    *(features, passenger_profiles, survival, fuel_economy, recognition),
    *(corpus, cleaning, bags, bayes, vectors, forests, review_scoring),
    streams,
)
# Maps each raw file format flag to its session config key and help text.
FILE_FLAGS = {
    "--quoted-reviews": (QUOTED_REVIEWS_KEY, "the fields of review files are quoted"),
    "--single-line-passengers": (
        SINGLE_LINE_PASSENGERS_KEY,
        "passenger files may be split by line",
    ),
}


def available_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return public functions taking `(spark, data_dir, ...)`, excluding `load_*` helpers."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith(("_", "load_"))
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def _accepts_output_dir(job: Callable[..., DataFrame]) -> bool:
    return "output_dir" in inspect.signature(job).parameters


def _writes_own_tables(job: Callable[..., DataFrame]) -> bool:
    """Return whether the job requires `output_dir`, in which case it writes its own output."""
    parameter = inspect.signature(job).parameters.get("output_dir")
    return parameter is not None and parameter.default is parameter.empty


def _format_defaults(job: Callable[..., DataFrame]) -> str:
    return ", ".join(
        f"{name}={parameter.default!r}"
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "output_dir"
        and isinstance(parameter.default, (int, float, tuple, type(None)))
    )


def _option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fitloom", description=__doc__)
    for flag, (config_key, help_text) in FILE_FLAGS.items():
        parser.add_argument(
            flag, dest="flags", action="append_const", const=config_key, help=help_text
        )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        job_parser.add_argument(
            "data_dir", help="the folder with the input tables or files"
        )
        job_parser.add_argument(
            "--output-dir",
            required=_accepts_output_dir(job),
            help="the folder for the job's tables, models and reports",
        )
        job_parser.add_argument(
            "--set",
            dest="options",
            metavar="NAME=VALUE",
            type=_option,
            action="append",
            default=[],
            help=f"a further argument of the job; defaults: {_format_defaults(job) or 'none listed'}",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Parse command-line arguments and run the selected job from `modules`."""
    jobs = available_jobs(modules)
    args = _build_parser(jobs).parse_args(argv)
    job, options = jobs[args.job], dict(args.options)
    if _accepts_output_dir(job):
        options["output_dir"] = args.output_dir
    spark = get_session(settings=dict.fromkeys(args.flags or (), "true"))
    result_df = job(spark, args.data_dir, **options)
    if args.output_dir and not _writes_own_tables(job):
        write_table(result_df, f"{args.output_dir}/result")
    else:
        result_df.show()
