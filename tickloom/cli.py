"""CLI entry point: `python -m tickloom JOB --input DIR [--output DIR] [--set NAME=VALUE]`."""

import argparse
import dataclasses
import inspect
import json
import logging
import os
import tempfile
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from tickloom.plans import (
    colocation,
    compaction,
    context,
    evaluation,
    explanations,
    ingestion,
    precedents,
    preparation,
    profiles,
    retraining,
    scoring,
    stores,
    tick_features,
    training,
    trials,
    tuning,
)
from tickloom.session import build_session
from tickloom.sources.storage import LOCAL_SCRATCH_ENV_VAR
from tickloom.streaming import forecasts, ticks

_JOB_MODULES = (
    ingestion,
    tick_features,
    context,
    profiles,
    preparation,
    stores,
    colocation,
    compaction,
    training,
    retraining,
    tuning,
    trials,
    scoring,
    precedents,
    evaluation,
    explanations,
    ticks,
    forecasts,
)


def jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Callable]:
    """Return public functions whose first parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _replace_at_path(config: object, path: Sequence[str], value: object) -> object:
    """Return a copy of a nested mapping or dataclass with the value at `path` replaced."""
    if not path:
        return value
    name, rest = path[0], path[1:]
    if isinstance(config, Mapping):
        return {**config, name: _replace_at_path(config.get(name), rest, value)}
    if not dataclasses.is_dataclass(config) or not hasattr(config, name):
        raise ValueError(f"there is no setting {name!r}")
    return dataclasses.replace(
        config, **{name: _replace_at_path(getattr(config, name), rest, value)}
    )


def parse_job_arguments(job: Callable, assignments: Sequence[str]) -> dict:
    """Parse assignments like `settings.max_depth=5` into kwargs. Values are JSON or plain text."""
    parameters = inspect.signature(job).parameters
    job_kwargs = {}
    for assignment in assignments:
        key, _, raw_value = assignment.partition("=")
        name, *path = key.split(".")
        if name not in list(parameters)[2:]:
            raise ValueError(f"{job.__name__} has no parameter {name!r}")
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        job_kwargs[name] = _replace_at_path(
            job_kwargs.get(name, parameters[name].default), path, value
        )
    for name, parameter in list(parameters.items())[2:]:
        if parameter.default is parameter.empty and name not in job_kwargs:
            raise ValueError(f"{job.__name__} needs --set {name}=...")
    return job_kwargs


def _build_parser(jobs_by_name: Mapping[str, Callable]) -> argparse.ArgumentParser:
    job_summaries = [
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in jobs_by_name.items()
    ]
    parser = argparse.ArgumentParser(
        prog="tickloom",
        description="Tick features, volatility models and live market statistics on Spark.",
        epilog="\n".join(["jobs:", *job_summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs_by_name, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--input", required=True, help="the folder with the input tables"
    )
    parser.add_argument("--output", help="the folder for what the job stores")
    parser.add_argument(
        "--result", help="write the returned rows here as Parquet, and show none"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    repeatable = {"action": "append", "default": [], "metavar": "NAME=VALUE"}
    parser.add_argument("--set", help="a parameter of the job", **repeatable)
    parser.add_argument("--conf", help="a Spark setting", **repeatable)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    jobs_by_name = jobs(modules)
    parser = _build_parser(jobs_by_name)
    options = parser.parse_args(argv)
    output_override = (
        [f"output_dir={json.dumps(options.output)}"] if options.output else []
    )
    try:
        job_kwargs = parse_job_arguments(
            jobs_by_name[options.job], options.set + output_override
        )
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    os.environ.setdefault(
        LOCAL_SCRATCH_ENV_VAR, os.path.join(tempfile.gettempdir(), "tickloom")
    )
    spark = build_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )
    result_df = jobs_by_name[options.job](spark, options.input, **job_kwargs)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show()
