"""Command-line interface: ``python -m groundtime JOB ...``.

Each job is exposed as a subcommand. Required parameters become positional arguments and those with defaults
become options. A config dataclass parameter, such as ``rules``, expands to one option per field.
"""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from types import ModuleType
from typing import Any

from groundtime.plans import (
    cautious,
    cleaning,
    datasets,
    dependence,
    deployment,
    diagnostics,
    evaluation,
    explanations,
    features,
    flights,
    forests,
    history,
    networks,
    samples,
    stores,
    tuning,
    turnarounds,
    uncertainty,
)
from groundtime.session import build_session
from groundtime.streaming import jobs as streams

_PROCESSING_MODULES = (cleaning, flights, turnarounds, stores, diagnostics, datasets)
_MODELLING_MODULES = (
    samples,
    features,
    history,
    forests,
    networks,
    cautious,
    tuning,
    evaluation,
    explanations,
    deployment,
)
_JOB_MODULES = (
    *_PROCESSING_MODULES,
    *_MODELLING_MODULES,
    uncertainty,
    dependence,
    streams,
)


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Callable]:
    """Return the public functions that take ``spark`` and return a ``DataFrame`` or ``RunningJob``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if "spark" in job.__annotations__
        and job.__annotations__["return"] in ("DataFrame", "RunningJob")
    }


def _literal(text: str) -> Any:
    """Parse a Python literal such as a number, ``None`` or ``512,256``, falling back to the raw string."""
    try:
        return ast.literal_eval(text)
    except (SyntaxError, ValueError):
        return text


def _sequence(text: str) -> tuple:
    return tuple(_literal(item) for item in text.split(",") if item)


def _flatten_defaults(name: str, default: Any) -> Iterator[tuple[str, Any]]:
    if is_dataclass(default):
        for field in fields(default):
            yield from _flatten_defaults(field.name, getattr(default, field.name))
    else:
        yield name, default


def _apply_overrides(name: str, default: Any, overrides: Mapping[str, Any]) -> Any:
    if not is_dataclass(default):
        return overrides[name]
    return replace(
        default,
        **{
            f.name: _apply_overrides(f.name, getattr(default, f.name), overrides)
            for f in fields(default)
        },
    )


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _build_parser(
    jobs: Mapping[str, Callable], description: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="groundtime", description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job in jobs.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job_name,
            help=job_doc.splitlines()[0],
            description=job_doc,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        subparser.add_argument(
            "--result", metavar="PATH", help="write the result to a new Parquet table"
        )
        for parameter in _get_job_parameters(job):
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
                continue
            option_group = subparser
            if is_dataclass(parameter.default):
                option_group = subparser.add_argument_group(
                    parameter.name, inspect.getdoc(parameter.default)
                )
            for name, default in _flatten_defaults(parameter.name, parameter.default):
                is_string = (
                    isinstance(default, str) or parameter.annotation == "str | None"
                )
                arg_type = (
                    str
                    if is_string
                    else _sequence if isinstance(default, tuple) else _literal
                )
                flag = f"--{name.replace('_', '-')}"
                option_group.add_argument(
                    flag,
                    type=arg_type,
                    default=default,
                    metavar="VALUE",
                    help="default: %(default)s",
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    *,
    modules: Sequence[ModuleType] = _JOB_MODULES,
    description: str = "Derive and predict aircraft turnaround times.",
) -> None:
    """Run the selected job from ``modules``, then show its result or write it to Parquet."""
    jobs = discover_jobs(modules)
    args = vars(_build_parser(jobs, description).parse_args(argv))
    job = jobs[args["job"]]
    job_kwargs = {
        parameter.name: _apply_overrides(parameter.name, parameter.default, args)
        for parameter in _get_job_parameters(job)
    }

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("groundtime").setLevel(logging.INFO)
    job_output = job(build_session(), **job_kwargs)
    result = (
        job_output.result()
        if isinstance(job_output, streams.RunningJob)
        else job_output
    )
    if args["result"]:
        result.write.parquet(args["result"])
    else:
        result.show(truncate=40)
