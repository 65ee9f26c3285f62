"""Command-line interface: ``python -m tidemark <plan> <data_dir> [options]``.

Each public function in :mod:`tidemark.plans` is a subcommand, with its parameters as options.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import typing
from collections.abc import Callable, Iterable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tidemark.plans import (
    alerts,
    datasets,
    external,
    messages,
    metrics,
    models,
    psi,
    registry,
    reports,
    series,
    streams,
)
from tidemark.session import build_session

Plan = Callable[..., DataFrame]

_TABLE_PLAN_MODULES = (
    datasets,
    psi,
    reports,
    messages,
    streams,
    models,
    registry,
    metrics,
    series,
    alerts,
)


def available_plans(
    modules: Sequence[ModuleType] = _TABLE_PLAN_MODULES,
) -> dict[str, Plan]:
    """Return the public functions of ``modules`` by name; defaults to the table-based plans."""
    return {
        name: plan
        for module in modules
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the monitoring commands."""
    plans = available_plans([*_TABLE_PLAN_MODULES, external])
    return build_plan_parser(plans.values(), "tidemark", "Drift monitoring on Spark.")


def build_plan_parser(
    plans: Iterable[Plan], prog: str, description: str
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per plan."""
    parser = argparse.ArgumentParser(prog=prog, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="plan")
    for plan in plans:
        doc = inspect.getdoc(plan)
        subparser = subparsers.add_parser(
            plan.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(plan=plan)
        _add_parameters(subparser, plan)
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run one plan, and show or save its result."""
    options = vars((parser or build_parser()).parse_args(argv))
    plan = options.pop("plan")
    output_path = options.pop("save")
    master = options.pop("master")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    result = plan(build_session(f"tidemark {plan.__name__}", master), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=60)


def _add_parameters(subparser: argparse.ArgumentParser, plan: Plan) -> None:
    hints = typing.get_type_hints(plan)
    for name, parameter in list(inspect.signature(plan).parameters.items())[1:]:
        param_type = (typing.get_args(hints[name]) or (hints[name],))[0]
        flag = f"--{name.replace('_', '-')}"
        if parameter.default is parameter.empty:
            subparser.add_argument(name)
        elif param_type is bool:
            subparser.add_argument(flag, action="store_true")
        else:
            converter = dt.date.fromisoformat if param_type is dt.date else param_type
            subparser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )
