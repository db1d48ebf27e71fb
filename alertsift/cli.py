"""CLI entry point: ``alertsift job NAME`` runs a warehouse job, and ``alertsift plan NAME`` runs a plan on a folder."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from types import ModuleType, NoneType, UnionType
from typing import Literal, get_args, get_origin

from alertsift import commands
from alertsift.plans import (
    features,
    history,
    ingest,
    monitoring,
    quality,
    scoring,
    streams,
    training,
    triage,
)
from alertsift.session import build_session
from alertsift.sources.exports import write_csv
from alertsift.sources.warehouse import Warehouse

PLAN_MODULES = (
    ingest,
    history,
    features,
    scoring,
    streams,
    training,
    quality,
    triage,
    monitoring,
)


def iter_public_functions(*modules: ModuleType) -> Iterator[Callable]:
    """Yield the public functions defined in each module, in definition order."""
    for module in modules:
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                yield member


def _argument_kwargs(annotation: object) -> dict:
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _argument_kwargs(
            next(type_arg for type_arg in type_args if type_arg is not NoneType)
        )
    if origin is Sequence:
        return {"nargs": "*", "type": type_args[0]}
    if origin is Literal:
        return {"choices": type_args}
    return (
        {"action": argparse.BooleanOptionalAction}
        if annotation is bool
        else {"type": annotation}
    )


def _add_subcommand(
    subparsers, function: Callable, shared: Sequence[argparse.ArgumentParser]
) -> None:
    """Register a function as a subcommand, exposing every parameter except the first as a CLI argument."""
    summary = inspect.getdoc(function).splitlines()[0]
    name = function.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=summary.replace("%", "%%"), description=summary, parents=shared
    )
    parser.set_defaults(function=function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        kwargs = _argument_kwargs(parameter.annotation)
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **kwargs)
        else:
            option = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                option, default=parameter.default, help="default: %(default)s", **kwargs
            )


def build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--csv",
        metavar="FOLDER",
        help="write the whole result there instead of showing its first rows",
    )
    output_parser.add_argument(
        "--rows",
        type=int,
        default=100,
        help="how many rows to show (default: %(default)s)",
    )
    storage_parser = argparse.ArgumentParser(add_help=False)
    storage_parser.add_argument(
        "--warehouse", required=True, metavar="FOLDER", help="where the tables are kept"
    )
    storage_parser.add_argument(
        "--base",
        metavar="FOLDER",
        help="Parquet tables that the warehouse starts out with",
    )

    parser = argparse.ArgumentParser(
        prog="alertsift", description="Security-alert triage analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    jobs = subparsers.add_parser("job", help="run a job on a warehouse").add_subparsers(
        required=True, metavar="JOB"
    )
    for function in iter_public_functions(commands):
        _add_subcommand(jobs, function, [storage_parser, output_parser])
    plans = subparsers.add_parser(
        "plan", help="run a plan over a folder"
    ).add_subparsers(required=True, metavar="PLAN")
    for function in iter_public_functions(*PLAN_MODULES):
        _add_subcommand(plans, function, [output_parser])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job or plan, then display or export its result."""
    args = vars(build_parser().parse_args(argv))
    function = args.pop("function")
    csv_folder = args.pop("csv")
    num_rows = args.pop("rows")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("alertsift").setLevel(logging.INFO)

    spark = build_session()
    context = (
        Warehouse(spark, args.pop("warehouse"), args.pop("base"))
        if "warehouse" in args
        else spark
    )
    try:
        result_df = function(context, **args)
    except (FileExistsError, FileNotFoundError, LookupError, ValueError) as exc:
        raise SystemExit(f"alertsift: {type(exc).__name__}: {exc}") from exc
    if result_df is not None and csv_folder:
        write_csv(result_df, csv_folder)
    elif result_df is not None:
        result_df.show(num_rows, truncate=80)
