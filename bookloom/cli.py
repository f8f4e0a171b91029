"""Command-line interface: each job in `bookloom.plans` is a subcommand, and its keyword arguments are options."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from bookloom.plans import (
    accounts,
    baselines,
    exports,
    loads,
    recommendations,
    renewals,
    reports,
    sales,
    spreadsheets,
    streams,
    training,
    weekly,
)
from bookloom.runtime import build_session
from bookloom.sources.store import Store

JOB_MODULES = (
    weekly,
    spreadsheets,
    loads,
    exports,
    sales,
    reports,
    accounts,
    baselines,
    recommendations,
    renewals,
    training,
    streams,
)

OPTION_HELP = {
    "out": "store that receives the job's tables",
    "inbox": "folder of uploaded XLSX files (default: restored from the workbooks table)",
    "mapping": "YAML file with the column mapping (default: exported from the column_aliases table)",
    "files": "folder of merged-bookings CSV files (default: the extract_lines table)",
    "landing": "folder in which Parquet deliveries arrive (default: backfill from the stored table)",
    "model": "store with the trained model (default: train one first)",
    "recommender": "store with the trained recommender (default: train one first)",
    "monthly": "store with the monthly popularity tables (default: build them first)",
    "rehearse": "also prove that repeating or stopping the job is safe (default: no)",
    "without": "statuses to leave out, separated by commas (default: none)",
}
OPTION_PARSING = {
    date: {"type": date.fromisoformat},
    bool: {"action": argparse.BooleanOptionalAction},
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `modules`, keyed by command name."""
    return {
        name.replace("_", "-"): job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bookloom", description="Booking analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir",
            help="folder of input tables, or a store that a load has written",
        )
        subparser.add_argument(
            "--master",
            help="Spark master URL (default: that of spark-submit, or local)",
        )
        subparser.add_argument(
            "--result",
            help="store in which to keep the job's result, under the job's name",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print (default: 20)"
        )
        type_hints = typing.get_type_hints(job)
        for option, default in (job.__kwdefaults__ or {}).items():
            option_type = next(
                iter(typing.get_args(type_hints[option])), type_hints[option]
            )
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                default=False if option == "rehearse" else default,
                required=option == "out",
                help=OPTION_HELP.get(option, f"default: {default}"),
                **OPTION_PARSING.get(option_type, {"type": option_type}),
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    args = build_parser(modules).parse_args(argv)
    job = discover_jobs(modules)[args.command]
    spark = build_session(args.master)
    result_df = job(
        spark,
        args.data_dir,
        **{option: getattr(args, option) for option in job.__kwdefaults__ or {}},
    )
    if args.result:
        result_df = Store(spark, args.result).save(job.__name__, result_df)
    result_df.show(args.show, truncate=40)
    if "out" in args:
        output_store = Store(spark, args.out)
        print(f"Version {output_store.version} of {output_store.root} holds:")
        for table, entry in sorted(output_store.tables.items()):
            print(
                f"  {table}",
                *(output_store.folders(table) if entry.file_format == "csv" else []),
            )
