"""Clean, load and audit employee records.

A table is in a database if --jdbc-url or spark.rostersift.jdbc.url names one, and otherwise in the
--warehouse folder; a command that can only write a folder refuses to run if a database is named. The exit
status is 0 on success and 1 if a table is missing or a load is refused.
"""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException

from rostersift import commands
from rostersift.catalog import QUERIES
from rostersift.plans.changes.upsert import UnmergeableTableError
from rostersift.plans.cleaning.jobs import LoadMismatchError
from rostersift.plans.schema import TARGET_TABLE
from rostersift.session import build_session
from rostersift.sources.jdbc import DatabaseError
from rostersift.workspace import temporary_results

log = logging.getLogger(__name__)

# Errors whose message tells the user all there is to know.
EXPLAINED_ERRORS = (
    commands.CommandError,
    DatabaseError,
    LoadMismatchError,
    UnmergeableTableError,
    FileExistsError,
    FileNotFoundError,
    AnalysisException,
)


def build_parser() -> ArgumentParser:
    """Return the parser of all commands."""
    parser = ArgumentParser(prog="rostersift", description=__doc__)
    parser.add_argument(
        "--master",
        help="the Spark master; by default that of spark-submit, or this machine",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")

    def add(run: Callable[..., None], *options: ArgumentParser) -> None:
        name = run.__name__.replace("_", "-")
        subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=options
        ).set_defaults(run=run)

    inbox = _build_shared_argument("inbox", "a CSV file, or a folder of them")
    updates = _build_shared_argument(
        "updates", "a Parquet file of raw updates, or a folder of them"
    )
    destination = _build_shared_argument(
        "destination", "the folder under which the files are written"
    )
    name = _build_shared_argument(
        "name", "a query from the list command", choices=QUERIES, metavar="name"
    )
    data_dir = _build_shared_argument(
        "data_dir", "the folder that holds the input tables"
    )
    table = _build_shared_argument(
        "--table", "the employee table (default: %(default)s)", default=TARGET_TABLE
    )
    warehouse = _build_shared_argument(
        "--warehouse", "the folder for tables and reports", required=True
    )
    optional_warehouse = _build_shared_argument(
        "--warehouse", "the folder for tables and reports"
    )
    as_of = _build_shared_argument(
        "--as-of",
        "the day taken for today",
        type=date.fromisoformat,
        default=date.today(),
    )
    rows = _build_shared_argument(
        "--rows", "how many rows to print (default: %(default)s)", type=int, default=100
    )
    tolerance = _build_shared_argument(
        "--max-failure-pct",
        "what a check tolerates (default: %(default)s)",
        type=int,
        default=5,
    )
    every = _build_shared_argument(
        "--every",
        "keep running at this interval, such as '1 minute'; otherwise stop when caught up",
    )
    by = _build_shared_argument(
        "--by", "the text columns to make folders for", nargs="+"
    )
    keep = _build_shared_argument(
        "--keep",
        "how many versions stay readable (default: %(default)s)",
        type=int,
        default=2,
    )
    secret = _build_shared_argument(
        "--secret-file",
        "a file with the key for the pseudonyms",
        type=_text_of,
        required=True,
    )
    database = (
        _build_shared_argument("--jdbc-url", "the database"),
        _build_shared_argument(
            "--jdbc-properties",
            "a file of NAME=VALUE lines, such as the password",
            type=_properties,
            default={},
        ),
        _build_shared_argument(
            "--jdbc-connections", "how many tasks use the database at once", type=int
        ),
    )

    add(commands.load, inbox, table, *database, optional_warehouse, as_of)
    add(commands.load_checked, inbox, table, *database, warehouse, as_of)
    add(commands.load_audited, inbox, table, *database, as_of, rows)
    add(commands.load_new, inbox, table, warehouse, as_of)
    add(commands.publish, inbox, table, warehouse, as_of, tolerance)
    add(commands.merge, updates, table, *database, warehouse, as_of)
    add(commands.watch, inbox, warehouse, as_of, every)
    add(commands.check_files, inbox, warehouse, rows)
    add(commands.repair_files, inbox, destination, warehouse)
    add(commands.repair, inbox, destination, as_of)
    add(commands.audit, table, *database, optional_warehouse, as_of, rows)
    add(commands.check_table, table, *database, optional_warehouse, rows)
    add(commands.export, destination, table, *database, optional_warehouse, by)
    add(commands.deidentify, destination, table, *database, optional_warehouse, secret)
    add(commands.superseded, table, warehouse, keep)
    add(commands.query, name, data_dir, *database, optional_warehouse, as_of, rows)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(arguments)
    if options.command == "list":
        for name, function in QUERIES.items():
            print(f"{name:<28}{inspect.getdoc(function).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rostersift").setLevel(logging.INFO)
    spark = build_session(
        master=options.master, settings=_parse_key_value_pairs(options.conf)
    )
    try:
        with temporary_results():
            options.run(spark, options)
    except EXPLAINED_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0


def _build_shared_argument(name: str, meaning: str, **settings: Any) -> ArgumentParser:
    """One argument, in a form that several commands can share."""
    holder = ArgumentParser(add_help=False)
    holder.add_argument(name, help=meaning, **settings)
    return holder


def _text_of(path: str) -> str:
    try:
        return Path(path).read_text(encoding="utf-8").strip()
    except OSError as error:
        raise ArgumentTypeError(str(error)) from error


def _properties(path: str) -> dict[str, str]:
    return _parse_key_value_pairs(
        line
        for line in _text_of(path).splitlines()
        if line.strip() and not line.startswith("#")
    )


def _parse_key_value_pairs(lines: Iterable[str]) -> dict[str, str]:
    return {
        name.strip(): value.strip()
        for name, _, value in (line.partition("=") for line in lines)
    }
