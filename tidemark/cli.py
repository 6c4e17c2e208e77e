"""Sync tables from a file of definitions, or list and run the ready-made jobs."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence
from pathlib import Path

from tidemark.errors import TidemarkError
from tidemark.jobs.catalog import JOBS
from tidemark.session import build_session
from tidemark.streaming.sync import get_sync_status, sync_tables


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except TidemarkError as error:
        print(f"tidemark: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "definitions", type=Path, help="JSON list of names with stream options"
    )
    common_parser.add_argument(
        "root", help="folder for the copies and their checkpoints"
    )
    sync_parser = subparsers.add_parser(
        "sync", parents=[common_parser], help="bring the copies up to date"
    )
    sync_parser.set_defaults(command=_run_sync)
    status_parser = subparsers.add_parser(
        "status", parents=[common_parser], help="show how far the copies lag"
    )
    status_parser.set_defaults(command=_print_status)

    subparsers.add_parser("list", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )

    run_parser = subparsers.add_parser("run", help="run a ready-made job")
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("tables", help="folder that holds the billing tables")
    run_parser.add_argument(
        "--output", help="new folder for the result as Parquet; else it is shown"
    )
    run_parser.set_defaults(command=_run)
    return parser


def _run_sync(options: argparse.Namespace) -> None:
    for result in sync_tables(
        build_session(), _load_definitions(options), options.root
    ):
        print(f"{result.name}: {result.n_added} rows added, {result.n_total} in all")


def _print_status(options: argparse.Namespace) -> None:
    for status in get_sync_status(
        build_session(), _load_definitions(options), options.root
    ):
        offset_summary = f"committed {status.committed or 'nothing'}, newest {status.newest or 'none'}"
        print(f"{status.name}: {offset_summary}, {status.n_pending} rows pending")


def _load_definitions(options: argparse.Namespace) -> list[dict]:
    return json.loads(options.definitions.read_text(encoding="utf-8"))


def _list_jobs(_options: argparse.Namespace) -> None:
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        print(f"{name:{width}}  {job.__doc__.splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    result_df = JOBS[options.job](build_session(), options.tables)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)
