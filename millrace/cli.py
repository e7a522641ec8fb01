"""The ``millrace`` CLI: run jobs and pipeline specs, and manage their stores."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from millrace.jobs.pipelines import ingest_from_spec
from millrace.jobs.registry import discover_jobs, parameters
from millrace.plans.pipeline import ROWS_TABLE
from millrace.session import build_session
from millrace.sinks.store import Store


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    options = _parser().parse_args(argv)
    options.command(options)


def _list_jobs(options: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _explain_job(options: argparse.Namespace) -> None:
    """Show what a job does and which parameters it takes."""
    job = discover_jobs()[options.job]
    print(inspect.getdoc(job), end="\n\n")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        print(f"  {parameter.replace(annotation=parameter.empty)}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a job, and show its result or write it as Parquet."""
    job = discover_jobs()[options.job]
    settings = dict(options.settings)
    if options.warehouse:
        settings["warehouse"] = options.warehouse
    if unknown_params := sorted(settings.keys() - parameters(job)[2:]):
        raise SystemExit(f"{options.job} takes no {', '.join(unknown_params)}")
    _write_or_show(job(build_session(), options.source, **settings), options.output)


def _ingest(options: argparse.Namespace) -> None:
    """Run a pipeline spec on a landing directory."""
    spec = json.loads(options.spec.read_text())
    ingest_from_spec(build_session(), options.source, options.warehouse, spec).show(
        truncate=False
    )


def _read_table(options: argparse.Namespace) -> None:
    """Show a stored table, or write it as plain Parquet."""
    _write_or_show(
        Store(build_session(), options.store).read(options.table), options.output
    )


def _show_store(options: argparse.Namespace) -> None:
    """Show a store's version, progress, table directories and obsolete directories."""
    store = Store(build_session(), options.store)
    status = {
        "version": store.version,
        "progress": store.progress,
        "tables": {name: store.parts(name) for name in store.tables},
        "obsolete": store.obsolete_parts(),
    }
    print(json.dumps(status, indent=2))


def _compact_store(options: argparse.Namespace) -> None:
    """Compact each table in a store into a single part. The store's job must not be running."""
    store = Store(build_session(), options.store)
    for name in store.tables:
        if len(store.parts(name)) > 1:
            store.compact(name)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show()


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "millrace", description="Change-data ingestion on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    commands = {}
    for name, handler in {
        "jobs": _list_jobs,
        "explain": _explain_job,
        "run": _run_job,
        "ingest": _ingest,
        "read": _read_table,
        "status": _show_store,
        "compact": _compact_store,
    }.items():
        commands[name] = subparsers.add_parser(name, help=handler.__doc__)
        commands[name].set_defaults(command=handler)

    for name in ("explain", "run"):
        commands[name].add_argument("job", choices=discover_jobs(), metavar="job")
    for name in ("run", "ingest"):
        commands[name].add_argument(
            "--source", required=True, help="the landing folder"
        )
        commands[name].add_argument(
            "--warehouse",
            required=name == "ingest",
            help="where tables and progress are kept",
        )
    for name in ("read", "status", "compact"):
        commands[name].add_argument("store", help="<warehouse>/<job or destination>")
    for name in ("run", "read"):
        commands[name].add_argument("--output", help="a new folder for the rows")
    commands["read"].add_argument("table", nargs="?", default=ROWS_TABLE)
    commands["ingest"].add_argument("spec", type=Path, help="a JSON file")
    commands["run"].add_argument(
        "--set",
        dest="settings",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    return parser
