"""Expected rows for each job, computed from its Python reference model or its SQL statement."""

from __future__ import annotations

import json
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame

from millrace.jobs.registry import discover_jobs
from millrace.jobs.sql import load_statement, list_statement_names
from tests.helpers import assert_same_rows, records, run_sql
from tests.models import clinical, feeds, pipelines, tables

JOBS = discover_jobs()
MODELS = {
    name: model
    for module in (clinical, feeds, pipelines, tables)
    for name, model in vars(module).items()
    if name in JOBS
}
SPECIFIED_JOBS = sorted({*list_statement_names(), *MODELS})


def compute_expected_rows(job_name: str, source_dir: Path) -> list[dict]:
    if job_name in MODELS:
        return list(MODELS[job_name](source_dir))
    return run_sql(source_dir, load_statement(job_name))


def assert_matches_spec(job_name: str, result_df: DataFrame, source_dir: Path) -> None:
    assert_same_rows(
        _normalize_json_columns(records(result_df)),
        _normalize_json_columns(compute_expected_rows(job_name, source_dir)),
    )


def _normalize_json_columns(rows: Iterable[dict]) -> list[dict]:
    """Canonicalize ``*_json`` columns, since only their value is guaranteed, not their formatting."""

    def canonicalize(text: str) -> str:
        value = json.loads(text, parse_int=Decimal, parse_float=Decimal)
        return json.dumps(
            value, sort_keys=True, default=lambda n: {"#": str(n.normalize())}
        )

    return [
        {
            name: canonicalize(v) if v and name.endswith("_json") else v
            for name, v in row.items()
        }
        for row in rows
    ]
