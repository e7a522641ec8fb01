"""Spreadsheet jobs. Each fetch is a full snapshot of a sheet's grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.documents import Json
from millrace.operators.grids import (
    explode_grid_cells,
    parse_grid,
    explode_raw_rows,
    to_wide_table,
)
from millrace.plans.loads import load_incremental
from millrace.sinks.rules import Upsert
from millrace.sinks.store import Store, Transaction
from millrace.sources.pages import PAGE_ARRIVAL_COLUMNS, read_feed, parse_readable_pages

GRID_UPSERT = Upsert(["sheet_id"], PAGE_ARRIVAL_COLUMNS)


def sheet_values_snapshot(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert each fetched sheet's grid and return the cells with normalised column names."""
    store = Store.of_job(spark, warehouse, "sheet_values_snapshot")

    def write_batch(pages: DataFrame, transaction: Transaction) -> None:
        transaction.merge("sheets", fetched_grids(pages), GRID_UPSERT)

    load_incremental(store, read_feed(spark, source_dir, "sheet_grid"), write_batch)
    return sheet_cells(store.read("sheets"))


def read_sheet(
    spark: SparkSession, source_dir: str, sheet_id: str, use_header: bool = True
) -> DataFrame:
    """Read a sheet with one column per header, or as raw rows if ``use_header`` is false."""
    pages = read_feed(spark, source_dir, "sheet_grid").filter(
        F.col("resource") == sheet_id
    )
    sheet = GRID_UPSERT.combine(fetched_grids(pages))
    return to_wide_table(sheet) if use_header else explode_raw_rows(sheet, [])


def fetched_grids(pages: DataFrame) -> DataFrame:
    """Parse the grid from each readable page."""
    grid = parse_grid(Json("document")["values"]).alias("grid")
    sheet_id = F.col("resource").alias("sheet_id")
    return parse_readable_pages(pages, "values").select(
        sheet_id, *PAGE_ARRIVAL_COLUMNS, grid
    )


def sheet_cells(sheets: DataFrame) -> DataFrame:
    """Explode each sheet into one row per data row and named column."""
    return explode_grid_cells(sheets, ["sheet_id"]).drop("column_no")
