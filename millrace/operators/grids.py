"""Parse spreadsheet grids: arrays of variable-length rows, with headers in the first row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.documents import Json
from millrace.functions.text import null_to_empty_string, safe_name
from millrace.functions.values import bind, struct_of


def parse_grid(grid: Json) -> Column:
    """Parse a JSON grid into arrays of strings.

    Numbers keep their formatting, booleans become ``True`` or ``False``, and nulls become empty.
    """

    def format_cell(cell: Json) -> Column:
        is_boolean = F.schema_of_variant(cell.variant()) == "BOOLEAN"
        return F.when(is_boolean, F.initcap(cell.cast("string"))).otherwise(
            null_to_empty_string(cell.text())
        )

    return grid.each(lambda row: F.coalesce(row.each(format_cell), F.array()))


def explode_raw_rows(sheets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each sheet's ``grid`` into a 1-based ``row_index`` and ``values``, header included."""
    exploded_df = sheets.select(
        *keys, F.posexplode("grid").alias("row_index", "values")
    )
    return exploded_df.withColumn("row_index", F.col("row_index") + 1)


def explode_grid_cells(sheets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per data row and named column. Missing cells are empty; extras are dropped."""
    sheets_with_headers = sheets.withColumn(
        "_columns", _parse_headers(F.get("grid", 0))
    )
    return (
        explode_raw_rows(sheets_with_headers, [*keys, "_columns"])
        .filter(F.col("row_index") > 1)
        .select(*keys, "row_index", "values", F.inline("_columns"))
        .withColumn("value", null_to_empty_string(F.get("values", F.col("column_no"))))
        .drop("values")
    )


def to_wide_table(sheet: DataFrame) -> DataFrame:
    """Convert one sheet to a table with a column per header. Only the header row is collected."""
    headers = sheet.select(F.inline(_parse_headers(F.get("grid", 0)))).collect()
    cell_exprs = [
        null_to_empty_string(F.get("values", header.column_no)).alias(
            header.column_name
        )
        for header in headers
    ]
    return (
        explode_raw_rows(sheet, [])
        .filter(F.col("row_index") > 1)
        .select("row_index", *cell_exprs)
    )


def _parse_headers(headers: Column) -> Column:
    """Return each column's sanitized name and index, keeping the last of any duplicate names."""

    def deduplicate_headers(names: Column) -> Column:
        indexed_headers = F.transform(
            names, lambda name, i: struct_of(column_name=name, column_no=i)
        )
        return F.filter(
            indexed_headers,
            lambda header, i: F.array_position(F.reverse(names), header["column_name"])
            == F.size(names) - i,
        )

    return bind(F.transform(headers, safe_name), deduplicate_headers)
