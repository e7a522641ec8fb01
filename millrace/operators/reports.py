"""Reports that aggregate selected metrics by selected dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.paging import Filter, apply_filters

MAX_DIMENSIONS = 9
MAX_METRICS = 10


@dataclass(frozen=True)
class ReportModel:
    """The named dimensions (grouping expressions) and metrics (aggregates) available for a table."""

    dimensions: Mapping[str, Column]
    metrics: Mapping[str, Column]

    def report(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        dimensions: Sequence[str],
        metrics: Sequence[str],
        dimension_filters: Sequence[Filter] = (),
        metric_filters: Sequence[Filter] = (),
    ) -> DataFrame:
        """Aggregate ``metrics`` by ``group_cols`` and ``dimensions``.

        Dimension filters apply before aggregation and metric filters after it. A filter may
        reference a dimension or metric that is not in the output.
        """
        if len(dimensions) > MAX_DIMENSIONS or not 1 <= len(metrics) <= MAX_METRICS:
            raise ValueError(
                f"a report has at most {MAX_DIMENSIONS} dimensions and 1 to {MAX_METRICS} metrics"
            )
        enriched_df = df.withColumns(
            _select_required_columns(self.dimensions, dimensions, dimension_filters)
        )
        aggregates = _select_required_columns(self.metrics, metrics, metric_filters)
        aggregated_df = (
            apply_filters(enriched_df, dimension_filters)
            .groupBy(*group_cols, *dimensions)
            .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        )
        return apply_filters(aggregated_df, metric_filters).select(
            *group_cols, *dimensions, *metrics
        )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``row_count`` per ``table_name`` in a single aggregation, including empty tables."""
    spark = next(iter(tables.values())).sparkSession
    zero_counts_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(tables))).alias("table_name"), F.lit(0).alias("row_count")
    )
    labelled_dfs = (df.select(F.lit(name), F.lit(1)) for name, df in tables.items())
    by_table = reduce(DataFrame.union, labelled_dfs, zero_counts_df).groupBy(
        "table_name"
    )
    return by_table.agg(F.sum("row_count").alias("row_count"))


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return :func:`row_counts` with each table's ``column_count`` and ``table_schema``."""

    def lookup_by_table(values: list) -> Column:
        return F.map_from_arrays(F.lit(list(tables)), F.lit(values))[
            F.col("table_name")
        ]

    schemas = [df.schema for df in tables.values()]
    metadata_cols = {
        "column_count": lookup_by_table([len(schema) for schema in schemas]),
        "table_schema": lookup_by_table([schema.simpleString() for schema in schemas]),
    }
    return row_counts(tables).withColumns(metadata_cols)


def _select_required_columns(
    available: Mapping[str, Column], selected: Sequence[str], filters: Sequence[Filter]
) -> dict[str, Column]:
    names = [*selected, *(name for name, _, _ in filters)]
    if unknown := sorted(set(names) - set(available)):
        raise ValueError(f"unknown names {unknown}; choose from {sorted(available)}")
    return {name: available[name] for name in names}
