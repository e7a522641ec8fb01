"""Cluster files into disjoint key ranges so readers can skip them using Parquet statistics."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_column_list(columns: Sequence[str] | str | None) -> list[str]:
    """Parse column names from a list, a JSON array, a comma-separated string or a single name."""
    if isinstance(columns, str):
        columns = (
            json.loads(columns)
            if columns.lstrip().startswith("[")
            else columns.split(",")
        )
    return [name for raw_name in columns or () if (name := str(raw_name).strip())]


def cluster_rows(
    df: DataFrame, columns: Sequence[str] | str, files: int | None = None
) -> DataFrame:
    """Range-partition and sort by ``columns``, nulls first.

    Rows are salted with their input partition ID so that a single key value can span multiple
    files. If the ``files`` count is omitted, Spark sizes the partitions adaptively.
    """
    cluster_cols = parse_column_list(columns)
    if not cluster_cols:
        return df
    salted_df = df.withColumn("_task", F.spark_partition_id())
    keys = [*cluster_cols, "_task"]
    partitioned_df = (
        salted_df.repartitionByRange(files, *keys)
        if files
        else salted_df.repartitionByRange(*keys)
    )
    return partitioned_df.drop("_task").sortWithinPartitions(*cluster_cols)
