"""Read landed HL7 v2 files as ``file_name``, ``text``, ``create_time`` and ``send_time``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.files import read_landed_files, decode_utf8


def decode_files(landed_df: DataFrame) -> DataFrame:
    """Decode ``hl7_files`` payloads. ``text`` is null if a payload flagged as base64 is invalid."""
    decoded = decode_utf8(F.try_to_binary("payload", F.lit("base64")))
    text = F.when(F.col("is_base64"), decoded).otherwise(F.col("payload"))
    return landed_df.select("file_name", text.alias("text"), "create_time", "send_time")


def read_folder_files(
    spark: SparkSession, directory: str, pattern: str, recursive: bool
) -> DataFrame:
    """Read HL7 files whose names match a glob pattern directly from a directory."""
    return read_landed_files(spark, directory, pattern, recursive).select(
        F.col("path").alias("file_name"),
        decode_utf8(F.col("content")).alias("text"),
        F.col("modified_at").alias("create_time"),
        F.lit(None).cast("timestamp").alias("send_time"),
    )
