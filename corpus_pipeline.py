"""Pipeline from raw documents to packed training sequences, built on ``millrace.llm`` operators.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns. See
each operator's documentation for how it handles edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.decontamination import drop_leaks, split_answers
from millrace.llm.frames import unique_column_name
from millrace.llm.near_duplicates import drop_near_duplicates
from millrace.llm.quality import add_quality_score
from millrace.llm.secret_scan import redact_secrets
from millrace.llm.tokenizing import read_vocabulary
from millrace.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality classifier score is below the threshold."""
    score_col = unique_column_name(docs, "score")
    scored_df = add_quality_score(
        docs, queries.train_model_with_holdout(docs, sf_dir), score_col
    )
    return scored_df.filter(F.col(score_col) >= queries.MIN_QUALITY).drop(score_col)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest ID."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaks(
        docs, split_answers(queries.read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder and recompute ``n_chars``."""
    redacted_df = redact_secrets(docs, read_vocabulary(queries.SECRET_VOCABULARY))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs as chunks, with their positions in 2048-token sequences."""
    return queries.build_packing_report(docs)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
