"""Audit reports that run each operator on its full input table with production parameters.

``source_dir`` contains the tables as ``<name>.parquet``: ``documents (doc_id, text, lang, source,
n_chars)``, ``pages (page_id, url, html)``, ``labels (doc_id, quality)`` and ``benchmark (item_id,
text)``. The reports contain digests instead of texts and token ids, so that two runs can be
compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.additive_model import AdditiveModel
from millrace.llm.decontamination import find_leaks, split_answers
from millrace.llm.extraction import extract_main_text, train_extractor
from millrace.llm.licenses import find_licenses
from millrace.llm.line_frequency import remove_frequent_lines
from millrace.llm.measures import with_base_rules
from millrace.llm.near_duplicates import MinMaxHashConfig, group_near_duplicates
from millrace.llm.packing import pack_sequences, explode_sequence_pieces
from millrace.llm.page_labels import label_pages
from millrace.llm.quality import add_quality_score, train_quality_model
from millrace.llm.repeated_passages import remove_repeated_passages
from millrace.llm.secret_scan import RANDOM_KIND, SECRET_PATTERNS, find_secrets
from millrace.llm.sharding import assign_shards
from millrace.llm.tokenizing import read_vocabulary

MIN_QUALITY = 0.3
SECRET_VOCABULARY = "byte_bpe_50k.tiktoken"
PACKING_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1


def read_corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def page_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on labels derived from the crawl."""
    pages = read_corpus_table(spark, source_dir, "pages")
    model = train_extractor(label_pages(pages))
    return extract_main_text(pages, model).select("page_id", "url", "text", "n_chars")


def line_frequency_filter_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's counts and whether it passes the base rules and boilerplate filter."""
    documents = read_corpus_table(spark, source_dir, "documents").select(
        "doc_id", "text", "source"
    )
    flagged = remove_frequent_lines(with_base_rules(documents))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    is_kept = (~F.col("base_failed") & ~F.col("depleted")).alias("kept")
    return flagged.select(
        "doc_id",
        *count_columns,
        "base_failed",
        is_kept,
        "n_removed_lines",
        "kept_share",
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's quality score and whether its label was held out from training."""
    documents = read_corpus_table(spark, source_dir, "documents")
    scored = add_quality_score(
        documents, train_model_with_holdout(documents, source_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def train_model_with_holdout(documents: DataFrame, source_dir: str) -> AdditiveModel:
    """Train the quality classifier on ``documents``, holding out 20% of the labels."""
    labels = read_corpus_table(documents.sparkSession, source_dir, "labels")
    return train_quality_model(documents, labels.filter(~_is_held_out()))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents whose word bigrams overlap by at least 80%."""
    documents = read_corpus_table(spark, source_dir, "documents")
    return group_near_duplicates(documents, MinMaxHashConfig(shingle_words=2)).drop(
        "text_hash"
    )


def hilbert_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign documents to eight shards of equal row count, clustered by language, source and size.

    ``size`` is the text length in bytes plus one separator. ``grown_shard`` is null because adding
    a shard recomputes all shard boundaries along the curve.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metadata = read_corpus_table(spark, source_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    sharded = assign_shards(
        metadata, ["lang", "source", "size"], 8, ["doc_id", "text_crc32"]
    )
    balance_by = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_by,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the position of each document piece after packing into 2048-token sequences."""
    return build_packing_report(read_corpus_table(spark, source_dir, "documents")).drop(
        "token_ids"
    )


def build_packing_report(documents: DataFrame) -> DataFrame:
    """Pack ``documents`` into 2048-token sequences; return pieces with token ids and checksums."""
    sequences = pack_sequences(
        documents, read_vocabulary(PACKING_VOCABULARY), END_OF_DOCUMENT
    )
    placement_columns = ["doc_tokens", "sequence_id", "offset", "size_class"]
    return explode_sequence_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        *placement_columns,
        "token_ids",
    )


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's ``kind:start:end`` findings, counts and digest of pattern matches."""
    documents = read_corpus_table(spark, source_dir, "documents")
    scanned = find_secrets(documents, read_vocabulary(SECRET_VOCABULARY))

    def count_findings(kind: str) -> Column:
        findings = F.filter("secrets", lambda span: span["kind"] == kind)
        return F.size(findings).cast("long").alias(f"n_{kind}")

    pattern_matches = F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)
    return scanned.select(
        "doc_id",
        *map(count_findings, SECRET_PATTERNS),
        F.sha2(_format_spans(pattern_matches), 256).alias("base_sha256"),
        _format_spans("secrets").alias("spans"),
        count_findings(RANDOM_KIND),
    )


def repeated_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the result of removing 50-word passages that also occur in an earlier document."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, source_dir, "documents")
    )
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per document and benchmark item it contains, omitting clean documents."""
    items = split_answers(read_corpus_table(spark, source_dir, "benchmark"))
    return find_leaks(read_corpus_table(spark, source_dir, "documents"), items).drop(
        "text_hash"
    )


def license_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per license found in a document, or one row of nulls if it has none."""
    scanned = find_licenses(read_corpus_table(spark, source_dir, "documents"))
    return scanned.select("doc_id", F.inline_outer("licenses"))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _format_spans(spans: Column | str) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")
