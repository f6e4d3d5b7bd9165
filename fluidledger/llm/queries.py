"""Queries that run each corpus operator with production settings on a full table in `data_dir`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from fluidledger.llm.chat import rotate_perspectives
from fluidledger.llm.decontamination import find_leaks
from fluidledger.llm.line_rules import evaluate_documents
from fluidledger.llm.mixing import mix_sources
from fluidledger.llm.pii import find_personal_data, train_tagger
from fluidledger.llm.pii_examples import generate_synthetic_examples
from fluidledger.llm.pii_patterns import BASE_KINDS
from fluidledger.llm.quality_model import score_quality
from fluidledger.llm.simhash import simhash_clusters
from fluidledger.llm.site_templates import extract_main_text
from fluidledger.llm.substrings import remove_repeated_passages
from fluidledger.llm.tables import read_corpus_table

_FOLDS = 5
_QUALITY_THRESHOLD = 0.3


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, with the site template removed."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation from every participant's perspective, with its training spans."""
    return rotate_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    normalised_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(normalised_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest ID in its near-duplicate cluster."""
    clusters = simhash_clusters(read_corpus_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on positive labels with 20% of IDs held out."""
    held_out = crc32(col("doc_id").cast("string")) % _FOLDS == 0
    labels = read_corpus_table(spark, data_dir, "labels")
    trusted = labels.filter(~held_out & (col("quality") == 1))
    scored = score_quality(read_corpus_table(spark, data_dir, "documents"), trusted)
    predicted = (col("score") >= _QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "prior"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's PII pattern matches, and all spans as text."""

    def format_spans(spans_col: str) -> Column:
        formatted = transform(
            spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter("base_spans", lambda span: span.kind == kind)).cast("long")

    tagger = train_tagger(generate_synthetic_examples(spark))
    return find_personal_data(
        read_corpus_table(spark, data_dir, "documents"), tagger
    ).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized temperature sampling schedule, with one row per document occurrence."""
    mixed = mix_sources(read_corpus_table(spark, data_dir, "documents"))
    schedule_cols = [
        "n_tokens",
        "epoch",
        "block",
        "token_offset",
        "position",
        "weight",
        "exponent",
    ]
    return mixed.select("doc_id", "source", *schedule_cols)


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, lines removed per rule, and whether it is kept."""
    return evaluate_documents(read_corpus_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "lost_share"),
        *("n_navigation_lines", "n_boilerplate_lines", "n_punctuation_lines"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and best-aligned item."""
    documents = read_corpus_table(spark, data_dir, "documents")
    leaks_df = find_leaks(documents, read_corpus_table(spark, data_dir, "benchmark"))
    best_match = get("leaks", 0)
    return leaks_df.select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        best_match.item_id.alias("item_id"),
        coalesce(best_match.score, lit(0.0)).alias("score"),
    )
