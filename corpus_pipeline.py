"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data folder that holds the benchmark,
and processes the full output of the previous stage. All but the last preserve their input columns,
including extra columns of any name, and keep `n_chars` in sync with the text. Long texts are not
truncated, and empty input produces empty output.

Usage: `python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER`.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, length, lit

from fluidledger import __version__
from fluidledger.llm.decontamination import drop_contaminated
from fluidledger.llm.line_rules import filter_clean_documents
from fluidledger.llm.mixing import mix_sources
from fluidledger.llm.pii import mask_personal_data, train_tagger
from fluidledger.llm.pii_examples import generate_synthetic_examples
from fluidledger.llm.simhash import drop_near_duplicates
from fluidledger.llm.tables import (
    freeing_shuffles,
    read_corpus_table,
    materialize_with_cleanup,
)
from fluidledger.session import session_builder
from fluidledger.sources.filesystem import path_signature
from fluidledger.sources.scratch import observe, scratch_scope
from fluidledger.sources.store import TableStore
from fluidledger.sources.tables import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality lines, and documents that are short, repetitive or lose too much text.

    Null and empty texts count as short, and a value exactly at a threshold passes. Filtering uses
    only the text, so duplicate rows get the same result and nulls in other columns have no effect.
    """
    return _with_char_count(filter_clean_documents(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash on 4-word shingles, with a maximum Hamming distance of 4.

    Each cluster keeps the row with the smallest id. Ties are broken by content, leaving one row
    even for exact duplicates. Null and empty texts form one cluster. All null-id rows are kept.
    """
    return drop_near_duplicates(docs, shingle=4, distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains an exact or fuzzy match of a benchmark item.

    Null and empty texts never match, and a score exactly at the threshold does. Filtering uses
    only the text, so duplicate rows get the same result and nulls in other columns have no effect.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and credentials with entity type placeholders.

    All rows are kept, including duplicates and rows with nulls. Null and empty texts are unchanged,
    and overlapping spans are merged into one placeholder.
    """
    return _with_char_count(
        mask_personal_data(docs, train_tagger(generate_synthetic_examples(spark)))
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to a more balanced source mix: one row per sample, with its schedule position.

    Null and empty texts are excluded, null is treated as its own source, and sources of equal size
    get equal weight. Duplicate rows and rows with a null id each count as a document. The schedule
    columns overwrite any input columns of the same name.
    """
    return mix_sources(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii", hide_personal_data),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a data folder's documents, materializing each output as Parquet.

    A stage's table is deleted once the next one is written, so at most two are on disk at a time.
    """

    def run_stages(stages: list[tuple[str, Stage]]) -> DataFrame:
        if not stages:
            return read_corpus_table(spark, sf_dir, "documents")
        *upstream, (_, last_stage) = stages
        return materialize_with_cleanup(
            lambda: last_stage(spark, run_stages(upstream), sf_dir)
        )

    return run_stages(STAGES)


def build_corpus(spark: SparkSession, data_dir: str, output: str) -> TableStore:
    """Like `run`, but checkpoint each stage as a table in `output` so a stopped job can resume.

    Completed stages are skipped unless the documents, the benchmark or the package version have
    changed. The store's `report` note holds each stage's output row and character counts.
    """
    input_paths = (table_path(data_dir, name) for name in ("documents", "benchmark"))
    inputs = [__version__, *(path_signature(spark, path) for path in input_paths)]
    store = TableStore(spark, output)
    if store.notes.get("inputs") != inputs:
        store.start_over()
    size_aggs = {
        "rows": count("*"),
        "characters": coalesce(F.sum(length("text")), lit(0)),
    }
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        if not store.has(name):
            with scratch_scope():
                stage_df, metrics = observe(stage(spark, docs, data_dir), **size_aggs)
                with freeing_shuffles(spark):
                    store.write(name, stage_df)
            store.commit(
                inputs=inputs,
                report=store.notes.get("report", {}) | {name: metrics.get},
            )
        docs = store.read(name)
    return store


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for the stages' tables; a stopped job resumes there"
    )
    args = parser.parse_args()
    spark = session_builder("corpus-pipeline").getOrCreate()
    store = build_corpus(spark, args.data, args.output)
    for name, metrics in store.notes["report"].items():
        print(json.dumps({"stage": name, **metrics, "folders": store.folders(name)}))


def _with_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


if __name__ == "__main__":
    main()
