"""Helpers for building small test corpora. All words, names and numbers are synthetic."""

from __future__ import annotations

import string
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema({"doc_id": "int64", "text": "string", "source": "string"}),
    "benchmark": pa.schema({"item_id": "int64", "text": "string"}),
    "pages": pa.schema({"page_id": "int64", "url": "string", "html": "string"}),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32"}),
    "conversations": pa.schema(
        {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
    ),
}

# Column names that operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    *(
        "row",
        "rank",
        "verdict",
        "leaks",
        "found",
        "keys",
        "anchors",
        "fingerprint",
        "host",
    ),
    *(
        "template",
        "features",
        "draw",
        "within",
        "start",
        "quota",
        "part",
        "turns",
        "a.b",
    ),
)


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema, filling omitted trailing values with nulls."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition corpus DataFrame with extra columns to expose name collisions."""
    df = spark.createDataFrame(make_arrow_table(name, rows)).repartition(3)
    return df.withColumns({column: lit("extra") for column in COLLIDING_COLUMN_NAMES})


def write_corpus_tables(output_dir: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def words(count: int, seed: int) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def generate_text(word_count: int, seed: int) -> str:
    """Generate random text with ten words per sentence and three sentences per line."""
    tokens = words(word_count, seed)
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "."
        for i in range(0, word_count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


EDGE_CASE_DOCUMENTS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c"),
    (904, "one"),
    (905, "Ünï\N{NO-BREAK SPACE}cödé 😀 \x1c\x85 ΣΊΣΥΦΟΣ\x00 end\r\n\r\nend"),
    (906, generate_text(30_000, 906)),
    (907, "echo " * 3000),
    (908, generate_text(40, 908)),
    (908, generate_text(40, 908)),
    (909, generate_text(40, 909)),
    (909, generate_text(25, 908)),
    (None, generate_text(40, 908)),
    (-(2**63), generate_text(15, 909)),
]
