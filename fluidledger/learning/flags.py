"""Multi-hot encoding of string arrays, with one vector index per distinct value."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

# A model has one weight per vocabulary term, and every task needs the whole model.
MAX_VOCABULARY_SIZE = 1_000_000


def with_multi_hot_flags(
    rows: DataFrame,
    input_col: str,
    output_col: str,
    most_names: int = MAX_VOCABULARY_SIZE,
) -> DataFrame:
    """Multi-hot encode the array column `input_col` into the vector column `output_col`.

    Values are never dropped or merged. Raises ValueError if there are more than `most_names`
    distinct values.
    """
    vocab_size = rows.select(explode(input_col)).distinct().count()
    if vocab_size > most_names:
        raise ValueError(
            f"{input_col} holds {vocab_size} different values, and a model takes {most_names}"
        )
    encoder = CountVectorizer(
        inputCol=input_col,
        outputCol=output_col,
        vocabSize=max(vocab_size, 1),
        binary=True,
    )
    return encoder.fit(rows).transform(rows)
