"""Temperature sampling: choose each source's share of the training mix and the document order.

A source's weight is its share of all tokens raised to an exponent, then normalised. Exponent 1
keeps the natural distribution and 0 makes it uniform. Each source is hash-partitioned into blocks,
which are read in a new permutation every epoch until the source's token quota is reached.

Only DataFrame functions are used. No window partition is larger than one block or a thousandth of
a source's blocks, and the sources are never collected to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    expr,
    lit,
    log,
    pmod,
    regexp_count,
    shiftright,
    struct,
    xxhash64,
)

from fluidledger.llm.words import WORD_PATTERN
from fluidledger.operators.joins import build_lookup, join_lookup, join_null_safe
from fluidledger.sources.scratch import materialize, materialize_measured

_BISECTIONS_PER_PASS = 7
_PASSES = 3
_BUCKET_BITS = 10
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MixTarget:
    """Targets and limits for the training mix.

    The exponent is lowered from 1 until the weights reach `entropy` (as a fraction of the uniform
    distribution's entropy) or a source would be read more than `max_epochs` times. `budget_tokens`
    is the size of the mix; None uses the corpus size.
    """

    entropy: float = 0.98
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    block_tokens: int = 100_000
    seed: int = 0


def mix_sources(documents: DataFrame, target: MixTarget = MixTarget()) -> DataFrame:
    """Return one row each time a document is sampled, with its columns and sampling metadata.

    `n_tokens` is the word count, `epoch` and `block` identify where it was sampled, `token_offset`
    is the number of preceding tokens from its source, and `weight` and `exponent` describe the mix.
    Sorting by `position` (0 to 1) interleaves the sources proportionally. A source exceeds its
    quota by less than one document. Input columns with any of these names are replaced.

    A null source is treated as its own source. Null texts and texts without words are never
    sampled; long text is not truncated. Duplicate rows and rows without an id each count as a
    document, and sources of equal size get equal weights. Empty input returns no rows.
    """
    counted_df = documents.filter(col("text").rlike(WORD_PATTERN)).select(
        struct("*").alias("row"),
        "source",
        regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("n_tokens"),
        xxhash64(lit(target.seed), "doc_id", "text").alias("draw"),
    )
    metadata_df = materialize(counted_df.drop("row"))
    source_totals = metadata_df.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    source_lookup = build_lookup(temperature_weights(source_totals, target))

    def assign_blocks(df: DataFrame) -> DataFrame:
        n_blocks = ceil(col("tokens") / target.block_tokens)
        joined_df = join_lookup(df, source_lookup, ["source"], "inner", place="draw")
        return joined_df.select(*df.columns, pmod("draw", n_blocks).alias("block"))

    blocks = (
        assign_blocks(metadata_df)
        .groupBy("source", "block")
        .agg(F.sum("n_tokens").alias("size"))
    )
    blocks = join_lookup(blocks, source_lookup, ["source"], "inner", place="block")
    schedule_df = _schedule_block_reads(blocks, target.seed)
    # A single non-null key lets the window and the join share one shuffle of the text.
    join_key = concat_ws(":", "block", "source")
    offset_in_block = _exclusive_running_sum("n_tokens", ["key"], "draw")
    positioned_df = (
        assign_blocks(counted_df)
        .withColumn("key", join_key)
        .withColumn("within", offset_in_block)
    )
    sampled_df = positioned_df.join(
        schedule_df.withColumn("key", join_key).drop("source", "block"), "key"
    )
    offset = col("start") + col("within")
    sampling_columns = {
        **{
            name: col(name)
            for name in ("n_tokens", "epoch", "block", "weight", "exponent")
        },
        "token_offset": offset,
        "position": offset / col("quota"),
    }
    input_columns = {
        name: col("row")[name]
        for name in documents.columns
        if name.lower() not in sampling_columns
    }
    columns = [
        column.alias(name)
        for name, column in (input_columns | sampling_columns).items()
    ]
    return sampled_df.filter(offset < col("quota")).select(*columns)


def temperature_weights(
    source_totals: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Add `exponent`, `weight` and token `quota` to a DataFrame of `tokens` per `source`.

    Raises ValueError if even the natural distribution can't fill the budget within `max_epochs`.
    """
    source_totals, corpus_stats = materialize_measured(
        source_totals, tokens=F.sum("tokens"), sources=count("*")
    )
    tokens = corpus_stats["tokens"] or 0
    budget = tokens if target.budget_tokens is None else target.budget_tokens
    if tokens and budget > target.max_epochs * tokens:
        raise ValueError(
            f"{budget} tokens take more than {target.max_epochs} epochs of {tokens}"
        )
    exponent, norm = 1.0, float(tokens)
    if corpus_stats["sources"] > 1:
        target_entropy = target.entropy * math.log(corpus_stats["sources"])
        exponent, norm = _bisect_exponent(
            source_totals, target_entropy, target.max_epochs, budget
        )
    weight = F.pow("tokens", exponent) / norm
    quota = F.round(weight * budget).cast("long")
    return source_totals.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    )


def _bisect_exponent(
    source_totals: DataFrame, target_entropy: float, max_epochs: float, budget: int
) -> tuple[float, float]:
    """Return the lowest exponent within both limits (1 if none is) and the sum of its raw weights.

    Entropy and repetition both decrease as the exponent increases. Each pass over the sources
    evaluates every midpoint that the next few bisection steps could need.
    """
    raw_weight = F.pow("tokens", "exponent")
    norm = F.sum(raw_weight)
    exceeds_entropy = (
        log(norm) - F.sum(raw_weight * log(raw_weight)) / norm
        > target_entropy + _ROUNDING_TOLERANCE
    )
    exceeds_epochs = (
        F.max(raw_weight / col("tokens")) / norm * budget
        > max_epochs + _ROUNDING_TOLERANCE
    )
    steps = 2**_BISECTIONS_PER_PASS
    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        candidates_df = source_totals.withColumn(
            "step", expr(f"explode(sequence(0, {steps}))")
        )
        candidates_df = candidates_df.withColumn(
            "exponent", low + col("step") * ((high - low) / steps)
        )
        results = sorted(
            candidates_df.groupBy("exponent")
            .agg(exceeds_entropy | exceeds_epochs, norm)
            .collect()
        )
        first_valid = next(
            (i for i, result in enumerate(results) if not result[1]), steps
        )
        high, too_low, high_norm = results[first_valid]
        if too_low or first_valid == 0:
            break
        low = results[first_valid - 1].exponent
    return high, high_norm


def _schedule_block_reads(blocks: DataFrame, seed: int) -> DataFrame:
    """Return one row per block read, with its `epoch` and `start` offset in the source's stream.

    The running sum has two stages: within buckets of adjacent blocks in the permutation, then
    across buckets. This keeps it parallel even when the corpus is skewed towards one source.
    """
    epochs = expr("explode(sequence(0L, (quota - 1) div tokens))")
    rank = xxhash64(lit(seed), "source", "epoch", "block")
    bucket_keys = ["source", "epoch", "shelf"]
    permuted_df = materialize(
        blocks.filter("quota > 0")
        .withColumn("epoch", epochs)
        .withColumns({"rank": rank, "shelf": shiftright(rank, 64 - _BUCKET_BITS)})
        .withColumn(
            "on_shelf", _exclusive_running_sum("size", bucket_keys, "rank", "block")
        )
    )
    buckets = permuted_df.groupBy(*bucket_keys).agg(F.sum("size").alias("size"))
    buckets = buckets.select(
        *bucket_keys,
        _exclusive_running_sum("size", bucket_keys[:2], "shelf").alias("shelf_start"),
    )
    start = expr("epoch * tokens + shelf_start + on_shelf")
    schedule_df = join_null_safe(permuted_df, buckets, bucket_keys).withColumn(
        "start", start
    )
    output_columns = [
        "source",
        "block",
        "epoch",
        "start",
        "quota",
        "weight",
        "exponent",
    ]
    return schedule_df.filter("start < quota").select(*output_columns)


def _exclusive_running_sum(
    column: str, partition_by: list[str], *order_by: str
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(column).over(window) - col(column)
