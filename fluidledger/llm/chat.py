"""Build training examples from multi-party conversations, one per participant's perspective.

Uses only DataFrame functions. The text is shuffled once, to group the turns by conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    explode_outer,
    expr,
    length,
    lit,
    nullif,
    pmod,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from fluidledger.operators.joins import build_lookup, join_lookup
from fluidledger.operators.projection import project_with_barrier
from fluidledger.sources.scratch import materialize

_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>"
_SYSTEM, _UNKNOWN = "system", "unknown"
_TURN_HASH_EXPR = "xxhash64(turn, speaker, text)"


def rotate_perspectives(
    turns: DataFrame, speaker_col: str = "role", part_turns: int = 1024
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    `turns` must have `conv_id`, `turn`, `text` and the column named by `speaker_col`. Other
    participants become named users, and `system` turns keep their role. Returns `conv_id`, `part`,
    `piece`, `perspective`, `n_turns`, the ChatML `text`, `loss_spans` (code point offsets, end
    exclusive, covering the assistant's messages and their end tokens) and `n_loss_chars`.

    To bound task memory, a new part starts every `part_turns` turns, regardless of how they are
    numbered. A part that is oversized because of tied turn numbers is split further into pieces.
    Each part or piece starts with all earlier system turns and is rendered for the participants who
    speak in it. If it has only system turns, it produces a single row with a null perspective.

    Turns are ordered by number, nulls first, with ties broken deterministically by content.
    Duplicate rows are dropped. Null text becomes empty, a null speaker becomes `unknown`, and null
    IDs form one conversation. Text is never truncated, and special tokens in it are escaped, e.g.
    as `< |im_end|>`. Empty input returns no rows. Other columns are ignored regardless of name.
    """
    speaker = coalesce(
        nullif(trim(col(speaker_col).cast("string")), lit("")), lit(_UNKNOWN)
    )
    rows = turns.select(
        "conv_id",
        col("turn").cast("long").alias("turn"),
        speaker.alias("speaker"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    turn_struct = struct("turn", "slot", "speaker", "text")
    parts = _split_conversations(rows, part_turns).groupBy("conv_id", "part", "piece")
    conversations = parts.agg(sort_array(collect_set(turn_struct)).alias("turns"))
    participants = array_remove(array_distinct("turns.speaker"), _SYSTEM)
    examples = conversations.withColumn("perspective", explode_outer(participants))
    examples = examples.withColumn("messages", transform("turns", _render_message))
    examples = project_with_barrier(
        examples, "conv_id", "part", "piece", "perspective", "messages"
    )
    rendered = transform("messages", lambda m: concat(m.head, m.body, lit("\n")))
    assistant_messages = F.filter("messages", lambda message: message.own)
    return examples.select(
        "conv_id",
        "part",
        "piece",
        "perspective",
        size("messages").cast("long").alias("n_turns"),
        array_join(rendered, "").alias("text"),
        _loss_spans(col("messages")).alias("loss_spans"),
        length(array_join(assistant_messages.body, ""))
        .cast("long")
        .alias("n_loss_chars"),
    )


def _split_conversations(rows: DataFrame, part_turns: int) -> DataFrame:
    """Add `part`, `piece` and `slot`, a hash bucket among the rows with the same turn number.

    Only conversations with more than `part_turns` distinct rows are split. Boundaries come from
    running totals of the counts per turn number, so no window runs over the raw rows. Rows with
    the same turn number stay in the same part.
    """
    turn_counts = rows.groupBy("conv_id", "turn").agg(
        count_distinct(expr(_TURN_HASH_EXPR)).alias("tied")
    )
    turn_counts = materialize(turn_counts)
    lengths = turn_counts.groupBy("conv_id").agg(F.sum("tied").alias("length"))
    oversized = build_lookup(
        lengths.filter(col("length") > part_turns).select("conv_id")
    )
    if oversized.table.isEmpty():
        return rows.withColumns(
            dict.fromkeys(("part", "piece", "slot"), lit(0).cast("long"))
        )
    turn_offsets = _with_preceding_count(
        join_lookup(turn_counts, oversized, ["conv_id"], "inner", "xxhash64(turn)"),
        part_turns,
    )
    slot = coalesce(pmod(expr(_TURN_HASH_EXPR), "tied"), lit(0))
    part = expr(f"coalesce(before, 0) div {part_turns}")
    piece = expr(f"(coalesce(before, 0) % {part_turns} + slot) div {part_turns}")
    split_rows = join_lookup(
        rows, turn_offsets, ["conv_id", "turn"], place=_TURN_HASH_EXPR
    )
    split_rows = split_rows.withColumn("slot", slot).withColumns(
        {"part": part, "piece": piece}
    )
    return _with_earlier_system_turns(
        split_rows.select(*rows.columns, "part", "piece", "slot")
    )


def _with_preceding_count(turn_counts: DataFrame, range_size: int) -> DataFrame:
    """Add `before`, the row count preceding each turn number, using a two-level prefix sum."""
    with_range = turn_counts.withColumn("range", expr(f"turn div {range_size}"))
    range_counts = with_range.groupBy("conv_id", "range").agg(
        F.sum("tied").alias("tied")
    )
    start = F.sum("tied").over(Window.partitionBy("conv_id").orderBy("range")) - col(
        "tied"
    )
    range_offsets = range_counts.select("conv_id", "range", start.alias("start"))
    running_count = F.sum("tied").over(
        Window.partitionBy("conv_id", "range").orderBy("turn")
    )
    joined = join_lookup(
        with_range, range_offsets, ["conv_id", "range"], place="xxhash64(turn)"
    )
    preceding_count = col("start") + running_count - col("tied")
    return joined.select("conv_id", "turn", "tied", preceding_count.alias("before"))


def _with_earlier_system_turns(split_rows: DataFrame) -> DataFrame:
    """Copy each system turn into all later parts and pieces, where its turn number sorts first."""
    segment = struct("part", "piece")
    later_segments = (
        split_rows.filter("part > 0 OR piece > 0")
        .select("conv_id", segment.alias("later"))
        .distinct()
    )
    system_turns = split_rows.filter(col("speaker") == _SYSTEM)
    copies = join_lookup(
        system_turns, later_segments, ["conv_id"], "inner", _TURN_HASH_EXPR
    ).filter(segment < col("later"))
    return split_rows.unionByName(
        copies.select(*split_rows.drop("part", "piece").columns, "later.*")
    )


def _render_message(turn: Column) -> Column:
    is_assistant = turn.speaker.eqNullSafe(col("perspective"))
    sanitised_name = regexp_replace(turn.speaker, r"(?U)[^\w.-]+", "_")
    role = (
        when(is_assistant, "assistant")
        .when(turn.speaker == _SYSTEM, _SYSTEM)
        .otherwise(concat(lit("user name="), sanitised_name))
    )
    escaped_text = replace(turn.text, lit("<|"), lit("< |"))
    return struct(
        concat(lit(_OPEN), role, lit("\n")).alias("head"),
        concat(escaped_text, lit(_CLOSE)).alias("body"),
        is_assistant.alias("own"),
    )


def _loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.at + length(message.head)
        end = start + length(message.body)
        span = struct(start.alias("start"), end.alias("end"))
        spans = when(message.own, array_append(acc.spans, span)).otherwise(acc.spans)
        return struct((end + 1).alias("at"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: long, end: long>>")
    initial = struct(lit(0).cast("long").alias("at"), empty_spans.alias("spans"))
    return aggregate(messages, initial, accumulate_spans).spans
