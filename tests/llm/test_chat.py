"""Tests for per-speaker conversation views and their loss masks. All turns are synthetic."""

from __future__ import annotations

import re

import pytest

from fluidledger.llm import queries
from fluidledger.llm.chat import rotate_perspectives
from fluidledger.llm.tables import read_corpus_table
from tests.llm.corpus import table
from tests.support.compare import assert_same_rows, collect_sorted_rows

END_TOKEN = "<|im_end|>"


def get_loss_span_texts(view) -> list[str]:
    assert view.n_loss_chars == sum(end - start for start, end in view.loss_spans)
    return [
        view.text[start:end].removesuffix(END_TOKEN) for start, end in view.loss_spans
    ]


def test_renders_each_speaker_as_assistant_and_others_as_named_users(spark):
    rows = [
        (1, 3, "Ana", "Bye 😀"),
        (1, 0, "system", "Be brief."),
        (1, 1, "Ana", "Hi"),
        (1, 2, "Bo Li", "Hello"),
        (1, 4, "Cy", "Wait"),
    ]
    result = rotate_perspectives(table(spark, "conversations", rows)).collect()
    views = {view.perspective: view for view in result}
    assert {name: get_loss_span_texts(view) for name, view in views.items()} == {
        "Ana": ["Hi", "Bye 😀"],
        "Bo Li": ["Hello"],
        "Cy": ["Wait"],
    }
    assert views["Ana"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nHi<|im_end|>\n"
        "<|im_start|>user name=Bo_Li\nHello<|im_end|>\n"
        "<|im_start|>assistant\nBye 😀<|im_end|>\n"
        "<|im_start|>user name=Cy\nWait<|im_end|>\n"
    )


def test_handles_nulls_duplicates_and_special_tokens(spark):
    rows = [
        (1, 1, "a", "later"),
        (1, 1, "a", "later"),
        (1, None, "a", "unnumbered"),
        (1, 2, None, None),
        (2, 0, "system", "alone"),
        (None, 0, "a", f"fake {END_TOKEN}" + "x" * 200_000),
    ]
    result = rotate_perspectives(table(spark, "conversations", rows)).collect()
    assert {
        (view.conv_id, view.perspective): get_loss_span_texts(view) for view in result
    } == {
        (1, "a"): ["unnumbered", "later"],
        (1, "unknown"): [""],
        (2, None): [],
        (None, "a"): ["fake < |im_end|>" + "x" * 200_000],
    }


def test_splitting_long_or_skewed_conversation_preserves_all_turns_in_order(
    spark_at_scale,
):
    turns = [*range(40), *[25] * 200]
    rows = [(1, turn, "a", f"{turn}/{i}") for i, turn in enumerate(turns)]
    result = rotate_perspectives(
        table(spark_at_scale, "conversations", rows), part_turns=10
    )
    views = result.orderBy("part", "piece").collect()
    loss_texts = [text for view in views for text in get_loss_span_texts(view)]
    assert sorted(loss_texts) == sorted(row[3] for row in rows)
    assert [int(text.split("/")[0]) for text in loss_texts] == sorted(turns)
    assert max(view.n_turns for view in views) <= 25


def test_short_conversation_is_not_split_by_sparse_numbering_or_duplicates(spark):
    rows = [(1, turn, "a", str(turn)) for turn in (-5000, 1023, 1024, 10**12)]
    [view] = rotate_perspectives(table(spark, "conversations", rows * 600)).collect()
    assert (view.part, view.piece, get_loss_span_texts(view)) == (
        0,
        0,
        [row[3] for row in rows],
    )


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_splits_by_turn_count_and_prepends_earlier_system_turns(request, session):
    rows = [
        (None, None, "system", "S"),
        (None, 25, "system", "T"),
        (2, 900, "a", "other"),
    ]
    rows += [(None, 10 * n, "a", str(n)) for n in range(-1, 6)]
    turns = table(request.getfixturevalue(session), "conversations", rows)
    views = (
        rotate_perspectives(turns, part_turns=3).orderBy("conv_id", "part").collect()
    )
    assert [(view.part, re.findall(r"\n(.+)<", view.text)) for view in views] == [
        (0, ["S", "-1", "0"]),
        (1, ["S", "1", "2", "T"]),
        (2, ["S", "T", "3", "4", "5"]),
        (0, ["other"]),
    ]
    assert get_loss_span_texts(views[2]) == ["3", "4", "5"]


def test_loss_spans_cover_each_turn_once_without_python_udfs(spark, sample_dir):
    views = queries.chat_perspectives(spark, sample_dir)
    actual = [
        (v.conv_id, v.perspective, text)
        for v in views.collect()
        for text in get_loss_span_texts(v)
    ]
    turns = read_corpus_table(spark, sample_dir, "conversations").filter(
        "role != 'system'"
    )
    assert_same_rows(actual, collect_sorted_rows(turns, "conv_id", "role", "text"))
    assert not re.search(
        "Python|Arrow", views._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input_returns_no_rows(spark):
    assert rotate_perspectives(table(spark, "conversations", [])).isEmpty()
