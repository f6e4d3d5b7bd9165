"""Line-level quality filtering: drop failing lines, then reject documents that lose too many words.

Implemented entirely with per-row column expressions, so there are no shuffles or Python UDFs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fluidledger.llm.tables import select_text_columns
from fluidledger.llm.words import WORD_PATTERN

_SYMBOL = "[#*$%&|<>]"
# Sentence-ending punctuation in Latin, CJK, Arabic and Indic scripts.
_SENTENCE_END = r"""[.!?…]["'”’»)\]]*(?:\s|$)|[。！？؟।]"""
_REPEATED_PUNCTUATION = "[!?]{2,}"
_MENU_SEPARATOR = r"[|•·›]|\s[»>/]\s"
# Lines that contain only a navigation label.
_MENU_LINE = (
    r"(?i)^\W*+(?:home|menu|search|log ?(?:in|out)|sign (?:in|up|out)|(?:next|previous) page"
    r"|back to top|skip to (?:main )?content|read more|share this|contact us)\W*+$"
)
# Common phrases in legal and technical notices.
_BOILERPLATE_NOTICE = (
    r"(?i)all rights reserved|©|copyright (?:\(c\)|\d{4})|privacy policy|cookie policy"
    r"|uses? cookies|use of cookies|terms of (?:use|service)|enable javascript|lorem ipsum"
    r"|subscribe to our|click here|alle rechte vorbehalten|tous droits réservés"
    r"|todos los derechos reservados"
)


@dataclass(frozen=True)
class LineRules:
    """Line-level and document-level thresholds. Rates are relative to the line's word count."""

    max_symbol_rate: float = 0.5
    max_mark_run_rate: float = 0.3
    max_separator_rate: float = 0.2
    max_notice_words: int = 30
    max_lost_share: float = 0.4
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


def evaluate_documents(
    documents: DataFrame, rules: LineRules = LineRules()
) -> DataFrame:
    """Return `doc_id`, full-text statistics, `clean_text` and the filter result for each row.

    - `n_words`, `word_chars` (code points in words) and `n_symbols`;
    - `n_dup_lines`: lines with at least one word that duplicate an earlier line;
    - `n_repeat_words`: words covered by an n-gram that occurs more than once;
    - `base_failed`: too few words, or too many of them in repeated n-grams;
    - `n_navigation_lines`, `n_boilerplate_lines`, `n_punctuation_lines`: removed lines, counted by
      the first rule they fail; `lost_share`: the fraction of all words removed with them;
    - `kept`: not `base_failed`, and `lost_share` is within its threshold.

    Null text is treated as empty and fails the minimum word count; long text is not truncated.
    Blank lines are preserved, and a value equal to a threshold passes. Rows are evaluated
    independently, regardless of ids or duplicates. Empty input returns no rows. All other columns
    are ignored, regardless of name.
    """
    return select_text_columns(documents).select(
        "doc_id", inline(array(_evaluate_text(col("text"), rules)))
    )


def filter_clean_documents(
    documents: DataFrame, rules: LineRules = LineRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_documents`, with all columns and cleaned `text`."""
    # The generator prevents predicate pushdown, which would evaluate the text a second time.
    evaluation = explode(array(_evaluate_text(col("text"), rules)))
    evaluated_df = documents.select(
        struct("*").alias("row"), evaluation.alias("verdict")
    )
    cleaned_row = col("row").withField("text", col("verdict.clean_text"))
    return (
        evaluated_df.filter("verdict.kept")
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, even if `body` uses it inside a loop over an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def _array_sum(values: Column, func: Callable[[Column], Column]) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, value: acc + func(value))


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _evaluate_text(text: Column, rules: LineRules) -> Column:
    def apply_document_rules(stats: Column) -> Column:
        is_repetitive = (
            100 * stats.n_repeat_words > rules.max_repeat_percent * stats.n_words
        )
        base_failed = (stats.n_words < rules.min_words) | is_repetitive
        lost_share = stats.lost_words / greatest(stats.n_words, lit(1))
        return (
            stats.dropFields("lost_words")
            .withField("lost_share", lost_share)
            .withField("base_failed", base_failed)
            .withField("kept", ~base_failed & (lost_share <= rules.max_lost_share))
        )

    def evaluate_line(line: Column) -> Column:
        return _let(
            regexp_extract_all(line, lit(WORD_PATTERN), 0),
            lambda words: struct(
                line.alias("text"),
                words.alias("words"),
                _first_failed_rule(line, size(words), rules).alias("failed"),
            ),
        )

    evaluated_lines = transform(split(coalesce(text, lit("")), "\n"), evaluate_line)
    return _let(
        _let(evaluated_lines, lambda lines: _compute_text_stats(lines, rules)),
        apply_document_rules,
    )


def _first_failed_rule(line: Column, n_words: Column, rules: LineRules) -> Column:
    """Return the name of the first rule the line fails, or null if it passes."""
    is_short = n_words <= rules.max_notice_words
    has_many_separators = (
        _count_matches(line, _MENU_SEPARATOR) > rules.max_separator_rate * n_words
    )
    has_bad_punctuation = (
        ~line.rlike(_SENTENCE_END)
        | (_count_matches(line, _SYMBOL) > rules.max_symbol_rate * n_words)
        | (
            _count_matches(line, _REPEATED_PUNCTUATION)
            > rules.max_mark_run_rate * n_words
        )
    )
    return (
        when(n_words == 0, None)
        .when(has_many_separators | (is_short & line.rlike(_MENU_LINE)), "navigation")
        .when(is_short & line.rlike(_BOILERPLATE_NOTICE), "boilerplate")
        .when(has_bad_punctuation, "punctuation")
    )


def _compute_text_stats(lines: Column, rules: LineRules) -> Column:
    def count_failed_lines(rule: str) -> Column:
        count = size(F.filter(lines, lambda line: line.failed == rule))
        return count.cast("long").alias(f"n_{rule}_lines")

    lines_with_words = F.filter(lines, lambda line: size(line.words) > 0).text
    valid_lines = F.filter(lines, lambda line: line.failed.isNull())
    removed_lines = F.filter(lines, lambda line: line.failed.isNotNull())
    n_repeat_words = _let(
        flatten(lines.words),
        lambda words: _count_repeated_ngram_words(words, rules.repeat_window),
    )
    return struct(
        _array_sum(lines.words, size).alias("n_words"),
        _array_sum(lines.words, lambda words: length(array_join(words, ""))).alias(
            "word_chars"
        ),
        _array_sum(lines.text, lambda line: _count_matches(line, _SYMBOL)).alias(
            "n_symbols"
        ),
        (size(lines_with_words) - size(array_distinct(lines_with_words)))
        .cast("long")
        .alias("n_dup_lines"),
        n_repeat_words.alias("n_repeat_words"),
        *map(count_failed_lines, ("navigation", "boilerplate", "punctuation")),
        _array_sum(removed_lines.words, size).alias("lost_words"),
        array_join(valid_lines.text, "\n").alias("clean_text"),
    )


def _count_repeated_ngram_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Most texts have no repeats, which a cheap check for distinct hashes confirms. Otherwise, the
    n-grams themselves are sorted so that duplicates are adjacent.
    """
    n_ngrams = size(words) - ngram_size + 1
    starts = sequence(lit(1), n_ngrams)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, ngram_size))
    )

    def build_ngram(start: Column) -> Column:
        text = array_join(F.slice(words, start, ngram_size), " ")
        return struct(text.alias("text"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.text.isin(
                get(sorted_ngrams, i - 1).text, get(sorted_ngrams, i + 1).text
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(duplicate_starts: Column) -> Column:
        gaps = transform(
            duplicate_starts, lambda start, i: start - get(duplicate_starts, i - 1)
        )
        return _array_sum(gaps, lambda gap: least(gap, lit(ngram_size)))

    exact_count = _let(
        _let(sort_array(transform(starts, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )
    all_distinct = size(array_distinct(hashes)) == n_ngrams
    return when(n_ngrams < 2, 0).when(all_distinct, 0).otherwise(exact_count)
