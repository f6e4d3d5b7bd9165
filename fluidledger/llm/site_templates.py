"""Main text extraction from web pages by removing the template shared across a host's pages.

Each DOM subtree is hashed, Spark counts how many of a host's pages contain each hash, and frequent
subtrees are removed. Frequency can't detect content that differs on every page, such as user
comments, or the boilerplate of a single-page host; those cases rely on the page's own markup
(see `html_page`).

Counting shuffles only hashes, partitioned by (host, subtree), so large hosts don't cause skew.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
)

from fluidledger.llm.html_page import ARTICLE, BOX, ROLES, TEXT, Page
from fluidledger.llm.tables import to_valid_utf8
from fluidledger.llm.words import split_batches
from fluidledger.operators.joins import join_lookup
from fluidledger.sources.scratch import materialize

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)
# Added to every page's subtree list, so its count is the host's page count.
_PAGE_SENTINEL = -1

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum count (`pages`) and fraction (`share`) of a host's pages for a template subtree."""

    pages: int
    share: float


# Thresholds by block role. Menus and adverts rotate, so each appears on few pages; articles quote
# each other, so their blocks need a higher threshold.
TEMPLATE_THRESHOLDS = {
    BOX: TemplateThreshold(3, 0.01),
    TEXT: TemplateThreshold(3, 0.4),
    ARTICLE: TemplateThreshold(5, 0.7),
}


def extract_main_text(
    pages: DataFrame, thresholds: Mapping[int, TemplateThreshold] = TEMPLATE_THRESHOLDS
) -> DataFrame:
    """Return `page_id`, `url`, main `text`, `n_chars` and `n_template_parts` removed per input row.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are separated by two newlines. Duplicates of an article count as one page.

    Null or empty HTML yields empty text, and long pages are not truncated. A page whose URL is null
    or has no host has no template. Duplicate rows and rows with a null ID are preserved; empty
    input returns no rows. Other columns are ignored, regardless of name.
    """
    url = to_valid_utf8("url")
    pages_with_host = pages.select(
        "page_id",
        url.alias("url"),
        nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit("")).alias("host"),
        coalesce(to_valid_utf8("html"), lit("")).alias("html"),
    )
    templates = detect_host_templates(pages_with_host, thresholds)
    joined = join_lookup(
        pages_with_host, templates, ["host"], place="xxhash64(page_id, url)"
    )
    page_id_type = pages.select("page_id").schema[0].dataType.simpleString()
    output_schema = f"page_id {page_id_type}, url string, text string, n_chars long, n_template_parts long"
    return joined.mapInArrow(_extract_text_batches, output_schema)


def detect_host_templates(
    pages_with_host: DataFrame, thresholds: Mapping[int, TemplateThreshold]
) -> DataFrame:
    """Return each `host` and its `template` subtree hashes, given rows of `host` and `html`.

    Regardless of a host's page count, the list length is at most the mean number of subtrees per
    page divided by the threshold's `share`.
    """
    valid_pages = pages_with_host.filter("host IS NOT NULL").select("host", "html")
    page_subtrees = valid_pages.mapInArrow(
        _list_subtrees, "host string, version long, subtrees array<long>"
    )
    occurrences = page_subtrees.select(
        "host", "version", explode("subtrees").alias("subtree")
    ).distinct()
    subtree_counts = occurrences.groupBy("host", "subtree").agg(
        count("*").alias("pages")
    )
    subtree_counts = materialize(
        subtree_counts.filter(
            col("pages") >= min(threshold.pages for threshold in thresholds.values())
        )
    )
    is_sentinel = col("subtree") == _PAGE_SENTINEL
    host_totals = subtree_counts.filter(is_sentinel).select(
        "host", col("pages").alias("host_pages")
    )
    counts_with_totals = join_lookup(
        subtree_counts.filter(~is_sentinel),
        host_totals,
        ["host"],
        "inner",
        place="subtree",
    )
    role_conditions = (
        (col("subtree") % ROLES == role)
        & (
            col("pages")
            >= greatest(lit(threshold.pages), threshold.share * col("host_pages"))
        )
        for role, threshold in thresholds.items()
    )
    template_subtrees = counts_with_totals.filter(reduce(operator.or_, role_conditions))
    return template_subtrees.groupBy("host").agg(
        collect_list("subtree").alias("template")
    )


def _list_subtrees(batches: Batches) -> Batches:
    for batch in split_batches(batches, "html"):
        pages = map(Page, batch["html"].to_pylist())
        versions, subtrees = zip(
            *((p.version(), [_PAGE_SENTINEL, *p.subtrees()]) for p in pages)
        )
        yield pa.record_batch(
            {"host": batch["host"], "version": versions, "subtrees": subtrees}
        )


def _extract_text_batches(batches: Batches) -> Batches:
    for batch in split_batches(batches, "html"):
        hosts = batch["host"].to_pylist()
        arrow_templates = dict(zip(hosts, batch["template"]))
        templates = {
            host: set(template.as_py() or ())
            for host, template in arrow_templates.items()
        }
        pages = zip(batch["html"].to_pylist(), hosts)
        texts, n_parts = zip(
            *(Page(html).main_text(templates[host]) for html, host in pages)
        )
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": texts,
                "n_chars": list(map(len, texts)),
                "n_template_parts": n_parts,
            }
        )
