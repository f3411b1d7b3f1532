"""Extract the main text of web pages using wrappers inferred from each host's pages.

Pages are shuffled once into bounded-size groups by host, and a wrapper is inferred from all pages
in each group. This spreads large hosts across many tasks and guarantees that every page matches
the wrapper that ``articles.Site`` uses to extract it.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from factorloom.llm.articles import Site
from factorloom.llm.blocks import MEGABYTE
from factorloom.llm.corpus import merge_duplicate_keys, null_to_empty
from factorloom.llm.html_tokens import Page, parse_page
from factorloom.llm.url_filter import url_part
from factorloom.llm.wrappers import infer_wrapper
from factorloom.operators.joins import join_lookup

GROUP_PAGES = 64
GROUP_BYTES = 16 * MEGABYTE


def extract_main_text(
    pages: DataFrame, group_pages: int = GROUP_PAGES, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and article ``text``, dropping duplicate rows.

    The text contains the article's headline and blocks in document order, whitespace-normalized and
    separated by blank lines. It is empty if the HTML is null or has no article. Malformed markup is
    repaired. Pages without a host are treated as one site. Each wrapper is inferred from about
    ``group_pages`` pages, or fewer if the group would exceed ``group_bytes``.
    """

    def extract_group_text(group: pa.Table) -> pa.Table:
        group, parsed_pages = _parse_group(group)
        site = Site(parsed_pages)
        texts = pa.array(map(site.main_text, parsed_pages), pa.string())
        return group.select(["page_id", "url"]).append_column("text", texts)

    schema = "page_id long, url string, text string"
    return _group_by_host(pages, group_pages, group_bytes).applyInArrow(
        extract_group_text, schema
    )


def infer_host_wrappers(
    pages: DataFrame, group_pages: int = GROUP_PAGES, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return the ``host``, ``n_pages`` and inferred ``wrapper`` of each extraction group."""

    def infer_group_wrapper(group: pa.Table) -> pa.Table:
        wrapper = str(infer_wrapper(_parse_group(group)[1]))
        return pa.table(
            {"host": group["host"][:1], "n_pages": [len(group)], "wrapper": [wrapper]}
        )

    schema = "host string, n_pages long, wrapper string"
    return _group_by_host(pages, group_pages, group_bytes).applyInArrow(
        infer_group_wrapper, schema
    )


def _group_by_host(pages: DataFrame, group_pages: int, group_bytes: int) -> GroupedData:
    host = url_part("url", "host").alias("host")
    html = null_to_empty("html").alias("html")
    pages = pages.select(col("page_id").cast("long"), "url", host, html)
    n_groups = greatest(
        count("*") / group_pages, F.sum(octet_length("html")) / group_bytes
    )
    salt_counts = pages.groupBy("host").agg(ceil(n_groups).alias("salts"))
    # Deduplicate first, since identical rows would always get the same salt.
    keyed = pages.withColumn("key", xxhash64("page_id", "url"))
    deduplicated = merge_duplicate_keys(keyed, "key", lambda df: df.distinct())
    salt = pmod(xxhash64("key", "html"), coalesce("salts", lit(1)))
    salted = join_lookup(
        deduplicated, salt_counts.filter("salts > 1"), ["host"], "left"
    )
    return salted.select(*pages.columns, salt.alias("salt")).groupBy("host", "salt")


def _parse_group(group: pa.Table) -> tuple[pa.Table, list[Page]]:
    """Return the sorted group and its parsed pages. Wrapper inference depends on page order."""
    group = group.sort_by([("page_id", "ascending"), ("html", "ascending")])
    return group, [parse_page(html) for html in group["html"].to_pylist()]
