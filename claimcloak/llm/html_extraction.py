"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

The DOMs of one host are merged by grouping their nodes on the path from the root. A node's
presentation importance is the entropy of its child layouts across the host's pages, and its
content importance is the entropy of its text. Both are 0 when the value is the same on every page
and 1 when it is different on every page. The scores are combined bottom-up, and low-importance
branches are pruned from each page.

Pages are parsed once. Only per-node counts are shuffled to build the tree, so a host may be of any
size, and branches are classified once per distinct layout rather than once per page.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    get,
    inline,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    try_divide,
    udf,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from claimcloak.llm.arrays import chunks
from claimcloak.llm.branches import SiteNode, mark_content_nodes
from claimcloak.llm.dom import parse_page
from claimcloak.llm.furniture import mark_boilerplate, mark_plain_article
from claimcloak.operators.joins import lookup_join
from claimcloak.sinks.scratch import materialize

PARSED_SCHEMA = (
    "page_id long, url string, blocks array<struct<node: int, text: string>>, "
    "nodes array<struct<"
    "path: long, parent: int, furniture: boolean, article: boolean, title: boolean>>, "
    "looks array<struct<path: long, style: long, content: long, chars: long>>"
)


def extract_main_text(
    pages: DataFrame, *, min_importance: float = 0.5, use_markup: bool = True
) -> DataFrame:
    """Extract each page's article text, removing the site template, scripts, styles and markup.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Pages are never truncated, and a null or empty page produces empty text. Pages
    with the same text count once for their host, but each still gets an output row. A page whose
    URL is null or has no host is treated as its own site. Empty input returns no rows.

    Args:
        pages: `page_id`, `url` and `html`; other columns are ignored.
        min_importance: Branches are pruned if their importance is below this fraction of that of
            the page's most important text.
        use_markup: Whether to trust markup that identifies boilerplate or article content.

    Returns:
        One row per input row: `page_id`, `url` and `text`.
    """
    parsed = _parse_pages(pages, use_markup).withColumn("layout", xxhash64("nodes"))
    parsed = materialize(parsed, "parsed-pages")
    style_tree = materialize(_build_style_tree(parsed), "style-tree")

    @udf("array<boolean>", useArrow=True)
    def classify_nodes(nodes):
        return mark_content_nodes(
            [SiteNode(*node[1:]) for node in nodes], min_importance
        )

    layout_nodes = (
        parsed.groupBy("layout")
        .agg(first("nodes").alias("nodes"))
        .select("layout", posexplode("nodes").alias("place", "node"))
        .select("layout", "place", "node.*")
    )
    site_nodes = sort_array(collect_list(struct("place", *SiteNode._fields)))
    content_masks = (
        lookup_join(materialize(layout_nodes, "layouts"), style_tree, "path")
        .groupBy("layout")
        .agg(site_nodes.alias("nodes"))
        .select("layout", classify_nodes("nodes").alias("survives"))
    )
    page_blocks = parsed.select("page_id", "url", "layout", "blocks")
    content_blocks = F.filter("blocks", lambda block: get("survives", block.node))
    return lookup_join(
        page_blocks, materialize(content_masks, "verdicts"), "layout"
    ).select("page_id", "url", array_join(content_blocks.text, "\n").alias("text"))


def _parse_pages(pages: DataFrame, use_markup: bool) -> DataFrame:
    schema = StructType.fromDDL(PARSED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunks(batch["html"]):
                features = [
                    _extract_page_features(page, use_markup)
                    for page in batch[row_slice].to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(features, arrow_schema)

    pages_with_host = pages.select(
        col("page_id").cast("long"), "url", _extract_host(), "html"
    )
    return pages_with_host.toDF("page_id", "url", "host", "html").mapInArrow(
        parse_partition, schema
    )


def _extract_host() -> Column:
    authority_pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"
    return lower(regexp_extract("url", authority_pattern, 1))


def _extract_page_features(page: dict, use_markup: bool) -> dict:
    """Return a page's text blocks, its nodes, and each node's style and content features."""
    nodes, blocks = parse_page(page["html"])
    unmarked = [False] * len(nodes)
    is_boilerplate = mark_boilerplate(nodes) if use_markup else unmarked
    is_article = mark_plain_article(nodes) if use_markup else unmarked
    node_texts = [[] for _ in nodes]
    for block in blocks:
        node_texts[block.node].append(block.text)

    path_hashes = [_hash_text(page["host"] or page["html"] or "")]
    for i, node in enumerate(nodes[1:], start=1):
        path_hashes.append(
            _hash_text(node.label, seed=path_hashes[node.parent] + is_boilerplate[i])
        )
    return {
        "page_id": page["page_id"],
        "url": page["url"],
        "blocks": blocks,
        "nodes": [
            (
                path_hashes[i],
                node.parent,
                is_boilerplate[i],
                is_article[i],
                node.has_title,
            )
            for i, node in enumerate(nodes)
        ],
        "looks": [
            (
                path_hashes[i],
                _hash_text(" ".join(node.children)),
                _hash_text("\n".join(node_texts[i])),
                node.chars,
            )
            for i, node in enumerate(nodes)
        ],
    }


def _hash_text(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def _build_style_tree(parsed: DataFrame) -> DataFrame:
    """Compute `presentation` and `content` importance and mean text length (`chars`) per `path`."""
    page_features = parsed.select(xxhash64("looks").alias("page"), "looks")
    content_flag = explode(
        when(col("chars") > 0, lit([False, True])).otherwise(lit([False]))
    )
    feature_hash = when(col("is_content"), col("content")).otherwise(col("style"))
    variant_counts = (
        page_features.dropDuplicates(["page"])
        .select(inline("looks"))
        .withColumn("is_content", content_flag)
        .groupBy("path", "is_content", feature_hash.alias("value"))
        .agg(count("*").alias("pages"), F.sum("chars").alias("chars"))
    )

    def sum_where(value: Column, is_content: bool) -> Column:
        return F.sum(when(col("is_content") == is_content, value))

    def entropy(is_content: bool) -> Column:
        """Return entropy with the page count as log base, or 1 for fewer than two pages."""
        page_count = sum_where(col("pages"), is_content)
        weighted_log_sum = sum_where(col("pages") * log("pages"), is_content)
        normalized_entropy = 1 - try_divide(
            weighted_log_sum, page_count * log(page_count)
        )
        # Round because the low bits of a floating-point sum depend on summation order.
        return F.round(coalesce(normalized_entropy, lit(1.0)), 9)

    mean_chars = sum_where(col("chars"), True) / sum_where(col("pages"), True)
    return variant_counts.groupBy("path").agg(
        entropy(is_content=False).alias("presentation"),
        entropy(is_content=True).alias("content"),
        coalesce(mean_chars, lit(0.0)).alias("chars"),
    )
