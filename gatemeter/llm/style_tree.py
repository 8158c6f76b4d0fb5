"""Extract the main text of web pages using site style trees (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree, stored only as a table of nodes, so a host can be of
any size. A node's *presentation* importance is high if its children appear in many arrangements,
and its *content* importance is high if each of its text blocks appears on few pages; both are
measured by entropy. Pruning is computed once per layout and applied to all pages with that layout.
"""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    inline,
    log,
    posexplode,
    sort_array,
    struct,
)

from gatemeter.llm.page_outline import Outline, fingerprint, parse_outline
from gatemeter.llm.pruning import compute_keep_mask
from gatemeter.llm.tables import look_up, save
from gatemeter.llm.tasks import map_partitions, to_utf8_bytes

THRESHOLD = 0.6

_DIGITS_PATTERN = re.compile("[0-9]+")


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``, with one retained block per line.

    A branch is pruned if its importance is below ``threshold`` times that of the page's main
    content. Null or empty ``html`` gives an empty text, and malformed markup is parsed on a
    best-effort basis. A page without a host is scored on its own markup only. Duplicate rows get
    the same text, a site made up of duplicate pages keeps its main content, and other columns are
    ignored.
    """

    def extract_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, url, html in rows:
            outline = _decode_and_parse_outline(url, html)
            yield page_id, url, outline.layout, [block[:2] for block in outline.blocks]

    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("binary"), to_utf8_bytes("html")
    )
    page_nodes = save(_extract_page_nodes(pages))
    keep_masks = _compute_layout_keep_masks(
        page_nodes, _build_style_tree(page_nodes), threshold
    )
    schema = "page_id long, url binary, layout long, blocks array<struct<node:int,text:string>>"
    retained_blocks = F.filter("blocks", lambda block: col("keeps")[block["node"]])
    return look_up(
        map_partitions(pages, extract_blocks, schema), keep_masks, "layout"
    ).select(
        "page_id",
        col("url").cast("string"),
        array_join(retained_blocks["text"], "\n").alias("text"),
    )


def _decode_and_parse_outline(url: bytes | None, html: bytes) -> Outline:
    return parse_outline(
        (url or b"").decode(errors="replace"), html.decode("utf-8-sig", "replace")
    )


def _extract_page_nodes(pages: DataFrame) -> DataFrame:
    """Extract each page's nodes and text fingerprints, normalising dates and other numbers."""

    def extract_features(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, url, html in rows:
            outline = _decode_and_parse_outline(url, html)
            features = {
                (outline.nodes[node][0], fingerprint(_DIGITS_PATTERN.sub("0", text))): (
                    len(text),
                    link_length,
                )
                for node, text, link_length in outline.blocks
            }
            yield outline.layout, outline.nodes, [
                key + lengths for key, lengths in features.items()
            ]

    schema = """layout long,
        nodes array<struct<node:long,parent:int,role:int,kind:long,style:long>>,
        features array<struct<node:long,feature:long,length:int,linked:int>>"""
    return map_partitions(pages, extract_features, schema)


def _build_style_tree(page_nodes: DataFrame) -> DataFrame:
    """Return one row per node of each site, with its style and text entropies."""
    page_count = col("pages")
    length = col("length")
    presentation_stats = (
        page_nodes.select(inline("nodes"))
        .groupBy("node", "style")
        .agg(count("*").alias("pages"))
        .groupBy("node")
        .agg(
            F.sum(page_count).alias("pages"),
            count_if(col("style") != 0).alias("styles"),
            (
                log(F.sum(page_count))
                - F.sum(page_count * log(page_count)) / F.sum(page_count)
            ).alias("variety"),
        )
    )
    content_stats = (
        page_nodes.select(inline("features"))
        .groupBy("node", "feature")
        .agg(
            count("*").alias("pages"),
            *(F.sum(n).alias(n) for n in ("length", "linked"))
        )
        .groupBy("node")
        .agg(
            F.sum(length).alias("length"),
            (F.sum("linked") / F.sum(length)).alias("link_share"),
            (F.sum(length * log(page_count)) / F.sum(length)).alias("spread"),
        )
    )
    return presentation_stats.join(content_stats, "node", "left").fillna(0)


def _compute_layout_keep_masks(
    page_nodes: DataFrame, style_tree: DataFrame, threshold: float
) -> DataFrame:
    """Compute each layout's ``keeps`` mask, which marks the nodes whose text is retained."""

    def compute_masks(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((layout, compute_keep_mask(nodes, threshold)) for layout, nodes in rows)

    layouts = page_nodes.select("layout", "nodes").dropDuplicates(["layout"])
    layout_nodes = layouts.select("layout", posexplode("nodes")).select(
        "layout", "pos", "col.*"
    )
    node_struct = struct(
        "pos", "parent", "role", "kind", *style_tree.drop("node").columns
    )
    by_layout = look_up(layout_nodes, style_tree, "node").groupBy("layout")
    return map_partitions(
        by_layout.agg(sort_array(collect_list(node_struct)).alias("nodes")),
        compute_masks,
        "layout long, keeps array<boolean>",
    )
