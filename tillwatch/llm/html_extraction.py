"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

The DOM trees of a host's pages are merged by node path. Each node has styles (its distinct
sequences of children) and content (its text blocks). Their entropy across the host's pages measures
importance: template nodes have the same layout and text on every page, while articles vary. Scores
are aggregated bottom-up, and low-importance subtrees are pruned from each page.

Entropy cannot detect rotating ads or comments, and gives no signal for single-page hosts, so markup
is used as a prior: marked boilerplate, link lists and anything outside a declared article have no
importance, while the body text of a declared article is always important.

The merged tree is built by aggregation as a table with one row per node, so no task has to hold an
entire host in memory.
"""

import math
from collections import Counter
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.html_tree import Node, Page
from tillwatch.llm.rows import (
    row_key,
    materialize_and_clean_shuffle,
    text_or_empty,
    join_derived_columns,
)
from tillwatch.llm.tasks import make_chunked_udf
from tillwatch.sources.scratch import scratch_scope

# Raised to a node's style count to give the weight of its descendants relative to its presentation.
_ATTENUATION_FACTOR = 0.9
_MAX_LINK_DENSITY = 0.5
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
)
# Pages are deduplicated by content before merging, so a duplicate may have nodes not in the tree.
_DEFAULT_NODE_STATS = {
    "styles": 1,
    "style_repetition": None,
    "content_repetition": None,
}

_FEATURE_TYPE = pa.struct(
    [("node", pa.int64()), ("is_style", pa.bool_()), ("feature", pa.int64())]
)
_OUTLINE_TYPE = pa.struct(
    [("signature", pa.int64()), ("features", pa.list_(_FEATURE_TYPE))]
)


def extract_main_text(pages_df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add `text`, one retained block per line, to pages with `page_id`, `url` and `html`.

    Character references are decoded and whitespace within a block is collapsed. Subtrees with an
    importance (0 to 1) below `threshold` are pruned. At 0.5, a block is boilerplate if it appears
    on more than sqrt(n) of the host's n pages. Pages with identical content are counted once.

    Null or empty HTML yields an empty string. A page without a host is treated as its own site.
    Null or duplicate ids do not affect the result, and duplicate rows each receive the text.
    """
    key = row_key("page_id", "url", "html")
    html = text_or_empty("html")
    host = F.regexp_extract(F.lower(text_or_empty("url")), _HOST_PATTERN, 1)
    site_hash = F.xxhash64(F.when(host == "", html).otherwise(host))
    with scratch_scope(pages_df.sparkSession) as retain:
        outline = make_chunked_udf(_build_outlines, _OUTLINE_TYPE)(
            html, site_hash
        ).alias("outline")
        outlines_df = materialize_and_clean_shuffle(
            pages_df.select(key.alias("key"), outline).select("key", "outline.*")
        )
        nodes_df = (
            outlines_df.select("key", F.inline("features"))
            .filter("is_style")
            .select("key", "node")
        )
        tree_df = materialize_and_clean_shuffle(_merge_trees(outlines_df))
        grouped_by_page = nodes_df.join(tree_df, "node").groupBy("key")
        page_stats_df = retain(
            materialize_and_clean_shuffle(
                grouped_by_page.agg(
                    F.collect_set(F.struct(*tree_df.columns)).alias("nodes")
                )
            )
        )
    # Force a sort-merge join: the stats grow with the page count and compress so well that their
    # on-disk size is a misleading estimate.
    page_stats_df = page_stats_df.hint("merge")
    extract_text_udf = make_chunked_udf(
        partial(_extract_main_text_batch, threshold=threshold), pa.string()
    )
    return join_derived_columns(
        pages_df,
        key,
        page_stats_df,
        lambda row: {"text": extract_text_udf(html, site_hash, row["nodes"])},
    )


def _merge_trees(outlines_df: DataFrame) -> DataFrame:
    """Compute each node's page count, style count, and mean log frequency of styles and blocks."""
    deduplicated_df = outlines_df.groupBy("signature").agg(
        F.min_by("features", "key").alias("features")
    )
    counts_df = (
        deduplicated_df.select(F.inline("features"))
        .groupBy(*_FEATURE_TYPE.names)
        .count()
    )

    def mean_log_count(condition: Column) -> Column:
        count = F.when(condition, F.col("count"))
        return F.round(F.sum(count * F.log(count)) / F.sum(count), 9)

    return counts_df.groupBy("node").agg(
        F.sum(F.when(F.col("is_style"), F.col("count"))).alias("pages"),
        F.count_if("is_style").alias("styles"),
        mean_log_count(F.col("is_style")).alias("style_repetition"),
        mean_log_count(~F.col("is_style")).alias("content_repetition"),
    )


def _build_outlines(htmls: pa.Array, site_hashes: pa.Array) -> list[tuple[int, list]]:
    """Return each page's content signature and features: every node's style and distinct blocks."""
    outlines = []
    for html, site_hash in zip(htmls.to_pylist(), site_hashes.to_pylist(), strict=True):
        page, features = Page(html), []
        for node, path_hash in _hash_node_paths(page, site_hash).items():
            features.append(
                (
                    path_hash,
                    True,
                    _hash_to_int64("/".join(child.label for child in node.children)),
                )
            )
            features += [
                (path_hash, False, _hash_to_int64(block))
                for block in dict.fromkeys(node.blocks)
            ]
        eligible, _ = _classify_nodes_by_markup(page)
        content = "\n".join(text for node, text in page.blocks if node in eligible)
        outlines.append((_hash_to_int64(f"{site_hash}/{content}"), features))
    return outlines


def _extract_main_text_batch(
    htmls: pa.Array, site_hashes: pa.Array, stats_batch: pa.Array, threshold: float
) -> list[str]:
    texts = []
    for html, site_hash, page_stats in zip(
        htmls.to_pylist(), site_hashes.tolist(), stats_batch.to_pylist(), strict=True
    ):
        page, stats_by_path = Page(html), {entry["node"]: entry for entry in page_stats}
        node_stats = {
            node: stats_by_path.get(path_hash, _DEFAULT_NODE_STATS)
            for node, path_hash in _hash_node_paths(page, site_hash).items()
        }
        retained_nodes = _select_important_nodes(page, node_stats, threshold)
        texts.append(
            "\n".join(text for node, text in page.blocks if node in retained_nodes)
        )
    return texts


def _select_important_nodes(
    page: Page, node_stats: dict[Node, dict], threshold: float
) -> set[Node]:
    """Return the nodes whose own text meets the threshold and that are not in a pruned subtree."""
    eligible, declared_main = _classify_nodes_by_markup(page)
    content_scores, composite_scores = _compute_importance(page, eligible, node_stats)
    informative = [node for node in content_scores if content_scores[node] >= threshold]
    largest_node = max(
        informative, key=lambda node: sum(map(len, node.blocks)), default=None
    )

    # Wrappers are often mostly boilerplate, but pruning them must not drop the article or title.
    protected = {
        largest_node,
        *(node for node in informative if node.has_title or node in declared_main),
    }
    for node in reversed(page.nodes):
        if node in protected:
            protected.add(node.parent)
    pruned_roots = (
        node
        for node in page.nodes
        if node not in protected and composite_scores.get(node, 0) < threshold
    )
    retained_nodes = set(informative) - page.branches(pruned_roots)

    # If one subtree has both the title and the most text, treat other varying content as comments.
    if (
        largest_node
        and largest_node.has_title
        and largest_node.parent
        and not declared_main
    ):
        retained_nodes &= page.branches(
            node
            for node in largest_node.parent.children
            if node.label == largest_node.label
        )
    return retained_nodes


def _compute_importance(
    page: Page, eligible: set[Node], node_stats: dict[Node, dict]
) -> tuple[dict[Node, float], dict[Node, float]]:
    """Return importance scores for each eligible node's own text and each subtree containing it."""
    host_page_count = node_stats[page.nodes[0]]["pages"]

    def normalized_entropy(mean_log_count: float | None) -> float:
        return (
            round(1 - mean_log_count / math.log(host_page_count), 6)
            if mean_log_count
            else 1.0
        )

    content_scores = {
        node: (
            1.0
            if node.tag == "article"
            else normalized_entropy(node_stats[node]["content_repetition"])
        )
        for node in page.nodes
        if node in eligible
    }
    composite_scores: dict[Node, float] = {}
    for node in reversed(page.nodes):
        scores = [
            composite_scores[child]
            for child in node.children
            if child in composite_scores
        ]
        weight = _ATTENUATION_FACTOR ** node_stats[node]["styles"] if scores else 1.0
        if node in content_scores:
            scores.append(content_scores[node])
        if scores:
            presentation_score = normalized_entropy(
                node_stats[node]["style_repetition"]
            )
            composite_scores[node] = (1 - weight) * presentation_score + weight * sum(
                scores
            ) / len(scores)
    return content_scores, composite_scores


def _classify_nodes_by_markup(page: Page) -> tuple[set[Node], set[Node]]:
    """Return the nodes eligible to be main text, and those the markup declares as main text."""
    boilerplate_nodes = page.branches(node for node in page.nodes if node.is_furniture)
    article_nodes, main_nodes = (
        page.branches(node for node in page.nodes if node.tag == tag)
        - boilerplate_nodes
        for tag in ("article", "main")
    )

    def is_link_list(node: Node) -> bool:
        is_exempt = node.tag == "article" or (node.has_title and node in article_nodes)
        return not is_exempt and node.link_chars > _MAX_LINK_DENSITY * sum(
            map(len, node.blocks)
        )

    eligible = {
        n
        for n in page.nodes
        if n.blocks and n not in boilerplate_nodes and not is_link_list(n)
    }
    declared_main = eligible & article_nodes or eligible & main_nodes
    return (declared_main if article_nodes or main_nodes else eligible), declared_main


def _hash_node_paths(page: Page, site_hash: int) -> dict[Node, int]:
    """Map each node to its merged-tree id: a hash of the site and its path's labels and indices."""
    path_hashes = {page.nodes[0]: site_hash}
    for node in page.nodes:
        label_counts = Counter() if node.children else None
        for child in node.children:
            label_counts[child.label] += 1
            path_hashes[child] = _hash_to_int64(
                f"{path_hashes[node]}/{child.label}/{label_counts[child.label]}"
            )
    return path_hashes


def _hash_to_int64(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63
