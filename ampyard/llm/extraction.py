"""Main text extraction from web pages using a site style tree (Yi, Liu and Li 2003).

A host's DOM trees are merged by aggregating on node, so even a large host is distributed across all tasks.
Each merged node gets two entropy-based importance scores from 0 to 1:

- presentation: how much the layout of its children varies from page to page;
- content: how rarely its text blocks repeat across pages with different articles.

Templates repeat the same content and layout on every page, so they score low on both. Subtrees with low
importance relative to the page's main text are pruned. Entropy can't distinguish comments or changing adverts
from the article, and gives no signal for single-page hosts, so text is also dropped if the markup identifies it
as boilerplate, if it is under the site's comments heading, or if it follows the page's only article element.
Link text is down-weighted.
"""

import re
from collections import Counter
from collections.abc import Container, Iterable, Iterator, Mapping
from itertools import pairwise, repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    least,
    lit,
    log,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ampyard.llm.arrays import blocks
from ampyard.llm.corpus import checkpoint_to_table
from ampyard.llm.page_tree import ARTICLE_TAGS, HEADING_TAGS, Page, signed_hash

# Subtrees below this fraction of the main text's importance are noise. Inside an article element the threshold
# is halved and headings are exempt.
NOISE_THRESHOLD = 0.5
# Weight of a node's own presentation score in the importance of its subtree.
PRESENTATION_WEIGHT = 0.1
# Text entropy is capped at this many distinct articles, so a rotating advert scores as low as a menu.
TEMPLATE_ARTICLES = 5
MAX_BROADCAST_NODES = 250_000

_BLOCK_BYTES = 4 << 20
_HOST = r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_DIGITS = re.compile(r"[0-9]+")
# Matches comment thread headings in English, German, French and Spanish.
_THREAD_CAPTION = re.compile(
    r"[\W\d]*+(?:readers?'? )?(?:comments?|replies|responses|kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)
_ARTICLE_BITS = 63
# Presentation and content importance of a node that appears on only one page.
_UNIQUE_NODE_IMPORTANCE = (1.0, 1.0)

Importances = Mapping[int, tuple[float, float]]


def _with_host(pages: DataFrame) -> DataFrame:
    """Add `host` and select the HTML as `text`. A page whose URL has no host is treated as its own site."""
    html = make_valid_utf8(coalesce("html", lit("")))
    host = lower(regexp_extract(make_valid_utf8("url"), _HOST, 1))
    site_key = coalesce(nullif(host, lit("")), xxhash64(html).cast("string"))
    return pages.select("page_id", "url", site_key.alias("host"), html.alias("text"))


def _parse_pages(batch: pa.RecordBatch) -> Iterator[Page]:
    return (
        Page(html.as_py(), host.as_py())
        for html, host in zip(batch["text"], batch["host"])
    )


def _article_bit(page: Page) -> int:
    """Hash the page's article to a single bit of a bitmap that approximates small distinct article counts."""
    is_boilerplate = _boilerplate_mask(page)
    content_blocks = [block for block in page.blocks if not is_boilerplate[block.node]]
    article_blocks = [
        block for block in content_blocks if page.nodes[block.node].in_article
    ] or content_blocks
    return (
        1
        << signed_hash("\n".join(block.text for block in article_blocks))
        % _ARTICLE_BITS
    )


def _count_node_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count pages per node and feature. A feature is a style (`size` 0) or a text block with numbers masked.

    `articles` is a bitmap of the articles that a text block co-occurs with.
    """
    for batch in blocks(batches, _BLOCK_BYTES):
        page_counts, article_bitmaps = Counter(), Counter()
        for page in _parse_pages(batch):
            styles = {node.key: node.children for node in page.nodes}
            page_counts.update(
                (key, signed_hash(str(children)), 0) for key, children in styles.items()
            )
            masked_blocks = (
                (page.nodes[block.node].key, _DIGITS.sub("0", block.text))
                for block in page.blocks
            )
            bit = _article_bit(page)
            for feature in {
                (key, signed_hash(text), len(text)) for key, text in masked_blocks
            }:
                page_counts[feature] += 1
                article_bitmaps[feature] |= bit
        columns = [
            *map(list, zip(*page_counts)),
            list(page_counts.values()),
            [article_bitmaps[feature] for feature in page_counts],
        ]
        yield pa.record_batch(columns, ["node", "feature", "size", "pages", "articles"])


def build_site_style_tree(pages: DataFrame) -> DataFrame:
    """Return the `pages` count and `presentation` and `content` importance of each `node` on multiple pages."""
    documents = _with_host(pages).select("host", "text")
    partial_counts = documents.mapInArrow(
        _count_node_features,
        "node long, feature long, size long, pages long, articles long",
    )
    features = partial_counts.groupBy("node", "feature", "size").agg(
        F.sum("pages").alias("pages"), bit_count(bit_or("articles")).alias("articles")
    )
    pages = col("pages")
    size = col("size")
    articles = col("articles")
    style_pages = when(size == 0, pages)
    # A feature that occurs in n pages or articles has entropy log(n).
    text_entropy = log(
        float(TEMPLATE_ARTICLES), least(articles, lit(TEMPLATE_ARTICLES))
    )
    weight = size * when(articles < TEMPLATE_ARTICLES, articles).otherwise(pages)
    node_stats = features.groupBy("node").agg(
        F.sum(style_pages).alias("pages"),
        (F.sum(style_pages * log(pages)) / F.sum(style_pages)).alias("style_spread"),
        try_divide(F.sum(weight * text_entropy), F.sum(weight)).alias("text_spread"),
    )
    return node_stats.filter(pages > 1).select(
        "node",
        "pages",
        F.round(1 - col("style_spread") / log(pages), 9).alias("presentation"),
        F.round(1 - coalesce("text_spread", lit(0.0)), 9).alias("content"),
    )


def _find_comment_threads(page: Page, importances: Importances) -> set[int]:
    """Return the indices of nodes that follow other text and start with the site's recurring comments heading."""
    comment_threads = set()
    for previous, block in pairwise(page.blocks):
        node = page.nodes[block.node]
        is_section_heading = node.tag in HEADING_TAGS and previous.node < node.parent
        if (
            is_section_heading
            and _THREAD_CAPTION.fullmatch(block.text)
            and importances.get(node.key, _UNIQUE_NODE_IMPORTANCE)[1] < 0.5
        ):
            comment_threads.add(node.parent)
    return comment_threads


def _boilerplate_mask(page: Page, comment_threads: Container[int] = ()) -> list[bool]:
    """Flag the nodes inside boilerplate or `comment_threads`. The main article's ancestors are never flagged."""
    nodes = page.nodes
    is_boilerplate = []
    sizes = [0] * len(page.nodes)
    for block in page.blocks:
        sizes[block.node] += len(block.text)
    for index in range(len(nodes) - 1, 0, -1):
        sizes[nodes[index].parent] += sizes[index]
    article_ancestors = set()
    article_indices = (
        index
        for index, node in enumerate(nodes)
        if node.tag in ARTICLE_TAGS and not node.furniture
    )
    if (index := next(article_indices, 0)) and 2 * sizes[index] > sizes[0]:
        while index := nodes[index].parent:
            article_ancestors.add(index)
    for index, node in enumerate(nodes):
        is_marked = (
            node.furniture or index in comment_threads
        ) and index not in article_ancestors
        is_boilerplate.append(index > 0 and (is_boilerplate[node.parent] or is_marked))
    return is_boilerplate


def _article_end(page: Page, main_path: Container[int], is_noise: list[bool]) -> int:
    """Return the index after the only non-noise article element if it is on `main_path`, else the node count."""
    nodes = page.nodes
    articles = [
        index
        for index, node in enumerate(nodes)
        if node.tag == "article" and not is_noise[index]
    ]
    if len(articles) != 1 or articles[0] not in main_path:
        return len(nodes)
    following = range(articles[0] + 1, len(nodes))
    return next(
        (index for index in following if nodes[index].parent < articles[0]), len(nodes)
    )


def main_text(
    page: Page, importances: Importances, threshold: float = NOISE_THRESHOLD
) -> str:
    """Return the page's text without noisy subtrees. The path to the top-scoring node is never pruned."""
    nodes = page.nodes
    is_boilerplate = _boilerplate_mask(page, _find_comment_threads(page, importances))
    sizes = [0] * len(nodes)
    scores = [0.0] * len(nodes)
    for index, text, link_density in page.blocks:
        if not is_boilerplate[index]:
            text_weight = 1 if nodes[index].in_article else 1 - link_density**2
            sizes[index] += len(text)
            scores[index] += (
                len(text)
                * text_weight
                * importances.get(nodes[index].key, _UNIQUE_NODE_IMPORTANCE)[1]
            )
    best_index = max(
        range(len(nodes)), key=lambda index: scores[index] + 0.1 * sizes[index]
    )
    if not sizes[best_index]:
        return ""
    cutoff = threshold * scores[best_index] / sizes[best_index]
    main_path = {best_index}
    is_noise = list(is_boilerplate)
    for index in range(len(nodes) - 1, 0, -1):
        node = nodes[index]
        presentation = importances.get(node.key, _UNIQUE_NODE_IMPORTANCE)[0]
        subtree_score = (1 - PRESENTATION_WEIGHT) * scores[
            index
        ] + PRESENTATION_WEIGHT * presentation * sizes[index]
        subtree_score = subtree_score if node.children else scores[index]
        sizes[node.parent] += sizes[index]
        scores[node.parent] += scores[index]
        if index in main_path:
            main_path.add(node.parent)
        elif not node.in_article:
            is_noise[index] |= subtree_score < sizes[index] * cutoff
        elif node.tag not in HEADING_TAGS:
            is_noise[index] |= subtree_score < sizes[index] * cutoff / 2
    for index, node in enumerate(nodes[1:], 1):
        is_noise[index] |= is_noise[node.parent]
    end = _article_end(page, main_path, is_noise)
    return "\n".join(
        block.text
        for block in page.blocks
        if block.node < end and not is_noise[block.node]
    )


def _join_tree_nodes(pages_with_host: DataFrame, tree: DataFrame) -> DataFrame:
    """Join each page to its style tree entries as `nodes`. Used when the tree is too large to broadcast."""

    def extract_node_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, _BLOCK_BYTES):
            keys = [
                list({node.key for node in page.nodes}) for page in _parse_pages(batch)
            ]
            yield pa.record_batch({"page": batch["page"], "nodes": keys})

    keyed_pages = pages_with_host.withColumn(
        "page", xxhash64("page_id", "host", "text")
    )
    node_keys = keyed_pages.select("page", "host", "text").mapInArrow(
        extract_node_keys, "page long, nodes array<long>"
    )
    matched_nodes = node_keys.select("page", explode("nodes").alias("node")).join(
        tree, "node"
    )
    nodes_by_page = matched_nodes.groupBy("page").agg(
        collect_set(struct("node", "presentation", "content")).alias("nodes")
    )
    return keyed_pages.join(nodes_by_page, "page", "left").drop("page")


def _to_importance_map(nodes: Iterable[Mapping] | None) -> Importances:
    return {
        node["node"]: (node["presentation"], node["content"]) for node in nodes or ()
    }


def extract_main_text(
    pages: DataFrame,
    threshold: float = NOISE_THRESHOLD,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` for each row of `pages` (`page_id`, `url`, `html`).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines. Null or empty HTML yields empty text, and long pages are not truncated. Each input row produces
    one output row, even with a null or duplicate id or URL; other columns are ignored. A tree larger than
    `max_broadcast_nodes` is joined to the pages instead of being broadcast, with the same result.
    """
    spark = pages.sparkSession
    pages_with_host = _with_host(pages)
    tree = checkpoint_to_table(build_site_style_tree(pages))
    if tree.count() <= max_broadcast_nodes:
        broadcast_tree = spark.sparkContext.broadcast(
            _to_importance_map(tree.toArrow().to_pylist())
        )
    else:
        broadcast_tree, pages_with_host = None, _join_tree_nodes(pages_with_host, tree)

    def prune_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, _BLOCK_BYTES):
            importance_maps = (
                repeat(broadcast_tree.value)
                if broadcast_tree
                else (_to_importance_map(nodes.as_py()) for nodes in batch["nodes"])
            )
            texts = [
                main_text(page, importances, threshold)
                for page, importances in zip(_parse_pages(batch), importance_maps)
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    return pages_with_host.mapInArrow(
        prune_pages, pages_with_host.select("page_id", "url", "text").schema
    )
