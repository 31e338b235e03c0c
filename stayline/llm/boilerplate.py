"""Boilerplate removal for web pages using site style trees (Yi, Liu and Li, KDD 2003).

Each host's pages are merged into one tree by counting the layouts and text blocks at each DOM path.
Nodes that vary across pages have high entropy and are considered important; nodes that repeat are
part of the site template. Low-importance branches are then pruned from each page.

Entropy cannot distinguish reader comments from an article and gives no signal for single-page
hosts, so markup hints such as `nav` or `class="comments"` are used as a prior.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    exp,
    explode,
    lit,
    log,
    lower,
    max_by,
    regexp_extract,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from stayline.llm.dom import Element, Page
from stayline.llm.frames import (
    hint_hash_join,
    map_batches,
    repartition_small_input,
    prepare_workers,
    temp_column_name,
    hash128,
)
from stayline.llm.words import to_utf8_bytes, iter_chunk_slices
from stayline.operators.skew import salted_join
from stayline.sources.scratch import materialize, workspace

# Branches below this importance, relative to the site's main content, are pruned.
IMPORTANCE_THRESHOLD = 0.3
# Fraction of the gap between text importance and 1 that is added if every page's layout differs.
PRESENTATION_WEIGHT = 0.25
# Nodes on a smaller share of a host's pages are joined only to the pages that contain them. This
# caps a host's row at 100 pages' worth of elements and does not affect the result.
TEMPLATE_SHARE = 0.01
# Score multiplier for text inside `article` or `main` when locating a page's main content.
CONTENT_MARKUP_BONUS = 10

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"


class StyleNode(NamedTuple):
    """Importance scores, from 0 to 1, for a node's layout and its direct text."""

    presentation: float = 0.0
    content: float = 1.0


def build_site_style_trees(pages: DataFrame) -> DataFrame:
    """Build a style tree for each `host` from the nodes that occur on at least two of its pages.

    Each host has one row with a null `path`, containing its baseline importance (`yardstick`) and
    the `nodes` on at least `TEMPLATE_SHARE` of its pages. Each rarer node has its own row, keyed by
    `path`.

    A node's `presentation` is the entropy of its layouts, using its page count as the log base. Its
    `content` is exp(-H), where H is the mean entropy of its text blocks across pages: 1 if each
    block is on one page, and 1/n if each is on n. `yardstick` is the content importance of the node
    with the most distinct text, so a host whose pages are all duplicates keeps its content.
    """
    html_df = repartition_small_input(pages.select("page_id", "url", "html"), "page_id")
    html_df = html_df.select(_host().alias("host"), "html").filter(col("host") != "")
    features = map_batches(
        html_df,
        _count_features,
        "host string, path bigint, feature bigint, chars bigint, pages bigint",
    )
    counts = features.groupBy("host", "path", "feature", "chars").agg(
        F.sum("pages").alias("pages")
    )
    is_layout = col("chars") == 0
    page_count = col("pages")
    nodes = counts.groupBy("host", "path").agg(
        F.sum(when(is_layout, page_count)).alias("pages"),
        F.sum(when(is_layout, page_count * log(page_count))).alias("sameness"),
        exp(-avg(when(~is_layout, log(page_count)))).alias("content"),
        F.sum("chars").alias("chars"),
    )
    node_struct = struct(
        "path",
        (1 - col("sameness") / (page_count * log(page_count))).alias("presentation"),
        coalesce("content", lit(1.0)).alias("content"),
    )
    with workspace(pages.sparkSession) as checkpoint:
        nodes = checkpoint(nodes.filter(page_count > 1))
        roots = nodes.filter(col("path") == 0).select(
            "host", page_count.alias("host_pages")
        )
        nodes = salted_join(nodes, roots, ["host"], "inner", row_id=["path"])
        is_common = page_count >= TEMPLATE_SHARE * col("host_pages")
        common_df = nodes.groupBy("host").agg(
            collect_list(when(is_common, node_struct)).alias("nodes"),
            max_by(node_struct["content"], struct("chars", "path")).alias("yardstick"),
        )
        rare_df = nodes.filter(~is_common).select(
            "host", "path", array(node_struct).alias("nodes")
        )
        return materialize(
            common_df.unionByName(rare_df, allowMissingColumns=True), "style-trees"
        )


def extract_main_text(
    pages: DataFrame,
    trees: DataFrame | None = None,
    threshold: float = IMPORTANCE_THRESHOLD,
) -> DataFrame:
    """Add a `text` column with the main content to rows of `page_id`, `url` and `html`.

    Style trees are built from `pages` unless `trees` is provided.

    HTML entities are decoded, whitespace within a block is collapsed to one space, and blocks are
    separated by a blank line. Null or empty HTML and template-only pages produce an empty string.
    Pages whose URL is null or has no host are scored on markup alone. Unclosed and unmatched tags
    are tolerated at any depth, and duplicate rows get the same text.
    """
    prepare_workers(pages.sparkSession)
    trees = build_site_style_trees(pages) if trees is None else trees
    host_col, tree_col, key_col, rare_col = (temp_column_name() for _ in range(4))

    def extract_batch(
        pages_html: pa.Array,
        hosts: pa.Array,
        site_trees: pa.Array,
        rare_nodes: pa.Array,
    ) -> pa.Array:
        text_arrays = []
        for chunk in iter_chunk_slices(pages_html):
            tree_cache, texts = {}, []
            rows = zip(
                to_utf8_bytes(pages_html[chunk]),
                hosts[chunk].to_pylist(),
                site_trees[chunk],
            )
            for (html, host, tree), page_rare_nodes in zip(
                rows, rare_nodes[chunk].to_pylist()
            ):
                if host not in tree_cache:
                    tree_cache[host] = _unpack_tree(tree.as_py())
                nodes, baseline = tree_cache[host]
                if page_rare_nodes:
                    nodes = nodes | _index_nodes_by_path(page_rare_nodes)
                page = Page(html.decode(errors="replace"))
                texts.append(extract_page_text(page, nodes, threshold * baseline))
            text_arrays.append(pa.array(texts, pa.string()))
        return pa.concat_arrays(text_arrays)

    # Materialize the host-level rows separately so the broadcast decision uses only their size.
    common_df = materialize(trees.filter(col("path").isNull()), "common-nodes")
    lookup_df = common_df.select(
        col("host").alias(host_col), struct("nodes", "yardstick").alias(tree_col)
    )
    keyed_df = repartition_small_input(pages, "page_id").withColumns(
        {host_col: _host(), key_col: _page_key()}
    )
    keyed_df = keyed_df.join(
        hint_hash_join(_lookup_rare_nodes(pages, trees).toDF(key_col, rare_col)),
        key_col,
        "left",
    )
    joined_df = salted_join(
        keyed_df, lookup_df, [host_col], "left", row_id=["page_id", "url"]
    )
    text = arrow_udf(extract_batch, "string")("html", host_col, tree_col, rare_col)
    return joined_df.withColumn("text", text).drop(
        host_col, tree_col, key_col, rare_col
    )


def extract_page_text(page: Page, nodes: dict[int, StyleNode], threshold: float) -> str:
    """Join the page's text blocks, excluding branches with importance below `threshold`."""
    boilerplate, marked_content = _classify_by_markup(page)
    default_node = StyleNode()
    scores = {
        element: nodes.get(element.path, default_node).content
        * max(element.chars - element.link_chars, 0)
        for element in page.elements
        if element not in boilerplate
    }
    importance = _compute_branch_importance(scores, nodes)
    candidate = _find_top_candidate(scores, marked_content)
    paragraphs = (
        e for e in scores if e is candidate or e.is_prose and e.parent is candidate
    )
    if candidate not in marked_content and not any(
        scores[e] > threshold * e.chars for e in paragraphs
    ):
        return ""

    ancestors = list(_iter_self_and_ancestors(candidate))
    container = _find_article_container(ancestors)
    child_on_path = {element.parent: element for element in ancestors}
    titles = (element for element in scores if element.tag.name == "h1")
    title_ancestors = _with_ancestors(
        t for t in titles if t in marked_content or not container.tag.content
    )
    retained, in_container = {None}, set()
    for element in scores:
        parent = element.parent
        if element is container or parent in in_container:
            in_container.add(element)
        if parent not in retained:
            continue
        in_article = element in in_container or element in title_ancestors
        if not in_article and not container.tag.content:
            in_article = _is_article_continuation(element, child_on_path.get(parent))
        # Keep an article's paragraphs and headings even if they also appear in other articles.
        is_prose = element in in_container and element.is_plain_prose
        is_important = in_article and importance[element] >= threshold
        if is_prose or is_important or element is child_on_path.get(parent):
            retained.add(element)
    return "\n\n".join(text for element, text in page.blocks if element in retained)


def _host() -> Column:
    return lower(regexp_extract(coalesce("url", lit("")), _HOST_PATTERN, 1))


def _page_key() -> Column:
    """Return a non-null join key hashed from the page's id, URL and HTML.

    It distinguishes pages that share an id and spreads copies with different ids across partitions.
    """
    return struct(*hash128("page_id", "url", "html"))


def _lookup_rare_nodes(pages: DataFrame, trees: DataFrame) -> DataFrame:
    """Return each page's `nodes` that are not in its host-level row, one row per matching `key`."""
    rare_df = trees.filter(col("path").isNotNull())
    rare_df = rare_df.select("host", "path", col("nodes")[0].alias("node"))
    html_df = repartition_small_input(pages.select("page_id", "url", "html"), "page_id")
    with workspace(pages.sparkSession) as checkpoint:
        keyed_df = html_df.withColumn("host", _host())
        hosts = checkpoint(rare_df.select("host").distinct())
        candidates = salted_join(
            keyed_df, hosts, ["host"], "left_semi", row_id=["page_id", "url"]
        )
        candidates = candidates.select(_page_key().alias("key"), "host", "html")
        schema = (
            "key struct<high: bigint, low: bigint>, host string, paths array<bigint>"
        )
        paths_df = checkpoint(map_batches(candidates, _extract_paths, schema))
        paths_df = paths_df.select("key.*", "host", explode("paths").alias("path"))
        matched_df = salted_join(
            paths_df, rare_df, ["host", "path"], "inner", row_id=["high", "low"]
        )
        by_page = matched_df.groupBy(struct("high", "low").alias("key"))
        return materialize(
            by_page.agg(collect_set("node").alias("nodes")), "rare-nodes"
        )


def _extract_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["html"]):
            pages = (
                Page(html.decode(errors="replace"))
                for html in to_utf8_bytes(batch["html"][chunk])
            )
            paths = [
                list({element.path for element in page.elements}) for page in pages
            ]
            yield {
                "key": batch["key"][chunk],
                "host": batch["host"][chunk],
                "paths": paths,
            }


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Count pages per host, path and feature (a layout or text block) within each chunk.

    Layout features have `chars` set to 0.
    """
    for batch in batches:
        for chunk in iter_chunk_slices(batch["html"]):
            counts = Counter()
            for host, html in zip(
                batch["host"][chunk].to_pylist(), to_utf8_bytes(batch["html"][chunk])
            ):
                page = Page(html.decode(errors="replace"))
                elements_by_path = {element.path: element for element in page.elements}
                features = {
                    (path, element.style, 0)
                    for path, element in elements_by_path.items()
                }
                features.update(
                    (element.path, text, len(text)) for element, text in page.blocks
                )
                counts.update(
                    (host, path, xxh3_64_intdigest(value.encode()) >> 1, chars)
                    for path, value, chars in features
                )
            columns = dict(zip(("host", "path", "feature", "chars"), zip(*counts)))
            yield columns | {"pages": list(counts.values())}


def _unpack_tree(tree: dict | None) -> tuple[dict[int, StyleNode], float]:
    if tree is None:
        return {}, 1.0
    return _index_nodes_by_path(tree["nodes"]), tree["yardstick"]


def _index_nodes_by_path(nodes: list[dict]) -> dict[int, StyleNode]:
    return {
        node["path"]: StyleNode(node["presentation"], node["content"]) for node in nodes
    }


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        visited.update(
            [
                *takewhile(
                    lambda ancestor: ancestor not in visited,
                    _iter_self_and_ancestors(element),
                )
            ]
        )
    return visited


def _find_top_candidate(
    scores: dict[Element, float], marked_content: set[Element]
) -> Element:
    """Return the container with the highest score across its direct text and child paragraphs."""
    container_scores = Counter()
    for element, score in scores.items():
        container = element.parent if element.is_prose else element
        container_scores[container] += score * (
            CONTENT_MARKUP_BONUS if element in marked_content else 1
        )
    return max(container_scores, key=container_scores.get)


def _find_article_container(ancestors: list[Element]) -> Element:
    """Select the article's container from the top candidate and its ancestors."""
    articles = [element for element in ancestors if element.tag.name == "article"]
    marked_content = [element for element in ancestors if element.tag.content]
    return (articles[::-1] or marked_content or ancestors)[0]


def _is_article_continuation(element: Element, article_sibling: Element | None) -> bool:
    """Check whether `element` continues the article contained in `article_sibling`.

    A container with a different label is treated as a sidebar or comment section.
    """
    is_container = element.tag.name in ("div", "section", "td")
    return (
        not is_container
        or article_sibling is None
        or element.tag.label == article_sibling.tag.label
    )


def _classify_by_markup(page: Page) -> tuple[set[Element], set[Element]]:
    """Return the sets of boilerplate elements and content elements, based on markup alone."""
    marked_content = set()
    wrappers = set()
    boilerplate = set()
    for element in page.elements:
        if element.tag.content or element.parent in marked_content:
            marked_content.add(element)
    for element in reversed(page.elements):
        is_title = element.tag.name == "h1" and element in marked_content
        if is_title or element.tag.name == "main" or element in wrappers:
            wrappers.add(element.parent)
    for element in page.elements:
        is_exempt = (
            element in wrappers or element.tag.header and element in marked_content
        )
        if element.parent in boilerplate or element.tag.furniture and not is_exempt:
            boilerplate.add(element)
    return boilerplate, marked_content


def _compute_branch_importance(
    scores: dict[Element, float], nodes: dict[int, StyleNode]
) -> dict[Element, float]:
    """Compute each branch's mean text importance bottom-up, boosted where its layout varies."""
    branch_scores = dict(scores)
    branch_chars = {element: element.chars for element in scores}
    importance = {}
    for element in reversed(scores):
        text_importance = (
            branch_scores[element] / branch_chars[element]
            if branch_chars[element]
            else 0.0
        )
        layout_entropy = (
            nodes[element.path].presentation if element.path in nodes else 0.0
        )
        importance[element] = (
            text_importance
            + (1 - text_importance) * PRESENTATION_WEIGHT * layout_entropy
        )
        if element.parent:
            branch_scores[element.parent] += importance[element] * branch_chars[element]
            branch_chars[element.parent] += branch_chars[element]
    return importance
