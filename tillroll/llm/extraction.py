"""Main-text extraction with a site style tree.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining", 2003. Each
host's pages are merged into one tree, stored as a table with one row per node. Template boilerplate
repeats across pages while authored content varies, so node importance is derived from the entropy
of the node's child layouts and of the distribution of its texts across pages.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    greatest,
    inline,
    length,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillroll.llm.batches import batch_udf
from tillroll.llm.columns import get_temp_column_name, sanitize_text, with_struct_fields
from tillroll.llm.corpus import Corpus
from tillroll.llm.groups import materialize_and_clean_shuffle
from tillroll.llm.markup import (
    FURNITURE,
    LANDMARK,
    PAGE_TREE_SCHEMA,
    PANEL,
    PROSE,
    TITLE,
    read_page,
)
from tillroll.llm.urls import extract_host
from tillroll.operators.skew import join_lookup

_ATTENUATION = 0.9
_LANDMARK_WEIGHT = 10
_MIN_IMPORTANCE = 0.01
_MIN_ARTICLE_SHARE = 0.2


def build_site_style_tree(pages: DataFrame) -> DataFrame:
    """Aggregate the ``nodes`` and ``blocks`` of parsed pages into one row per ``path``.

    ``presentation`` is the entropy of the node's ``styles``. ``content`` is one minus the mean
    entropy of each text's distribution across pages. Both use the node's ``pages`` count as the log
    base, so they range from 0 (a constant node) to 1. A node seen on one page has ``content`` 1.
    """

    def make_feature(path: Column, value: Column, chars: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"), chars.alias("chars"))

    def make_text_feature(block: Column) -> Column:
        path = col("nodes")[block["node"]]["path"]
        return make_feature(path, xxhash64(block["text"]), length(block["text"]))

    styles = transform(
        "nodes", lambda node: make_feature(node["path"], node["style"], lit(0))
    )
    texts = transform("blocks", make_text_feature)
    feature_counts = (
        pages.select(inline(concat(styles, texts)))
        .groupBy("path", "value", "chars")
        .agg(count("*").alias("n"))
    )
    n = col("n")
    chars = col("chars")
    log_pages = log("pages")
    path_stats = feature_counts.groupBy("path").agg(
        F.sum(when(chars == 0, n)).alias("pages"),
        count_if(chars == 0).alias("styles"),
        F.sum(when(chars == 0, n * log(n))).alias("style_spread"),
        try_divide(F.sum(chars * n * log(n)), F.sum(chars * n)).alias("text_spread"),
    )
    text_entropy = coalesce(try_divide("text_spread", log_pages), lit(0.0))
    style_entropy = 1 - try_divide(col("style_spread") / col("pages"), log_pages)
    return path_stats.select(
        "path",
        "pages",
        "styles",
        greatest(style_entropy, lit(0.0)).alias("presentation"),
        greatest(1 - text_entropy, lit(0.0)).alias("content"),
    )


def _propagate_flags(flags: np.ndarray, parents: list[int]) -> np.ndarray:
    """Return a mask of the nodes that are flagged or have a flagged ancestor."""
    flags = flags.tolist()
    for node, parent in enumerate(parents):
        flags[node] |= flags[parent]
    return np.array(flags)


def _compute_subtree_importance(
    parents: list[int],
    chars: np.ndarray,
    scores: np.ndarray,
    layout_diversity: np.ndarray,
) -> np.ndarray:
    """Compute each subtree's mean importance per character, boosted by its layout diversity."""
    chars = chars.tolist()
    scores = scores.tolist()
    importance = np.zeros(len(parents))
    for node in range(len(parents) - 1, -1, -1):
        mean = scores[node] / max(chars[node], 1)
        importance[node] = mean + (1 - mean) * layout_diversity[node]
        scores[parents[node]] += importance[node] * chars[node]
        chars[parents[node]] += chars[node]
    return importance


def _get_path_to_root(node: int, parents: list[int]) -> list[int]:
    """Return the node followed by its ancestors, ending at the root."""
    path = [node]
    while path[-1]:
        path.append(parents[path[-1]])
    return path


def _sum_subtrees(values: np.ndarray, parents: list[int]) -> np.ndarray:
    """Sum ``values`` over each node and its descendants."""
    totals = values.astype(float).tolist()
    for node in range(len(parents) - 1, 0, -1):
        totals[parents[node]] += totals[node]
    return np.array(totals)


def _find_boilerplate_nodes(
    nodes: dict, scores: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the nodes within elements that the markup identifies as boilerplate.

    Some sites wrap the whole page in a form, or name the wrapper after the sidebar it contains. If
    no article or title would remain, panels containing one and most of the page's content are kept.
    """
    parents = nodes["parent"].tolist()
    roles = nodes["role"]
    is_candidate = _propagate_flags((roles == FURNITURE) | (roles == PANEL), parents)
    article_hints = (roles == LANDMARK) | (
        (roles == TITLE) & (nodes["content"] >= threshold)
    )
    if _sum_subtrees(scores * ~is_candidate, parents)[article_hints].any():
        return is_candidate
    is_boilerplate = _propagate_flags(roles == FURNITURE, parents)
    subtree_scores, subtree_hints = (
        _sum_subtrees(x * ~is_boilerplate, parents) for x in (scores, article_hints)
    )
    is_wrapper = (subtree_hints > 0) & (2 * subtree_scores > subtree_scores[0])
    return _propagate_flags(is_boilerplate | ((roles == PANEL) & ~is_wrapper), parents)


def _find_title_subtree(title_node: int, parents: list[int], scores: np.ndarray) -> int:
    """Find the smallest subtree with the title and at least `_MIN_ARTICLE_SHARE` of other content."""
    totals = _sum_subtrees(scores * (np.arange(len(scores)) != title_node), parents)
    min_score = _MIN_ARTICLE_SHARE * totals[0]
    return next(
        node
        for node in _get_path_to_root(title_node, parents)
        if totals[node] >= min_score
    )


def _select_article_blocks(
    nodes: dict, blocks: dict, threshold: float, use_hints: bool
) -> np.ndarray:
    """Return a mask of one page's blocks to keep. ``nodes`` and ``blocks`` are dicts of columns."""
    parents = nodes["parent"].tolist()
    roles = nodes["role"]
    node_ids = np.arange(len(nodes["role"]))
    is_landmark = (roles == LANDMARK) & use_hints
    chars, link_chars = (
        np.bincount(blocks["node"], blocks[name], len(roles))
        for name in ("chars", "link_chars")
    )
    scores = (chars - link_chars) * np.maximum(
        nodes["content"], _MIN_IMPORTANCE
    ) + 1e-6 * chars
    is_boilerplate = _find_boilerplate_nodes(nodes, scores, threshold) & use_hints
    chars = chars * ~is_boilerplate
    scores = scores * ~is_boilerplate
    layout_diversity = (1 - _ATTENUATION ** (nodes["styles"] - 1)) * nodes[
        "presentation"
    ]
    importance = _compute_subtree_importance(parents, chars, scores, layout_diversity)

    title_scores = scores * ((roles == TITLE) & (importance >= threshold) & use_hints)
    if title_scores.any() and not (is_landmark & ~is_boilerplate).any():
        is_landmark = node_ids == _find_title_subtree(
            int(title_scores.argmax()), parents, scores
        )

    # Assign plain paragraphs, lists and headings to their enclosing container. The top-scoring
    # container is the article body, which is kept in full even if the site repeats some of it.
    containers = node_ids.copy()
    for node in np.flatnonzero((roles == PROSE) | (roles == TITLE)):
        containers[node] = containers[parents[node]] or node
    weights = np.where(_propagate_flags(is_landmark, parents), _LANDMARK_WEIGHT, 1)
    body_path = _get_path_to_root(
        int(np.bincount(containers, scores * weights).argmax()), parents
    )
    in_body = containers == body_path[0]
    root = next((node for node in body_path if is_landmark[node]), 0)

    is_noisy = importance < threshold * scores[in_body].sum() / max(
        chars[in_body].sum(), 1
    )
    is_noisy[body_path] = is_noisy[in_body] = False
    keep_mask = (
        _propagate_flags(node_ids == root, parents)
        & ~_propagate_flags(is_noisy, parents)
        & ~is_boilerplate
    )
    return keep_mask[blocks["node"]]


def _to_numpy_columns(rows: pa.ListScalar) -> dict[str, np.ndarray]:
    names = rows.values.type.names
    return {
        name: column.to_numpy(False)
        for name, column in zip(names, rows.values.flatten())
    }


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.6,
    use_hints: bool = True,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Replace each page's HTML with the extracted article ``text`` and its length, ``n_chars``.

    A subtree is pruned if its importance is below ``threshold`` times that of the article body;
    link text has no importance. Entropy alone cannot distinguish reader comments from an article or
    score a single-page host, so ``use_hints`` also removes elements marked up as navigation, ads,
    comments and similar. It also removes everything outside the ``article`` or ``main`` enclosing
    the body or, if there is none, outside the element containing both the title and the text. A
    form or wrapper around the article is not treated as boilerplate.

    Character references are decoded, whitespace is collapsed, and blocks are joined in page order.
    Null or empty HTML yields empty text, malformed HTML is parsed on a best-effort basis, and pages
    without a host are treated as one site. Every input row is returned, and duplicates are counted
    separately. Pages are merged per host by aggregation, so no task ever holds an entire site.
    """
    tree_type = to_arrow_type(DataType.fromDDL(PAGE_TREE_SCHEMA))

    def parse_pages(html: pa.Array, hosts: pa.Array) -> pa.Array:
        return pa.array(map(read_page, html.to_pylist(), hosts.to_pylist()), tree_type)

    def extract_texts(blocks: pa.Array, nodes: pa.Array, ratings: pa.Array) -> pa.Array:
        texts = []
        for page_blocks, page_nodes, page_ratings in zip(
            *(map(_to_numpy_columns, x) for x in (blocks, nodes, ratings))
        ):
            page_blocks["chars"] = [len(text) for text in page_blocks["text"]]
            keep_mask = _select_article_blocks(
                page_nodes | page_ratings, page_blocks, threshold, use_hints
            )
            texts.append(" ".join(page_blocks["text"][keep_mask]))
        return pa.array(texts, pa.string())

    tree = batch_udf(parse_pages, PAGE_TREE_SCHEMA)(
        sanitize_text(html_col), extract_host(sanitize_text(url_col))
    )
    temp_col = get_temp_column_name(pages)
    passthrough = struct("*").withField(temp_col, lit(0)).dropFields(html_col)
    parsed = materialize_and_clean_shuffle(
        pages.select(passthrough.alias("page"), tree.alias("tree"))
        .select("page", "tree.*")
        .withColumn("layout", xxhash64("nodes.path"))
    )
    # Pages with the same node paths share a layout, so join the style tree once per layout.
    layout_nodes = parsed.select(
        "layout", posexplode("nodes.path").alias("node", "path")
    ).distinct()
    rating = struct("node", "styles", "presentation", "content")
    layouts = (
        layout_nodes.join(build_site_style_tree(parsed), "path")
        .groupBy("layout")
        .agg(sort_array(collect_list(rating)).alias("ratings"))
    )
    text = batch_udf(extract_texts, "string", 1 << 14)("blocks", "nodes", "ratings")
    result = struct(text.alias("text"), length(text).cast("long").alias("n_chars"))
    rated = join_lookup(parsed, layouts, ["layout"])
    extracted = rated.select(
        col("page").withField(temp_col, result).alias("page")
    ).select("page.*")
    return with_struct_fields(extracted, col(temp_col)).drop(temp_col)


def html_extraction_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page in the corpus."""
    return extract_main_text(
        Corpus(spark, data_dir).pages.select("page_id", "url", "html")
    )
