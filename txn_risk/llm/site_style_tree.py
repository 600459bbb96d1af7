"""Main text extraction from web pages using site style trees (Yi, Liu and Li, 2003).

The DOMs of a host's pages are merged into one tree, where elements with the same path share a node.
Repeated parts are treated as template and varying parts as content, so node importance is based on two
entropies: that of its styles (its sequences of child tags) and that of its text blocks across pages.
The merge is an aggregation by node, so a host's pages never need to be collected in a single task.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    exp,
    explode,
    greatest,
    length,
    log,
    lower,
    regexp_extract,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from txn_risk.llm.batches import make_chunked_udf, map_chunks
from txn_risk.llm.documents import sanitize_text
from txn_risk.llm.dom import Page
from txn_risk.llm.pruning import NOISE_THRESHOLD, Node, prune_to_main_text
from txn_risk.operators.joins import join_lookup
from txn_risk.session import materialize

STYLE_ATTENUATION = 0.9
TEMPLATE_SHARE = 0.02
ROOT = 0

HOST = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)"
FEATURES = "site long, path long, parent long, is_style boolean, feature long, n long, n_log_n double, chars long"


def extract_main_text(
    pages: DataFrame, threshold: float = NOISE_THRESHOLD
) -> DataFrame:
    """Extract the main text from each row's full `html`, returning `page_id`, `url`, `text` and `n_chars`.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined
    by newlines. Every input row yields one output row regardless of its id. Null or empty HTML yields empty
    text. A page whose URL has no host is treated as its own site and pruned using only its own markup.
    """
    recurring = _find_recurring_nodes(build_style_tree(pages))
    templates = (
        recurring.filter("listed")
        .groupBy("site")
        .agg(collect_list("node").alias("nodes"))
    )
    pages = pages.select(
        "page_id", "url", _site_key().alias("site"), sanitize_text("html").alias("text")
    )
    pages = pages.withColumn("markup", xxhash64("text"))
    rare_node_lookup = _find_rare_nodes(pages, recurring.filter("NOT listed"))

    def index_by_path(nodes):
        return {node.pop("path"): Node(**node) for node in nodes.as_py() or []}

    def prune_batch(batch, sites, site_nodes, rare_nodes):
        trees, results = {}, []
        for i, (html, site) in enumerate(zip(batch.to_pylist(), sites.to_pylist())):
            if site not in trees:
                trees[site] = index_by_path(site_nodes[i])
            page_nodes = index_by_path(rare_nodes[i])
            results.append(
                prune_to_main_text(
                    Page(html),
                    trees[site] | page_nodes if page_nodes else trees[site],
                    threshold,
                )
            )
        return [results]

    text = make_chunked_udf(prune_batch, "text string")(
        "text", "site", "nodes", "rare_nodes"
    )["text"]
    pages = join_lookup(
        pages, rare_node_lookup, ["site", "markup"], ["page_id", "url"], "left"
    )
    extracted = join_lookup(
        pages, templates, ["site"], ["page_id", "url"], "left"
    ).withColumn("text", text)
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def build_style_tree(pages: DataFrame) -> DataFrame:
    """Return one row per `site` and node, with `path`, `parent`, `pages`, `styles`, `mean_chars` and importance scores.

    `presentation` is the entropy of the node's styles, using its page count as the log base. `content` is e^-H,
    where H is the length-weighted mean entropy of its blocks across pages: 1 if each block appears on one
    page, and 1/m if each appears on m. High presentation entropy can raise `importance` above `content`, with
    a weight that grows with the number of styles.
    """
    site_pages = pages.select(
        _site_key().alias("site"), sanitize_text("html").alias("text")
    ).filter(col("site").isNotNull())
    node_key = ["site", "path", "parent"]
    features = map_chunks(site_pages, _count_features, FEATURES).groupBy(
        *node_key, "is_style", "feature"
    )
    features = features.agg(
        F.sum("n").alias("n"),
        F.sum("n_log_n").alias("n_log_n"),
        F.max("chars").alias("chars"),
    )

    n = col("n")
    chars = col("chars")
    is_style = col("is_style")
    nodes = features.groupBy(*node_key).agg(
        F.sum(when(is_style, n)).alias("pages"),
        count_if(is_style).alias("styles"),
        F.sum(when(is_style, n * log(n))).alias("style_n_log_n"),
        try_divide(F.sum(chars * (log(n) - col("n_log_n") / n)), F.sum(chars)).alias(
            "block_entropy"
        ),
        zeroifnull(try_divide(F.sum(chars * n), F.sum(when(~is_style, n)))).alias(
            "mean_chars"
        ),
    )
    style_homogeneity = try_divide(col("style_n_log_n") / col("pages"), log("pages"))
    presentation = 1 - zeroifnull(style_homogeneity)
    content = zeroifnull(exp(-col("block_entropy")))
    style_weight = 1 - F.pow(STYLE_ATTENUATION, col("styles") - 1)
    importance = greatest(
        content, style_weight * presentation + (1 - style_weight) * content
    )
    scores = {
        "presentation": presentation,
        "content": content,
        "importance": importance,
    }
    return materialize(nodes.withColumns(scores).drop("style_n_log_n", "block_entropy"))


def _find_recurring_nodes(tree: DataFrame) -> DataFrame:
    """Return each `node` with text that recurs across pages of its `site`. Single-page nodes have full importance anyway.

    A node is `listed`, and joined to all pages of the site, if it appears on at least `TEMPLATE_SHARE` of them.
    This caps the list at about 50 times the average page's node count. The site's main text node is always listed,
    because pages without it are also compared against it. The value of `TEMPLATE_SHARE` does not affect results.
    """
    is_recurring = (col("pages") > 1) & (col("mean_chars") > 0)
    weighted_chars = col("importance") * col("mean_chars") * col("pages")
    site_stats = tree.groupBy("site").agg(
        F.max(when(col("path") == ROOT, col("pages"))).alias("site_pages"),
        F.max(when(is_recurring, struct(weighted_chars, "path")))["path"].alias(
            "main_path"
        ),
    )
    recurring = (
        tree.filter(is_recurring)
        .join(site_stats, "site")
        .withColumn("page_share", col("pages") / col("site_pages"))
    )
    is_listed = (col("page_share") >= TEMPLATE_SHARE) | (
        col("path") == col("main_path")
    )
    # Materialize before grouping so that adaptive query execution can split a skewed site in the join.
    return materialize(
        recurring.select(
            "site",
            struct("path", *Node._fields).alias("node"),
            is_listed.alias("listed"),
        )
    )


def _find_rare_nodes(pages: DataFrame, unlisted_nodes: DataFrame) -> DataFrame:
    """Collect the `unlisted_nodes` where a page has text into `rare_nodes`, keyed by `site` and `markup` hash.

    Only pages from sites that have unlisted nodes are parsed.
    """

    def extract_text_paths(batch):
        paths = [
            {element.path for element in Page(html).elements if element.chars}
            for html in batch.to_pylist()
        ]
        return [pa.array(map(sorted, paths), pa.list_(pa.int64()))]

    pages = join_lookup(
        pages,
        unlisted_nodes.select("site").distinct(),
        ["site"],
        ["page_id", "url"],
        "left_semi",
    )
    paths = make_chunked_udf(extract_text_paths, "paths array<long>")("text")["paths"]
    # Materialize because a salted join reads its input twice.
    page_paths = materialize(
        pages.select("site", "markup", paths.alias("paths")).distinct()
    )
    page_paths = page_paths.select("site", "markup", explode("paths").alias("path"))
    matches = join_lookup(
        page_paths,
        unlisted_nodes.select("site", "node.path", "node"),
        ["site", "path"],
        ["markup"],
    )
    return matches.groupBy("site", "markup").agg(
        collect_list("node").alias("rare_nodes")
    )


def _site_key() -> Column:
    host = regexp_extract(lower(sanitize_text("url")), HOST, 1)
    return when(host != "", xxhash64(host))


def _count_features(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Count the occurrences of each style and text block per node across a chunk's pages."""
    totals = defaultdict(lambda: [0, 0.0])
    for site, html in zip(chunk["site"].to_pylist(), chunk["text"].to_pylist()):
        for feature, n in _extract_page_features(Page(html)).items():
            total = totals[site, *feature]
            total[0] += n
            total[1] += n * math.log(n)
    *keys, chars = zip(*totals)
    names = [field.split()[0] for field in FEATURES.split(",")]
    yield pa.record_batch(
        [pa.array(column) for column in (*keys, *zip(*totals.values()), chars)], names
    )


def _extract_page_features(page: Page) -> Counter:
    node_keys = [
        (element.path, page.elements[max(element.parent, 0)].path)
        for element in page.elements
    ]
    styles = defaultdict(list)
    for node_key, element in zip(node_keys, page.elements):
        styles[node_key] += element.style
    features = Counter(
        (*node_keys[element_idx], False, _hash(text), len(text))
        for element_idx, text in page.blocks
    )
    features.update(
        (*node_key, True, _hash(" ".join(tags)), 0) for node_key, tags in styles.items()
    )
    return features


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1
