"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

The DOM trees of a host's pages are merged: elements with the same path become one *node*. Template
elements have similar structure and text across pages, so a node's importance grows with the entropy
of its presentation (its sequence of children) and of its content (its text blocks). Subtrees with
low importance are then pruned from each page.

Entropy is uninformative for single-page hosts, and for rotating adverts and reader comments, which
vary as much as articles do. Importance is therefore also weighted by link density, markup and
captions, by whether a node belongs to a thread of signed entries after the article, and by whether
a subtree is a sibling of the one that contains most of the important text.

Paths consist of tags and names. When names vary between pages, so that a named path occurs on too
few of them, the tag-only path is used as a fallback.

The tree is a table built by aggregation, so a host's pages are never collected in one place. It is
pruned once per *layout*, the part of the tree that a page uses, which is no larger than that page.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    log,
    md5,
    nullif,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType
from xxhash import xxh3_64_intdigest

from runframe.llm import markup
from runframe.llm.asides import mark_asides
from runframe.llm.corpus import materialize_and_clean_up, values, text_or_empty
from runframe.llm.markup import Page, parse_page
from runframe.llm.url_rules import url_host
from runframe.operators.joins import join_details
from runframe.operators.sizing import ensure_parallelism

# The more styles a node has, the more their entropy weighs relative to its descendants' importance.
_ATTENUATION = 0.9
# Give constant text a minimum weight so that a site of identical pages still has a main path.
_MIN_IMPORTANCE = 0.05
_BOILERPLATE_PRIOR = 0.02
_LANDMARK_PRIOR = 4.0
_TITLED_ARTICLE_PRIOR = 100.0
_MAIN_PATH_SHARE = 0.55
# A titled element with at least this many blocks is an article rather than just its header.
_ARTICLE_BLOCKS = 4
# An element with this many characters of its own is too long to be a header.
_ARTICLE_CHARS = 600
_ENTRY_TO_ARTICLE_RATIO = 4
_MIN_PAGES = 3
_PAGES_PER_BATCH = 500

_NODE_OCCURRENCES_TYPE = """array<struct<
    paths: array<bigint>, parent: int, kind: string, role: int, has_title: boolean, style: bigint,
    n_blocks: int, chars: bigint, link_chars: bigint, signed: int, n_signed: int,
    texts: array<bigint>>>"""
_BLOCKS_TYPE = "array<struct<place: int, text: string>>"


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return each page's `page_id`, `url` and `text` (its important blocks in order, one per line).

    A subtree is pruned if its importance, relative to the site's main text, is below `threshold`.
    Null, empty or boilerplate-only HTML produces empty text. A page without a host is treated as
    its own site. Duplicate rows count as separate pages, and each produces an output row.
    """
    html = text_or_empty("html")
    site = coalesce(nullif(url_host(col("url")), lit("")), md5(html))
    site_pages = pages.select("page_id", "url", site.alias("site"), html.alias("html"))
    source_df = ensure_parallelism(site_pages)
    occurrences = materialize_and_clean_up(
        _parse_pages(
            source_df.select("site", "html"), _node_occurrences, _NODE_OCCURRENCES_TYPE
        ),
        "page-trees",
    )
    occurrences = occurrences.select(
        "layout", posexplode("parts").alias("place", "visit")
    )
    paths = posexplode("visit.paths").alias("is_bare", "node")
    occurrences = occurrences.select("layout", "place", "visit.*", paths)

    @arrow_udf("array<boolean>")
    def prune(layouts: pa.Array) -> pa.Array:
        masks = [
            _compute_keep_mask(list(_resolve_nodes(nodes)), threshold)
            for nodes in values(layouts)
        ]
        return pa.array(masks, pa.list_(pa.bool_()))

    layout_nodes = occurrences.select(
        "layout", "node", "place", "is_bare", "parent", "kind", "role"
    ).distinct()
    nodes = join_details(layout_nodes, _build_style_tree(occurrences), ["node"]).drop(
        "node"
    )
    node_stats = sort_array(collect_list(struct(*nodes.drop("layout").columns)))
    layouts = nodes.groupBy("layout").agg(node_stats.alias("nodes"))
    keep_masks = materialize_and_clean_up(
        layouts.select("layout", prune("nodes").alias("kept")), "pruned-layouts"
    )

    blocks = _parse_pages(
        source_df, lambda site, page, nodes: page.blocks, _BLOCKS_TYPE
    )
    main_blocks = F.filter("parts", lambda block: col("kept")[block["place"]])
    text = array_join(main_blocks["text"], "\n")
    return join_details(blocks, keep_masks, ["layout"]).select(
        "page_id", "url", text.alias("text")
    )


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) - 2**63


def _parse_pages(
    pages: DataFrame,
    extract_parts: Callable[[str, Page, list[int]], list],
    parts_ddl: str,
) -> DataFrame:
    """Parse each page, replacing `site` and `html` with its `layout` hash and extracted `parts`."""
    passthrough_fields = [
        column for column in pages.schema if column.name not in ("site", "html")
    ]
    new_fields = [StructField("layout", DataType.fromDDL("bigint"))]
    new_fields.append(StructField("parts", DataType.fromDDL(parts_ddl)))
    parts_type = to_arrow_type(new_fields[-1].dataType)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PAGES_PER_BATCH):
                chunk = batch.slice(start, _PAGES_PER_BATCH)
                layouts = []
                parts = []
                for site, html in zip(
                    values(chunk["site"]), values(chunk["html"]), strict=True
                ):
                    page = mark_asides(parse_page(html))
                    nodes = _node_ids(
                        site, page, [element.kind for element in page.elements]
                    )
                    layouts.append(_hash(repr(nodes)))
                    parts.append(extract_parts(site, page, nodes))
                chunk = chunk.drop_columns(["site", "html"])
                chunk = chunk.append_column("layout", pa.array(layouts, pa.int64()))
                yield chunk.append_column("parts", pa.array(parts, parts_type))

    return pages.mapInArrow(parse, StructType(passthrough_fields + new_fields))


def _node_ids(site: str, page: Page, kinds: list[str]) -> list[int]:
    """Hash each element's path, distinguishing same-kind siblings by position and total count."""
    steps = [
        (elem.parent, kind, elem.role)
        for elem, kind in zip(page.elements, kinds, strict=True)
    ]
    nodes = [_hash(site)]
    totals = Counter(steps)
    seen = Counter()
    for step in steps[1:]:
        seen[step] += 1
        nodes.append(_hash(f"{nodes[step[0]]} {step[1:]} {seen[step]} {totals[step]}"))
    return nodes


def _tag(kind: str) -> str:
    return kind.partition(".")[0]


def _node_occurrences(site: str, page: Page, nodes: list[int]) -> list[tuple]:
    """Return the statistics of each element in a page, keyed by its named and tag-only paths."""
    tags = [_tag(element.kind) for element in page.elements]
    children = [[] for _ in nodes]
    for element, tag in zip(page.elements[1:], tags[1:], strict=True):
        children[element.parent].append(tag)
    path_pairs = zip(nodes, _node_ids(f"{site} bare", page, tags), strict=True)
    return [
        (
            paths,
            element.parent,
            element.kind,
            element.role,
            element.has_title,
            _hash(" ".join(child_tags)),
            len(element.texts),
            sum(map(len, element.texts)),
            element.link_chars,
            int(element.is_signed),
            element.n_signed,
            list(map(_hash, set(element.texts))),
        )
        for paths, element, child_tags in zip(
            path_pairs, page.elements, children, strict=True
        )
    ]


def _build_style_tree(occurrences: DataFrame) -> DataFrame:
    """Aggregate mean text statistics and two entropies per node, with its page count as log base.

    `presentation` is the entropy of the node's styles. `content` is 1 minus the mean entropy of its
    blocks' distribution over its pages: 0 if all pages have the same blocks, 1 if none are shared.
    Each block is weighted by the square root of its page count within the node, so that neither
    duplicated nor unique texts dominate.
    """
    n = col("n")
    metrics = ("n_blocks", "chars", "link_chars", "signed", "n_signed")

    def weighted_mean_log(weight: Column) -> Column:
        return F.sum(weight * log(n)) / F.sum(weight)

    styles = occurrences.groupBy("node", "style").agg(
        count("*").alias("n"),
        F.max("has_title").alias("has_title"),
        *(F.sum(name).alias(name) for name in metrics),
    )
    nodes = styles.groupBy("node").agg(
        F.sum(n).alias("n_pages"),
        weighted_mean_log(n).alias("presentation"),
        count("*").alias("n_styles"),
        F.max("has_title").alias("has_title"),
        *((F.sum(name) / F.sum(n)).alias(name) for name in metrics),
    )
    texts = occurrences.select("node", explode("texts").alias("text"))
    text_counts = texts.groupBy("node", "text").agg(count("*").alias("n"))
    content_df = text_counts.groupBy("node").agg(
        weighted_mean_log(sqrt(n)).alias("content")
    )
    entropies = {
        name: F.round(1 - coalesce(try_divide(name, log("n_pages")), lit(0.0)), 9)
        for name in ("presentation", "content")
    }
    return nodes.join(content_df, "node", "left").withColumns(entropies)


@dataclass
class _Node:
    """A style tree node within one layout. Fields with defaults describe its whole subtree."""

    place: int
    parent: int
    kind: str
    role: int
    n_pages: int
    presentation: float
    content: float
    n_styles: int
    has_title: bool
    n_blocks: float
    chars: float
    link_chars: float
    signed: float
    n_signed: float
    children: list["_Node"] = field(default_factory=list)
    prior: float = 1.0
    mass: float = 0.0
    importance: float = 0.0
    branch_chars: float = 0.0
    branch_blocks: float = 0.0
    holds_landmark: bool = False
    holds_title: bool = False

    @property
    def own_mass(self) -> float:
        """The length of the node's own non-link text, weighted by its content score."""
        return max(0.0, self.chars - self.link_chars) * self.content

    @property
    def own_importance(self) -> float:
        non_link_weight = 1 - (self.link_chars / self.chars) ** 2 if self.chars else 0.0
        return self.prior * self.content * non_link_weight


def _resolve_nodes(node_stats: list[dict]) -> Iterator[_Node]:
    """Yield a node per (named, tag-only) pair of rows, using tag-only if the named path is rare."""
    for named, tag_only in zip(node_stats[::2], node_stats[1::2], strict=True):
        stats = (
            named
            if named["n_pages"] >= min(_MIN_PAGES, tag_only["n_pages"])
            else tag_only
        )
        yield _Node(
            **{name: value for name, value in stats.items() if name != "is_bare"}
        )


def _compute_keep_mask(nodes: list[_Node], threshold: float) -> list[bool]:
    """Return whether to keep each layout node's own text. Parents must precede their children."""
    for node in nodes:
        node.content = max(_MIN_IMPORTANCE, node.content)
    for node in nodes[1:]:
        nodes[node.parent].children.append(node)
    _penalise_boilerplate(nodes)
    _penalise_threads(nodes)
    _normalise_content_scores(nodes, _find_main_node(nodes))
    own_scores = [node.own_importance for node in nodes]
    for node in reversed(nodes):
        _compute_composite_importance(node, own_scores[node.place], threshold)
    main_path, side_branches, wrappers = _find_main_path(nodes[0])
    retained = []
    for node in nodes:
        is_important = node.importance >= threshold and node.place not in side_branches
        keep = node.place in main_path or (
            retained[node.parent] and (is_important or node.holds_title)
        )
        retained.append(keep)
    return [
        retained[node.place]
        and own_scores[node.place] >= threshold
        and node.place not in wrappers
        for node in nodes
    ]


def _penalise_boilerplate(nodes: list[_Node]) -> None:
    """Lower the prior of boilerplate nodes, except for suspect elements that wrap the article."""
    mass = [node.own_mass for node in nodes]
    has_marker = [
        node.has_title or node.role in (markup.MAIN, markup.ARTICLE) for node in nodes
    ]
    for node in reversed(nodes[1:]):
        if node.role != markup.FURNITURE:
            mass[node.parent] += mass[node.place]
            has_marker[node.parent] |= has_marker[node.place]
    for node in nodes[1:]:
        wraps_article = (
            has_marker[node.place] and mass[node.place] > _MAIN_PATH_SHARE * mass[0]
        )
        is_boilerplate = node.role == markup.FURNITURE or (
            node.role == markup.SUSPECT and not wraps_article
        )
        node.prior = _BOILERPLATE_PRIOR if is_boilerplate else nodes[node.parent].prior


def _penalise_threads(nodes: list[_Node]) -> None:
    """Lower the prior of threads that follow an article. Other threads count as main content.

    The preceding text must be more than a title (or a title and a lead, if the thread is inside the
    same element), and must not be much shorter than a single thread entry.
    """
    thread_indices = {
        idx for node in nodes if node.n_signed for idx in _find_thread_indices(node)
    }
    mass = [node.prior * node.own_mass for node in nodes]
    for node in reversed(nodes[1:]):
        mass[node.parent] += mass[node.place]
    blocks_before = 0.0
    chars_before = 0.0
    article_indices = set()
    for node in nodes:
        parent = nodes[node.parent]
        node.prior = min(node.prior, parent.prior)
        n_entries = sum(child.place in thread_indices for child in node.children)
        if node.place in thread_indices and (
            n_entries or node.parent not in article_indices
        ):
            follows_article = round(blocks_before) > (2 if parent.n_blocks >= 1 else 1)
            if not follows_article:
                article_indices.add(node.parent)
            elif (
                mass[node.place]
                <= max(1, n_entries) * _ENTRY_TO_ARTICLE_RATIO * chars_before
            ):
                node.prior = _BOILERPLATE_PRIOR
        weight = node.own_importance
        # On a site of duplicate pages, the article is constant and only its comments vary.
        if node.n_blocks >= _ARTICLE_BLOCKS and (
            node.has_title or node.chars >= _ARTICLE_CHARS
        ):
            weight /= node.content
        blocks_before += weight * node.n_blocks
        chars_before += weight * node.chars


def _find_thread_indices(node: _Node) -> list[int]:
    """Return the indices of children that form a thread, plus the node's if it only wraps them.

    A thread is several signed children of the same kind, or just one if other pages have more.
    """
    children = [
        child for child in node.children if child.role < markup.SUSPECT or child.signed
    ]
    signed = [child for child in children if child.signed > 0.5]
    kind_counts, signed_counts = (
        Counter(child.kind for child in group) for group in (children, signed)
    )
    is_wrapper = (
        len(signed) == len(children) and node.n_blocks <= 1 and not node.has_title
    )
    min_entries = 1 if node.n_signed > 1 else 2
    entries = [
        child.place
        for child in signed
        if signed_counts[child.kind] >= max(min_entries, kind_counts[child.kind] / 3)
        and (kind_counts[child.kind] > 1 or len(signed) == len(children) == 1)
    ]
    is_thread_root = is_wrapper and node.place > 0 and 0 < len(entries) == len(children)
    return [*entries, node.place] if is_thread_root else entries


def _find_main_node(nodes: list[_Node]) -> _Node:
    """Return the node with the highest weighted text mass, within a titled article if any."""
    article_by_node = {0: None}
    for node in nodes[1:]:
        is_article = node.role == markup.ARTICLE and node.prior == 1
        article_by_node[node.place] = article_by_node[node.parent] or (
            node.place if is_article else None
        )
    titled_articles = {
        article_by_node[node.place] for node in nodes if node.has_title
    } - {None}
    candidates = [
        node for node in nodes if article_by_node[node.place] in titled_articles
    ] or nodes
    return max(candidates, key=lambda node: node.prior * node.own_mass)


def _normalise_content_scores(nodes: list[_Node], main_node: _Node) -> None:
    """Normalise each node's content score by the page count and content score of the main text.

    A list found only on two copies of an article is identical on all its pages, but is not part of
    the template.
    """
    n_pages = nodes[main_node.parent].n_pages
    for node in nodes:
        if node.n_pages < n_pages:
            node.content = 1 - (1 - node.content) * math.log(node.n_pages, n_pages)
    main_content = main_node.content
    for node in nodes:
        node.content = min(1.0, node.content / main_content)


def _compute_composite_importance(
    node: _Node, own_score: float, threshold: float
) -> None:
    """Aggregate a subtree's statistics and combine its presentation and content importance."""
    children = [child for child in node.children if child.prior == node.prior]
    node.branch_chars = node.chars + sum(child.branch_chars for child in children)
    node.branch_blocks = node.n_blocks + sum(child.branch_blocks for child in children)
    weighted_sum = node.chars * own_score + sum(
        child.branch_chars * child.importance for child in children
    )
    content_weight = _ATTENUATION**node.n_styles if children else 1.0
    node.importance = (1 - content_weight) * node.prior * node.presentation
    node.importance += content_weight * weighted_sum / (node.branch_chars or 1)
    node.holds_title = node.has_title and own_score >= threshold
    node.holds_title |= any(child.holds_title for child in children)
    node.mass = node.prior * node.own_mass + sum(child.mass for child in children)
    node.holds_landmark = any(child.holds_landmark for child in children)
    if node.role == markup.ARTICLE and node.holds_title:
        node.mass, node.holds_landmark = node.mass * _TITLED_ARTICLE_PRIOR, True
    elif node.role in (markup.MAIN, markup.ARTICLE) and not node.holds_landmark:
        node.mass, node.holds_landmark = node.mass * _LANDMARK_PRIOR, True
    elif node.has_title and node.holds_title and node.branch_blocks >= _ARTICLE_BLOCKS:
        node.mass *= (
            _LANDMARK_PRIOR if node.mass < _ARTICLE_CHARS else _LANDMARK_PRIOR**2
        )


def _find_main_path(node: _Node) -> tuple[set[int], set[int], set[int]]:
    """Find the path to the article by descending into the child with the most text mass.

    Returns three sets of node indices: the nodes on the path, the layout subtrees alongside it, and
    the wrapper nodes on the path whose own text lies outside a marked-up article.
    """
    main_path = {node.place}
    side_branches = set()
    wrappers = set()
    within_article = False
    while node.children:
        within_article |= node.role == markup.ARTICLE
        heaviest = max(node.children, key=lambda child: (child.prior, child.mass))
        if heaviest.prior < 1 or heaviest.mass <= _MAIN_PATH_SHARE * node.mass:
            break
        has_title = node.has_title and node.holds_title and not heaviest.holds_title
        within_article |= has_title and not heaviest.holds_landmark
        if not within_article and (
            heaviest.holds_landmark or heaviest.branch_blocks >= 2
        ):
            is_full_article = (
                heaviest.holds_title and heaviest.branch_blocks >= _ARTICLE_BLOCKS
            )
            is_full_article |= heaviest.holds_landmark
            for child in node.children:
                is_layout = child.role != markup.PROSE or is_full_article
                is_continuation = (
                    child.kind == heaviest.kind and not heaviest.holds_title
                )
                if is_layout and not is_continuation:
                    side_branches.add(child.place)
                    child.holds_title &= child is heaviest or not heaviest.holds_title
            if heaviest.holds_landmark and not has_title:
                wrappers.add(node.place)
        node = heaviest
        main_path.add(node.place)
    return main_path, side_branches, wrappers
