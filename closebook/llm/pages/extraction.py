"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, scaled down by its link ratio. The article is the subtree with the highest
sum of child densities. The minimum density on the path from the body to that subtree is the threshold: other parts
of the article must reach it, and link lists inside the article are pruned if they fall below it.

Two kinds of block must meet a stricter threshold, set as a fraction of the article's own density: those with a
boilerplate-like class or id, and untitled top-level blocks outside the article, such as notices and footers.
"""

import math
from collections.abc import Iterator
from functools import cached_property
from itertools import filterfalse, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from closebook.llm.corpus import sanitize_text
from closebook.llm.pages.dom import HEADINGS, PARAGRAPHS, Node, parse
from closebook.llm.tasks import Columns, map_text_batches

# Minimum weighted density of a block with a boilerplate-like name, as a fraction of the article's density.
_BOILERPLATE_NAME_THRESHOLD = 0.25
# Minimum score of a block outside the article: a fraction of the article's, or a multiple of a typical paragraph's.
_ARTICLE_RATIO_THRESHOLD = 0.5
_PARAGRAPHS_BESIDE_WHOLE = 2
_PARAGRAPHS_BESIDE_PART = 0.9
# A link list has several links and almost no other text. Tables count as data even if their cells are links.
_LINK_DENSITY_THRESHOLD = 0.8
_NEVER_LINK_LISTS = PARAGRAPHS | {"", "table", "tbody", "tfoot", "thead", "tr"}
_ARTICLES = ("article", "main")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and ``n_chars`` for each row of ``pages`` (page_id, url, html).

    The text is empty if the HTML is null or has no content. Malformed markup is parsed on a best-effort basis, with no
    limit on length or depth, and worst-case memory use is on the order of a hundred times the page size. Ties between
    equally dense subtrees go to the first. Rows are processed independently without a shuffle, regardless of their
    ids. Other columns are ignored, and an empty input returns no rows.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = [main_text(html) for html in batch["text"].to_pylist()]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    input_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        sanitize_text("html").alias("text"),
    )
    extracted_df = map_text_batches(
        input_df, extract_batch, "page_id bigint, url string, text string"
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str) -> str:
    """Return the article's lines in document order, with character references decoded and whitespace collapsed."""
    return "\n".join(Page(parse(html)).lines())


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, times a log factor that grows as the node's link ratio drops relative to the page."""
    if node.chars == node.link_chars:
        return 0.0
    tags = max(node.tags, 1)
    link_tags = max(node.link_tags, 1)
    link_chars = max(node.link_chars, 1)
    link_penalty = (
        node.chars / (node.chars - node.link_chars) * link_chars
        + body.link_chars / body.chars * node.chars
    )
    return (
        node.chars
        / tags
        * math.log(
            node.chars / link_chars * tags / link_tags, math.log(link_penalty + math.e)
        )
    )


class Page:
    """A parsed page with each node's density, density sum and ``peak``, the top-scoring node in its subtree.

    A node's weight scales its contribution to its parent's density sum, as well as every sum in its own subtree.
    """

    def __init__(self, nodes: list[Node]) -> None:
        self.nodes = nodes
        self.body = nodes[0]
        self.density = {node: composite_density(node, self.body) for node in nodes}
        self.density_sum: dict[Node, float] = {}
        self.peak: dict[Node, Node] = {}
        max_score: dict[Node, float] = {}
        for node in reversed(nodes):
            children = (
                () if node.tag in PARAGRAPHS or node.is_furniture else node.children
            )
            max_score[node] = self.density_sum[node] = sum(
                child.weight * self.density[child] for child in children
            )
            top_node = max([node, *node.children], key=max_score.get)
            self.peak[node], max_score[node] = (
                self.peak.get(top_node, node),
                max_score[top_node] * node.weight,
            )
        self.best = self._narrowed(self.peak[self.body])
        self.path = set(_path(self.best))
        self.peak |= dict.fromkeys(self.path, self.best)
        self.threshold = min(self.density[node] for node in self.path)
        self._names_of_article = {node.suspect_name for node in self.path}

    def lines(self) -> Iterator[str]:
        """Yield the text lines of the selected subtrees in document order."""
        index = 0
        for subtree in sorted(self._parts(), key=lambda node: node.index):
            index = max(index, subtree.index)
            while index < subtree.stop:
                node = self.nodes[index]
                index = node.stop if node in self._cut else index + 1
                if node.text and node not in self._cut:
                    yield node.text

    def _parts(self) -> Iterator[Node]:
        """Yield the ``peak`` of each node that meets the threshold, plus titles and leads along the path to ``best``.

        An ``article`` element is yielded whole in place of its peak.
        """
        stack = [self.body]
        while stack:
            node = stack.pop()
            yield node if node.tag == "article" else self.peak[node]
            stack += filter(self._is_dense_enough, node.children)
            if node in self.path:
                yield from filter(self._belongs, node.children)

    def _is_dense_enough(self, node: Node) -> bool:
        if node in self._cut or self.density[node] < self.threshold:
            return False
        is_outside_article = node not in self.path and self._is_whole_page(node.parent)
        if (
            not is_outside_article
            or node.tag in ("article", "section")
            or self._is_titled(node)
        ):
            return True
        threshold_before, threshold_after = self._bars_at_page_level
        threshold = (
            threshold_before if node.index < self.best.index else threshold_after
        )
        return max(self.density[node], self.density_sum[self.peak[node]]) >= threshold

    def _belongs(self, node: Node) -> bool:
        """Return whether a child of a ``path`` node is a title or lead paragraph, kept regardless of its length."""
        is_title = node.tag in HEADINGS and node.index < self.best.index
        is_lead = node.parent is self.best.parent and node.tag in PARAGRAPHS
        if self._is_whole_page(node.parent) and not self._is_flat:
            return is_title and self.nodes[node.stop] in self.path
        return is_title or is_lead

    @cached_property
    def _is_flat(self) -> bool:
        """Whether the article follows a top-level heading instead of having a container of its own."""
        siblings = (
            self.best.parent.children
            if self.best.parent and self.best.tag not in _ARTICLES
            else ()
        )
        return any(
            node.tag in HEADINGS and node.index < self.best.index for node in siblings
        )

    @cached_property
    def _cut(self) -> set[Node]:
        """The pruned nodes: boilerplate, link lists, low-density penalised blocks, and all their descendants."""
        pruned = set()
        for node in self.nodes:
            should_prune = node not in self.path and (
                self._is_link_list(node) or self._is_outweighed(node)
            )
            if should_prune or node.is_furniture or node.parent in pruned:
                pruned.add(node)
        return pruned

    def _is_link_list(self, node: Node) -> bool:
        if (
            node.tag in _NEVER_LINK_LISTS
            or node.link_tags < 2
            or self.density[node] >= self.threshold
        ):
            return False
        content_children = [child for child in node.children if not child.is_furniture]
        return (
            sum(
                child.link_chars - _LINK_DENSITY_THRESHOLD * child.chars
                for child in content_children
            )
            >= 0
        )

    def _is_outweighed(self, node: Node) -> bool:
        """Return whether a penalised node's weighted density is too low to keep it.

        A class or id used by the article itself is not treated as boilerplate anywhere on the page.
        """
        has_penalty = (
            node.weight < 1 and node.suspect_name not in self._names_of_article
        )
        return (
            has_penalty
            and node.weight * self.density[node]
            < _BOILERPLATE_NAME_THRESHOLD * self.density[self.best]
        )

    def _narrowed(self, densest: Node) -> Node:
        """Narrow a whole-page match to its best titled subtree, if that subtree scores high enough.

        A short article combined with the surrounding notices can otherwise outscore the article alone.
        """
        if not self._is_whole_page(densest) or any(
            child.text or child.tag in PARAGRAPHS for child in densest.children
        ):
            return densest
        titled = (
            self.peak[child]
            for child in densest.children
            if child.weight == 1 and self._is_titled(child)
        )
        candidate = max(titled, key=self.density_sum.get, default=densest)
        return (
            candidate
            if self.density_sum[candidate]
            >= _ARTICLE_RATIO_THRESHOLD * self.density_sum[densest]
            else densest
        )

    @cached_property
    def _bars_at_page_level(self) -> tuple[float, float]:
        """The thresholds for top-level blocks before and after the article, higher where a title or tag delimits it."""
        ratio_threshold = _ARTICLE_RATIO_THRESHOLD * self.density_sum[self.best]
        densities = [self.density[child] for child in self.best.children]
        paragraph_density = sum(density**2 for density in densities) / (
            sum(densities) or 1
        )
        low, high = sorted(
            (ratio_threshold, _PARAGRAPHS_BESIDE_WHOLE * paragraph_density)
        )
        if any(node.tag in _ARTICLES for node in self.path):
            return high, high
        container = min(
            filterfalse(self._is_whole_page, self.path),
            key=lambda node: node.index,
            default=self.best,
        )
        return (
            (high, low)
            if self._is_titled(container)
            else (min(ratio_threshold, _PARAGRAPHS_BESIDE_PART * paragraph_density),)
            * 2
        )

    def _is_whole_page(self, node: Node) -> bool:
        """Return whether a node is the body or a generic wrapper around all of its text."""
        return node.chars == self.body.chars and node.index < self._first_frame

    @cached_property
    def _first_frame(self) -> int:
        return next(
            (node.index for node in self.nodes if node.tag in _ARTICLES),
            len(self.nodes),
        )

    def _is_titled(self, node: Node) -> bool:
        lines = (
            self.nodes[index]
            for index in range(node.index + 1, node.stop)
            if self.nodes[index].text
        )
        return any(line.parent.tag in HEADINGS for line in islice(lines, 1))


def _path(node: Node | None) -> Iterator[Node]:
    """Yield a node and its ancestors, up to the body."""
    while node is not None:
        yield node
        node = node.parent
