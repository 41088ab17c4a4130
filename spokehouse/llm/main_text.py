"""Extract the main text of web pages with a graphical model over their DOM trees.

A node is labeled positive if it contains any main text. Upward messages let content paragraphs raise
the probability of a container with no class or id. Downward messages let a container retain a
one-word heading or exclude a well-written comment. The main text consists of the blocks with a
marginal probability of at least 0.5.
"""

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm import dom
from spokehouse.llm.batches import as_list, sanitize_text, with_text_metrics
from spokehouse.llm.tree_model import Tree, TreeModel

MAX_TRAINING_PAGES = 2000
MAX_TRAINING_PAGE_BYTES = 256 << 10
BLOCK_SEPARATOR = "\n\n"
_SENTENCE_ENDS = tuple('.!?…。"”»')


@dataclass(frozen=True)
class MainTextModel:
    model: TreeModel

    @classmethod
    def fit(
        cls,
        labeled_df: DataFrame,
        max_pages: int = MAX_TRAINING_PAGES,
        max_page_bytes: int = MAX_TRAINING_PAGE_BYTES,
    ) -> "MainTextModel":
        """Train on rows of `html` and its `main_text`, which has one block per line.

        Uses a hash-based sample of at most `max_pages` pages of up to `max_page_bytes` each. Rows
        with a null in either column are ignored.
        """
        page_bytes = F.octet_length("html") + F.octet_length("main_text")
        sample_df = (
            labeled_df.filter(page_bytes <= max_page_bytes)
            .orderBy(F.xxhash64("html", "main_text"))
            .limit(max_pages)
            .select(sanitize_text("html"), sanitize_text("main_text"))
        )
        return cls.from_pages(sample_df.collect())

    @classmethod
    def from_pages(cls, pages: list[tuple[str, str]]) -> "MainTextModel":
        parsed = [(nodes, text) for html, text in pages if (nodes := dom.parse(html))]
        labels = [_label_nodes(nodes, text) for nodes, text in parsed]
        return cls(
            TreeModel.fit([_extract_features(nodes) for nodes, _ in parsed], labels)
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add the main `text` extracted from `html`, its `n_blocks` and the page's `n_page_blocks`.

        Blocks are joined by a blank line in document order. Pages are never truncated or shuffled.
        Null or blank HTML yields an empty text, and a marginal of exactly 0.5 counts as content.
        Duplicate rows get identical results. Input columns with the same names as the added
        columns are overwritten.
        """
        schema = "text string, n_blocks long, n_page_blocks long"
        return with_text_metrics(pages, self.main_texts, schema, "html")

    def main_texts(self, html: pa.Array) -> list[list]:
        pages = [dom.parse(page) for page in as_list(html)]
        marginals = self.model.marginals([_extract_features(nodes) for nodes in pages])
        main_blocks = [
            [
                node.text
                for node, p in zip(nodes, probs, strict=True)
                if node.text and p >= 0.5
            ]
            for nodes, probs in zip(pages, marginals, strict=True)
        ]
        n_page_blocks = [nodes[-1].last + 1 if nodes else 0 for nodes in pages]
        return [
            list(map(BLOCK_SEPARATOR.join, main_blocks)),
            list(map(len, main_blocks)),
            n_page_blocks,
        ]


def _label_nodes(nodes: list[dom.Node], main_text: str) -> list[bool]:
    main_blocks = {" ".join(line.split()) for line in main_text.split("\n")}
    labels = [node.text in main_blocks for node in nodes]
    for index, node in enumerate(nodes[:-1]):
        labels[node.parent] |= labels[index]
    return labels


def _extract_features(nodes: list[dom.Node]) -> Tree:
    """Extract language-independent markup, size, link density and position features.

    Positions are relative to two reference nodes: the container with the most non-link text in
    its direct child blocks, and the last `h1` that starts before that container ends.
    """
    if not nodes:
        return Tree([], [], [])
    root = nodes[-1]
    non_link_chars = Counter()
    sibling_counts = Counter()
    for node in nodes:
        non_link_chars[node.parent] += node.chars - node.link_chars if node.text else 0
        sibling_counts[node.parent, frozenset(node.marks)] += 1
    main_container = nodes[max(non_link_chars, key=non_link_chars.get)]
    container_blocks = [
        node
        for node in nodes
        if node.text and main_container.first <= node.first <= main_container.last
    ]
    longest_block = max(container_blocks, key=lambda node: node.chars)
    titles = [
        node
        for node in nodes
        if "h1" in node.marks and node.first <= main_container.last
    ]
    title = titles[-1] if titles else None

    def get_node_features(node: dom.Node) -> list[str]:
        parent = nodes[node.parent]
        n_blocks = node.last - node.first + 1
        node_type = "page" if node is root else "block" if node.text else "box"
        markup_tokens = sorted(node.marks)
        tags = " ".join(token for token in markup_tokens if token[0] != ".")
        features = [
            f"size {(node.chars // n_blocks).bit_length()}",
            f"blocks {min(n_blocks.bit_length(), 5)}",
            f"links {-(-5 * node.link_chars // node.chars)}",
            f"of page {5 * node.chars // root.chars}",
            f"twins {min(sibling_counts[node.parent, frozenset(node.marks)], 3)} {tags}",
            f"named {any(token[0] == '.' for token in markup_tokens)} {tags}",
            f"title {_relative_position(node, title)} {_relative_position(parent, title)}",
            f"prose {_relative_position(node, main_container)} {_relative_position(parent, main_container)}",
            f"both {_relative_position(node, title)} {_relative_position(node, main_container)}",
            f"top {parent is root} {tags}",
            f"edge {node.first == 0} {node.last == root.last} {_relative_position(node, main_container)}",
            f"styled {node.marks == longest_block.marks} {_relative_position(node, main_container)}",
            f"sentence {bool(node.text) and node.text.endswith(_SENTENCE_ENDS)}",
        ]
        return [
            *markup_tokens,
            *(f"{node_type} {feature}" for feature in markup_tokens + features),
        ]

    char_fractions = [node.chars / root.chars for node in nodes]
    return Tree(
        [node.parent for node in nodes],
        list(map(get_node_features, nodes)),
        char_fractions,
    )


def _relative_position(node: dom.Node, reference: dom.Node | None) -> str:
    if reference is None:
        return "nowhere"
    if node is reference:
        return "at"
    if node.last < reference.first:
        return "before"
    if node.first > reference.last:
        return "after"
    return "around" if node.chars > reference.chars else "inside"
