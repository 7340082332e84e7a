"""Main text extraction from web pages using tag-path ratios.

Article blocks sit under a few root-to-leaf tag paths with a lot of text and punctuation per node
and per container. Menus, teasers and comments spread little text across many. For each page:

1. Non-link text length and punctuation counts are aggregated per path, and their ratios are
   combined into one score. Paths through boilerplate (:mod:`barloom.llm.furniture`) score zero.
2. Scores are smoothed over the path tree, so that headings, lists and tables share the score of
   adjacent paragraphs, and then in document order with a Gaussian kernel.
3. Blocks scoring at least ``threshold`` times the best path's score are kept as content.

See Wu et al., "Web News Extraction via Path Ratios", CIKM 2013.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from math import exp, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.documents import sanitize_utf8
from barloom.llm.furniture import (
    find_boilerplate,
    naming_words,
    drop_labelled_boilerplate,
)
from barloom.llm.markup import HEADINGS, PROSE, Block, Element, parse_blocks

_ARTICLE_WORDS = frozenset("article entry post story".split())
_PUNCTUATION = ".,;:!?。、，！？।؟،"

# Score multipliers for paths outside the article and for each hop through an unrelated container.
_OUTSIDE_ARTICLE_WEIGHT = 0.05
_CROSS_CONTAINER_WEIGHT = 0.15

# Gaussian weights for neighbouring blocks at distances 1 and 2.
_KERNEL = [exp(-(distance**2) / 2) for distance in (1, 2)]


def extract_main_text(
    pages: DataFrame, threshold: float = 0.35, carry: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return each row's ``carry`` columns, the main ``text`` of its ``html``, and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with line feeds. A page that is null, empty or has no content gives an empty string. Pages are
    never truncated, and ties between paths are broken by document order. Each page is processed
    independently, without a shuffle, so duplicate rows and null ids pass through and empty input
    gives empty output. Other columns are ignored, regardless of their names.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                (main_text(html.as_py() or "", threshold) for html in batch), "string"
            )

    passthrough_cols = [name for name in carry if name.lower() != "text"]
    texts = pages.select(
        *passthrough_cols, extract(sanitize_utf8("html")).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


@dataclass(slots=True, eq=False)
class _Path:
    """A group of elements that share the same sequence of tags and names from the root."""

    tag: str
    parent: "_Path | None"
    furniture: bool = False
    in_article: bool = False
    in_story: bool = False
    in_header: bool = False
    repeated: bool = False
    nodes: int = 0
    length: int = 0
    punctuation: int = 0
    containers: set = field(default_factory=set)
    score: float = 0.0

    @property
    def eligible(self) -> bool:
        """Whether the path can be content. Inside a header, only a story's headings qualify."""
        is_title = self.in_story and self.tag in HEADINGS
        return not self.furniture and (is_title or not self.in_header)


def main_text(html: str, threshold: float = 0.35) -> str:
    """Extract the main text from a single page."""
    elements, blocks = parse_blocks(html)
    path_by_element = _build_paths(elements, blocks)
    paths = list(dict.fromkeys(path_by_element.values()))
    blocks = drop_labelled_boilerplate(elements, blocks)
    blocks = [block for block in blocks if path_by_element[block.element].eligible]
    block_paths = [path_by_element[block.element] for block in blocks]
    _accumulate_path_stats(blocks, block_paths)
    _score_paths(paths)
    best_path = max(paths, key=lambda path: path.score)
    ancestors = _article_ancestors(paths, best_path)
    _smooth_over_tree(paths, ancestors)
    for path in set(paths) - _descendant_paths(paths, {ancestors[-1]}):
        path.score *= _OUTSIDE_ARTICLE_WEIGHT
    scores = _smooth_along_page(blocks, block_paths)
    min_score = threshold * best_path.score
    return "\n".join(
        block.text for block, score in zip(blocks, scores) if 0 < score >= min_score
    )


def _build_paths(elements: list[Element], blocks: list[Block]) -> dict[Element, _Path]:
    """Map each element to its tag path, with parents ordered before children."""
    boilerplate, wrappers = find_boilerplate(elements, blocks)
    root, *descendants = elements
    path_by_element = {root: _Path(root.tag, None)}
    path_by_key = {}
    for element in descendants:
        parent = path_by_element[element.parent]
        tag = element.tag
        is_boilerplate = element in boilerplate
        is_wrapper = element in wrappers
        if (
            key := (parent, tag, element.names, is_boilerplate, is_wrapper)
        ) not in path_by_key:
            words = naming_words(tag, element.names)
            path_by_key[key] = _Path(
                tag,
                parent,
                furniture=parent.furniture or is_boilerplate,
                in_article=parent.in_article or tag == "article",
                in_story=parent.in_story
                or tag == "main"
                or bool(words & _ARTICLE_WORDS),
                in_header=parent.in_header or "header" in words and not is_wrapper,
            )
        path_by_element[element] = path_by_key[key]
    return path_by_element


def _is_link(block: Block) -> bool:
    """Return whether a block is mostly link text. Titles are exempt, as they may be permalinks."""
    return block.linked >= 0.7 * len(block.text) and block.element.tag != "h1"


def _accumulate_path_stats(blocks: list[Block], block_paths: list[_Path]) -> None:
    """Aggregate block statistics per path and flag repeated containers that each have a byline."""
    for block, path in zip(blocks, block_paths):
        if not _is_link(block):
            path.nodes += 1
            path.length += max(len(block.text) - block.linked, 1)
            path.punctuation += sum(map(block.text.count, _PUNCTUATION))
            path.containers.add(block.element.parent)
    byline_counts = Counter()
    for path in {path for path in block_paths if path.tag not in PROSE}:
        byline_counts.update({path: path.nodes, path.parent: len(path.containers)})
    for path in set(block_paths):
        if path.tag in PROSE and byline_counts[path.parent] >= len(path.containers) > 1:
            path.parent.repeated = path.parent.tag != "section"


def _score_paths(paths: list[_Path]) -> None:
    """Score paths by the geometric mean of text and punctuation per node and per container."""
    text_paths = [path for path in paths if path.nodes]
    # Multiple articles, none of which has a title, are treated as teasers or comments.
    article_paths = (path for path in text_paths if path.in_article)
    has_article = any(
        path.tag == "h1" or len(path.containers) == 1 for path in article_paths
    )
    # A title's parent element counts as one container, however its paragraphs are wrapped.
    titled_paths = _descendant_paths(
        paths, {path.parent for path in text_paths if path.tag == "h1"} - {paths[0]}
    )
    for path in text_paths:
        is_repeated = path.parent and path.parent.repeated
        n_containers = (
            1 if path in titled_paths and not is_repeated else len(path.containers)
        )
        # Add one punctuation mark per 100 characters so that unpunctuated text still scores.
        raw_score = path.length * (path.punctuation + path.length / 100)
        path.score = sqrt(raw_score / (path.nodes * n_containers))
        if has_article and not path.in_article:
            path.score *= _OUTSIDE_ARTICLE_WEIGHT
        if is_repeated:
            path.score *= _CROSS_CONTAINER_WEIGHT


def _article_ancestors(paths: list[_Path], best_path: _Path) -> list[_Path]:
    """Return the best path and its ancestors, up to the first containing a title, or the root."""
    titled_paths = {path for path in paths if path.tag == "h1" and path.nodes}
    for path in reversed(paths):
        if path in titled_paths:
            titled_paths.add(path.parent)
    ancestors = [best_path]
    while ancestors[-1].parent and (
        ancestors[-1] not in titled_paths or ancestors[-1].tag == "h1"
    ):
        ancestors.append(ancestors[-1].parent)
    return ancestors


def _smooth_over_tree(paths: list[_Path], ancestors: list[_Path]) -> None:
    """Propagate scores up and down the tree, undamped through prose and damped elsewhere."""
    # The best path's score also propagates undamped to a title directly above it.
    under_title = any(
        path.tag == "h1" and path.parent is ancestors[-1] for path in paths
    )
    undamped_paths = set(
        ancestors[:-1]
        if under_title
        else ancestors[:1] if ancestors[0].nodes > 1 else []
    )

    def get_edge_weight(path: _Path) -> float:
        within_article = path.parent.in_article and path.tag != "article"
        is_related = within_article or path.tag in PROSE or path in undamped_paths
        return 1.0 if is_related and not path.repeated else _CROSS_CONTAINER_WEIGHT

    smoothed = {path: path.score for path in paths}
    for path in reversed(paths[1:]):
        smoothed[path.parent] = max(
            smoothed[path.parent], smoothed[path] * get_edge_weight(path)
        )
    for path in paths[1:]:
        smoothed[path] = max(
            smoothed[path], smoothed[path.parent] * get_edge_weight(path)
        )
    for path in paths:
        # Damp the inherited score of bare text in its own container, such as adverts and captions.
        is_isolated = (
            path.tag not in PROSE
            and path.parent
            and smoothed[path.parent] >= smoothed[path]
        )
        weight = (
            _CROSS_CONTAINER_WEIGHT if is_isolated and path not in undamped_paths else 1
        )
        path.score = max(path.score, smoothed[path] * weight)


def _descendant_paths(paths: list[_Path], roots: set[_Path]) -> set[_Path]:
    """Return ``roots`` and all of their descendant paths."""
    descendants = set(roots)
    for path in paths:
        if path.parent in descendants:
            descendants.add(path)
    return descendants


def _smooth_along_page(
    blocks: list[Block], block_paths: list[_Path]
) -> Iterator[float]:
    """Yield each block's score, boosting prose between content and headings that precede it."""
    base_scores = [
        0.0 if _is_link(block) else path.score
        for block, path in zip(blocks, block_paths)
    ]
    scores = [0.0] * len(_KERNEL) + base_scores + [0.0] * len(_KERNEL)
    for i, path in enumerate(block_paths, len(_KERNEL)):
        before, after = (
            max(
                weight * scores[i + sign * distance]
                for distance, weight in enumerate(_KERNEL, 1)
            )
            for sign in (-1, 1)
        )
        neighbour_score = (
            after if path.tag in HEADINGS else min(before, after) * (path.tag in PROSE)
        )
        yield max(scores[i], neighbour_score)
