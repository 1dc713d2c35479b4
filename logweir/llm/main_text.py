"""Extract the main content of a web page using tag path ratios.

1. *Aggregate* the length and punctuation count of non-link text per tag path.
2. *Combine* their totals and their per-block and per-container ratios into one score. Articles have
   a lot of text in one container, menus have short blocks, and comment threads many containers.
3. *Smooth* the scores over the path tree, so that headings, lists and short paragraphs inherit the
   score of nearby text, while scores decay across layout boundaries.
4. *Threshold* the paths relative to the page's top score, and keep all blocks on those that pass.

Semantic markup is also used: boilerplate such as menus is not scored, nor is text outside a
declared article. Paths are local to a page, so no shuffle is needed.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Container
from dataclasses import dataclass
from itertools import dropwhile, takewhile

import pyarrow as pa
from pyspark.sql import Column

from logweir.llm.corpus import map_texts
from logweir.llm.furniture import find_boilerplate
from logweir.llm.tag_paths import (
    HEADING_TAGS,
    LAYOUT_TAGS,
    Block,
    Page,
    Path,
    parse_page,
)

THRESHOLD = 0.35
MAX_LINK_SHARE = 0.6
# Decay factors for scores propagating into and out of a layout element. OUTERMOST applies when
# leaving an article, the main element or a child of the body, and when entering a nested article.
INWARDS, OUTWARDS, OUTERMOST = 0.6, 0.45, 0.2
# The headline's section is its nearest ancestor containing this fraction of the top score. Text
# outside that section is downweighted.
HEADLINE_SECTION, AWAY_FROM_HEADLINE = 0.2, 0.2

_PUNCTUATION = ".,;:!?…。、，！？؟।"


@dataclass
class _PathStats:
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0

    @property
    def prose(self) -> int:
        return self.chars - self.link_chars

    def fused(self, n_containers: int) -> float:
        """Score the path as non-link text length times punctuation count.

        Each factor is the geometric mean of its total, per-block and per-container values.
        """
        # Add one punctuation mark per block so that unpunctuated text still scores above zero.
        punctuation = (self.marks + self.blocks) * self.prose / self.chars
        return math.prod(
            math.cbrt(total * (total / self.blocks) * (total / n_containers))
            for total in (self.prose, punctuation)
        )


def main_text_column(
    html: Column | str = "html", threshold: float = THRESHOLD
) -> Column:
    """Extract each page's content blocks in document order, one per line.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and
    boilerplate-only pages yield an empty string. A page without tags is treated as a single block.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(page, threshold) for page in pages.to_pylist()],
            pa.string(),
        )

    return map_texts(extract_batch, "string", html)


def extract_main_text(html: str, threshold: float = THRESHOLD) -> str:
    page = parse_page(html)
    path_stats = _totals(page)
    for path in find_boilerplate(page):
        path_stats.pop(path, None)

    scores = {
        path: stats.fused((path.parent or path).elements)
        for path, stats in path_stats.items()
    }
    article_paths = page.within(lambda path: path.tag == "article")
    for declared_content in (
        page.within(lambda path: path.tag == "main"),
        article_paths,
    ):
        if _is_declared_content_trusted(page, scores, declared_content):
            scores = {
                path: score
                for path, score in scores.items()
                if path in declared_content
            }
    comment_paths = page.within(lambda path: _is_comment(path, article_paths))
    for path in scores.keys() - (_headline_section(page, scores) - comment_paths):
        scores[path] *= AWAY_FROM_HEADLINE

    smoothed = _smooth_scores(page, scores, article_paths)
    min_score = threshold * max(scores.values(), default=0)
    content_paths = {
        path
        for path, stats in path_stats.items()
        if smoothed[path] >= min_score > 0
        and (stats.link_chars <= MAX_LINK_SHARE * stats.chars or path.tag == "h1")
    }
    return "\n".join(
        block.text for block in _article_blocks(page, content_paths, path_stats)
    )


def _totals(page: Page) -> dict[Path, _PathStats]:
    path_stats = defaultdict(_PathStats)
    for path, text, link_chars in page.blocks:
        stats = path_stats[path]
        stats.blocks += 1
        stats.chars += len(text)
        stats.link_chars += link_chars
        stats.marks += sum(map(text.count, _PUNCTUATION))
    return path_stats


def _find_headline(page: Page, scores: dict[Path, float]) -> Block | None:
    """Return the longest ``h1`` block on a scored path, if any."""
    headlines = (
        block
        for block in page.blocks
        if block.path.tag == "h1" and block.path in scores
    )
    return max(headlines, key=lambda block: len(block.text), default=None)


def _is_declared_content_trusted(
    page: Page, scores: dict[Path, float], declared_content: set[Path]
) -> bool:
    """Return whether the declared content scores high enough to be the main content.

    It is treated as a teaser if much higher-scoring text lies between the headline and its start.
    """
    headline = _find_headline(page, scores)
    from_headline = dropwhile(lambda block: block is not headline, page.blocks)
    preceding = takewhile(
        lambda block: block.path not in declared_content, from_headline
    )
    max_preceding_score = max(
        (scores.get(block.path, 0) for block in preceding), default=0
    )
    return any(
        scores.get(path, 0) > THRESHOLD * max_preceding_score
        for path in declared_content
    )


def _is_comment(path: Path, article_paths: set[Path]) -> bool:
    """Check for a nested ``article`` without a headline, the HTML convention for a comment."""
    return (
        path.tag == "article" and path.parent in article_paths and not path.has_headline
    )


def _headline_section(page: Page, scores: dict[Path, float]) -> set[Path]:
    """Return the paths under the headline's nearest ancestor that contains substantial text.

    If the page has no headline, return all paths.
    """
    subtree_max = Counter(
        {path: score for path, score in scores.items() if path.tag != "h1"}
    )
    for path in reversed(page.paths[1:]):
        subtree_max[path.parent] = max(subtree_max[path.parent], subtree_max[path])
    root = page.paths[0]
    headline = _find_headline(page, scores)
    ancestors = headline.path.parent.lineage() if headline else [root]
    section = next(
        p for p in ancestors if subtree_max[p] >= HEADLINE_SECTION * subtree_max[root]
    )
    # Content may continue in similar containers, but not in another article element.
    continuation = section if section.tag == "article" else section.twin
    return page.within(lambda path: path in (section, continuation))


def _smooth_scores(
    page: Page, scores: dict[Path, float], article_paths: set[Path]
) -> dict[Path, float]:
    """Propagate scores up and then down the tree with decay, keeping the maximum for each path."""

    def is_layout_boundary(path: Path) -> bool:
        is_layout = path.tag in LAYOUT_TAGS or (
            path.tag == "td" and bool(path.children)
        )
        return is_layout and path.parent not in article_paths

    smoothed = defaultdict(float, scores)
    for path in reversed(page.paths[1:]):
        is_outermost = path.parent is page.paths[0] or path.tag in ("article", "main")
        decay = (
            (OUTERMOST if is_outermost else OUTWARDS) if is_layout_boundary(path) else 1
        )
        smoothed[path.parent] = max(smoothed[path.parent], decay * smoothed[path])
    for path in page.paths[1:]:
        if any(child.tag == "h1" for child in path.children.values()):
            inherited = max(
                smoothed[path.parent], smoothed[path.twin] if path.tag == "div" else 0
            )
        elif _is_comment(path, article_paths):
            inherited = OUTERMOST * smoothed[path.parent]
        else:
            inherited = (INWARDS if is_layout_boundary(path) else 1) * smoothed[
                path.parent
            ]
        smoothed[path] = max(smoothed[path], inherited)
    return smoothed


def _article_blocks(
    page: Page, content_paths: set[Path], non_boilerplate: Container[Path]
) -> list[Block]:
    """Return the content blocks, adding a directly preceding ``h1`` if the first is not a heading."""
    blocks = [block for block in page.blocks if block.path in content_paths]
    preceding = list(
        takewhile(lambda block: block.path not in content_paths, page.blocks)
    )[-1:]
    if not blocks or blocks[0].path.tag in HEADING_TAGS:
        return blocks
    return [
        block
        for block in preceding
        if block.path.tag == "h1" and block.path in non_boilerplate
    ] + blocks
