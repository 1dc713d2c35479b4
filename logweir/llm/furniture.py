"""Detect web page boilerplate, such as menus, ads and comments, from the page's markup."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

from logweir.llm.tag_paths import HEADING_TAGS, Page, Path

# Tags, and keywords in id, role and class attributes, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads alert banner complementary consent contentinfo copyright dialog discussion disqus foot "
    "gdpr header masthead menu modal nav notice pager pagination popup promo recommended related "
    "replies reply search share sharing side signup social subscribe teaser toolbar topbar "
    "widget".split()
)
# These mark boilerplate even as substrings, e.g. "commentlist".
BOILERPLATE_STEMS = re.compile(
    "advert|breadcrumb|comment(?!ary)|cookie|footer|navbar|navigation|newsletter|sidebar|sponsor"
)
# Keywords that identify an article's own header, and tags that are inherently headers.
ARTICLE_WORDS = frozenset("article entry post story".split())
_HEADER_TAGS = HEADING_TAGS | {"thead", "tr", "th"}

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A class such as "has-sidebar" describes an element's neighbours, not the element itself.
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")


def find_boilerplate(page: Page) -> set[Path]:
    """Return the paths marked as boilerplate and all their descendants.

    Article headers and content wrappers are exempt. Attribute markers on the largest article with
    a headline, and on its ancestors, are also ignored if that article has more non-link text than
    would otherwise remain on the page.
    """
    prose_chars = Counter()
    for block in page.blocks:
        prose_chars[block.path] += len(block.text) - block.link_chars
    subtree_chars = prose_chars.copy()
    for path in reversed(page.paths[1:]):
        subtree_chars[path.parent] += subtree_chars[path]

    declared_content = page.within(lambda path: path.tag in ("article", "main"))
    marked = {
        path
        for path in page.paths
        if _has_boilerplate_marker(path, path in declared_content)
    }
    marked.difference_update(_find_content_wrappers(page, subtree_chars))
    boilerplate = page.within(marked.__contains__)

    articles = (
        path for path in page.paths if path.tag == "article" and path.has_headline
    )
    path = max(articles, key=subtree_chars.__getitem__, default=None)
    if path in boilerplate and subtree_chars[path] > sum(
        prose_chars[p] for p in prose_chars.keys() - boilerplate
    ):
        marked.difference_update(
            p for p in path.lineage() if p.tag not in BOILERPLATE_TAGS
        )
        boilerplate = page.within(marked.__contains__)
    return boilerplate


def _has_boilerplate_marker(path: Path, is_declared_content: bool) -> bool:
    attr_text = _STATE_CLASS.sub("", path.names)
    words = set(map(str.lower, _NAME_WORD.findall(attr_text)))
    markers = (words & BOILERPLATE_WORDS) | ({path.tag} & BOILERPLATE_TAGS)
    if is_declared_content or words & ARTICLE_WORDS or path.tag in _HEADER_TAGS:
        markers.discard("header")
    return bool(markers or BOILERPLATE_STEMS.search(attr_text.lower()))


def _find_content_wrappers(page: Page, subtree_chars: Counter[Path]) -> Iterator[Path]:
    """Yield page-wide forms and paths containing ``main``, or an ``h1`` and most non-link text."""
    descendant_tags = defaultdict(set)
    for path in reversed(page.paths):
        subtree_tags = descendant_tags[path] | (
            {path.tag} & {"article", "h1", "main", "nav"}
        )
        has_most_prose = (
            2 * subtree_chars[path] > subtree_chars[page.paths[0]]
            and path.tag != "header"
        )
        is_page_form = path.tag == "form" and subtree_tags & {"article", "nav"}
        if (
            "main" in subtree_tags
            or ("h1" in subtree_tags and has_most_prose)
            or is_page_form
        ):
            yield path
        descendant_tags[path.parent] |= subtree_tags
