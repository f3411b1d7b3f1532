"""Markup heuristics for separating boilerplate from article content within a single page.

These heuristics only exclude a text block or make it a more likely candidate. The site's wrapper
selects the article from the remaining blocks in ``articles``.
"""

import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

from factorloom.llm.html_tokens import HEADINGS, PROSE_TAGS, TEXT, Node, Page

# Tags, and words in class names, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """advert advertisement adverts breadcrumb breadcrumbs contentinfo footer masthead nav navbar
    pagination popup promo sidebar sponsored""".split()
)
# Ambiguous words may also describe an article's topic, e.g. in an id generated from a heading. In
# ids, they indicate boilerplate only alone or with widget and layout words, as in "cookie-banner".
# For common words, as in "market-share", this restriction also applies to classes and roles.
_COMMON_WORDS = frozenset(["share", "social"])
_AMBIGUOUS_WORDS = frozenset(
    """ad ads banner comment comments complementary consent cookie cookies menu navigation
    newsletter notice related replies share social sponsor subscribe""".split()
)
_WIDGET_WORDS = _AMBIGUOUS_WORDS | set(
    """area article articles bar block body bottom box button buttons container content form icons
    inline item js left links list main page panel post posts reader right section signup site slot
    stories this thread tools top unit user widget wrap wrapper""".split()
)
# Words showing that a name does not describe the element itself, e.g. "has-sidebar", "tag-social".
_QUALIFIERS = frozenset("category has no tag with without".split())
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

_TEXT_FLOW_TAGS = PROSE_TAGS | {TEXT, "header", "hgroup"}
# Elements whose footer is a source attribution.
_ATTRIBUTED_TAGS = frozenset(["blockquote", "figure"])


class NodeContext(NamedTuple):
    """The structural context of a node.

    ``region`` is the tag of the innermost ``<article>`` or ``<main>``, if any. ``box`` is the
    nearest layout container. ``doubtful`` is set if the node or an ancestor has an ambiguous name.
    """

    region: str
    box: Node
    doubtful: bool


class _ElementName(NamedTuple):
    words: set[str]
    is_id: bool

    def marks_furniture(self) -> bool:
        if self.words & _BOILERPLATE_WORDS:
            return True
        ambiguous_words = self.words & _AMBIGUOUS_WORDS
        may_be_topic = self.is_id or ambiguous_words <= _COMMON_WORDS
        return bool(ambiguous_words) and (
            self.words <= _WIDGET_WORDS or not may_be_topic
        )


def find_content_blocks(page: Page) -> dict[Node, NodeContext]:
    """Map each text block not marked up as boilerplate to its context, in document order."""
    root, *nodes = page.nodes
    containers = _find_article_containers(page)
    contexts = {root: NodeContext("", root, False)}
    title_ancestors = _with_ancestors(
        node for node in nodes if node.text and page.is_titled_by(node)
    )
    for node in nodes:
        if (parent_context := contexts.get(node.parent)) is None:
            continue
        names = (
            []
            if node in containers or node.tag in HEADINGS
            else _parse_element_names(node)
        )
        is_header = node.tag == "header" or any(
            "header" in name.words for name in names
        )
        is_site_header = (
            is_header and not parent_context.region and node not in title_ancestors
        )
        if not is_site_header and (
            node in containers or not _is_boilerplate(node, names, parent_context)
        ):
            contexts[node] = NodeContext(
                node.tag if node.tag in ("article", "main") else parent_context.region,
                parent_context.box if node.tag in _TEXT_FLOW_TAGS else node,
                parent_context.doubtful
                or any(name.words & _AMBIGUOUS_WORDS for name in names),
            )
    return {node: context for node, context in contexts.items() if node.text}


def is_entry(article: Node) -> bool:
    """Return whether an ``<article>`` continues its parent under a subheading, as in a live blog.

    Any other nested article is treated as a comment.
    """
    leading_node = article
    while leading_node.children and (
        leading_node is article or leading_node.tag in ("header", "hgroup")
    ):
        leading_node = leading_node.children[0]
    return article.parent.tag == "article" and leading_node.tag in HEADINGS - {"h1"}


def _find_article_containers(page: Page) -> set[Node]:
    """Find elements enclosing the whole article. These may be forms or have misleading names."""
    root, *nodes = page.nodes
    char_counts: Counter[Node] = Counter()
    for node in reversed(nodes):
        char_counts[node.parent] += char_counts[node] + len(node.text)
    main_ancestors, h1_ancestors = (
        _with_ancestors(node for node in nodes if node.tag == tag)
        for tag in ("main", "h1")
    )
    return main_ancestors | {
        node for node in h1_ancestors if 2 * char_counts[node] > char_counts[root]
    }


def _with_ancestors(nodes: Iterable[Node | None]) -> set[Node]:
    """Return the given nodes and all their ancestors."""
    visited = set()
    for node in nodes:
        while node is not None and node not in visited:
            visited.add(node)
            node = node.parent
    return visited


def _parse_element_names(node: Node) -> list[_ElementName]:
    names = (
        _ElementName({*map(str.lower, _NAME_WORD.findall(n))}, n.startswith("#"))
        for n in node.names
    )
    return [name for name in names if name.words.isdisjoint(_QUALIFIERS)]


def _is_boilerplate(
    node: Node, names: list[_ElementName], parent_context: NodeContext
) -> bool:
    if node.tag == "footer" and node.parent.tag in _ATTRIBUTED_TAGS:
        return False
    is_comment = node.tag == parent_context.region == "article" and not is_entry(node)
    return (
        is_comment
        or node.tag in _BOILERPLATE_TAGS
        or any(map(_ElementName.marks_furniture, names))
    )
