"""Article extraction from HTML pages using the site's inferred wrapper.

The article is located in the element whose wrapper slots contribute the most distinct text across
pages. Template text is identical on every page, so it scores zero regardless of length. Link-heavy
slots and repeated records with bylines rank last.

Text inside the article is retained even if it appears on every page. Only the edges are trimmed, to
remove reader comments and, when no ``<article>`` tag marks the boundary, surrounding boilerplate.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence

from factorloom.llm.html_tokens import HEADINGS, PROSE_TAGS, TEXT, Node, Page
from factorloom.llm.markup import is_entry, find_content_blocks
from factorloom.llm.wrappers import Term, infer_wrapper

_MENU_LINK_DENSITY = 0.6

# Lines up to this length may be a comment byline (author and date), except questions and numbering.
_MAX_BYLINE_CHARS = 50
_ITEM_LABEL_PATTERN = re.compile(
    r"(?i).*\?|(?:part |step |tip )?[0-9]{1,2}(?:[.:)](?: .*)?)?"
)

# Record types: a comment is a container with a byline; an item is a list item with a byline or a
# container with a linked heading.
_COMMENT, _ITEM = "comment", "item"


class Site:
    """A set of pages from one host, with nodes classified using their inferred wrapper."""

    def __init__(self, pages: Sequence[Page]):
        terms = list(infer_wrapper(pages).terms())
        self._n_pages = len(pages)
        self._term_of = {member: term for term in terms for member in term.members}
        self._repeated = {
            child for term in terms for child in _get_repeated_terms(term)
        }
        self._siblings = Counter((node.parent, node.label) for node in self._term_of)
        self._menus = {term for term in terms if term.label == TEXT and _is_menu(term)}
        self._template = self._find_template(pages)
        self._signed = {
            n: kind for page in pages for n, kind in _find_byline_elements(page).items()
        }
        self._records, self._threads = self._find_records(terms)

        self._blocks = {page.nodes[0]: find_content_blocks(page) for page in pages}
        self._setting = {
            b: ctx for blocks in self._blocks.values() for b, ctx in blocks.items()
        }
        self._own_prose: Counter[Node] = Counter()
        texts_by_term: dict[Term, set[str]] = defaultdict(set)
        for block, ctx in self._setting.items():
            if (slot := self._term_of[block]) not in self._menus:
                self._own_prose[ctx.box] += len(block.text)
                if slot not in self._template:
                    texts_by_term[self._term_of[ctx.box]].add(block.text)
        self._new_prose = {
            term: sum(map(len, texts)) / len(term.members)
            for term, texts in texts_by_term.items()
        }

    def main_text(self, page: Page) -> str:
        """Extract the headline and body of one of this site's pages, joined by blank lines."""
        blocks = list(self._blocks[page.nodes[0]])
        if not blocks:
            return ""
        article_blocks = [
            block for block in blocks if self._setting[block].region == "article"
        ]
        has_h1 = any(block.parent.tag == "h1" for block in article_blocks)
        best_block = max(article_blocks if has_h1 else blocks, key=self._claim)
        region, container, _ = self._setting[best_block]
        if region:
            blocks = [
                b for b in blocks if self._setting[b].region or page.is_titled_by(b)
            ]
        elif self._term_of[best_block] in self._menus:
            return ""
        headline = _find_headline(blocks[: blocks.index(best_block) + 1], page.title)
        article = self._article_around(container, headline)
        article_nodes = set(article.descendants())
        content = [
            block for block in blocks if block in article_nodes or block is headline
        ]

        if article.tag == "article":
            boilerplate = {
                block for block in content if self._record_around(block) == _COMMENT
            }
            boilerplate -= self._labelled_in(article) | self._labelled_in(container)
        else:
            content = self._without_fittings(content, container)
            boilerplate = {
                block for block in content if self._is_surrounding(block, best_block)
            } - {headline}
            start = next(
                idx for idx, block in enumerate(content) if block not in boilerplate
            )
            content = content[start:]
        return "\n\n".join(
            block.text for block in self._trimmed(content, boilerplate, best_block)
        )

    def _claim(self, block: Node) -> tuple:
        """Score a block as article content, first by its slot and then by its page context."""
        slot, (region, container, is_suspect) = (
            self._term_of[block],
            self._setting[block],
        )
        content_flags = slot not in self._menus, not self._record_around(block)
        text_lengths = (
            self._new_prose.get(self._term_of[container], 0),
            self._own_prose[container],
        )
        return *content_flags, bool(region), not is_suspect, *text_lengths

    def _find_template(self, pages: Sequence[Page]) -> set[Term]:
        """Find text terms that are constant across pages, deduplicating pages by headings."""
        page_ids_by_term: dict[Term, set[int]] = defaultdict(set)
        page_id_by_headings: dict[tuple, int] = {}
        for page in pages:
            blocks = [node for node in page.nodes if node.text]
            headings = page.title, *(
                block.text for block in blocks if block.parent.tag in HEADINGS
            )
            page_id = page_id_by_headings.setdefault(headings, len(page_id_by_headings))
            for block in blocks:
                page_ids_by_term[self._term_of[block]].add(page_id)
        return {
            term
            for term, ids in page_ids_by_term.items()
            if len(ids) > 1 and term.constant
        }

    def _find_records(self, terms: list[Term]) -> tuple[dict, set]:
        """Return each term's enclosing repeated-record type and the set of comment-thread terms."""
        record_types: dict[Term, str | None] = {terms[0]: None}
        threads = set()
        for term in terms[1:]:
            parent = self._term_of[term.members[0].parent]
            ((kind, _),) = Counter(map(self._signed.get, term.members)).most_common(1)
            is_record = (
                kind
                and not record_types[parent]
                and any(map(self._repeats, term.members))
            )
            record_types[term] = kind if is_record else record_types[parent]
            if is_record and kind == _COMMENT:
                threads.add(parent)
        return record_types, threads

    def _record_around(self, block: Node) -> str | None:
        return self._records[self._term_of[block]]

    def _labelled_in(self, element: Node) -> set[Node]:
        """Return the nodes inside direct children that have a byline but no nested byline elements.

        Comments sit in a separate thread, so these are labelled passages such as interview turns.
        """
        subtrees = (
            child.descendants() for child in element.children if child in self._signed
        )
        passages = (
            nodes for _, *nodes in subtrees if self._signed.keys().isdisjoint(nodes)
        )
        return set().union(*passages)

    def _repeats(self, node: Node) -> bool:
        return (
            self._term_of[node] in self._repeated
            or self._siblings[node.parent, node.label] > 1
        )

    def _article_around(self, container: Node, headline: Node | None) -> Node:
        """Find the enclosing ``<article>``, headline container or parent of repeated sections."""
        *ancestors, root = container.lineage()
        candidates = (
            [node for node in ancestors if node.tag == "article" and not is_entry(node)]
            or [
                node
                for node in ancestors
                if headline and node is self._setting[headline].box
            ]
            or [
                node
                for node in ancestors
                if node.tag == "td" or not self._repeats(node)
            ]
        )
        return candidates[0] if candidates else root

    def _without_fittings(self, blocks: list[Node], main_container: Node) -> list[Node]:
        """Drop single-child divs, such as ads, that appear beside the paragraphs on most pages."""

        def is_boilerplate(container: Node) -> bool:
            is_bare_div = (
                container.tag == "div"
                and container is not main_container
                and len(container.children) == 1
            )
            return (
                is_bare_div
                and 2 * len(self._term_of[container].members) > self._n_pages
            )

        prose_chars = sum(
            len(block.text) for block in blocks if block.parent.tag in PROSE_TAGS
        )
        if 2 * prose_chars <= sum(len(block.text) for block in blocks):
            return blocks
        return [block for block in blocks if not is_boilerplate(block.parent)]

    def _is_surrounding(self, block: Node, best_block: Node) -> bool:
        """Check if a block at the edge of an article is likely to be site boilerplate."""
        slot = self._term_of[block]
        container = self._setting[block].box
        if slot in self._menus and block.parent.tag != "p":
            return block is not best_block
        is_template = slot in self._template and container.tag not in ("td", "th")
        is_outside_main = (
            self._term_of[container] is not self._term_of[self._setting[best_block].box]
        )
        return is_outside_main and bool(is_template or self._record_around(block))

    def _trimmed(
        self, blocks: list[Node], boilerplate: set[Node], best_block: Node
    ) -> list[Node]:
        """Trim trailing boilerplate blocks and the heading that introduces them."""
        main_container = self._setting[best_block].box
        end = len(blocks)
        if self._record_around(best_block):
            return blocks
        while blocks[end - 1] is not best_block:
            last = blocks[end - 1]
            container = self._setting[last].box
            in_thread = (
                container is not main_container
                and self._term_of[container] in self._threads
            )
            is_boilerplate_heading = last.parent.tag in HEADINGS and (
                end < len(blocks) or in_thread
            )
            if last not in boilerplate and not is_boilerplate_heading:
                break
            end -= 1
        return blocks[:end]


def _find_headline(blocks: list[Node], title: str) -> Node | None:
    """Return the last heading contained in the page title, falling back to the last ``<h1>``."""
    headings = [block for block in reversed(blocks) if block.parent.tag in HEADINGS]
    title_matches = [heading for heading in headings if heading.text in title]
    candidates = title_matches or [
        heading for heading in headings if heading.parent.tag == "h1"
    ]
    return candidates[0] if candidates else None


def _get_repeated_terms(term: Term) -> list[Term]:
    return [child for group in term.content if group.repeated for child in group.terms]


def _is_menu(slot: Term) -> bool:
    link_chars = sum(member.link_chars for member in slot.members)
    return link_chars > _MENU_LINK_DENSITY * sum(
        len(member.text) for member in slot.members
    )


def _find_byline_elements(page: Page) -> dict[Node, str]:
    """Find and classify elements with a short byline or linked heading followed by more text."""
    record_types = {}
    first_text = {}
    last_text = {}
    h1_ancestors = set()
    for node in reversed(page.nodes[1:]):
        if node.text:
            first_text[node] = last_text[node] = node
        if node not in first_text:
            continue
        first_line = first_text[node]
        last_line = last_text[node]
        first_text[node.parent] = first_line
        last_text.setdefault(node.parent, last_line)
        if node.tag == "h1" or node in h1_ancestors:
            h1_ancestors.add(node.parent)
        elif node.tag in ("article", "div", "li") and first_line is not last_line:
            if last_line.parent.tag in ("div", "p") and (
                kind := _classify_leading_line(first_line)
            ):
                record_types[node] = _ITEM if node.tag == "li" else kind
    return record_types


def _classify_leading_line(line: Node) -> str | None:
    if line.parent.tag in HEADINGS:
        return _ITEM if line.link_chars > _MENU_LINK_DENSITY * len(line.text) else None
    if (
        len(line.text) > _MAX_BYLINE_CHARS
        or _ITEM_LABEL_PATTERN.fullmatch(line.text)
        or line.parent.tag == "p"
    ):
        return None
    return _ITEM if line.parent.tag in PROSE_TAGS else _COMMENT
