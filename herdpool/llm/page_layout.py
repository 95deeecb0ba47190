"""Parse a web page, even with malformed HTML, into a tree of layout nodes and text blocks.

Containers such as ``div``, ``ul`` and ``td`` become nodes. Plain paragraphs and headings are treated as content of
their container, since a tree that included them would be too fine-grained to compare across pages.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Node roles inferred from the markup. FURNITURE marks boilerplate.
PLAIN = "plain"
FURNITURE = "furniture"
MAIN = "main"
ARTICLE = "article"
TABLE = "table"

_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header hgroup main menu nav ol search "
    "section table td ul".split()
)
_PROSE_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary th tr".split()
)
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search for them.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}

_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
# Keywords in a class, id or role attribute that indicate non-article content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot "
    "footer gdpr login masthead menu menubar modal nav navbar navigation newsletter notice notices pager pagination "
    "popup promo recommended related replies reply respond share sharing side sidebar signup social sponsor "
    "sponsored subscribe tags toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    | (script|style|title|textarea|noscript|iframe|noframes)(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))
    | (/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})(?:>|\Z)
    | [!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?+"""
)
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{1000,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Modifier classes such as "has-sidebar" and "tag-social" do not describe the element's own role.
_MODIFIER_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass
class Node:
    """A layout node. ``key`` identifies its tree position across a site's pages; ``layout`` lists its contents."""

    name: str
    parent: int
    role: str
    in_article: bool = False
    has_title: bool = False
    key: int = 0
    layout: list[str] = field(default_factory=list)

    @property
    def style(self) -> int:
        return _hash(" ".join(self.layout))


class Block(NamedTuple):
    """A paragraph in the node at index ``node``. ``repeated`` marks a duplicate of earlier text in that node."""

    node: int
    text: str
    link_chars: int
    repeated: bool


def parse_page(site: str, html: str) -> tuple[list[Node], list[Block]]:
    """Return a page's nodes (parents first) and text blocks, both in document order. Runs in linear time."""
    builder, position = _PageBuilder(site), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.add_text(html[position:])
    builder.end_block()
    _assign_keys(builder.nodes)
    return builder.nodes, builder.blocks


class _Element(NamedTuple):
    tag: str
    node: int
    is_shown: bool
    is_link: bool


class _PageBuilder:
    def __init__(self, site: str):
        self.nodes = [Node(site, -1, PLAIN)]
        self.blocks = []
        self._open = [_Element("", 0, True, False)]
        self._depths: dict[str, list[int]] = {}
        self._seen: set[tuple[int, str]] = set()
        self._texts, self._link_chars = [], 0

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if element.is_shown:
            self._texts.append(_unescape_html(text))
            if element.is_link:
                self._link_chars += len(" ".join(self._texts[-1].split()))

    def end_block(self) -> None:
        if not self._texts:
            return
        text = " ".join("".join(self._texts).split())
        element = self._open[-1]
        if text:
            node = self.nodes[element.node]
            is_title = bool(self._depths.get("h1"))
            node.has_title |= is_title
            node.layout.append(element.tag)
            # Titles often link to their own page, so their links should not count as navigation.
            link_chars = 0 if is_title else min(self._link_chars, len(text))
            self.blocks.append(
                Block(
                    element.node, text, link_chars, (element.node, text) in self._seen
                )
            )
            self._seen.add((element.node, text))
        self._texts, self._link_chars = [], 0

    def start(self, tag: str, attribute_text: str) -> None:
        is_block = tag in _CONTAINER_TAGS or tag in _PROSE_TAGS
        if is_block and self._depths.get("p"):
            self.end("p")
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth, tags), default=0)
                for tags in _IMPLIED_END_TAGS[tag]
            )
            if close_depth > scope_depth:
                self.end(self._open[close_depth].tag)
        if is_block or tag in ("br", "hr"):
            self.end_block()
        if tag in _VOID_TAGS or attribute_text.endswith("/") and not is_block:
            return

        parent = self._open[-1]
        name, keywords, is_hidden, is_link = _describe_element(tag, attribute_text)
        is_shown = (
            parent.is_shown
            and not is_hidden
            and (is_block or keywords.isdisjoint(_BOILERPLATE_WORDS))
        )
        is_node = is_shown and (tag in _CONTAINER_TAGS or is_block and bool(keywords))
        node_idx = (
            self._add_node(parent.node, tag, name, keywords) if is_node else parent.node
        )
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(_Element(tag, node_idx, is_shown, parent.is_link or is_link))

    def end(self, tag: str) -> None:
        is_block = tag in _CONTAINER_TAGS or tag in _PROSE_TAGS
        depth = self._depth(tag)
        if is_block or depth and self._open[depth].node != self._open[-1].node:
            self.end_block()
        while depth and len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _depth(self, tag: str) -> int:
        """Return the stack index of the innermost open element with this tag, or 0 if there is none."""
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def _add_node(
        self, parent_idx: int, tag: str, name: str, keywords: frozenset[str]
    ) -> int:
        parent = self.nodes[parent_idx]
        parent.layout.append(name)
        role = _classify_role(tag, keywords, parent.in_article)
        in_article = (
            parent.in_article
            or role in (MAIN, ARTICLE)
            or not keywords.isdisjoint(_ARTICLE_WORDS)
        )
        self.nodes.append(Node(name, parent_idx, role, in_article))
        return len(self.nodes) - 1


def _assign_keys(nodes: list[Node]) -> None:
    """Key each node by a hash of its parent's key, its name and its position among same-named siblings.

    The sibling count is included because the second of three may serve a different purpose than the second of four.
    """
    sibling_counts = Counter((node.parent, node.name) for node in nodes)
    seen_counts = Counter()
    for node in nodes:
        group = node.parent, node.name
        seen_counts[group] += 1
        node.key = _hash(
            f"{nodes[max(node.parent, 0)].key} {node.name} {seen_counts[group]}/{sibling_counts[group]}"
        )


def _unescape_html(text: str) -> str:
    """Decode HTML character references, replacing overlong numeric ones with U+FFFD.

    Python refuses to parse integers with thousands of digits, and they are not valid code points anyway.
    """
    return (
        unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text)) if "&" in text else text
    )


def _describe_element(
    tag: str, attribute_text: str
) -> tuple[str, frozenset[str], bool, bool]:
    """Return an element's node name, its attribute keywords, whether it is hidden, and whether it is a link."""
    if not attribute_text:
        return tag, frozenset(), tag in _HIDDEN_TAGS, False
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    classes = _MODIFIER_PATTERN.sub("", attrs.get("class", ""))
    # Only use container ids, since heading and anchor ids are generated from their text.
    element_id = attrs.get("id", "") if tag in _CONTAINER_TAGS else ""
    keyword_text = f"{classes} {element_id} {attrs.get('role', '')}"
    keywords = {word.lower() for word in _NAME_PART_PATTERN.findall(keyword_text)} - {
        MAIN
    }
    if attrs.get("role") == "main" or attrs.get("itemprop") == "articleBody":
        keywords.add(MAIN)
    name = ".".join(
        [tag, *_NAME_PART_PATTERN.findall((classes.split() or [element_id])[0])]
    )
    is_hidden = (
        tag in _HIDDEN_TAGS
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )
    return name, frozenset(keywords), is_hidden, tag == "a" and "href" in attrs


def _classify_role(tag: str, keywords: frozenset[str], in_article: bool) -> str:
    if tag == "main":
        return MAIN
    is_page_header = (
        (tag == "header" or "header" in keywords)
        and not in_article
        and keywords.isdisjoint(_ARTICLE_WORDS)
    )
    if (
        is_page_header
        or tag in _BOILERPLATE_TAGS
        or not keywords.isdisjoint(_BOILERPLATE_WORDS)
    ):
        return FURNITURE
    return tag if tag in (ARTICLE, TABLE) else MAIN if MAIN in keywords else PLAIN


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) - (1 << 63)
