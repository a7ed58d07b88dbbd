"""Parse an HTML page into a tree of block-level elements and their text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import xxhash

# Element roles inferred from markup. LANDMARK is the main content and FURNITURE is boilerplate.
# A PANEL is also boilerplate, unless it wraps the article, as ``class="sidebar-left"`` may.
NEUTRAL, PROSE, TITLE, LANDMARK, FURNITURE, PANEL = range(6)

PAGE_TREE_SCHEMA = (
    "struct<nodes: array<struct<path: long, parent: int, role: int, style: long>>,"
    " blocks: array<struct<node: int, text: string, link_chars: int>>>"
)

# HTML tags grouped by layout and purpose.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
_PROSE_TAGS = set(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre table tbody"
    " td tfoot th thead tr ul".split()
)
_LANDMARK_TAGS = {"article", "main"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_CONTAINER_TAGS = {
    "address",
    "center",
    "details",
    "div",
    "fieldset",
    "section",
    "summary",
}
_BLOCK_TAGS = _PROSE_TAGS | _LANDMARK_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tokens in class, id and role attributes that commonly identify article content or boilerplate.
_ARTICLE_NAMES = {"article", "entry", "post", "story"}
_ADVERT_NAMES = set(
    "ad ads adsbygoogle advert advertisement promo sponsor sponsored".split()
)
_PANEL_NAMES = set(
    "ads banner footer menu nav navbar share sidebar social widget".split()
)
_BOILERPLATE_NAMES = (_ADVERT_NAMES | _PANEL_NAMES).union(
    "breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies"
    " masthead modal navigation newsletter notice pagination popup related replies"
    " subscribe".split()
)
_STATE_CLASS = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with)[-_]\S*")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python rejects integers with thousands of digits, and eight already exceed the largest code point.
_OVERLONG_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(text.encode(), seed) >> 1


def _extract_name_tokens(attributes: dict) -> set[str]:
    label = " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
    return {name.lower() for name in _NAME.findall(_STATE_CLASS.sub("", label))}


def _classify_role(
    tag: str, name_tokens: set[str], aria_role: str | None, in_article: bool
) -> int:
    is_article_header = tag == "header" and (in_article or name_tokens & _ARTICLE_NAMES)
    boilerplate_tokens = name_tokens & _BOILERPLATE_NAMES
    if boilerplate_tokens - _PANEL_NAMES or (
        tag in _BOILERPLATE_TAGS and tag != "form" and not is_article_header
    ):
        return FURNITURE
    if "main" in (tag, aria_role):
        return LANDMARK
    if boilerplate_tokens or tag == "form":
        return PANEL
    if "article" in (tag, aria_role):
        return LANDMARK
    if tag == "h1":
        return TITLE
    return PROSE if tag in _PROSE_TAGS and not name_tokens else NEUTRAL


@dataclass
class _OpenElement:
    """An element that has not been closed yet, with the index of the node that owns its text."""

    tag: str
    node: int
    in_article: bool = False
    unseen: bool = False
    children: Counter = field(default_factory=Counter)


class _PageParser(HTMLParser):
    """Builds nodes and text blocks, tolerating missing and unmatched end tags as browsers do."""

    def __init__(self, host: str):
        super().__init__()
        self.nodes = [{"path": _hash(host), "parent": 0, "role": NEUTRAL, "style": 0}]
        self.blocks = []
        self._node_at = {}
        self._open = [_OpenElement("", 0)]
        self._open_tags = Counter()
        self._text = []
        self._link_chars = 0
        self._in_link = False

    def end_block(self) -> None:
        """Flush the buffered text as a block, unless it is blank."""
        if text := " ".join("".join(self._text).split()):
            self.blocks.append(
                (self._open[-1].node, text, min(self._link_chars, len(text)))
            )
        self._text, self._link_chars = [], 0

    def _close(self) -> str:
        self._open_tags[self._open[-1].tag] -= 1
        return self._open.pop().tag

    def _open_block(self, tag: str, attributes: dict) -> _OpenElement:
        """Open a block element, reusing the node of a sibling with the same tag and name tokens.

        Unnamed containers and table cells are distinguished by position.
        """
        enclosing = self._open[-1]
        name_tokens = _extract_name_tokens(attributes)
        key = " ".join([tag, *sorted(name_tokens)])
        if not name_tokens and (tag in _CONTAINER_TAGS or tag == "td"):
            enclosing.children[tag] += 1
            key += str(enclosing.children[tag])
        parent = self.nodes[enclosing.node]
        parent["style"], path = _hash(key, parent["style"]), _hash(key, parent["path"])
        if path not in self._node_at:
            role = _classify_role(
                tag, name_tokens, attributes.get("role"), enclosing.in_article
            )
            self._node_at[path] = len(self.nodes)
            self.nodes.append(
                {"path": path, "parent": enclosing.node, "role": role, "style": 0}
            )
        node = self._node_at[path]
        is_article = self.nodes[node]["role"] == LANDMARK or tag == "article"
        return _OpenElement(
            tag,
            node,
            enclosing.in_article or is_article or bool(name_tokens & _ARTICLE_NAMES),
        )

    def handle_starttag(self, tag: str, attrs: list) -> None:
        attributes = dict(attrs)
        is_hidden = "hidden" in attributes or _HIDING_STYLE.search(
            attributes.get("style") or ""
        )
        if tag in ("br", "hr"):
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in ("html", "body"):
            return
        if tag in _BLOCK_TAGS:
            if not self._open[-1].unseen:
                self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
                self._close()
        enclosing = self._open[-1]
        is_inline_ad = (
            attributes
            and tag not in _BLOCK_TAGS
            and _extract_name_tokens(attributes) & _ADVERT_NAMES
        )
        if tag in _IGNORED_TAGS or is_hidden or enclosing.unseen or is_inline_ad:
            element = _OpenElement(tag, enclosing.node, unseen=True)
        elif tag in _BLOCK_TAGS:
            element = self._open_block(tag, attributes)
        else:
            self._in_link |= tag == "a" and "href" in attributes
            return
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a" or (tag in _BLOCK_TAGS and self._open_tags[tag]):
            self._in_link = False
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if not self._open[-1].unseen:
                self.end_block()
            closed_tag = self._close()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._text.append(data)
            self._link_chars += self._in_link * len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class fails on unknown ones."""
        return self.parse_bogus_comment(i, report)


def read_page(html: str, host: str) -> dict:
    """Parse HTML into a dict matching `PAGE_TREE_SCHEMA`.

    Parents precede their children, and blocks are in document order. A node's ``path`` hash is the
    same on all pages of the host with an element at that tree position. Its ``style`` hash also
    matches when that element has the same sequence of children.
    """
    parser = _PageParser(host)
    parser.feed(_OVERLONG_CHAR_REF.sub(r"&#\1", html))
    if not parser.rawdata.startswith("<"):
        # Flush the buffer only if it holds text, not a truncated page's incomplete tag or comment.
        parser.close()
    parser.end_block()
    return {"nodes": parser.nodes, "blocks": parser.blocks}
