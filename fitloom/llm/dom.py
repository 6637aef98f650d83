"""Parse a web page into a tree of block elements in linear time, tolerating malformed HTML.

Inline elements are flattened into the surrounding text. Elements identified as boilerplate by
their tag, role or class name are pruned.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

# HTML tags grouped by how they are handled; all others are inline.
PARAGRAPH_TAGS = frozenset(
    "caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary".split()
)
FLOW_TAGS = PARAGRAPH_TAGS | frozenset(
    "article blockquote dl figure ol section tr ul".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
BLOCK_TAGS = FLOW_TAGS | BOILERPLATE_TAGS
BLOCK_TAGS |= frozenset(
    "address center details div fieldset header hgroup main table tbody td tfoot th thead".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
DOCUMENT_TAGS = frozenset(("body", "head", "html"))
# Boilerplate that may appear inside a paragraph without closing it.
EMBEDDED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Maps each start tag to the open elements it implicitly closes.
IMPLICIT_CLOSE_RULES = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Words in a class, id or role that indicate boilerplate; masthead words apply only outside articles.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies dialog disqus footer menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies share
    sharing sidebar social sponsor sponsored subscribe toolbar""".split()
)
MASTHEAD_WORDS = frozenset(("header", "masthead"))
# As in browsers, elements nested any deeper are attached at this depth. No text is lost.
MAX_DEPTH = 100

_TOKEN = re.compile(
    r"""(?P<text>[^<]+|<(?![A-Za-z!?/]))
    |<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*)
        (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    |<[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# No code point is this large, and Python refuses to parse integers with thousands of digits.
_OVERLONG_NUMERIC_ENTITY = re.compile(r"&#[0-9]{100,}")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Block:
    """A run of text uninterrupted by block elements."""

    parts: list[str] = field(default_factory=list)
    link_chars: int = 0

    def text(self) -> str:
        """Return the trimmed text with whitespace collapsed to single spaces."""
        return " ".join("".join(self.parts).split())


@dataclass(eq=False)
class Element:
    """A block element with its child elements and text blocks in document order.

    The `label` is the tag plus the first class or id, without digits, which vary between pages.
    """

    tag: str
    label: str
    is_article: bool = False
    in_article: bool = False
    is_furniture: bool = False
    content: list["Element | Block"] = field(default_factory=list)

    @property
    def children(self) -> list["Element"]:
        """The direct child elements."""
        return [node for node in self.content if isinstance(node, Element)]


def _create_element(tag: str, raw_attrs: str, in_article: bool) -> Element:
    attributes = {
        name.lower(): "".join(values) for name, *values in _ATTRIBUTE.findall(raw_attrs)
    }
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    words = {word.lower() for name in names for word in _NAME_WORD.findall(name)}
    is_article = (
        tag in ("article", "main")
        or attributes.get("role") in ("article", "main")
        or attributes.get("itemprop") == "articleBody"
    )
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or not words.isdisjoint(BOILERPLATE_WORDS)
        or (not in_article and not MASTHEAD_WORDS.isdisjoint([tag, *words]))
        or "hidden" in attributes
        or _HIDING_STYLE.search(attributes.get("style", "")) is not None
    )
    label = ".".join([tag, *_NAME_WORD.findall(names[0] if names else "")])
    return Element(tag, label, is_article, in_article or is_article, is_boilerplate)


class _TreeBuilder:
    """Builds the tree token by token, implicitly closing unclosed elements."""

    def __init__(self) -> None:
        self.root = Element("body", "body")
        self._open = [self.root]
        self._open_tags = Counter()
        self._in_link = False

    def _content(self) -> list:
        return self._open[min(len(self._open), MAX_DEPTH) - 1].content

    def _pop(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        if len(self._open) >= MAX_DEPTH:
            self.text(" ")
        return tag

    def text(self, raw_text: str) -> None:
        content = self._content()
        if not content or not isinstance(content[-1], Block):
            if raw_text.isspace():
                return
            content.append(Block())
        content[-1].parts.append(
            html.unescape(_OVERLONG_NUMERIC_ENTITY.sub("&#0", raw_text))
        )
        if self._in_link and not self._open_tags["h1"]:
            content[-1].link_chars += len(raw_text.strip())

    def _start_inline(self, tag: str, attributes: str) -> None:
        """Open inline boilerplate without attaching it, keeping the surrounding text contiguous."""
        self._in_link |= tag == "a"
        in_code = self._open_tags["pre"] and tag not in EMBEDDED_TAGS
        if tag in DOCUMENT_TAGS or in_code or attributes.endswith("/"):
            return
        if tag in EMBEDDED_TAGS or attributes or self._open_tags[tag]:
            element = _create_element(tag, attributes, in_article=True)
            if element.is_furniture or self._open_tags[tag]:
                self._open.append(element)
                self._open_tags[tag] += 1

    def start(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self.text(" ")
        elif tag in EMBEDDED_TAGS or tag not in BLOCK_TAGS:
            self._start_inline(tag, attributes)
        else:
            while self._open[-1].tag in ("p", *IMPLICIT_CLOSE_RULES.get(tag, ())):
                self.end(self._open[-1].tag)
            element = _create_element(tag, attributes, self._open[-1].in_article)
            self._content().append(element)
            self._open.append(element)
            self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a" or tag in PARAGRAPH_TAGS:
            self._in_link = False
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self.text(" ")


def _tokenize(page: str) -> Iterator[tuple[str | None, ...]]:
    return (
        token.group("text", "end", "tag", "attributes")
        for token in _TOKEN.finditer(page)
    )


def _prune_boilerplate(element: Element, page_chars: int) -> tuple[int, set[str]]:
    """Prune boilerplate in place and return the subtree's original text length and landmark tags.

    Page wrappers, which contain `main` or both the headline and most of the text, are kept.
    """
    total_chars = 0
    landmarks = {element.tag} & {"h1", "main"}
    retained_nodes = []
    for node in element.content:
        if isinstance(node, Block):
            node_chars = sum(map(len, node.parts))
        else:
            node_chars, node_landmarks = _prune_boilerplate(node, page_chars)
            landmarks |= node_landmarks
            wraps_page = "main" in node_landmarks or (
                "h1" in node_landmarks and 2 * node_chars > page_chars
            )
            node.is_furniture &= not wraps_page or node.tag in ("header", "nav")
        total_chars += node_chars
        if node_chars and (isinstance(node, Block) or not node.is_furniture):
            retained_nodes.append(node)
    element.content = retained_nodes
    return total_chars, landmarks


def parse_page(page: str) -> Element:
    """Parse a page into a tree of block elements, dropping boilerplate and empty elements."""
    builder, page_chars = _TreeBuilder(), 0
    for text, closing_slash, tag, attributes in _tokenize(page):
        if text:
            builder.text(text)
            page_chars += 0 if text.isspace() else len(text)
        elif closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    _prune_boilerplate(builder.root, page_chars)
    return builder.root
