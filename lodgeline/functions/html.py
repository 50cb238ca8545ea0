"""Element trees and CSS selection for crawled pages.

This is the per-page helper behind :func:`lodgeline.operators.select.html_select`.
It turns one HTML string into a light element tree with the standard library's
``html.parser`` (no third-party parser is needed on the executors) and evaluates
a small CSS subset against it:

* simple selectors: ``tag``, ``*``, ``.class``, ``#id``, ``[attr]``, ``[attr=value]``
  (value bare or quoted);
* combinators: descendant (space), child ``>``, adjacent sibling ``+`` and general
  sibling ``~``;
* comma groups, where every element is returned once, in document order.

Tree building follows the browser rules that matter for listing and hotel pages:
void elements never take children, a new block element closes an open ``<p>``, a new
``<li>`` closes the previous one, and an end tag closes every element opened after
its start tag. An element's ``text`` is the text before its first child element with
entities decoded (``None`` when empty), which is what the extraction rules read.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)

# Start tags that implicitly close an open <p> (HTML "close a p element" rule).
P_CLOSERS = frozenset(
    """address article aside blockquote center details dialog dir div dl fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p
    pre section summary table ul li dd dt""".split()
)

# Elements that bound the search for an open <p> or <li> to close.
SCOPE_BOUNDARY = frozenset(
    "html body table td th caption button object applet marquee template".split()
)
LIST_BOUNDARY = SCOPE_BOUNDARY | {"ul", "ol"}


class Element:
    """One element: tag, attributes (first occurrence wins), children and text parts."""

    __slots__ = ("tag", "attrs", "children", "parent", "parts", "index", "_classes")

    def __init__(self, tag: str, attrs: dict[str, str | None], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element] = []
        self.parent = parent
        # parts interleaves text strings and child elements in document order.
        self.parts: list[str | Element] = []
        self.index = 0
        self._classes: frozenset[str] | None = None

    @property
    def text(self) -> str | None:
        """Text before the first child element; None when there is none."""
        buf = []
        for part in self.parts:
            if isinstance(part, Element):
                break
            buf.append(part)
        s = "".join(buf)
        return s if s else None

    def all_text(self) -> str:
        """All text inside the element, tags removed; text after its end tag excluded."""
        out: list[str] = []
        stack: list[str | Element] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.parts))
        return "".join(out)

    def classes(self) -> frozenset[str]:
        """The element's class names, split once."""
        if self._classes is None:
            value = self.attrs.get("class")
            self._classes = frozenset(value.split()) if value else frozenset()
        return self._classes


# Tags in their most common form: lower case, and attribute values in double quotes without references.
_PLAIN_START = re.compile(r'<([a-z][a-z0-9]*)((?: [a-z][a-z0-9_-]*="[^"&]*")*)>')
_PLAIN_ATTRIBUTE = re.compile(r' ([a-z][a-z0-9_-]*)="([^"]*)"')
_PLAIN_END = re.compile(r"</([a-z][a-z0-9]*)>")
# Elements whose content isn't markup; the parser itself must see them start and end.
RAW_TEXT = frozenset("script style textarea title iframe noembed noframes noscript xmp plaintext".split())


class _TreeBuilder(HTMLParser):
    """Builds the tree; plain tags, which are most of a page, are read by one pattern instead of several."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack: list[Element] = [self.root]

    def updatepos(self, i, j):
        """Nobody asks for line numbers, so none are counted."""
        return j

    def parse_starttag(self, i):
        plain = _PLAIN_START.match(self.rawdata, i)
        if plain is None or plain[1] in RAW_TEXT:
            return super().parse_starttag(i)
        self.handle_starttag(plain[1], _PLAIN_ATTRIBUTE.findall(plain[2]) if plain[2] else ())
        return plain.end()

    def parse_endtag(self, i):
        plain = _PLAIN_END.match(self.rawdata, i)
        if plain is None or plain[1] in RAW_TEXT or self.cdata_elem is not None:
            return super().parse_endtag(i)
        self.handle_endtag(plain[1])
        return plain.end()

    def _close_nearest(self, tag: str, boundary: frozenset[str]) -> None:
        for pos in range(len(self.stack) - 1, 0, -1):
            name = self.stack[pos].tag
            if name == tag:
                del self.stack[pos:]
                return
            if name in boundary:
                return

    def _open(self, tag: str, attrs: list[tuple[str, str | None]], void: bool) -> None:
        if tag in P_CLOSERS:
            self._close_nearest("p", SCOPE_BOUNDARY)
        if tag == "li":
            self._close_nearest("li", LIST_BOUNDARY)
        elif tag in ("dd", "dt"):
            self._close_nearest("dd", LIST_BOUNDARY | {"dl"})
            self._close_nearest("dt", LIST_BOUNDARY | {"dl"})
        amap: dict[str, str | None] = {}
        for key, value in attrs:
            if key not in amap:
                amap[key] = value
        parent = self.stack[-1]
        node = Element(tag, amap, parent)
        node.index = len(parent.children)
        parent.children.append(node)
        parent.parts.append(node)
        if not void:
            self.stack.append(node)

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, tag in VOID_TAGS)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, True)

    def handle_endtag(self, tag):
        for pos in range(len(self.stack) - 1, 0, -1):
            if self.stack[pos].tag == tag:
                del self.stack[pos:]
                return

    def handle_data(self, data):
        self.stack[-1].parts.append(data)


def parse_html(doc: str) -> Element:
    """Parse a page into an element tree and return its document root."""
    builder = _TreeBuilder()
    builder.feed(doc)
    builder.close()
    return builder.root


def iter_elements(root: Element):
    """All elements below ``root`` in document (pre-)order."""
    stack = list(reversed(root.children))
    while stack:
        node = stack.pop()
        yield node
        stack.extend(reversed(node.children))


# ---------------------------------------------------------------- selectors

_COMPOUND = re.compile(
    r"""(?P<tag>\*|[A-Za-z][\w-]*)?
        (?P<rest>(?:\.[\w-]+|\#[\w-]+|\[\s*[\w-]+\s*(?:=\s*(?:"[^"]*"|'[^']*'|[^\]\s]+)\s*)?\])*)""",
    re.X,
)
_PART = re.compile(
    r"""\.(?P<cls>[\w-]+)|\#(?P<id>[\w-]+)|\[\s*(?P<attr>[\w-]+)\s*(?:=\s*(?:"(?P<dq>[^"]*)"|'(?P<sq>[^']*)'|(?P<bare>[^\]\s]+))\s*)?\]""",
    re.X,
)


class Compound:
    """A tag with class, id and attribute tests, such as ``div#main.score``."""

    __slots__ = ("tag", "classes", "ids", "attrs")

    def __init__(self, text: str) -> None:
        m = _COMPOUND.fullmatch(text)
        if not m or not text:
            raise ValueError(f"unsupported selector part: {text!r}")
        tag = m.group("tag")
        self.tag = None if tag in (None, "*") else tag.lower()
        self.classes: list[str] = []
        self.ids: list[str] = []
        self.attrs: list[tuple[str, str | None]] = []
        for p in _PART.finditer(m.group("rest") or ""):
            if p.group("cls"):
                self.classes.append(p.group("cls"))
            elif p.group("id"):
                self.ids.append(p.group("id"))
            else:
                value = next((v for v in (p.group("dq"), p.group("sq"), p.group("bare")) if v is not None), None)
                self.attrs.append((p.group("attr").lower(), value))

    def matches(self, el: Element) -> bool:
        if self.tag is not None and el.tag != self.tag:
            return False
        if self.classes and not el.classes().issuperset(self.classes):
            return False
        for ident in self.ids:
            if el.attrs.get("id") != ident:
                return False
        for key, value in self.attrs:
            if key not in el.attrs:
                return False
            if value is not None and el.attrs[key] != value:
                return False
        return True


_SPLIT = re.compile(r"""\s*([>+~])\s*|\s+""")


class Selector:
    """A comma group of complex selectors, matched right to left."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.chains: list[list[tuple[str, Compound]]] = []
        for alternative in _split_top(text, ","):
            alternative = alternative.strip()
            if not alternative:
                raise ValueError(f"empty selector in {text!r}")
            self.chains.append(_parse_chain(alternative))

    def matches(self, el: Element) -> bool:
        return any(_match_chain(chain, len(chain) - 1, el) for chain in self.chains)

    def select(self, root: Element) -> list[Element]:
        return [el for el in iter_elements(root) if self.matches(el)]


def select_all(root: Element, selectors: dict[str, Selector]) -> dict[str, list[Element]]:
    """Elements matching each named selector, in document order, from one walk of the tree.

    An element is tested only against alternatives whose rightmost part can match its
    tag (or names no tag), which skips most tests on a large page.
    """
    found: dict[str, list[Element]] = {name: [] for name in selectors}
    by_tag: dict[str | None, list[tuple[list[Element], list[tuple[str, Compound]]]]] = {None: []}
    for name, sel in selectors.items():
        for chain in sel.chains:
            by_tag.setdefault(chain[-1][1].tag, []).append((found[name], chain))
    any_tag = by_tag[None]
    for el in iter_elements(root):
        for tests in (by_tag.get(el.tag, ()), any_tag):
            for matches, chain in tests:
                if _match_chain(chain, len(chain) - 1, el) and not (matches and matches[-1] is el):
                    matches.append(el)
    return found


def _split_top(text: str, sep: str) -> list[str]:
    parts, depth, quote, cur = [], 0, None, []
    for ch in text:
        if quote:
            quote = None if ch == quote else quote
        elif ch in "\"'":
            quote = ch
        elif ch == "[":
            depth += 1
        elif ch == "]":
            depth -= 1
        elif ch == sep and depth == 0:
            parts.append("".join(cur))
            cur = []
            continue
        cur.append(ch)
    parts.append("".join(cur))
    return parts


def _parse_chain(text: str) -> list[tuple[str, Compound]]:
    # Tokens alternate compound, combinator, compound... Brackets never hold spaces
    # that matter here once values are quoted, so split outside brackets only.
    tokens: list[str] = []
    cur, depth, quote = [], 0, None
    i = 0
    while i < len(text):
        ch = text[i]
        if quote:
            quote = None if ch == quote else quote
            cur.append(ch)
        elif ch in "\"'":
            quote = ch
            cur.append(ch)
        elif ch == "[":
            depth += 1
            cur.append(ch)
        elif ch == "]":
            depth -= 1
            cur.append(ch)
        elif depth == 0 and (ch.isspace() or ch in ">+~"):
            m = _SPLIT.match(text, i)
            if cur:
                tokens.append("".join(cur))
                cur = []
            tokens.append((m.group(1) or " "))
            i = m.end()
            continue
        else:
            cur.append(ch)
        i += 1
    if cur:
        tokens.append("".join(cur))
    chain: list[tuple[str, Compound]] = []
    combinator = ""
    for tok in tokens:
        if tok in (" ", ">", "+", "~"):
            combinator = tok
        else:
            chain.append((combinator, Compound(tok)))
            combinator = ""
    return chain


def _prev_sibling(el: Element) -> Element | None:
    parent = el.parent
    if parent is None or el.index == 0:
        return None
    return parent.children[el.index - 1]


def _match_chain(chain, pos: int, el: Element) -> bool:
    combinator, compound = chain[pos]
    if not compound.matches(el):
        return False
    if pos == 0:
        return True
    if combinator == " ":
        anc = el.parent
        while anc is not None and anc.tag != "#document":
            if _match_chain(chain, pos - 1, anc):
                return True
            anc = anc.parent
        return False
    if combinator == ">":
        anc = el.parent
        return anc is not None and anc.tag != "#document" and _match_chain(chain, pos - 1, anc)
    if combinator == "+":
        sib = _prev_sibling(el)
        return sib is not None and _match_chain(chain, pos - 1, sib)
    sib = _prev_sibling(el)
    while sib is not None:
        if _match_chain(chain, pos - 1, sib):
            return True
        sib = _prev_sibling(sib)
    return False
