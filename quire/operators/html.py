"""Field extraction from stored HTML pages, run on executors inside ``mapInPandas``.

No HTML library ships with the runtime, so pages are parsed with the standard library's
tokenizer (which decodes entities as HTML5 specifies) and a small tree builder that applies the
HTML5 rules these listing pages exercise: void elements, implied ends of ``p`` and ``li``,
end tags that close intervening elements but reach no further than the block they stand in, stray
end tags ignored, text-only elements, unknown declarations skipped, and truncated bodies kept as far
as they go. Only the selectors the catalogue and quotation pages need are provided.
"""

from __future__ import annotations

from html import unescape
from html.parser import HTMLParser
from urllib.parse import quote, urljoin, urlsplit, urlunsplit

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Start tags that close an open paragraph.
CLOSES_P = frozenset("""address article aside blockquote center details dialog dir div dl fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table ul dd dt
""".split())
# The HTML standard's special elements: an end tag of an ordinary element does not reach past them.
SPECIAL = frozenset("""address applet area article aside base basefont bgsound blockquote body br button caption
center col colgroup dd details dir div dl dt embed fieldset figcaption figure footer form frame frameset h1 h2 h3
h4 h5 h6 head header hgroup hr html iframe img input keygen li link listing main marquee menu meta nav noembed
noframes noscript object ol p param plaintext pre script search section select source style summary table tbody td
template textarea tfoot th thead title tr track ul wbr xmp""".split())
# Formatting elements: their end tag ends the formatting, while blocks opened inside stay open.
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
# Elements that end the scope in which an open element is looked for.
SCOPE_STOP = frozenset("applet caption html table td th marquee object template".split())
# Elements that hold text only; character references are decoded in the first two.
TEXT_ONLY = frozenset("textarea title iframe noembed noframes xmp".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ASCII_WS = " \t\n\r\x0c"


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def texts(self) -> list[str]:
        """Direct text nodes, in order."""
        return [c for c in self.children if isinstance(c, str)]

    def iter(self):
        """Descendant elements in document order, at any depth."""
        waiting = self.element_children()[::-1]
        while waiting:
            node = waiting.pop()
            yield node
            waiting += node.element_children()[::-1]

    def element_children(self) -> list["Node"]:
        return [c for c in self.children if isinstance(c, Node)]


class LenientParser(HTMLParser):
    """The standard library's parser, but unknown declarations do not stop it."""

    def parse_html_declaration(self, i: int) -> int:
        """Skip a document type or unknown declaration, like ``<![if IE]>``, up to its ``>``."""
        return self.rawdata.find(">", i) + 1 or -1


class _TreeBuilder(LenientParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]

    def _open(self, tags, stop=frozenset()) -> int:
        """Index of the innermost open element of ``tags``, 0 if there is none before one of ``stop``."""
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in tags:
                return i
            if self.stack[i].tag in stop:
                break
        return 0

    def _close(self, index: int) -> None:
        if index:
            del self.stack[index:]

    def _end_formatting(self, tag: str) -> None:
        index = self._open((tag,), SCOPE_STOP)
        if index and any(n.tag in SPECIAL for n in self.stack[index:]):
            del self.stack[index]
        else:
            self._close(index)

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            self._close(self._open(("p",), SCOPE_STOP | {"button"}))
        if tag in HEADINGS and self.stack[-1].tag in HEADINGS:
            self.stack.pop()
        for items in (("li",), ("dd", "dt")):
            if tag in items:
                self._close(self._open(items, SPECIAL - {"address", "div", "p"}))
        if tag == "a":
            self._end_formatting("a")
        parent = self.stack[-1]
        node = Node(tag, {k: (v if v is not None else "") for k, v in reversed(attrs)}, parent)
        parent.children.append(node)
        if tag not in VOID:
            self.stack.append(node)
        if tag in TEXT_ONLY:
            self.set_cdata_mode(tag)

    def handle_startendtag(self, tag, attrs):
        # HTML5 ignores the self-closing flag on non-void elements.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in FORMATTING:
            self._end_formatting(tag)
        else:
            self._close(self._open((tag,), SCOPE_STOP if tag in SPECIAL else SPECIAL))

    def handle_data(self, data):
        node = self.stack[-1]
        if node.tag in ("textarea", "title"):
            data = unescape(data)
        if node.children and isinstance(node.children[-1], str):
            node.children[-1] += data
        else:
            node.children.append(data)


def drop_unfinished_tag(html: str) -> str:
    """Remove a tag, comment or declaration cut off by the end of the page.

    HTML5 drops a tag that end-of-file interrupts; the standard tokenizer would keep it as text.
    """
    while True:
        i = html.rfind("<")
        if i < 0 or ">" in html[i:]:
            return html
        following = html[i + 1:i + 2]
        if following and (following.isalpha() or following in "/!?"):
            html = html[:i]
        else:
            return html


def parse_html(html: str) -> Node:
    """Parse a page into a tree; malformed or truncated input never raises."""
    builder = _TreeBuilder()
    # HTML5 input preprocessing turns CR LF and lone CR into LF.
    text = (html or "").replace("\r\n", "\n").replace("\r", "\n")
    builder.feed(drop_unfinished_tag(text))
    builder.close()
    return builder.root


def _has(node: Node, tag: str, classes: tuple[str, ...] = ()) -> bool:
    if node.tag != tag:
        return False
    own = node.classes
    return all(c in own for c in classes)


def select(node: Node, tag: str, *classes: str) -> list[Node]:
    return [n for n in node.iter() if _has(n, tag, classes)]


def select_first(node: Node, tag: str, *classes: str) -> Node | None:
    for n in node.iter():
        if _has(n, tag, classes):
            return n
    return None


def first_text(node: Node | None) -> str | None:
    if node is None:
        return None
    texts = node.texts()
    return texts[0] if texts else None


def first_descendant(node: Node | None, outer: str, inner: str) -> Node | None:
    """First ``inner`` element inside an ``outer`` element (``outer inner`` selector)."""
    if node is None:
        return None
    for o in select(node, outer):
        hit = select_first(o, inner)
        if hit is not None:
            return hit
    return None


def resolve(base: str, href: str | None) -> str | None:
    """Resolve a link against its page as a browser does.

    Surrounding white space goes, scheme and host become lower case, and characters that a web address
    cannot hold are escaped. A malformed link, like ``http://[x``, gives None.
    """
    if href is None:
        return None
    try:
        joined = urljoin(base, href.strip(ASCII_WS).replace("\t", "").replace("\n", "").replace("\r", ""))
        scheme, place, path, query, fragment = urlsplit(joined)
    except ValueError:
        return None
    if scheme not in ("http", "https"):
        return joined
    if "/." in path and not path.startswith("//"):
        path = urljoin("/", path)  # whole addresses may hold '../' too
    user, at, host = place.rpartition("@")
    return urlunsplit((scheme, user + at + host.lower(), quote(path, "!$%&'()*+,/:;=@[]|~^\\") or "/",
                       quote(query, "!$%&()*+,/:;=?@[]|~^\\{}`"), quote(fragment, "!#$%&'()*+,/:;=?@[]|~^\\{}")))


def breadcrumb_category(doc: Node) -> str | None:
    """Text of the link in the third item of the page's breadcrumb list."""
    for ul in select(doc, "ul", "breadcrumb"):
        for li in select(ul, "li"):
            siblings = li.parent.element_children() if li.parent else []
            if len(siblings) >= 3 and siblings[2] is li:
                a = select_first(li, "a")
                if a is not None:
                    return first_text(a)
    return None


def book_cards(url: str, html) -> list[dict]:
    """Raw fields of every ``article.product_pod`` card, in document order.

    Values are left raw (price text with its currency sign, rating class, availability text);
    Spark expressions finish them.
    """
    doc = html if isinstance(html, Node) else parse_html(html)
    category = breadcrumb_category(doc)
    out = []
    for pos, card in enumerate(select(doc, "article", "product_pod")):
        link = first_descendant(card, "h3", "a")
        price = select_first(card, "p", "price_color")
        rating = select_first(card, "p", "star-rating")
        avail = select_first(card, "p", "instock", "availability")
        avail_texts = avail.texts() if avail is not None else []
        img = None
        for div in select(card, "div", "image_container"):
            img = select_first(div, "img")
            if img is not None:
                break
        src = img.attrs.get("src") if img is not None else None
        out.append({
            "card_pos": pos,
            "titre": link.attrs.get("title") if link is not None else None,
            "price_text": first_text(price) if price is not None else None,
            "rating_class": rating.attrs.get("class") if rating is not None else None,
            "availability_text": avail_texts[-1] if avail_texts else None,
            "categorie": category,
            "image_urls": [resolve(url, src)] if src is not None else [],
        })
    return out


def quote_blocks(html) -> list[dict]:
    """Text, author and ordered tags of every ``div.quote`` block, in document order."""
    doc = html if isinstance(html, Node) else parse_html(html)
    out = []
    for pos, block in enumerate(select(doc, "div", "quote")):
        tags = []
        for a in select(block, "a", "tag"):
            tags.extend(a.texts())
        out.append({
            "block_pos": pos,
            "texte": first_text(select_first(block, "span", "text")),
            "auteur": first_text(select_first(block, "small", "author")),
            "tags": tags,
        })
    return out


def next_link(url: str, html, allowed_domains: tuple[str, ...]) -> str | None:
    """The first ``li.next a`` link, made absolute; NULL when absent or on a host not allowed."""
    doc = html if isinstance(html, Node) else parse_html(html)
    a = None
    for li in select(doc, "li", "next"):
        a = select_first(li, "a")
        if a is not None:
            break
    if a is None or a.attrs.get("href") is None:
        return None
    target = resolve(url, a.attrs["href"])
    try:
        host = (urlsplit(target).hostname or "").lower()
    except ValueError:
        return None
    for d in allowed_domains:
        d = d.lower()
        if host == d or host.endswith("." + d):
            return target
    return None
