"""Per-page HTML extraction helpers, run inside Arrow batches on executors.

A page is tokenised with the standard library's ``html.parser`` (entities
decoded, script and style bodies kept as raw text, comments dropped) into a
small element tree that applies the browser's implied end tags for the
elements catalogue pages use (p, li, tr, td, th, option, dt, dd). Only the
selector forms the catalogue jobs need are provided. Each function takes one
page and returns plain values; Spark does the typing, joining and checks.
"""

from __future__ import annotations

from html.parser import HTMLParser

from foliolake.functions.text import resolve_url_text

# Elements that never have content.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen".split()
)
# Start tags that close an open <p> in HTML's tree construction rules.
CLOSES_P = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul".split()
)
# Elements whose text is not shown as page text.
NON_TEXT = frozenset({"script", "style", "template", "noscript"})
# Elements that stop the search for an open <p> to close ("button scope").
P_SCOPE = frozenset("applet button caption html marquee object table td th template".split())
# Implied end tags: for a start tag, passes of (kinds to close, where the search
# stops). Each pass closes the nearest open element of those kinds together
# with everything opened inside it.
_SECTIONS = {"tbody", "thead", "tfoot"}
IMPLIED_END = {
    "li": [({"li"}, {"ul", "ol", "menu"})],
    "dt": [({"dt", "dd"}, {"dl"})],
    "dd": [({"dt", "dd"}, {"dl"})],
    "tr": [({"tr"}, {"table"} | _SECTIONS)],
    "td": [({"td", "th"}, {"tr", "table"})],
    "th": [({"td", "th"}, {"tr", "table"})],
    "tbody": [({"tr"}, {"table"} | _SECTIONS), (_SECTIONS, {"table"})],
    "thead": [({"tr"}, {"table"} | _SECTIONS), (_SECTIONS, {"table"})],
    "tfoot": [({"tr"}, {"table"} | _SECTIONS), (_SECTIONS, {"table"})],
    "option": [({"option"}, {"select", "datalist"})],
}


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []
        self.parent = parent

    @property
    def classes(self) -> list[str]:
        return self.attrs.get("class", "").split()

    def has_classes(self, *names: str) -> bool:
        tokens = set(self.classes)
        return all(n in tokens for n in names)

    def descendants(self):
        """Descendant elements in document order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def find_all(self, tag: str, *classes: str):
        return [e for e in self.descendants() if e.tag == tag and e.has_classes(*classes)]

    def find(self, tag: str, *classes: str) -> Element | None:
        for e in self.descendants():
            if e.tag == tag and e.has_classes(*classes):
                return e
        return None

    def text_nodes(self):
        stack = self.children[::-1]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                yield node
            elif node.tag not in NON_TEXT:
                stack.extend(reversed(node.children))

    def text(self) -> str:
        """All text, each node stripped of surrounding whitespace, joined with nothing."""
        return "".join(t.strip() for t in self.text_nodes())

    def whole_text(self) -> str:
        """All text joined as is, then stripped at the ends."""
        return "".join(self.text_nodes()).strip()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    def _close(self, tags: set[str], boundary: set[str]) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in tags:
                del self.stack[i:]
                return
            if tag in boundary:
                return

    def _open(self, tag: str, attrs: list[tuple[str, str | None]]) -> Element:
        if tag in CLOSES_P:
            self._close({"p"}, P_SCOPE)
        for kinds, boundary in IMPLIED_END.get(tag, ()):
            self._close(kinds, boundary)
        values: dict[str, str] = {}
        for k, v in attrs:
            values.setdefault(k, v if v is not None else "")
        node = Element(tag, values, self.stack[-1])
        self.stack[-1].children.append(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self._open(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        # Browsers ignore the self-closing flag on non-void elements.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def parse_marked_section(self, i, report=1):
        # Browsers read "<![" as a comment that ends at the next ">".
        end = self.rawdata.find(">", i + 3)
        return end + 1 if end >= 0 else -1

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _first_h3_link(article: Element) -> Element | None:
    for h3 in article.find_all("h3"):
        a = h3.find("a")
        if a is not None:
            return a
    return None


def listing_items(html: str, page_url: str) -> list[dict]:
    """Product items of a listing page; see ``product_items``."""
    return product_items(parse_html(html), page_url)


def product_items(root: Element, page_url: str) -> list[dict]:
    """Product items of a parsed listing page, in document order.

    Each item carries raw strings: title attribute, price text, availability
    text, rating class tokens and resolved detail URL, or ``error`` naming
    the missing element.
    """
    items = []
    for article in root.find_all("article", "product_pod"):
        link = _first_h3_link(article)
        price = article.find("p", "price_color")
        avail = article.find("p", "instock", "availability")
        stars = article.find("p", "star-rating")
        error = None
        if link is None:
            error = "no h3 a link"
        elif "title" not in link.attrs:
            error = "link has no title attribute"
        elif price is None:
            error = "no p.price_color"
        elif avail is None:
            error = "no p.instock.availability"
        elif stars is None:
            error = "no p.star-rating"
        href = link.attrs.get("href") if link is not None else None
        items.append(
            {
                "title": link.attrs["title"].strip() if link is not None and "title" in link.attrs else None,
                "price_text": price.whole_text() if price is not None else None,
                "availability": avail.whole_text() if avail is not None else None,
                "rating_classes": stars.classes if stars is not None else None,
                "detail_url": resolve_url_text(page_url, href.strip()) if href is not None else page_url,
                "error": error,
            }
        )
    return items


def product_table(root: Element) -> tuple[list[tuple[str, str]], str | None]:
    """(attribute, value) pairs of every table.table.table-striped, last repeat winning.

    A row lacking a th or a td fails the whole table: no pairs and a reason.
    """
    values: dict[str, str] = {}
    for table in root.find_all("table", "table", "table-striped"):
        for tr in table.find_all("tr"):
            th, td = tr.find("th"), tr.find("td")
            if th is None or td is None:
                return [], "table row without th or td"
            values[th.text()] = td.text()
    return list(values.items()), None


def product_description(root: Element) -> str:
    """Text of the first later sibling p of the first #product_description, else ''."""
    anchor = next((e for e in root.descendants() if e.attrs.get("id") == "product_description"), None)
    if anchor is None or anchor.parent is None:
        return ""
    siblings = anchor.parent.children
    for node in siblings[siblings.index(anchor) + 1 :]:
        if isinstance(node, Element) and node.tag == "p":
            return node.text()
    return ""


def _in_breadcrumb(link: Element) -> bool:
    in_item, node = False, link.parent
    while node is not None:
        if in_item and node.tag == "ul" and node.has_classes("breadcrumb"):
            return True
        in_item = in_item or node.tag == "li"
        node = node.parent
    return False


def breadcrumb_category(root: Element) -> str:
    """Text of the last 'ul.breadcrumb li a' link, else 'Unknown'."""
    links = [a for a in root.find_all("a") if _in_breadcrumb(a)]
    return links[-1].text() if links else "Unknown"


def detail_fields(html: str) -> dict:
    """Product fields of a detail page; see ``product_fields``."""
    return product_fields(parse_html(html))


def product_fields(root: Element) -> dict:
    """Attributes, table error, description and category of one parsed detail page."""
    pairs, error = product_table(root)
    return {
        "attributes": pairs,
        "table_error": error,
        "description": product_description(root),
        "category": breadcrumb_category(root),
    }


def incomplete_rows(html: str) -> int:
    """Rows of the product tables that lack a th or a td, each counted once."""
    tables = parse_html(html).find_all("table", "table", "table-striped")
    rows = {id(tr): tr for table in tables for tr in table.find_all("tr")}
    return sum(tr.find("th") is None or tr.find("td") is None for tr in rows.values())


def page_links(html: str, page_url: str) -> list[tuple[str, str]]:
    """(href, resolved url) of every a element with an href, in document order."""
    out = []
    for a in parse_html(html).find_all("a"):
        if "href" in a.attrs:
            href = a.attrs["href"].strip()
            out.append((href, resolve_url_text(page_url, href)))
    return out
