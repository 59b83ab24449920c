"""HTML extraction rules on small pages made up for the tests."""

from __future__ import annotations

import pyarrow as pa

from foliolake.functions import html as H
from foliolake.operators import html_extract

LISTING = """
<body><script>document.write("<article class=product_pod>")</script><section>
<article class="wide product_pod"><div><p class="Two star-rating"><i></i></p></div>
  <h3><a title="Tides &lt;and&gt; Kites" href="tides-and-kites_88/index.html">Tides...</a></h3>
  <div><p class="price_color">&pound;7.35</p><p class="instock availability"><i></i> Only 3 left </p></div></article>
<article class="product_pod"><h3><a title="Lantern Repair" href="/lamps/lantern.html">L</a></h3>
  <p class="instock availability">Sold out</p><p class="star-rating Five"></p></article>
</section></body>
"""


def test_listing_items_follow_the_selector_rules():
    kites, lantern = H.listing_items(LISTING, "https://shop.test/catalogue/page-4.html")
    assert kites == {
        "title": "Tides <and> Kites", "price_text": "£7.35", "availability": "Only 3 left", "error": None,
        "rating_classes": ["Two", "star-rating"], "detail_url": "https://shop.test/catalogue/tides-and-kites_88/index.html",
    }
    assert lantern["error"] == "no p.price_color"
    assert lantern["detail_url"] == "https://shop.test/lamps/lantern.html"


def test_listing_without_items_gives_none():
    assert H.listing_items("<html><body><p>nothing<div>here", "http://x/page-1.html") == []


def test_missing_title_attribute_is_an_error():
    html = '<article class="product_pod"><h3><a href="a.html">A</a></h3><p class="price_color">1</p>' \
           '<p class="instock availability">x</p><p class="star-rating One"></p></article>'
    assert H.listing_items(html, "http://x/page-1.html")[0]["error"] == "link has no title attribute"


DETAIL = """
<nav><ul class="breadcrumb"><li><a href="/">Start</a></li><li><a href="/sea">Sea &amp; Shore</a></li><li>Tides</li></ul></nav>
<h2 id="product_description">About this title</h2><figure></figure>
<p>Forty knots <b>for</b> windy days</p><p>Ships in a tube.</p>
<table class="table table-striped"><tbody>
<tr><th>UPC</th><td>kt-0088</td></tr><tr><th>Availability</th><td>(3 available)</td></tr>
<tr><th>Tax</th><td>1.10</td></tr><tr><th>Tax</th><td>1.25</td></tr></tbody></table>
"""


def test_detail_fields():
    fields = H.detail_fields(DETAIL)
    assert fields["category"] == "Sea & Shore"
    assert fields["description"].replace(" ", "") == "Fortyknotsforwindydays"
    assert dict(fields["attributes"]) == {"UPC": "kt-0088", "Availability": "(3 available)", "Tax": "1.25"}
    assert fields["table_error"] is None


def test_detail_defaults_when_parts_are_missing():
    f = H.detail_fields("<html><body><p>x</p></body></html>")
    assert f == {"attributes": [], "table_error": None, "description": "", "category": "Unknown"}
    anchor_only = H.detail_fields('<div id="product_description"></div>')
    assert anchor_only["description"] == ""


def test_incomplete_table_row_fails_the_page():
    f = H.detail_fields('<table class="table table-striped"><tr><th>UPC</th><td>a</td></tr><tr><th>Tax</th></tr></table>')
    assert f["attributes"] == [] and f["table_error"] == "table row without th or td"


def test_unlinked_last_crumb_is_skipped():
    html = '<ul class="breadcrumb"><li><a>Start</a></li><li><a>Gardens</a></li><li>Ferns</li></ul>'
    assert H.detail_fields(html)["category"] == "Gardens"


def test_implied_end_tags():
    root = H.parse_html("<ul><li>a<li>b</ul><table><tr><td>1<td>2<tr><td>3</table><p>x<div>y</div>")
    assert [li.text() for li in root.find_all("li")] == ["a", "b"]
    assert [len(tr.find_all("td")) for tr in root.find_all("tr")] == [2, 1]
    p = root.find("p")
    assert p.text() == "x"


def test_page_links_keep_fragments_and_stop_at_root():
    html = '<a href=" ../../../x.html#top ">1</a><a>none</a><a href="">self</a><a href="mailto:a@b">m</a>'
    links = H.page_links(html, "http://h/a/b.html")
    assert links == [
        ("../../../x.html#top", "http://h/x.html#top"),
        ("", "http://h/a/b.html"),
        ("mailto:a@b", "mailto:a@b"),
    ]


def test_links_that_cannot_be_parsed_stay_as_written():
    assert H.page_links('<a href="http://[lamps/x">a</a><a href="b.html">b</a>', "https://shop.test/a/") == [
        ("http://[lamps/x", "http://[lamps/x"), ("b.html", "https://shop.test/a/b.html"),
    ]


def test_unknown_declarations_are_comments():
    assert H.parse_html("<p>one<![note[two]]>three</p>").text() == "onethree"


def test_text_below_thousands_of_nested_tags():
    assert H.parse_html("<b>" * 5000 + "deep" + "</b>" * 5000 + " end").text() == "deepend"


def test_category_is_the_last_link_of_nested_lists():
    page = '<ul class="breadcrumb"><li><ul><li><a>Inner</a></li></ul><a>Outer</a></li></ul><ul><li><a>Menu</a></li></ul>'
    assert H.breadcrumb_category(H.parse_html(page)) == "Outer"


def test_parsed_rows_leave_in_small_batches():
    n = 2 * html_extract.PAGES_AT_ONCE + 1
    pages = pa.record_batch({"page_id": range(n), "url": ["https://shop.test/page-1.html"] * n, "html": [LISTING] * n})
    for parse, rows in ((html_extract._listing, 2 * n), (html_extract._detail, n), (html_extract._fields, n), (html_extract._incomplete, n)):
        sizes = [out.num_rows for out in parse(iter([pages]))]
        assert len(sizes) == 3 and sum(sizes) == rows
