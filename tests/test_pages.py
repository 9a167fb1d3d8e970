"""HTML extraction, next links and pagination chains."""

import json
import os

import pandas as pd
import pytest

from quire.operators import html as H

# A made-up listing page with the traps real pages show: an unclosed <p>, a card without price
# or image, entities, a nested tag inside the availability text, and a relative next link.
PAGE = """<html><body>
<ul class="breadcrumb"><li><a href="/">Home</a></li><li><a href="../">Books</a></li>
<li><a href="index.html">Poetry &amp; Verse</a></li><li class="active">Poetry</li></ul>
<ol>
<li><article class="product_pod">
<div class="image_container"><a href="x"><img src="../../covers/a/b.jpg" alt="t"></a></div>
<p class="star-rating Three"><span></span>
<h3><a href="x" title="L&#39;&eacute;t&eacute; &amp; co">short</a></h3>
<p class="price_color">&pound;51.77</p>
<p class="instock availability"><i class="icon"></i>
    In stock
</p>
</article></li>
<li><article class="product_pod">
<p class="star-rating seven"></p>
<h3><a title="No price">No price</a></h3>
</article></li>
</ol>
<ul class="pager"><li class="next"><a href="page-2.html">next</a></li></ul>
</body></html>"""

BASE = "https://catalogue.example.com/shelves/poetry/index.html"


def test_book_cards_follow_html5_rules():
    cards = H.book_cards(BASE, PAGE)
    assert len(cards) == 2
    first, second = cards
    assert first["titre"] == "L'été & co"
    assert first["price_text"] == "£51.77"
    assert first["rating_class"] == "star-rating Three"
    assert first["availability_text"].strip() == "In stock"
    assert first["categorie"] == "Poetry & Verse"
    assert first["image_urls"] == ["https://catalogue.example.com/covers/a/b.jpg"]
    assert second["price_text"] is None and second["image_urls"] == [] and second["availability_text"] is None


def test_truncated_page_yields_what_it_holds():
    cut = PAGE[: PAGE.index("No price") + 3]
    cards = H.book_cards(BASE, cut)
    assert len(cards) == 2 and cards[0]["titre"] == "L'été & co"


def test_next_link_resolution_and_hosts():
    allowed = ("catalogue.example.com", "quotes.example.net")
    assert H.next_link(BASE, PAGE, allowed) == "https://catalogue.example.com/shelves/poetry/page-2.html"
    off = PAGE.replace("page-2.html", "https://evil.example.org/p.html")
    assert H.next_link(BASE, off, allowed) is None
    sub = PAGE.replace("page-2.html", "//shop.CATALOGUE.example.com/p.html")
    assert H.next_link(BASE, sub, allowed) == "https://shop.catalogue.example.com/p.html"
    up = PAGE.replace("page-2.html", "../../a/../b.html")
    assert H.next_link(BASE, up, allowed) == "https://catalogue.example.com/b.html"


def test_quote_blocks():
    html = ('<div class="quote"><span class="text">“A  b ”</span><small class="author">Au</small>'
            '<div class="tags"><a class="tag">x</a><a class="tag">y</a><a class="tag">x</a></div></div>'
            '<div class="quote"><span class="text">“C”</span></div>')
    blocks = H.quote_blocks(html)
    assert blocks[0] == {"block_pos": 0, "texte": "“A  b ”", "auteur": "Au", "tags": ["x", "y", "x"]}
    assert blocks[1]["tags"] == [] and blocks[1]["auteur"] is None


def _page(url, nxt):
    link = f'<li class="next"><a href="{nxt}">n</a></li>' if nxt else ""
    return f"<html><body><ul>{link}</ul></body></html>"


def test_malformed_markup_keeps_what_follows():
    """Deliberately broken markup: nothing after it may be lost."""
    card = '<article class="product_pod"><h3><a title="{}">x</a></h3></article>'
    for junk in ("<![foo[", "<![ x]>", "<!x>", "<![if IE]><p>", "<?php echo ?>", "<!DOCTYPE html>", "</>", "</ x>"):
        titles = [c["titre"] for c in H.book_cards(BASE, card.format("a") + junk + ">" + card.format("b"))]
        assert titles == ["a", "b"], junk
    assert H.next_link(BASE, '<![foo[><li class="next"><a href="p2.html">', ("example.com",)).endswith("/p2.html")
    hidden = "<textarea>" + card.format("no") + "&amp;</textarea>" + card.format("yes")
    assert [c["titre"] for c in H.book_cards(BASE, hidden)] == ["yes"]
    assert H.select_first(H.parse_html(hidden), "textarea").texts()[0].endswith("</article>&")


def test_stray_end_tags_stay_inside_their_block():
    quote = '<div class="quote"><span class="text">T</span></span></b></li></td><small class="author">A</small></div>'
    assert H.quote_blocks(quote)[0]["auteur"] == "A"
    inside = '<b><div class="quote"><span class="text">T</span></b><small class="author">A</small></div>'
    assert H.quote_blocks(inside)[0]["auteur"] == "A"
    assert len(H.quote_blocks('<span><div class="quote"></span><span class="text">T</span></div>')) == 1


def test_links_are_resolved_as_browsers_do():
    assert H.resolve(BASE, "HTTP://EXAMPLE.COM/a b") == "http://example.com/a%20b"
    assert H.resolve(BASE, "https://Example.com?q=é \"x\"") == "https://example.com/?q=%C3%A9%20%22x%22"
    assert H.resolve(BASE, "http://example.com/%20a/../b#c") == "http://example.com/b#c"
    assert H.resolve(BASE, "http://[x") is None and H.resolve(BASE, "mailto:a@B.c") == "mailto:a@B.c"


def _walk(links):
    nxt = {u: n for u, n in links.items()}
    chain, cycles = set(), set()
    for seed in links:
        if not (seed.endswith("/index.html") or seed.endswith("/page/1/")):
            continue
        pos, cur = {seed: 1}, seed
        chain.add((seed, 1, seed))
        while True:
            n = nxt.get(cur)
            if n is None or n not in links:
                break
            if n in pos:
                cycles.add((seed, cur, n, pos[n]))
                break
            pos[n] = len(pos) + 1
            chain.add((seed, pos[n], n))
            cur = n
    return chain, cycles


def test_tag_cut_off_by_end_of_page_is_dropped():
    for tail in ['<i', '<img src="../a', '</spa', '<p class="x', '<a title="x<y']:
        doc = H.parse_html('<p class="instock availability">\n In stock\n ' + tail)
        texts = H.select_first(doc, "p", "instock").texts()
        assert [t.strip() for t in texts] == ["In stock"], tail
    doc = H.parse_html('<p class="instock availability">3 < 4')
    assert H.select_first(doc, "p", "instock").texts() == ["3 < 4"]


def test_carriage_returns_become_line_feeds():
    blocks = H.quote_blocks('<div class="quote"><span class="text">a\r\nb\rc</span></div>')
    assert blocks[0]["texte"] == "a\nb\nc"
