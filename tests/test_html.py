"""Element trees and CSS selection on small hand-written pages."""

from __future__ import annotations

import pytest

from lodgeline.functions.html import Selector, parse_html


def select(doc: str, selector: str):
    return Selector(selector).select(parse_html(doc))


def test_text_is_before_first_child_and_decoded():
    els = select('<a href="/x">Caf&eacute; &amp; bar</a><a href="/y"><b>Paris</b></a><a href="/z"></a>', "a")
    assert [e.text for e in els] == ["Café & bar", None, None]
    assert els[1].all_text() == "Paris"


def test_adjacent_sibling_chain():
    doc = ('<a name="cities"></a><h3>Cities</h3><div class="general"><ul>'
           '<li><a href="/c1">One</a></li><li><a href="/c2">Two</a></li></ul></div>'
           '<a name="regions"></a><h3>Regions</h3><div class="general"><a href="/r">R</a></div>')
    els = select(doc, "[name=cities] + h3 + .general a")
    assert [e.attrs["href"] for e in els] == ["/c1", "/c2"]


def test_element_between_h3_and_general_breaks_the_chain():
    doc = ('<a name="cities"></a><h3>Cities</h3><p>note</p><div class="general">'
           '<a href="/c1">One</a></div>')
    assert select(doc, "[name=cities] + h3 + .general a") == []


def test_comma_group_gives_each_element_once_in_document_order():
    doc = ('<div itemprop="ratingValue">9.0</div><span class="average" itemprop="ratingValue">8.5</span>'
           '<span class="js--hp-scorecard-scoreval">7</span>')
    els = select(doc, 'span.average, span.js--hp-scorecard-scoreval, [itemprop="ratingValue"]')
    assert [e.text for e in els] == ["9.0", "8.5", "7"]


def test_unclosed_paragraphs_and_list_items_close_implicitly():
    doc = ('<div class="d"><p>one<p>two<ul><li>a<li>b</ul></div><p>after')
    (div,) = select(doc, "div.d")
    assert div.all_text() == "onetwoab"
    assert [e.text for e in select(doc, "li")] == ["a", "b"]
    assert [e.text for e in select(doc, "div.d > p")] == ["one", "two"]


def test_void_elements_take_no_children():
    doc = '<div id="x"><img src="a.jpg">text<br>more</div>'
    (div,) = select(doc, "div#x")
    assert div.text is None
    assert div.all_text() == "textmore"
    assert len(select(doc, "div#x img")) == 1


def test_plain_tags_are_read_without_the_general_patterns(monkeypatch):
    from html.parser import HTMLParser

    def unexpected(parser, at):
        raise AssertionError(parser.rawdata[at:at + 20])

    monkeypatch.setattr(HTMLParser, "parse_starttag", unexpected)
    monkeypatch.setattr(HTMLParser, "parse_endtag", unexpected)
    (a,) = select('<div class="x"><p>one<br>two</p><a href="/a" data-n="1" href="/b">t</a></div>', "div.x > a")
    assert a.attrs == {"href": "/a", "data-n": "1"} and a.text == "t" and a.parent.all_text() == "onetwot"


def test_plain_and_unusual_tags_give_the_same_tree():
    plain = '<div class="x"><p id="a">one</p><p>two <b>three</b></p></div>'
    unusual = "<DIV  class='x' ><P id=a>one</P ><p\n>two <B>three</b ></p></Div>"

    def tree(el):
        return el.tag, el.attrs, [part if isinstance(part, str) else tree(part) for part in el.parts]

    assert tree(parse_html(plain)) == tree(parse_html(unusual))


def test_tags_in_scripts_and_styles_stay_text():
    doc = '<script>if (a) { s = "<b>x</b>"; }</script><style>/* </p> <i> */</style><b>y</b>'
    assert [e.text for e in select(doc, "b")] == ["y"] and select(doc, "i") == []


def test_script_text_is_not_markup():
    doc = '<script>var s = "</p><a href=x>";</script><a href="/real">Real</a>'
    assert [e.attrs["href"] for e in select(doc, "a")] == ["/real"]


def test_id_and_classes_and_attribute_tests():
    doc = ('<div id="review_list_main_score" class="review_list_score big">\n5.6\n</div>'
           '<div class="review_list_score">x</div>')
    els = select(doc, "div#review_list_main_score.review_list_score")
    assert [e.text for e in els] == ["\n5.6\n"]


def test_first_attribute_occurrence_wins_and_entities_in_attributes():
    (a,) = select('<a href="/a?x=1&amp;y=2" href="/b">t</a>', "a")
    assert a.attrs["href"] == "/a?x=1&y=2"


def test_unsupported_selector_is_rejected():
    with pytest.raises(ValueError):
        Selector("a:nth-child(2)")


def test_every_anchor_of_messy_pages_is_found(spark, sf001):
    """Real-world-like markup (unclosed paragraphs, entities, end tags inside scripts): all
    1,413 anchors of the shared pages table are found."""
    from pyspark.sql import functions as F

    from lodgeline.operators.select import html_select
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select(
        F.col("page_id").cast("string").alias("url"), "html")
    assert html_select(pages, {"a": "a"}).select(F.sum(F.size("a"))).first()[0] == 1413


def test_matches_of_few_pages_are_held_at_once():
    import pyarrow as pa

    from lodgeline.operators.select import PAGES_AT_ONCE, _select_batches
    pages = pa.RecordBatch.from_pydict({"url": [str(i) for i in range(1000)], "html": [f"<a>{i}</a>" for i in range(1000)]})
    found = list(_select_batches(iter([pages]), "html", {"a": "a"}, frozenset(), ["url"]))
    assert max(batch.num_rows for batch in found) <= PAGES_AT_ONCE
    assert [(row["url"], row["a"][0]["text"]) for batch in found for row in batch.to_pylist()] == [(str(i),) * 2 for i in range(1000)]
