"""Tests for HTML-to-text rendering. The markup is synthetic, and much of it is intentionally malformed."""

from __future__ import annotations

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bankmart.llm import queries
from bankmart.llm.html_text import extract_text, render
from tests.helpers import to_multiset, make_df, get_executed_plan
from tests.llm.corpus import read_sample_rows

CASES = {
    "inline text": (
        "a <b>bo</b>ld \n\t word&nbsp;&amp;&#x41;&#66; 1 < 2",
        "a bold word &AB 1 < 2",
    ),
    "block spacing": (
        "<h1>T</h1><div>a</div><div><p>b</p></div><p>c<br>d<br><br>e</p>",
        "T\n\na\n\nb\n\nc\nd\n\ne",
    ),
    "implied paragraph ends": ("<p>a<p>b<div>c</div>d</p>e", "a\n\nb\n\nc\nd\n\ne"),
    "implied body": (
        "<head><title>no</title><meta charset=x>yes</body></html>!",
        "yes!",
    ),
    "raw text": (
        "<script>x='</p><!--'</SCRIPT>a<style>p{}</style><textarea><i></textarea>",
        "a<i>",
    ),
    "comments": ("<!doctype html>a<!-- <p>no --><?x?>b", "ab"),
    "quoted angle": ("<a title='a>b' href=x>link</a>", "link"),
    "unclosed tag": ("seen<a href='never closed>gone", "seen"),
    "nested lists": (
        "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li>e</ul>",
        "* a\n  9. b\n  10. c\n      d\n* e",
    ),
    "numbering": (
        "<ol reversed><li>a<li hidden>x<li value=7>b<li>c</ol>",
        "4. a\n7. b\n6. c",
    ),
    "letters": (
        "<ol type=a start=26><li>x<li>y<li type=A>z<li value=0>o</ol>",
        "z. x\naa. y\nAB. z\n0. o",
    ),
    "numerals": (
        "<ol style=list-style-type:upper-roman start=3999><li>x<li>y</ol>",
        "MMMCMXCIX. x\n4000. y",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c<dd>d</dl><blockquote>q</blockquote>",
        "a\n    b\nc\n    d\n\n    q",
    ),
    "preformatted": (
        "x<pre>\n  a\n\n   b</pre><p style='white-space:pre'>c  d",
        "x\n\n  a\n\n   b\n\nc  d",
    ),
    "hidden": ("<p hidden>x<p>a<i style='color:red; DISPLAY : none'>x</i>", "a"),
    "inert": ("a<template><p>x</template><dialog>x</dialog>", "a"),
    "visibility": (
        "<p style=visibility:hidden>x<b style=visibility:visible>a</b>x",
        "a",
    ),
    "details": (
        "<details><summary>a</summary>x</details><details open><summary>b</summary>c</details>",
        "a\nb\nc",
    ),
    "style rules": (
        "<style>.ad, aside {display:none} #keep{display:block} @media print{p{display:none}}</style>"
        "<p class='big ad'>x<p class=ad id=keep>a<aside>x</aside><p>b",
        "a\n\nb",
    ),
    "implied rows": (
        "<table><td>name<td align=right>sum<tr><td>x<td align=right>5</table>",
        "name  sum\nx       5",
    ),
    "spans": (
        "<table><caption>C</caption><tr><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<td>c<td>y</table>",
        "C\na  wide cell  z\n   b  c       y",
    ),
    "cells of several lines": (
        "<table><tr><td>日本<br>b<td>c<tr><td>d<td>e<br>f</table>",
        "日本  c\nb\nd     e\n      f",
    ),
    "footer last": (
        "<table><tfoot><tr><td>f<tbody><tr hidden><td>x<tr><td>b</table>",
        "b\nf",
    ),
    "stray text in a table": ("<table>a<tr><b>b</b><td>c</table><td>d", "ab\n\nc\n\nd"),
    "misnested": ("<b><p>a</b>b</p>c<svg><title>x</title><path/></svg>d", "ab\n\ncd"),
    "huge reference": (f"&#{'9' * 5000};&#{'0' * 5000}65;", "�A"),
}


@pytest.mark.parametrize("html, text", CASES.values(), ids=CASES)
def test_renders_expected_layout(html, text):
    assert render(html) == text


STYLED_PAGE = "<div id=top class='x y'>a<span lang=en>b<i>c</i></span><i style=display:inline>d</i></div><i>e</i>"
STYLESHEET_CASES = {
    "div i {display:none}": "abde",
    "div > span > I {display:none}": "abde",
    "body>i {display:none}": "abcd",
    "html .x.y * {display:none}": "ade",
    "[lang] {display:none}": "ade",
    "[lang='en'] i, [lang=de] {display:none}": "abde",
    "i {display:none ! important}": "ab",
    "#top i {display:inline} div span i, i {display:none}": "abcd",
    "span {display:none} span {display:none; display:inline}": "abcde",
    "span {display:none!important} #top span {display:inline}": "ade",
    "i:hover, span + i, :not(a, i, b), [title='a, i, b'], > i, div > {display:none}": "abcde",
}


@pytest.mark.parametrize("sheet, shown", STYLESHEET_CASES.items())
def test_applies_css_cascade(sheet, shown):
    assert "".join(render(f"<style>{sheet}</style>{STYLED_PAGE}").split()) == shown


def test_handles_large_stylesheet_on_deeply_nested_page():
    stylesheet = "".join(
        f".menu{index} div {{display:none}}" for index in range(20_000)
    )
    stylesheet += "div " * 50 + "b {display:none}"
    assert (
        render(f"<style>{stylesheet}</style>" + "<div>x" * 5_000 + "<b>hidden").split()
        == ["x"] * 5_000
    )


def test_row_with_long_text_is_stacked_without_padding_other_rows():
    long_text = "word " * 100
    assert (
        render(f"<table><tr><td>{long_text}<td>side<tr><td>a<td>b</table>")
        == f"{long_text.strip()}\nside\na  b"
    )


def test_very_wide_table_does_not_inflate_output():
    html = "<table><tr>" + "<td>x" * 5_000 + "<tr><td colspan=4999><td>y" * 5_000
    assert render(html).split("\n") == ["x"] * 5_000 + ["y"] * 5_000


@pytest.mark.parametrize(
    "opening", ["<div>", "<table><tr><td>", "<ul><li>", "<b>", "<svg><g/>"]
)
def test_deep_nesting_preserves_all_text(opening):
    assert render(f"{opening}x " * 2_000).count("x") == 2_000


TAGS = "p div b a ul ol li dl dd table caption thead tr td th pre h1 br button select option svg body".split()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + ["§", " "] * 8
        ),
        max_size=60,
    )
)
def test_arbitrary_sequence_of_visible_tags_preserves_text(fragments):
    assert render("".join(fragments)).count("§") == fragments.count("§")


def test_extracts_text_from_edge_case_rows(spark):
    rows = [
        (1, None, "old"),
        (2, "", None),
        (None, "<p>a", "old"),
        (None, "<p>a", "old"),
        (3, "<p>x" * 100_000, ""),
    ]
    pages_df = make_df(spark, "page_id long, html string, text string", rows)
    expected = [
        (1, ""),
        (2, ""),
        (None, "a"),
        (None, "a"),
        (3, "\n\n".join("x" * 100_000)),
    ]
    assert to_multiset(extract_text(pages_df).select("page_id", "text")) == to_multiset(
        expected
    )
    assert extract_text(pages_df.limit(0)).count() == 0


def test_extracts_exactly_the_visible_text_from_sample_pages(spark, data_dir):
    result_df = queries.page_texts(spark, data_dir)
    text_by_page_id = {row.page_id: row.text for row in result_df.collect()}
    for page in read_sample_rows(data_dir, "pages"):
        visible_text = unescape(
            re.sub(
                r"<head>.*?</head>|<!--.*?-->|<[^>]*>",
                "",
                page["html"],
                flags=re.DOTALL,
            )
        )
        assert re.sub(r"[\s*]", "", text_by_page_id[page["page_id"]]) == re.sub(
            r"[\s*]", "", visible_text
        )
    assert "Exchange" not in get_executed_plan(result_df)
