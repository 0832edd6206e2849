"""Pages as a reader sees them."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from tastemap.llm.html_text import page_text, rendered_pages, with_page_text


@pytest.mark.parametrize("html, text", [
    (None, None), ("", ""), ("a  b\n c", "a b c"), ("a &amp; b &eacute; &#x4e;", "a & b é N"),
    ("<p>one<p>two<div>three</div>four", "one\n\ntwo\n\nthree\nfour"),
    ("<p><b>Title<br><p>Text", "Title\n\nText"), ("a<br>b<br><br>c", "a\nb\n\nc"),
    ("<head><title>t</title><style>.x, #y {display:none}</style></head><body>a<i class='z x'>b</i><i id=y>c</i><i>d</i>", "ad"),
    ("<script>if (a < b) '</p>'</script>x<template>y</template><span hidden>h</span><p style='Display: none'>z</p>", "x"),
    ("<ul><li>one<li>two<ol start=3><li>a<li>b</ol><li>three</ul>end", "- one\n- two\n  3. a\n  4. b\n- three\n\nend"),
    ("<table><tr><th>Name<th>N<tr><td>apple pie<td>1<tr><td colspan=2>all of it<tr><td>x<td>22</table>", "Name       N\napple pie  1\nall of it\nx          22"),
    ("<table><tr><td><p>a<p>b</td><td>c</table>d", "a b  c\n\nd"), ("x<pre>\n a\n  b\n</pre>y", "x\n\n a\n  b\n\ny"),
    ("<head><title>t</title><h1>Hi</h1><p>text", "Hi\n\ntext"), ("<html><head>\n<meta charset=x><title>t</title>\nHi <b>you</b>", "Hi you"),
    ("<title>t</title><p>text", "text"), ("<head><script>x</script><link rel=y><style>i{}</style></head>\n<body>a", "a"),
    ("<table><tr>stray<td>a<td>b<tr><td>c</td> more</table>d", "stray more\na  b\nc\n\nd"), ("<table><tr>only</table>", "only"),
    ("a</p></div>b<!-- c --><![CDATA[d]]>", "ab"),
    ("<style>.x{display:none}</style><i class=x style='display:block'>a</i><i class=x>b</i>", "a"),
    ("<style>.x{display:none!important}</style><i class=x style='display:block'>a</i>b", "b"),
    ("<i style='visibility:hidden'>a<b style='visibility:visible'>b</b>c<u>d</u></i>", "b"),
    ("<i style='display:none'>a<b style='display:inline; visibility:visible'>b</b></i>c", "c"), ("<i hidden style='display:inline'>a</i>", "a"),
    ("<details>a<summary>Sum</summary>b<p>c</p><summary>d</summary></details>e", "Sum\ne"), ("<details open><summary>Sum</summary>b</details>", "Sum\nb"),
    ("<table><tr><td rowspan=2>Long name<td>1<tr><td>2<tr><td>x<td>3</table>", "Long name  1\n           2\nx          3"),
    ("<table><thead><tr><th rowspan=9>h<th>i</thead><tbody><tr><td>a<td rowspan=0>b<td>c<tr><td>d<td>e</table>", "h  i\na  b  c\nd     e"),
    ("<table><tr><td style='visibility:hidden'>aa<td>b<tr><td>ccc<td>d</table>", "     b\nccc  d"),
])
def test_layout(html, text):
    assert page_text(html) == text


@pytest.mark.parametrize("css, text", [
    ("@media print{nav{display:none}}", "ab"), ("@media (max-width:600px){.x, nav{display:none}} i{color:red}", "ab"),
    ("@media screen and (min-width: 40em){nav{color:red;display:none}}", "b"), ("@media not print{nav{display:none}}", "b"),
    ("@media print, (400px <= width < 2000px){@media (orientation:landscape){nav{display:none}}}", "b"),
    ("nav{display:none} @media (min-width:600px){nav{display:block}}", "ab"), ("nav{display:none} @media print{nav{display:block}}", "b"),
    ("/* } */ p::after{content:'}'} @import 'x'; nav{display:none}", "b"), ("@media print{i{display:none}} nav{display:none}", "b"),
    ("@supports (display:grid){nav{visibility:hidden}}", "b"), ("p{i{nav{display:none}}}", "ab"),
    ("nav.x{display:none}", "b"), ("nav.z, i.x{display:none}", "ab"), ("main nav{display:none}", "b"), ("body nav > i, main > nav{display:none}", "b"),
    ("section>nav{display:none}", "ab"), ("section > main > *.y{display:none}", "b"), ("main{visibility:hidden} main .y{visibility:visible}", "ab"),
    ("main nav.x{display:none} nav{display:block}", "b"), ("#m .x{display:none} main nav.x.y{display:block}", "b"), ("nav:hover{display:none}", "ab"),
    (".x{display:none!important} @media (min-width:900px){.y{display:block !important}}", "ab"), (".x{display:none} nav{display:block}", "b"),
])
def test_styles_hold_for_a_normal_screen(css, text):
    assert page_text(f"<style>{css}</style><section><main id=m><nav class='x y'>a</nav></main></section><i>b</i>").replace("\n", "") == text


def test_style_element_for_print():
    assert page_text("<style media=print>i{display:none}</style><i>b</i>") == "b"


def test_deep_nesting():
    assert page_text("<div>" * 50000 + "x" + "</b>") == "x"


@pytest.mark.parametrize("html, text", [
    ("<b><table><tr><td>" + "<i>" * 150_000 + "x" + "</b>" * 150_000, "x"),
    ("<p><table><tr><td>" + "<i>" * 150_000 + "x" + "<p>" * 150_000, "x"),
    ("<style>main .a i i{display:none}</style>" + "<i>" * 300_000 + "x", "x"),
    ("<table><tr><td>" + "w" * 300_000 + "<td>x" + "<tr><td>a<td>b" * 50_000 + "</table>", "w" * 300_000 + "  x" + "\na  b" * 50_000),
    ("<table><tr>" + "<td rowspan=0>" * 20_000 + "<td>x" + "<tr><td>a" * 50_000 + "</table>", "x" + "\na" * 50_000),
], ids=["end tags in a cell", "start tags in a cell", "selectors of several steps", "a wide column", "many tall cells"])
def test_hostile_pages_take_seconds(html, text):
    begin = time.process_time()
    assert page_text(html) == text
    assert time.process_time() - begin < 20


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from("<p> <b> </b> </p> <ul> <li> </ul> <table> <tr> <td> </td> </table> <br> <pre> </pre> <!-- --> < & <a".split() + ["w "]), max_size=25))
def test_any_tags_render(parts):
    assert isinstance(page_text("".join(parts)), str)


def test_whole_table(spark, sf01):
    rows = rendered_pages(spark, sf01).collect()
    assert len(rows) == spark.read.parquet(f"{sf01}/pages.parquet").count()
    assert all("<p>" not in r.text and "track(" not in r.text and "margin:0" not in r.text and r.text for r in rows)
    odd = spark.createDataFrame([(None, None), (1, "<p>x")], "page_id long, html string").withColumn("text", F.lit(5))
    assert {tuple(r) for r in with_page_text(odd).collect()} == {(None, None), (1, "x")}
    assert with_page_text(odd.limit(0)).count() == 0
