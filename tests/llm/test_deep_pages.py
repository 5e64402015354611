"""Pages that nest or repeat one thing very often, and what styles and spans do to a page. The pages are made up."""
from __future__ import annotations

import time

from quarry.llm import pages


def test_deeply_nested_tables():
    text = pages.page_text("<table><tr><td>" * 5000 + "inner" + "</table>" * 5000 + "after")
    assert text.split() == ["inner", "after"]


def test_nested_table_in_a_cell_and_beside_rows():
    assert pages.page_text("<table><tr><td>a<td><table><tr><td>b<td>c</table><tr><td>long<td>d</table>").splitlines() == ["a     b c", "long  d"]


def test_long_run_of_blanks():
    start = time.monotonic()
    assert pages.page_text("<pre>a" + " " * 200_000 + "b</pre>") == "a" + " " * 200_000 + "b"
    assert time.monotonic() - start < 5


def test_cells_that_span_columns_and_rows():
    html = ("<table><tr><th rowspan=2>name<th colspan=2>size<th>note<tr><td>wide<td>high<td>x"
            "<tr><td>a<td>1<td>2<td>y<tr><td colspan=4>a total over all of the columns<tr><td colspan=0 rowspan=x>b<td>3</table>")
    assert pages.page_text(html).split("\n") == [
        "name  size        note", "      wide  high  x", "a     1     2     y", "a total over all of the columns", "b     3"]
    assert pages.page_text("<table><tr><td colspan=999999>a<td>b<tr><td>c<td rowspan=0>d<tr><td>e<td>f</table>").split("\n") == ["a        b", "c  d", "e     f"]


def test_styles_that_show_and_hide():
    rules = "<style>.x,div.y{display:none} .v{visibility:hidden} .w{visibility:visible}</style>"
    assert pages.page_text(rules + "<p class=x style='display:block'>a<p class=x>no<p hidden style='display:block'>b<p hidden>no") == "a\n\nb"
    assert pages.page_text(rules + "<div class=y>no</div><span class=y>a</span>") == "a"
    assert pages.page_text(rules + "<div class=v>no <b style='visibility:visible'>a</b> <i class=w>b</i> <u>no</u></div>").split() == ["a", "b"]
    assert pages.page_text("<ul><li style='visibility:hidden'>no<li>a</ul>") == "- a"


def test_closed_details_show_their_summary():
    assert pages.page_text("<details><summary>a</summary>no<p>no</details><details open><summary>b</summary>c</details>") == "a\nb\nc"
    assert pages.page_text("<ol start=" + "9" * 5000 + "><li>a</ol>") == "1. a"
