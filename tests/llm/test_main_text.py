"""Tests article extraction on common HTML layouts. All pages are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logweir.llm.main_text import extract_main_text, main_text_column
from tests.building import make_df
from tests.comparing import collect_sorted_rows

PARAGRAPHS = [
    "The ferry, which had been late all week, left on time. Nobody, least of all its crew, knew.",
    "Yes.",
    "By noon the fog had lifted; the island, low and green, lay ahead. Gulls followed the wake.",
]
LINES = ["Ferry on time", *PARAGRAPHS]
PAGE_SECTIONS = {
    "title": "<h1>Ferry on time</h1>",
    "prose": "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS),
    "links": "<ul>" + '<li><a href="/">A section, with news.</a></li>' * 12 + "</ul>",
    "chatter": "<p>First! I took it once, and, honestly, it was late, cold, and dear.</p>"
    * 9,
    "thread": "<div><b>Kim</b><p>I took it once and, honestly, it was late.</p></div>"
    * 9,
    "teaser": "<article><h3>Elsewhere</h3><p>A bridge opened.</p></article>",
    "reply": "<article><p>I took it once and, honestly, it was late.</p></article>",
}
HTML_FRAGMENTS = "< > </ <p> </p> <a <td> <![ <!-- <svg/> &# x . </div> <li>".split()
LAYOUTS = {
    "semantic": "<header><h1>The Site</h1></header><nav>{links}</nav><main><article>"
    "<header>{title}</header>{prose}<footer>Filed, today.</footer></article>"
    "<section id='comments'><article>{chatter}</article></section></main><aside>{chatter}</aside>",
    "named": "<div class='cookieBanner'>{chatter}</div><div class='page has-sidebar'>{title}"
    "<div class='story'>{prose}<div class='ad-slot'>Buy, now!</div></div></div>"
    "<div class='comment-list'>{chatter}</div><div id='footer'>All, rights.</div>",
    "nameless": "<div class='a'>{links}</div><div class='b'><div class='c'>{title}{prose}{links}"
    "</div><div class='d'><p>Weather, in brief.</p></div></div><div class='e'>Since 1990.</div>",
    "thread": "<div class='t'><h1>Site</h1><p>All news.</p></div><div class='u'><div class='v'>"
    "{title}{prose}</div><div class='w'>{thread}</div></div>",
    "blog": "<div class='post'><div class='post-header'>{title}</div><div class='body'>{prose}"
    "</div><div class='post-footer'>Filed, today.</div></div><div class='x'>About us.</div>",
    "table": "<table><tr><td class='l'>{links}<td class='r'>{title}{prose}<tr><td class='z'>"
    "<p>Hosted, kindly.</table>",
    "one form": "<form id='whole'><div>{title}{prose}</div><div class='menu'>{links}</div></form>",
    "hidden": "<head><title>Tab</title><style>p{{}}</style></head><article>{title}<!-- <p>no -->"
    "<script>'</p><p>no'</script>{prose}<p hidden>No.</p><div style='display: none'>{chatter}</div>"
    "<form><p>Your name, please.</p><button>Send</button></form></article>",
    "teasers": "<div class='a'>{title}{prose}</div><div class='b'>{teaser}</div>",
    "teaser first": "{teaser}<div class='a'>{title}{prose}</div>",
    "teaser alike": "<article>{title}{prose}</article>{teaser}",
    "misnamed": "<article class='post comments-open'>{title}{prose}</article>"
    "<div id='comments'>{chatter}</div>",
    "misnamed wrapper": "<div class='content-sidebar-wrap'><article>{title}{prose}</article></div>"
    "<div id='comments'>{chatter}</div>",
    "headline aside": "<div class='a'>{title}{prose}</div>"
    "<div class='related'><article><h1>Elsewhere</h1><p>A bridge opened.</p></article></div>",
    "roles": "<div role='main'><h2>Ferry on time</h2>{prose}<div role='search'>Look, here.</div>"
    "</div><div class='z'>{chatter}</div>",
    "labels": "<div class='c'>{title}{prose}</div><section aria-label='Comments'>{chatter}",
    "anchor": "<div><h1 id='ferry-notice' class='page-header'>Ferry on time</h1>{prose}</div>",
    "replies": "<article>{title}{prose}<section>{reply}{reply}{reply}</section></article>",
    "inner article": "<article>{title}<article class='body'>{prose}</article></article>",
    "header of main": "<main><header>{title}</header>{prose}</main><footer>All, rights.</footer>",
    "headline outside": "<nav>{links}</nav><main>{title}<article>{prose}</article></main>",
    "site's name": "<h1>The Island Times</h1><article><h2>Ferry on time</h2>{prose}</article>"
    "<div class='z'>{chatter}</div>",
    "form without h1": "<form><nav>{links}</nav><div><h2>Ferry on time</h2>{prose}</div>"
    "<footer>All, rights.</footer></form>",
    "glued names": "<div class='commentary'>{title}{prose}<div class='commentlist'>{chatter}</div>"
    "<div id='cookiebar'>We use cookies, sorry.</div></div>",
    "inline adverts": "<article>{title}{prose}<ins class='ad-unit'>Buy, now!</ins>"
    "<span class='advertisement'>Advertisement</span></article>",
    "bare": "<div>{links}</div><div>{title}{prose}</div><div><p>Since 1990.</p></div>",
    "bare and nested": "<div><div>{links}</div><div>{title}{prose}</div>"
    "<div><p>Weather, in brief.</p></div></div><div>Since 1990.</div>",
    "bare in two parts": "<div>{title}</div><div>{prose}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        extract_main_text(LAYOUTS[layout].format(**PAGE_SECTIONS)).split("\n") == LINES
    )


def test_keeps_short_blocks_adjacent_to_prose():
    short_blocks = "<h2>Fares</h2><ul><li>Adult<li>Child</ul><table><tr><th>Day<td>4</table><pre>a  b</pre>"
    page = f"<div class='x'>{PAGE_SECTIONS['prose']}{short_blocks}</div><div class='y'><h2>Elsewhere</h2></div>"
    assert extract_main_text(page).split("\n") == [
        *PARAGRAPHS,
        "Fares",
        "Adult",
        "Child",
        "Day",
        "4",
        "a b",
    ]


def test_extracts_article_split_across_similar_containers():
    page = "<div>{title}{prose}</div><div>{prose}</div>".format(**PAGE_SECTIONS)
    assert extract_main_text(page).split("\n") == LINES + PARAGRAPHS


def test_decodes_entities_and_does_not_split_on_inline_tags():
    page = "<p><b>Fish &amp;\n\t chips<br><p>un<i>usu</i>al &lt;p&gt; <a href=x>&#233;</a>&nbsp; "
    assert extract_main_text(page) == "Fish & chips\nunusual <p> é"


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert all(
        line == line.strip()
        for line in extract_main_text("".join(fragments)).split("\n")
    )


@pytest.mark.parametrize(
    "scrap", ["<a ", "<!--", "<b><div>", "<script ", "<a b='", "</"]
)
def test_parses_unclosed_markup_within_time_limit(scrap):
    start_time = time.process_time()
    assert extract_main_text("<p>Text.</p>" + scrap * 30_000) == "Text."
    assert time.process_time() - start_time < 10


def test_edge_case_entities_and_attributes_match_browser_parsing():
    page = f"<P title='a > b' CLASS=x>1 < 2 &#0000000065; &#{'9' * 5000};<svg/> end</p><p HIDDEN>No"
    assert extract_main_text(page) == "1 < 2 A \ufffd end"


def test_main_text_column_handles_edge_case_pages(spark):
    long_page = "<article>" + "<p>On, and on.</p>" * 20_000
    expected = {
        None: "",
        "": "",
        "No tags.": "No tags.",
        f"<nav>{PAGE_SECTIONS['links']}</nav><footer>Only, this.</footer>": "",
        "<div>" * 5000 + "Deep.": "Deep.",
        long_page: "\n".join(["On, and on."] * 20_000),
    }
    pages_df = make_df(
        spark,
        [(page, "extra") for page in [*expected, *expected]],
        "html string, text string",
    )
    actual = collect_sorted_rows(pages_df.select("html", main_text_column()))
    assert (len(actual), dict(actual)) == (2 * len(expected), expected)
    assert collect_sorted_rows(pages_df.limit(0).select(main_text_column())) == []
