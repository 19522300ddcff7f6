"""Tests for main text extraction across HTML layouts. All pages are synthetic."""

import html
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rostersift.llm.html_extraction import extract_main_text, extract_article_text
from rostersift.llm.queries import page_texts
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, make_df

FIRST_PARAGRAPH = "The river rose overnight, flooding the lower meadows, and the ferry stayed at its mooring until noon."
SECOND_PARAGRAPH = "By evening, though, the water had fallen, and the first carts crossed again, slowly and one at a time."
LINKS = (
    "<ul>"
    + "<li><a href='/x'>Another story, with a long title, that you may like</a>" * 8
    + "</ul>"
)
BOTH_PARAGRAPHS = f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"

PAGES = {
    "furniture by tag": (
        f"<header>{SECOND_PARAGRAPH}</header><nav>{LINKS}</nav><article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<aside>{SECOND_PARAGRAPH}</aside><p>Ok."
        f"<form><p>{SECOND_PARAGRAPH}</p><input></form></article><footer>{SECOND_PARAGRAPH}</footer>",
        f"Flood\n{FIRST_PARAGRAPH}\nOk.",
    ),
    "furniture by name": (
        f"<div class='cookieNotice'>{SECOND_PARAGRAPH}</div><div class='page has-sidebar'><div class=shadow><p>{FIRST_PARAGRAPH}</p>"
        f"<div class='ad-slot'>{SECOND_PARAGRAPH}</div><p hidden>x<p style='display: none'>y</div>"
        f"<div id=comments>{f'<article><p>{SECOND_PARAGRAPH}</p></article>' * 9}</div><div role=complementary>{SECOND_PARAGRAPH}</div></div>",
        FIRST_PARAGRAPH,
    ),
    "no hints but links": (
        f"<div>{LINKS}</div><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><div>Imprint</div>",
        BOTH_PARAGRAPHS,
    ),
    "table layout": (
        f"<table><tr><td>{LINKS}<td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>",
        BOTH_PARAGRAPHS,
    ),
    "siblings": (
        f"<div><h1>Flood</h1><div><div><p>{FIRST_PARAGRAPH}<p>{FIRST_PARAGRAPH}</div></div>{LINKS}<div><div><p>{SECOND_PARAGRAPH}</div></div></div>",
        f"Flood\n{FIRST_PARAGRAPH}\n{BOTH_PARAGRAPHS}",
    ),
    "sections": (
        f"<p>Welcome!</p><article><header><h1>Flood</h1></header><section><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</section>"
        "<section><h2 id=related-work>End</h2><ul><li>a<li><a href=x>b</a></ul></section></article>",
        f"Flood\n{BOTH_PARAGRAPHS}\nEnd\na\nb",
    ),
    "page inside a form": (
        f"<form><div class=sidebar-layout><main><p>{FIRST_PARAGRAPH}</main></div></form>",
        FIRST_PARAGRAPH,
    ),
    "misleading wrappers": (
        f"<div class=content-sidebar-wrap><article class=comments-open><h1>Flood</h1><p>{FIRST_PARAGRAPH}</article>"
        f"<div class=sidebar>{SECOND_PARAGRAPH}</div><aside><article><h1>More</h1><p>{SECOND_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article></aside></div>",
        f"Flood\n{FIRST_PARAGRAPH}",
    ),
    "a comment with a headline": (
        f"<article><p>{FIRST_PARAGRAPH}</article><section id=comments><article><h1>Re</h1><p>{SECOND_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article></section>",
        FIRST_PARAGRAPH,
    ),
    "a teaser with a headline": (
        f"<div class=sidebar><article><h1>More</h1><p>{SECOND_PARAGRAPH}</article></div><div><p>{FIRST_PARAGRAPH}<p>{FIRST_PARAGRAPH}</div>",
        f"{FIRST_PARAGRAPH}\n{FIRST_PARAGRAPH}",
    ),
    "a form with a headline": (
        f"<div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<form><h1>Sign up</h1><p>{SECOND_PARAGRAPH}</form></div>",
        BOTH_PARAGRAPHS,
    ),
    "a comment inside a misleading wrapper": (
        f"<p>Welcome!<div class=content-sidebar-wrap><article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</article>"
        f"<div id=comments><article><h1>Re</h1><p>{SECOND_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article></div></div>",
        f"Flood\n{FIRST_PARAGRAPH}",
    ),
    "an unclosed menu": (
        f"<body><nav>{LINKS}<article><p>{FIRST_PARAGRAPH}</article></body>",
        FIRST_PARAGRAPH,
    ),
    "an unclosed header": (
        f"<body><header>Site<main><p>{FIRST_PARAGRAPH}</main></body>",
        FIRST_PARAGRAPH,
    ),
    "nothing but a header and a menu": (
        f"<header><h1>Site</h1></header><nav><article>{FIRST_PARAGRAPH}</article></nav>",
        "",
    ),
    "classes that tell a state": (
        f"<div class=layout-sidebar><div class='post comments-open'><p>{FIRST_PARAGRAPH}",
        FIRST_PARAGRAPH,
    ),
    "names without a hyphen": (
        f"<div><p>{FIRST_PARAGRAPH}<ol class=commentlist><li>{SECOND_PARAGRAPH}</ol><div class=cookiebar>x</div><div role=Menu>y</div></div>",
        FIRST_PARAGRAPH,
    ),
    "comments in code": (
        f"<p>{FIRST_PARAGRAPH}<pre><code>x = 1 <span class=comment># one</span></pre>",
        f"{FIRST_PARAGRAPH}\nx = 1 # one",
    ),
    "fallbacks": (
        f"<p>{FIRST_PARAGRAPH}<noframes>x</noframes><noembed>y</noembed><datalist><option>z</datalist>",
        FIRST_PARAGRAPH,
    ),
    "end tags that break a line": (
        f"<article>{FIRST_PARAGRAPH}</p>{SECOND_PARAGRAPH}</br>End</article>",
        f"{BOTH_PARAGRAPHS}\nEnd",
    ),
    "inline markup": (
        "<p> A&amp;B &lt;i&gt;\n\t&#233;&#x4E2D;&nbsp; un<b>brok</b>en <!-- <p>no --><a title='a>b'>link</a></p>",
        "A&B <i> é中 unbroken link",
    ),
    "scripts": (
        f"<title>t</title><style>p{{}}</style><script>s='</p><p>{SECOND_PARAGRAPH}'</script><p>{FIRST_PARAGRAPH}",
        FIRST_PARAGRAPH,
    ),
    "unclosed and stray tags": (
        f"</div><article><p><b>{FIRST_PARAGRAPH}<br><p></span>{SECOND_PARAGRAPH}<![if x]>",
        BOTH_PARAGRAPHS,
    ),
    "first of a tie": (
        f"<article><p>{FIRST_PARAGRAPH}</article><div><article><p>{FIRST_PARAGRAPH.upper()}</article></div>",
        FIRST_PARAGRAPH,
    ),
    "plain text": ("just words", "just words"),
    "no article": (
        f"<nav>{LINKS}</nav><div class=ad>{FIRST_PARAGRAPH}</div><article> </article>",
        "",
    ),
    "empty elements": (
        "<script src='x'/><svg/><p>1 < 2<br/><A HREF=/x/>up</A><!-->per",
        "1 < 2\nupper",
    ),
    "impossible references": (
        "&#xD800; &#" + "9" * 5000 + ";",
        "\N{REPLACEMENT CHARACTER} \N{REPLACEMENT CHARACTER}",
    ),
    # Pathological inputs: each takes minutes if any extraction step runs in quadratic time.
    "deep nesting": ("<div><h1></h1>" * 60_000 + FIRST_PARAGRAPH, FIRST_PARAGRAPH),
    "stray end tags": (
        "<i><div>" + "<b>" * 60_000 + "</i>" * 60_000 + FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
    ),
    "endless tag": (FIRST_PARAGRAPH + '<a b="' * 60_000, FIRST_PARAGRAPH),
    "endless comment": (FIRST_PARAGRAPH + "<!--" * 60_000, FIRST_PARAGRAPH),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_text_across_layouts(name):
    page, expected = PAGES[name]
    assert extract_article_text(page) == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.from_regex(
            r"</?(a|b|p|li|td|h1|div|html|form|main|article|nav|br)/?>", fullmatch=True
        )
        | st.text("<>!-[&#;x9, ", max_size=6)
    )
)
def test_malformed_html_yields_nonempty_whitespace_normalized_lines(parts):
    assert all(
        line and line == " ".join(line.split())
        for line in extract_article_text("".join(parts)).splitlines()
    )


def test_handles_null_empty_duplicate_and_large_pages(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        *[(None, "u", "<p>😀")] * 2,
        (3, "u", f"<p>{FIRST_PARAGRAPH}" * 20_000),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, "page_id long, url string, html string"), "text", "n_chars"
    )
    long_text = "\n".join([FIRST_PARAGRAPH] * 20_000)
    assert to_multiset(
        extract_main_text(pages_df).select("page_id", "url", "text", "n_chars")
    ) == to_multiset(
        [
            (1, None, "", 0),
            (2, "u", "", 0),
            *[(None, "u", "😀", 1)] * 2,
            (3, "u", long_text, len(long_text)),
        ]
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in pq.read_table(Path(sample_dir, "pages.parquet")).to_pylist():
        blocks = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_multiset(page_texts(spark, sample_dir)) == to_multiset(expected)
