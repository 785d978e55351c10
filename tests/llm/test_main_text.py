"""Test main text extraction on well-formed and malformed synthetic pages in several layouts."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftlens.llm import queries
from driftlens.llm.main_text import extract_main_text, main_text_of
from tests.llm.support import make_documents_df, collect_by_doc_id, generate_text
from tests.support.tables import read_stored_rows, collect_sorted_tuples

ONE, TWO, THREE, NOISE = (
    f"{generate_text(n, 12)}, {generate_text(n + 9, 15)}." for n in range(4)
)
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
LINKS = "<ul>" + f'<li><a href="/x">{generate_text(5, 6)}</a></li>' * 8 + "</ul>"
COMMENTS_HTML = f"<div><b>Reader</b><p>{NOISE}</p></div>" * 12

LAYOUTS = {
    "semantic": f"""<title>No</title><header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>
        <h1>Title</h1>{BODY}<footer>Filed under x</footer></article></main>
        <aside><article><p>{NOISE}</p></article></aside><footer><p>{NOISE}</p></footer>""",
    "named": f"""<body class="has-sidebar"><div id="cookieBar"><p>{NOISE}</p></div>
        <div class="post"><h1>Title</h1><div class="entry-content">{BODY}</div>
        <div class="share-buttons">Tell a friend</div></div><div id="comments">{COMMENTS_HTML}</div>""",
    "unnamed": f"""<div><div>{LINKS}</div><div><h1>Title</h1>{BODY}<div>More: {LINKS}</div></div>
        <div>Buy now, and save.</div></div><div>All rights reserved.</div>""",
    "unnamed comments": f"<div><div><h1>Title</h1>{BODY}</div><div>{COMMENTS_HTML}</div></div>",
    "table": f"<table><tr><td>{LINKS}<td><h1>Title</h1>{BODY}<td>Buy now<tr><td>Imprint</table>",
    "line breaks": f"<div>{LINKS}</div><div>Title<br>{ONE}<br><br>{TWO}<br/>{THREE}</div>",
    "split by adverts": f"""<div><h1>Title</h1><div class="c"><p>{ONE}</p><p>{TWO}</p></div>
        <div class="ad-slot"><p>{NOISE}</p></div><div class="c"><p>{THREE}</p></div></div>""",
    "wrapped paragraphs": "<div><h1>Title</h1>"
    + "".join(f"<div><div><p>{text}</p></div></div>" for text in (ONE, TWO, THREE))
    + f"</div><div>{LINKS}</div>",
    "sections": f"""<article><header><h1>Title</h1></header><section><p>{ONE}<p>{TWO}</section>
        <form><p>{NOISE}</p><button>Sign up</button></form><section><p>{THREE}</section>
        <section class="comments"><article>{COMMENTS_HTML}</article></section></article>""",
    "in a form": f"<form><div>{LINKS}</div><div><h1>Title</h1>{BODY}</div></form>",
    "hidden parts": f"""<article><h1>Title</h1><script>a="</p>{NOISE}"</script><style>p{{}}</style>
        <!-- <p>{NOISE} --><p hidden>{NOISE}<div style="display: none">{NOISE}</div>{BODY}
        <span class="sponsored">Buy now</span><noscript><p>{NOISE}</p></noscript></article>""",
    "cut off": f'<head><body><ARTICLE><h1>Title<p><b>{ONE}<p>{TWO}</i><p>{THREE}<a href="/no',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    assert main_text_of(LAYOUTS[layout]).split("\n") == ["Title", ONE, TWO, THREE]


def test_preserves_all_article_content():
    page = f"""<article><h2>A &amp; B&#33;</h2><p> un<i>bro</i>ken,\n\t&nbsp;spaced &lt;p&gt; </p>
        <p>See <a href="/x">this longer link</a>.</p><ul><li>Hi<li>Hi</ul><blockquote>Q</blockquote>
        <pre>a\n  b</pre><table><tr><td>1<td>2</table><p>{ONE}</p></article>"""
    blocks = [
        "A & B!",
        "unbroken, spaced <p>",
        "See this longer link.",
        "Hi",
        "Hi",
        "Q",
        "a b",
    ]
    assert main_text_of(page).split("\n") == [*blocks, "1", "2", ONE]


def test_handles_empty_deeply_nested_and_long_pages(spark):
    expected_by_page = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav><footer>{NOISE}</footer>": "",
        LINKS: "",
        "just text": "just text",
        f"<div>{NOISE}</div><article><h1>Hi</h1></article>": "Hi",
        "<div>" * 20_000 + ONE: ONE,
        f"<p>{ONE}" * 15_000: "\n".join([ONE] * 15_000),
    }
    extracted_df = make_documents_df(spark, list(expected_by_page)).withColumn(
        "text", extract_main_text("text")
    )
    assert collect_by_doc_id(extracted_df, "text") == list(expected_by_page.values())


TAG_FRAGMENTS = (
    "<p> </p> <div> </div> <li> <td> <ul> </a> <h1> <svg> <article> <form> <br/>"
)
MALFORMED_FRAGMENTS = [
    "<",
    ">",
    "<!--",
    "<![x[",
    "<?",
    "&#",
    "&#x110000;",
    "9" * 5000,
    "<script>",
    "a, b",
    '="',
]


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*TAG_FRAGMENTS.split(), "<a href=x>", *MALFORMED_FRAGMENTS])
    ).map("".join)
)
def test_normalises_whitespace_for_arbitrary_markup(page):
    assert all(
        block == " ".join(block.split()) for block in main_text_of(page).split("\n")
    )


def test_extracts_article_element_from_stored_pages(spark, small_tables):
    expected = []
    for row in read_stored_rows(small_tables, "pages"):
        article_html = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert collect_sorted_tuples(queries.page_texts(spark, small_tables)) == sorted(
        expected
    )
