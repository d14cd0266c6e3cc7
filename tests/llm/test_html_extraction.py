"""Tests for HTML main-text extraction, using synthetic sites."""

import re
from html import unescape
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    generate_prose,
    with_conflicting_columns,
)
from tests.rows import assert_rows
from trackmill.llm import queries
from trackmill.llm.html_extraction import infer_templates, extract_main_text
from trackmill.llm.html_template import Template, extract_article_text
from trackmill.llm.html_tokens import tokenize

PAGE_SCHEMA = "page_id long, url string, html string"
LEGAL_BOILERPLATE = generate_prose(999, 1200)

# These layouts avoid semantic container tags, classes and IDs, and the legal boilerplate is longer than any article.
LAYOUTS = {
    "classes": """<div class=a>{menu}</div><div class=b><div class=c><h1>{title}</h1><div class=d>{paragraphs}
        <p>Thanks for reading!</p></div></div><div class=e>{advert}</div></div><div class=f>{comments}</div>
        <div class=g><p>{legal}</p></div>""",
    "bare": "<div>{menu}</div><div>{advert}</div><div><h1>{title}</h1>{paragraphs}</div><div><p>{legal}</p></div>",
    "table": """<table><tr><td>{menu}<td><h2>{title}</h2>{paragraphs}<td>{advert}<tr><td>{legal}</table>""",
    "nested": """<div id=x><h1>{title}</h1>{paragraphs}<h3>Read on</h3>{menu}<div class=f>{comments}</div></div>
        <div id=y>{legal}</div>""",
    "lines": "<div class=m>{advert}</div><div class=n><h1>{title}</h1>{lines}</div><div class=o>{legal}</div>",
}


def make_site_page(layout, seed):
    """Generate a page and return its HTML and expected article text."""
    rng = Random(seed)
    title, *paragraphs = (
        generate_prose(rng.random(), n_words)
        for n_words in [5, *[rng.randint(20, 60)] * (1 + seed % 4)]
    )
    comment_template = "<div class=h><div class=i>{}</div><div class=j>{}</div></div>"
    html = LAYOUTS[layout].format(
        title=title,
        paragraphs="".join(f"<p>{text}" for text in paragraphs),
        lines="".join(f"<div>{text}</div>" for text in paragraphs),
        menu=f"<ul>{''.join(f'<li><a href=/>{generate_prose(rng.random(), 4)}</a>' for _ in range(seed % 3 + 3))}</ul>",
        advert=generate_prose(rng.random(), 30),
        comments="".join(
            comment_template.format(
                generate_prose(rng.random(), 2), generate_prose(rng.random(), 30)
            )
            for _ in range(seed % 7)
        ),
        legal=LEGAL_BOILERPLATE,
    )
    return html, " ".join(" ".join([title, *paragraphs]).split())


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 20, 0], ids=["broadcast", "salted join"]
)
def test_inferred_templates_remove_boilerplate(spark, max_broadcast_bytes):
    rows = [
        (f"https://{layout}.example.org/{n}", *make_site_page(layout, n))
        for layout in LAYOUTS
        for n in range(12)
    ]
    pages_df = spark.createDataFrame(rows, "url string, html string, article string")
    result_df = extract_main_text(pages_df, max_broadcast_bytes=max_broadcast_bytes)
    assert_rows(
        result_df.select("url", "text"), [(url, article) for url, _, article in rows]
    )
    assert not any(
        extract_article_text(tokenize(html), Template()) == article
        for _, html, article in rows
    )


def assert_articles_extracted(spark, pages_by_host, **options):
    """Assert that extraction returns the expected text for each host's (html, article) pairs."""
    rows = [
        (f"https://{host}.example.org/{n}", *page)
        for host, pages in pages_by_host.items()
        for n, page in enumerate(pages)
    ]
    result_df = extract_main_text(
        spark.createDataFrame(rows, "url string, html string, article string"),
        **options,
    )
    assert_rows(
        result_df.select("url", "text"), [(url, article) for url, _, article in rows]
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0], ids=["broadcast", "join"])
def test_extracts_articles_regardless_of_layout_frequency(spark, max_broadcast_bytes):
    pages_by_host = {}
    for main_layout in LAYOUTS:
        # Each of the other four layouts accounts for 5% of the host's pages.
        pages_by_host[main_layout] = [
            make_site_page(layout, n)
            for layout in LAYOUTS
            if layout != main_layout
            for n in range(12)
        ]
        pages_by_host[main_layout] += [
            make_site_page(main_layout, n) for n in range(100, 292)
        ]
    pages_by_host["even"] = [
        make_site_page(layout, n) for layout in LAYOUTS for n in range(12)
    ]
    pages_by_host["wrapped"] = [
        (f"<div id=app>{html}</div>", article)
        for html, article in pages_by_host["bare"]
    ]
    pages_by_host["many"] = [
        (f"<div id={div_id}>{html}</div>", article)
        for div_id in "pqrstu"
        for html, article in pages_by_host["even"]
    ]
    assert_articles_extracted(
        spark, pages_by_host, max_broadcast_bytes=max_broadcast_bytes
    )


def test_same_element_can_have_different_roles_across_layouts(spark):
    swapped_layout = (
        "<div>Home</div><div><h1>{}</h1><p>{}</div><div><p>{}</div><div>End</div>"
    )
    articles = [(generate_prose(n, 5), generate_prose(n + 50, 40)) for n in range(4)]
    pages = [
        (
            swapped_layout.format(*parts, LEGAL_BOILERPLATE),
            " ".join(" ".join(parts).split()),
        )
        for parts in articles
    ]
    assert_articles_extracted(
        spark, {"a": pages + [make_site_page("bare", n) for n in range(76)]}
    )


def test_template_matching_tolerates_optional_blocks(spark):
    def prepend_block(css_class, page):
        return f"<div class={css_class}>Hello</div>{page[0]}", page[1]

    common_pages = [make_site_page("bare", n) for n in range(100, 220)]
    pages_by_host = {
        "unique": common_pages
        + [
            prepend_block("z" * (n + 1), make_site_page("classes", n))
            for n in range(12)
        ],
        "copies": common_pages + [prepend_block("z", make_site_page("bare", 1))] * 4,
        "alike": [
            prepend_block("z" if n % 4 == 3 else "y", make_site_page("lines", n))
            for n in range(16)
        ],
    }
    assert_articles_extracted(spark, pages_by_host)


def test_preserves_block_shared_by_few_articles(spark):
    html, article = make_site_page("bare", 0)
    page_with_quote = (
        html.replace("<h1>", "<div class=q>A saying.</div><h1>"),
        f"A saying. {article}",
    )
    assert_articles_extracted(
        spark,
        {
            "a": [page_with_quote] * 4
            + [make_site_page("bare", n) for n in range(1, 40)]
        },
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0], ids=["broadcast", "join"])
def test_precomputed_templates_apply_to_unseen_pages(spark, max_broadcast_bytes):
    train_df = spark.createDataFrame(
        [(n, "http://a/", make_site_page("classes", n)[0]) for n in range(12)],
        PAGE_SCHEMA,
    )
    html, article = make_site_page("classes", 50)
    cases = [
        (1, "http://a/", html, article),
        (2, "http://a/", f"<div class=z>Hello</div>{html}", article),
    ] * 2
    cases += [(3, None, "<p>x", "x"), (4, "http://b/", None, "")]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([case[:3] for case in cases], PAGE_SCHEMA),
        "layout",
        "members",
    )
    result_df = extract_main_text(
        pages_df, infer_templates(train_df), max_broadcast_bytes=max_broadcast_bytes
    )
    assert_rows(result_df.select("page_id", "url", "html", "text"), cases)
    assert_conflicting_columns_preserved(result_df)


def test_preserves_partially_shared_lines_and_near_duplicate_articles(spark):
    shared_line = "All rights reserved."
    duplicate_text = " ".join(generate_prose(1, 80).split())
    articles = [
        ("a", [" ".join(generate_prose(n, 40).split()), *[shared_line] * (n % 4 > 0)])
        for n in range(12)
    ]
    articles += [("b", [duplicate_text, f"Edit {n}"]) for n in range(6)]
    rows = [
        (f"http://{host}/", f"<div>{''.join(f'<p>{text}' for text in texts)}</div>")
        for host, texts in articles
    ]
    result_df = extract_main_text(
        spark.createDataFrame(rows, "url string, html string")
    )
    assert_rows(result_df.select("text"), [(" ".join(texts),) for _, texts in articles])


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("just  text", "just text"),
        (
            "<p>a&amp;lt;b &#x263A;&nbsp;c &unknown; 1 < 2<p>d<b>e</b>f<br>g",
            "a&lt;b ☺ c &unknown; 1 < 2 def g",
        ),
        (
            "<title>t</title><script>'</p>'</SCRIPT><style>p{}</style><!-- <p>x --><p title='a>b'>y",
            "y",
        ),
        ("<nav>menu</nav><footer>end</footer>", ""),
        (
            "<article><header><h1>T</h1>by me</header><p>x</p><div class=share-bar>s</div><article>c</article>",
            "T x",
        ),
        (
            "<form><div class=has-sidebar><h1>T</h1><p>all of the text</p><form><p>Sign up</form>",
            "T all of the text",
        ),
        (
            "<main><p>a<span hidden>b</span> c</p><p style='display: none'>d</p></main><p>elsewhere</p>",
            "a c",
        ),
        (
            "<div><section><p>one</p></section><section><p>and two</p></section></div>",
            "one and two",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>",
            "a b c d",
        ),
        (
            "<div class='page with-sidebar'><p>text</p><div class=sidebar>much longer</div></div>",
            "text",
        ),
        (
            "<div>ad</div><h1>T</h1><div class=a>lead</div><div class=b><p>the body of the text</div><p>end<div id=c>x",
            "T lead the body of the text end",
        ),
        ("<div>ad</div><h1>T</h1><p>text", "T text"),
        (
            "<div><h1>T</h1><p>short one</div><div class=x><p>a remark that is longer</div>",
            "T short one",
        ),
        (
            "<header><h1>Site</h1></header><p><a href=/>Home</a> | <a href=/b>Blog</a><p>text",
            "text",
        ),
        ("<main><div><p>a</p></div><div><p>bb</p></div></main>", "a bb"),
        ("</div></p><p>cut <a href='x", "cut"),
        ("<p>&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_single_page_with_empty_template(html, text):
    assert extract_article_text(tokenize(html), Template()) == text


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = " ".join(generate_prose(3, 100_000).split())
    cases = [
        (1, None, "<p>x", "x"),
        (2, "no url", None, ""),
        (None, "http://a/", "", ""),
        (3, "http://b/", long_text, long_text),
    ]
    cases += [(4, "http://a/", "<article><p>same</p></article>", "same")] * 5
    pages_df = with_conflicting_columns(
        spark.createDataFrame([case[:3] for case in cases], PAGE_SCHEMA),
        "text",
        "classes",
    )
    result_df = extract_main_text(pages_df)
    assert_rows(result_df.select("page_id", "url", "html", "text"), cases)
    assert_conflicting_columns_preserved(result_df)


def test_handles_empty_input(spark):
    pages_df = spark.createDataFrame([], PAGE_SCHEMA)
    assert_rows(extract_main_text(pages_df, infer_templates(pages_df)), [])


def test_page_texts_job_extracts_sample_articles(spark, corpus_dir):
    expected = []
    for page in pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist():
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.page_texts(spark, corpus_dir), expected)
