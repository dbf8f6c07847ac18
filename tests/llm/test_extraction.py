"""Tests for main-text extraction from pages with known article text. All sites and pages are synthetic."""

import html
import json
import re
from collections import Counter
from random import Random

import pytest

from airmart.llm import extraction, queries, tables
from airmart.llm.markup import Page
from airmart.llm.templates import ROOT_SLOT, Template, infer_templates
from tests.llm.support import collect_by_id, prose, with_conflicting_columns
from tests.support import collect_records, collect_tuples

PAGE_SCHEMA = "page_id long, url string, html string"

# Only the first layout uses semantic markup. In the others, the article must be inferred from the recurring structure.
LAYOUTS = {
    "marked.test": """<body class="has-sidebar"><header><h1>Site</h1><nav>{links}</nav></header>
        <div id="cookieBar">{filler}</div><form><main><article><header><h1>{title}</h1></header>{paragraphs}
        <div class="inline-ad">{filler}</div><section id="comments">{comments}</section></article></main></form>
        <aside><article>{filler}</article></aside><footer>{filler}</footer>""",
    "boxes.test": """<body><div class="box k1">{links}</div><div class="box k2">{filler}</div><div class="box k3">
        <div class="box k4"><h1>{title}</h1><p class="box k8">Printed on request.</p>{paragraphs}
        <p>Tell a friend!</p></div><div class="box k5">{comments}</div></div><div class="box k6">{legal}</div></body>""",
    "table.test": """<body><table><tr><td>{links}<br>{filler}<td><h1>{title}</h1>{paragraphs}<td>{legal}</table>""",
    "bare.test": """<body><div>{legal}</div><div><h1>{title}</h1><div>{paragraphs}</div></div><div>{filler}</div>""",
}


def site(
    host: str, num_pages: int, rng: Random, layout: str = ""
) -> list[tuple[str, str, str]]:
    """Generate (URL, HTML, article text) per page. A third share one article, and one article is shorter than its ads."""
    legal_text = prose(rng, 400)
    shared_blocks = [prose(rng, 40) for _ in range(3)]
    pages = []
    for page_index in range(num_pages):
        blocks = (
            shared_blocks
            if page_index % 3 == 0
            else [prose(rng, 50) for _ in range(rng.randint(2, 6))]
        )
        title, *paragraphs = blocks = (
            ["Brief", "Nothing new."] if page_index == 1 else blocks
        )
        source = (layout or LAYOUTS[host]).format(
            title=title,
            paragraphs="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            links="".join(
                f'<a href="/{link}">{prose(rng, 3)}</a> '
                for link in range(rng.randint(3, 40))
            ),
            comments="".join(
                f'<div class="box k7"><p>{prose(rng, 70)}</div>'
                for _ in range(rng.randint(0, 6))
            ),
            filler=prose(rng, 25),
            legal=legal_text,
        )
        pages.append(
            (
                f"https://{'WWW.' * (page_index % 2)}{host}/{page_index}",
                source,
                " ".join(blocks),
            )
        )
    return pages


@pytest.fixture(scope="module")
def crawl(spark):
    pages = [page for host in LAYOUTS for page in site(host, 24, Random(host))]
    pages_df = spark.createDataFrame(
        [(page_id, url, source) for page_id, (url, source, _) in enumerate(pages)],
        PAGE_SCHEMA,
    )
    pages_df = with_conflicting_columns(pages_df.coalesce(2))
    return pages_df, infer_templates(pages_df), [article for _, _, article in pages]


def test_extracts_articles_from_every_layout(crawl):
    pages_df, templates_df, articles = crawl
    assert collect_by_id(
        extraction.extract_page_texts(pages_df, templates_df), "text", key="page_id"
    ) == dict(enumerate(articles))


def test_infers_separate_templates_for_rare_layouts_on_large_hosts(spark):
    rng = Random(1)
    bare = LAYOUTS["bare.test"]
    boxes = LAYOUTS["boxes.test"]
    shop_layouts = {
        name: layout.replace("<body>", "<body><div id=shop>")
        for name, layout in LAYOUTS.items()
    }
    layout_mixes = {
        "two-percent.test": [(boxes, 1176), (bare, 24)],
        "same-boxes.test": [
            ("<body><div><h1>{title}</h1>{paragraphs}</div><div>{filler}</div>", 500),
            (bare, 24),
        ],
        "fewer-boxes.test": [(bare + "<div>{links}</div>", 500), (bare, 24)],
        "all-rare.test": [
            (bare.replace("<div>", f"<div id=s{n}a>", 1), 6) for n in range(25)
        ],
        "rare-in-rare.test": [
            (bare, 1700),
            (shop_layouts["boxes.test"], 80),
            (shop_layouts["table.test"], 4),
        ],
        "variant.test": [
            (boxes, 100),
            (boxes.replace("</h1>", "</h1><p class=k9>Corrected.</p>"), 3),
        ],
        "plain.test": [(bare, 24)],
    }
    pages = [
        page
        for host, mix in layout_mixes.items()
        for layout, count in mix
        for page in site(host, count, rng, layout)
    ]
    revision_html = "<body><div><h1>One story</h1><p>Take {}</p><blockquote>Quoted.</blockquote></div><div>x</div>"
    pages += [
        (
            f"//same-boxes.test/v{n}",
            revision_html.format(n),
            f"One story Take {n} Quoted.",
        )
        for n in range(12)
    ]
    pages_df = spark.createDataFrame(
        [(page_id, url, source) for page_id, (url, source, _) in enumerate(pages)],
        PAGE_SCHEMA,
    )
    texts = collect_by_id(
        extraction.extract_page_texts(pages_df), "text", key="page_id"
    )
    mismatched_urls = [
        url
        for page_id, (url, _, article) in enumerate(pages)
        if texts[page_id] != article
    ]
    assert not Counter(
        url.split("/")[2].removeprefix("WWW.") for url in mismatched_urls
    )


def test_article_element_is_selected_based_on_its_content():
    def extract_text(source: str) -> str:
        return extraction.extract_main_text(Page(source), Template(None))

    story = prose(Random(2), 100)
    card = "<article class=card><p>Read this next.</article>"
    assert (
        extract_text(f"<body><div><h1>Title</h1><p>{story}</div>{card}")
        == f"Title {story}"
    )
    assert (
        extract_text(f"<body>{card}<div><h1>Title</h1><p>{story}</div>")
        == f"Title {story}"
    )
    sections = "".join(f"<section id={name}>{story}</section>" for name in "abc")
    assert extract_text(
        f"<body><div>{story * 4}</div><article>{sections}</article>"
    ) == " ".join([story] * 3)


def test_layouts_without_semantic_markup_require_a_template():
    for host in ("boxes.test", "table.test", "bare.test"):
        _, source, article = site(host, 2, Random(host))[1]
        assert extraction.extract_main_text(Page(source), Template(None)) != article


@pytest.mark.parametrize(
    ("host", "tokens"),
    [("bare.test", 2), ("boxes.test", 4)],
    ids=["paragraphs", "comments"],
)
def test_template_nests_repeating_class_in_slot_of_root_class(crawl, host, tokens):
    """In the boxes layout, one paragraph holds static text of the root class, so the paragraph class crosses that class."""
    classes = json.loads(collect_by_id(crawl[1], "template", key="host")[host])[
        "classes"
    ]
    (root_class,) = (
        token_class for token_class in classes if token_class["slot"] == ROOT_SLOT
    )
    assert (root_class["pages"], root_class["repeats"]) == (24, False)
    nested = [
        (len(token_class["tokens"]), token_class["repeats"])
        for token_class in classes
        if token_class["slot"] in root_class["tokens"]
    ]
    assert nested == [(tokens, True)]


def test_crossing_or_out_of_order_classes_do_not_match():
    classes = [
        {"tokens": [2, 4], "pages": 9},
        {"tokens": [6, 8], "pages": 5},
        {"tokens": [10, 12], "pages": 5},
    ]
    layout = Template(json.dumps({"classes": classes})).match(
        [2, 6, 1, 4, 8, 10, 12, 12, 10]
    )
    assert layout.orders == {0: (2, 4)}
    assert layout.slots == [2, 2, 2, *[ROOT_SLOT] * 6]


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("plain < text &amp;amp; more", "plain < text &amp; more"),
        (
            "<P title='a>b'>un<b>bro</b>ken&#x1F600;<BR>next\n\t line<p>&nbsp;last",
            "unbroken😀 next line last",
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>no --><p>yes</i></div>',
            "yes",
        ),
        (
            "<p>a <span hidden>b <span>c</span> d</span> e<p style='display: none'>f",
            "a e",
        ),
        (
            "<p>See <a href=x>it</a>.<ul><li>one<li>two</ul><ol><li><a>home</a><li><a>up</a>",
            "See it. one two",
        ),
        (
            "<div id=masthead><h1>Site</h1></div><div class=sidebar-left><h1>T</h1><p>x<p class=ad>y</div>",
            "T x",
        ),
        (
            "<div id=a><h1>T</h1><div id=b>lead</div><div id=c><p>long text</div><div id=d>by</div>",
            "T lead long text",
        ),
        (
            "<h2 id=related-work>Work</h2><pre>x <span class=comment># y</span></pre>",
            "Work x # y",
        ),
        ("<p>cut<a href='", "cut"),
        pytest.param(f"a&#{'9' * 5000};b", "a\ufffdb", id="endless reference"),
        ("<nav>only a menu</nav>", ""),
    ],
)
def test_extracts_text_from_single_page_without_template(source, text):
    assert extraction.extract_main_text(Page(source), Template(None)) == text


def test_handles_edge_case_rows_and_empty_input(spark):
    deeply_nested_html = "<div>" * 5000 + "<p>word " * 20_000
    rows = [
        (1, None, None),
        (2, "no url", ""),
        (None, "//a.test", "é😀"),
        *[(3, "http://a.test/", "<p>x")] * 4,
    ]
    extracted_df = extraction.extract_page_texts(
        spark.createDataFrame(
            [*rows, (4, "http://a.test", deeply_nested_html)], PAGE_SCHEMA
        ).coalesce(1)
    )
    assert collect_tuples(extracted_df, "page_id", "n_chars") == [
        (1, 0),
        (2, 0),
        *[(3, 1)] * 4,
        (4, 99_999),
        (None, 2),
    ]
    assert (
        extraction.extract_page_texts(spark.createDataFrame([], PAGE_SCHEMA)).collect()
        == []
    )


def test_extracts_articles_from_stored_pages(spark, medium_tables):
    html_by_id = collect_by_id(
        tables.read_pages(spark, medium_tables), "html", key="page_id"
    )
    for row in collect_records(queries.page_texts(spark, medium_tables)):
        article_html = re.search(
            "<article>(.*)</article>", html_by_id.pop(row["page_id"]), re.DOTALL
        )[1]
        assert row["text"] == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article_html)).split()
        )
    assert not html_by_id
