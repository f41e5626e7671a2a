"""Tests for article extraction. All sites, pages and reader comments built here are synthetic."""

import html
import re

import pytest

from claimcloak.llm import queries
from claimcloak.llm.dom import parse_page
from claimcloak.llm.furniture import mark_boilerplate
from claimcloak.llm.html_extraction import extract_main_text
from claimcloak.operators.frames import literal_frame
from tests.llm.corpora import read_sample_rows, with_conflicting_columns
from tests.support import collect_sorted_rows

ARTICLE_TEXT = "A story that is long enough to be the most of its page."


def run_extraction(spark, rows, **options):
    pages_df = with_conflicting_columns(
        literal_frame(spark, rows, "page_id long, url string, html string")
    )
    return collect_sorted_rows(
        extract_main_text(pages_df, **options).select("page_id", "text")
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (None, []),
        ("<p>a &amp;amp; b&#233; &lt;p&gt; &copy;</p>", ["a &amp; bé <p> ©"]),
        (
            "<p> one\n\t<b>wo</b>rd <p><b>two<br>three<li>four",
            ["one word", "two", "three", "four"],
        ),
        (
            '<title>t</title><style>p{}</style><script>x="</p>"</script><!-- <p>c -->d',
            ["d"],
        ),
        ("<div>a<p>b</p>c</div></div></span>d", ["a", "b", "c", "d"]),
        (
            '<p hidden>a<p style="display: none">b<p>c<button>d</button> 1 < 2',
            ["c 1 < 2"],
        ),
        ("<b><p>bold</b> still</p><svg><text>e</text></svg>", ["bold still"]),
        ("<![odd]><div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=[
        "null",
        "references",
        "blocks",
        "code",
        "stray ends",
        "hidden",
        "misnested",
        "deep",
    ],
)
def test_parses_visible_text_into_blocks(markup, blocks):
    assert [block.text for block in parse_page(markup)[1]] == blocks


@pytest.mark.parametrize(
    "markup",
    [
        "<header><h1>Site</h1></header><nav>Home</nav><h1>Title</h1><p>{}<footer>End</footer>",
        "<div>Sale</div><article><header><h1>Title</h1></header><p>{}<aside>More</aside></article>",
        "<main><h1>Title</h1><p>{}</p><section id=comments><article>Nice!</article></section>",
        '<form><div class="page has-sidebar"><h1>Title</h1>{}<div class="cookieNotice">Agree',
        "<div><a href=/>Home</a> <a href=/b>Blog</a></div><div><h1>Title</h1><p>{}</div>",
        "<div><ul>"
        + "<li><a href=/>Another page</a>" * 50
        + "</ul><div><h2>Title</h2>{}</div>",
        "<article><h1>Title</h1><form>Sign up</form><p>{}<div class='ad-slot'>Buy</div></article>",
    ],
)
def test_detects_boilerplate_from_markup_of_single_page(markup):
    nodes, blocks = parse_page(markup.format(ARTICLE_TEXT))
    is_boilerplate = mark_boilerplate(nodes)
    assert [block.text for block in blocks if not is_boilerplate[block.node]] == [
        "Title",
        ARTICLE_TEXT,
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_style_tree_extracts_articles_per_site_without_markup_hints(spark):
    def make_page(*sections):
        return (
            "<div>Welcome"
            + "".join(f"<div>{section}</div>" for section in sections)
            + "</div>"
        )

    rows, expected = [], []
    for n in range(30):
        article = f"<h2>Title {n}</h2><p>{n}: {ARTICLE_TEXT}<p>Thanks."
        offer = f"Offer {n % 2}"
        rows.append(
            (n, f"https://One.example:8{n}/{n}", make_page("Home Blog", article, offer))
        )
        rows.append(
            (100 + n, f"http://two.example/{n}", make_page(article, offer, "Imprint"))
        )
        expected += [
            (page_id, f"Title {n}\n{n}: {ARTICLE_TEXT}\nThanks.")
            for page_id in (n, 100 + n)
        ]
    # Duplicates of one page dominate the first site and must not be mistaken for its template.
    rows += [rows[0]] * 200
    assert run_extraction(spark, rows, use_markup=False) == sorted(
        expected + [expected[0]] * 200
    )


def test_excludes_unlabeled_comments_and_table_layout_boilerplate(spark):
    layouts = [
        "<ul><li><a href=/>Home</a></ul><div class=x><div class=y><h1>{title}</h1></div>"
        "<div class=z><p>{story}</div></div><div class=q><p>Reader {n} says hello</div>",
        "<table><tr><td>Our motto<tr><td>Teaser {n}<td><h1>{title}</h1><p>{story}"
        "<tr><td>Imprint</table>",
    ]
    page_fields = [
        {"n": n, "title": f"Title {n}", "story": f"{ARTICLE_TEXT} {n}"}
        for n in range(10)
    ]
    rows = [
        (n, f"//{n % 2}.example", layouts[n % 2].format(**page_fields[n]))
        for n in range(10)
    ]
    assert run_extraction(spark, rows) == [
        (n, f"Title {n}\n{ARTICLE_TEXT} {n}") for n in range(10)
    ]


def test_preserves_text_of_edge_case_pages(spark):
    long_page = "".join(f"<p>Paragraph {n}" for n in range(30_000))
    dated_pages = [f"<div>Day {n}</div><div>{ARTICLE_TEXT * 3}</div>" for n in range(3)]
    rows = [
        (1, "http://a.example/", None),
        (2, None, "<p>no address"),
        (None, "?", "no id"),
    ]
    rows += [
        (3, "http://b.example/", long_page),
        (4, "http://c.example/", "<nav>only a menu</nav>"),
    ]
    rows += [
        (5 + n, "http://d.example/", markup) for n, markup in enumerate(dated_pages)
    ]
    assert run_extraction(spark, rows) == [
        (1, ""),
        (2, "no address"),
        (3, long_page.replace("<p>", "\n").strip()),
        (4, ""),
        *[(5 + n, f"Day {n}\n{ARTICLE_TEXT * 3}") for n in range(3)],
        (None, "no id"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(spark, []) == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_sample_rows(sample_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(queries.extract_articles(spark, sample_dir)) == sorted(
        expected
    )
