"""Test main-text extraction on synthetic sites with known article text."""

import html
import random
import re
from functools import partial

import pytest

from tests.llm.corpora import make_random_text, with_conflicting_columns
from tests.support import assert_same_rows
from txn_risk.llm import site_style_tree
from txn_risk.llm.dom import Page
from txn_risk.llm.pruning import prune_to_main_text
from txn_risk.llm.queries import page_texts, read_table
from txn_risk.llm.site_style_tree import extract_main_text, build_style_tree
from txn_risk.operators.joins import join_lookup

NAV_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "News", "About us")
)
COOKIE_NOTICE = "We keep a few small files on your device, and by reading on you agree to that and to our terms."

# The first four don't mark boilerplate with semantic tags or class names, so only the style tree can detect it.
TEMPLATES = {
    "bare": "<div>{notice}</div><div><h1>{title}</h1>{body}<div>{notice}</div></div><div>{rotating}</div>",
    "inside": "<article><h1>{title}</h1><div class=x7>{notice}</div>{body}<div class=q>{rotating}</div></article>",
    "talk": "<div class=a><h1>{title}</h1>{body}</div><div class=b><div><p>{unique}</div><div><p>{medium}</div></div>",
    "table": "<table><tr><td><ul>{links}</ul>{notice}<td><h1>{title}</h1>{body}<td><p>{unique}</table>",
    "semantic": (
        "<header><h1>Site</h1><nav><ul>{links}</ul></nav></header><main><article><header><h1>{title}</h1></header>"
        "{body}<footer>{unique}</footer></article><section id=comments><article><p>{long}</p></article></section>"
        "</main><aside>{unique}</aside><form>Mail <input><button>Send</button></form>"
    ),
    "classes": (
        '<div class="page with-sidebar"><div id="siteHeader">{unique}</div><div class="post post-{number}">'
        '<h1>{title}</h1><div class="text">{body}<div class="ad-slot">{unique}</div></div></div>'
        '<div class="comment"><p>{long}</div><div><ul><li><a href=/x>{unique}</a></ul></div></div>'
    ),
}


def site(name, num_pages, copies=1):
    """Yield (page_id, url, html, expected text) rows for a site built from the named template."""
    rng = random.Random(name)
    ads = [make_random_text(rng, 12) for _ in range(3)]
    for page_id in range(num_pages):
        blocks = [
            make_random_text(rng, 5),
            *(
                make_random_text(rng, rng.randint(1, 60))
                for _ in range(rng.randint(2, 6))
            ),
        ]
        blocks += ["A line that many articles end with."] * (page_id % 2)
        markup = TEMPLATES[name].format(
            title=blocks[0],
            body="".join(f"<p>{block}</p>" for block in blocks[1:]),
            links=NAV_LINKS,
            notice=COOKIE_NOTICE,
            number=page_id,
            rotating=rng.choice(ads),
            unique=make_random_text(rng, 8),
            medium=make_random_text(rng, 60),
            long=make_random_text(rng, 300),
        )
        for copy_index in range(copies):
            yield page_id, f"https://{name}{num_pages}.example.org/{page_id}?{copy_index}", markup, "\n".join(
                blocks
            )


def pages(spark, rows):
    return spark.createDataFrame(
        [row[:3] for row in rows], "page_id long, url string, html string"
    ).repartition(3)


def assert_extracts(spark, rows):
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    assert_same_rows(
        extract_main_text(with_conflicting_columns(pages(spark, rows))), expected
    )


@pytest.mark.parametrize(
    "copies", [1, 4], ids=["distinct pages", "every page under four addresses"]
)
def test_extracts_only_article_text(spark, copies):
    assert_extracts(
        spark, [row for name in TEMPLATES for row in site(name, 20, copies)]
    )


@pytest.mark.parametrize(
    "broadcast", [True, False], ids=["broadcast joins", "salted joins"]
)
def test_removes_boilerplate_of_rare_templates_on_hot_host(
    spark, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(
            site_style_tree, "join_lookup", partial(join_lookup, max_broadcast_bytes=0)
        )
    rows = [*site("semantic", 1960), *site("bare", 20), *site("inside", 10, copies=2)]
    assert_extracts(
        spark,
        [(page_id, "https://hot.example.org/", *rest) for page_id, _, *rest in rows],
    )


def test_boilerplate_only_pages_are_empty_even_when_articles_are_rare(spark):
    rng = random.Random(3)
    url = "https://sparse.example.org/"
    notice = f"<div>{COOKIE_NOTICE}</div>"
    articles = [
        (1, url, f"{notice}<article><p>{text}", text)
        for text in (make_random_text(rng, 80), make_random_text(rng, 80))
    ]
    assert_extracts(spark, [*articles, *[(2, url, notice, "")] * 200])


def test_unmarked_notices_are_not_removed_without_style_tree():
    for name in ("bare", "inside"):
        assert COOKIE_NOTICE in prune_to_main_text(Page(next(site(name, 1))[2]), {})


def test_style_tree_node_importance(spark):
    rows = [
        (
            n,
            "http://a.example.org",
            f"<p>same</p><h1>own {n}</h1><div>{n % 2}{'<br>' * (n % 2)}",
        )
        for n in range(4)
    ]
    nodes_df = build_style_tree(pages(spark, rows)).filter("mean_chars > 0")
    expected = [
        (4.0, 4, 1, 0.0, 0.25, 0.25),
        (5.0, 4, 1, 0.0, 1.0, 1.0),
        (1.0, 4, 2, 0.5, 0.5, 0.5),
    ]
    assert_same_rows(
        nodes_df.select(
            "mean_chars", "pages", "styles", "presentation", "content", "importance"
        ),
        expected,
    )


def test_handles_edge_case_pages(spark):
    long_text = make_random_text(random.Random(1), 400_000)
    rows = [
        *site("semantic", 1),
        *site("classes", 1),
        *site("bare", 8),
        (6, "https://bare8.example.org/empty", f"<div>{COOKIE_NOTICE}</div>", ""),
        *[
            (
                7,
                "http://twins.example.org",
                "<article><h1>T</h1><p>Same</article>",
                "T\nSame",
            )
        ]
        * 5,
        (None, None, "<p>No address", "No address"),
        (2, "not an address", None, ""),
        (3, "http://b.example.org", "", ""),
        (4, "http://b.example.org", "<nav>Menu</nav><footer>End</footer>", ""),
        (5, "http://b.example.org", f"<p>{long_text}", long_text),
    ]
    assert_extracts(spark, rows)
    assert_extracts(spark, [])


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<p>a &amp; b&nbsp;&#233; &lt;i&gt; 1 < 2", "a & b é <i> 1 < 2"),
        (
            "<p>un<b>broken</b>\n  word<br>next<p><i>unclosed<P>third",
            "unbroken word next\nunclosed\nthird",
        ),
        (
            '<title>T</title><script>x = "</p>"</script><style>p {}</style><!-- <p>no --><p title="a > b">yes',
            "yes",
        ),
        (
            "<article><p>A</p><ul><li>B<li>C</ul><table><tr><td>D<td>E</table>F</article>",
            "A\nB\nC\nD\nE\nF",
        ),
        (
            "<p>seen</p></div></span><p hidden>no<p style='display: none'>no</p><script>never closed",
            "seen",
        ),
        ("<form><nav>menu</nav>one<br>line<br>\n<br>two</form>", "one line\ntwo"),
        ("<div>" * 5000 + "deep" + "</div>" * 5000, "deep"),
        ("<p>cut <a href='" + "<a x=" * 20_000, "cut"),
    ],
    ids=[
        "references",
        "inline tags",
        "unseen parts",
        "lists and tables",
        "hidden",
        "in a form",
        "deep",
        "cut off",
    ],
)
def test_handles_malformed_and_unusual_markup(markup, text):
    assert prune_to_main_text(Page(markup), {}) == text


@pytest.mark.parametrize("depth", [130, 5000])
def test_elements_under_deeply_nested_unclosed_tags_are_pruned_individually(depth):
    body = "<nav>Menu</nav><article><h1>Title</h1><p>Story</article><div id=comments>Reply</div><footer>End</footer>"
    assert prune_to_main_text(Page("<div>" * depth + body), {}) == "Title\nStory"


def test_page_texts_query_extracts_every_article(spark, data_dir):
    expected = []
    for page_id, url, markup in read_table(spark, data_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_texts(spark, data_dir), expected)
