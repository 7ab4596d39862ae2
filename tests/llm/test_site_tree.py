"""The sites, ads and reader comments used in these tests are synthetic."""

import html
import re
from collections import Counter

import pytest

from runframe.llm.markup import parse_page
from runframe.llm.queries import main_text
from runframe.llm.site_tree import extract_main_text
from tests.llm.corpora import (
    collect_multiset,
    generate_text,
    table,
    with_colliding_columns,
)
from tests.support import NO_BROADCASTS, configured

LINKS = "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a>' for n in range(6))

# Templates whose markup identifies each section, so a single page is enough for extraction.
SEMANTIC_TEMPLATES = {
    "semantic": """<header><h1>The site</h1><p>{motto}</p></header><nav><ul>{links}</ul></nav>
        <div class="cookie-notice">{notice}</div><main><article><header><h1>{title}</h1></header>
        {first}<div class="ad">{advert}</div>{rest}<footer>{motto}</footer></article>
        <section id="comments"><article>{comments}</article></section></main>
        <aside>{teaser}</aside><form><p>{motto}<input></form><footer>{notice}</footer>""",
    "classes": """<form id="all"><div class="page has-sidebar"><div id="topMenu">{links}</div>
        <div class="content-sidebar-wrap"><div class="post post-{n} comments-open">
        <h1 class="entry-title">{title}</h1><div class="entry">{first}{rest}
        <span class="sponsored">{advert}</span><div style="display: none">{teaser}</div></div></div>
        <div class="comment-list">{comments}</div><div class="sidebar">{teaser}</div></div>
        <div role="contentinfo">{notice}</div></div></form>""",
    "landmark": """<div>{notice}</div>{motto}<article><h1>{title}</h1><div>{first}</div>
        <div>{rest}</div></article><div>{comments}</div>""",
    "main-header": """<header>{motto}</header><main><header><h1>{title}</h1></header>
        <div>{first}{rest}</div></main><footer>{notice}</footer>""",
    "entry-header": """<header><h1>The site</h1></header><div class="post">
        <header class="entry-header"><h1>{title}</h1></header><div>{first}{rest}</div></div>""",
    "captions": """<article><h1>{title}</h1>{first}<div><small>Advertisement</small><p>{teaser}</p>
        </div><p>Sponsored</p>{rest}<section><h2>{n} comments</h2>{comments}</section>
        <div><div><h4>Read more</h4></div><p>{teaser}</p></div></article>""",
    "thread-inside": """<div class="k1"><h1>{title}</h1>{first}{rest}
        <div class="k2"><h3>{advert}</h3>{thread}</div></div>""",
    "thread-beside": """<div><div><h2>{title}</h2>{first}{rest}</div>
        <div>{thread}{thread}{thread}{thread}</div></div>""",
    "thread-closed": """<div><h1>{title}</h1>{first}{rest}<div><div><h4>Ann</h4><p>{teaser}</p>
        <a href="#r">Reply</a></div><div><p>{teaser}</p>Bo</div></div></div>""",
    "teasers": """<div><h1>{title}</h1>{first}{rest}<div>
        <div><h4><a href="/a">{advert}</a></h4><p>{teaser}</p></div>
        <div><h4><a href="/b">{motto}</a></h4><p>{teaser}</p></div></div></div>""",
    "thread-flat": "<div>{links}</div><h1>{title}</h1>{first}{rest}<h3>Comments</h3>{thread}",
}
# Templates whose boilerplate can only be detected by comparing multiple pages.
NON_SEMANTIC_TEMPLATES = {
    "bare": """<div>{motto}</div><div><ul>{links}</ul></div><div><h2>{title}</h2>{first}
        <div>{notice}</div>{rest}</div><div>{notice} <div>{n}</div></div>""",
    "table": """<table><tr><td colspan=2>{motto}<tr><td>{links}<td><h1>{title}</h1>{first}{rest}
        <td>{advert}<tr><td>{notice}</table>""",
    "opaque": """<div class="x1">{notice}</div><div class="x2"><h1>{title}</h1></div>
        <div class="x3"><div class="x4ad9">{first}</div><div class="x5">{motto}</div>
        <div class="x4ad9">{rest}</div></div><div class="x6"><p>{teaser}<p>{advert}</div>""",
    "headless": """<div>{motto}</div><div><p>{notice}<p>{motto}</div><div>
        <div><b>{title}</b>{first}{rest}</div><div><b>About</b><p>{notice}</p></div></div>""",
    "thread-list": """<div><h1>{title}</h1>{first}{rest}</div>
        <ul><li><b>Ann</b> {teaser}<li><b>Bo</b> {advert}</ul>""",
    "shifting": """<div class="a{n}">{notice}</div><div class="b{n}"><h1>{title}</h1>{first}
        <div class="c{n}">{motto}</div>{rest}</div><div class="d{n}">{comments}</div>""",
}


def make_entry_html(label: str, text: str) -> str:
    return f"<div><b>{label}</b>:<p>{text}</p></div>"


def page(
    site: str, template: str, page_id: int, article_id: int | None = None
) -> tuple[tuple, str]:
    """Return a page row and its expected article text. All articles share the same last line."""
    article_id = page_id if article_id is None else article_id
    title, first, *rest = (
        generate_text((article_id, i), size)
        for i, size in enumerate([5, 30, 50, 9, 40])
    )
    rest = [*rest[: 2 + article_id % 2], "To be continued."]
    body = template.format(
        n=page_id,
        title=title,
        first=f"<p>{first}</p>",
        rest="".join(f"<p>{paragraph}" for paragraph in rest) + "</p>",
        links=LINKS,
        motto=generate_text("motto", 12),
        notice=generate_text("notice", 70),
        advert=generate_text(("advert", page_id % 3), 10),
        teaser=generate_text(("teaser", page_id), 25),
        comments="".join(
            f"<p>{generate_text(('comment', page_id, i), 60)}</p>" for i in range(3)
        ),
        thread="".join(
            make_entry_html(
                generate_text((page_id, i), 1), generate_text((i, page_id), 50)
            )
            for i in range(1 + page_id % 4)
        ),
    )
    markup = f"<html><head><title>{title}</title></head><body>{body}</body></html>"
    return (page_id, f"https://{site}.test/{page_id}", markup), "\n".join(
        [title, first, *rest]
    )


def run_extraction(spark, rows) -> Counter:
    pages_df = with_colliding_columns(
        table(spark, rows, page_id="bigint", url="string", html="string")
    )
    return collect_multiset(extract_main_text(pages_df))


def assert_articles(spark, pages: list[tuple[tuple, str]]) -> None:
    text_by_url = {
        url: text for _, url, text in run_extraction(spark, [row for row, _ in pages])
    }
    for (_, url, _), article in pages:
        assert text_by_url[url].split("\n") == article.split("\n"), url


def test_removes_boilerplate_from_multi_page_sites_regardless_of_markup(spark):
    templates = (SEMANTIC_TEMPLATES | NON_SEMANTIC_TEMPLATES).items()
    with configured(spark, NO_BROADCASTS):
        assert_articles(
            spark,
            [page(name, template, n) for name, template in templates for n in range(8)],
        )


def test_single_pages_and_duplicate_heavy_sites_are_extracted_from_markup(spark):
    single_pages = [
        page(name, template, 1) for name, template in SEMANTIC_TEMPLATES.items()
    ]
    duplicate_pages = [
        page(f"copy.{name}", template, n, 1)
        for name, template in SEMANTIC_TEMPLATES.items()
        for n in range(4)
    ]
    mostly_duplicate_pages = [
        page("mostly", NON_SEMANTIC_TEMPLATES["bare"], n, max(n, 30)) for n in range(40)
    ]
    assert_articles(spark, single_pages + duplicate_pages + mostly_duplicate_pages)


def test_block_shared_only_by_duplicate_articles_is_not_boilerplate(spark):
    template = """<div>{notice}</div><div><h1 class="t">{title}</h1>{first}<p class="n">{motto}</p>
        {rest}LIST</div>"""
    pages_without_list = [
        page("site", template.replace("LIST", ""), n) for n in range(20)
    ]
    pages_with_list = [
        page("site", template.replace("LIST", "<ul><li>item</ul>"), n, 99)
        for n in (20, 21)
    ]
    assert_articles(
        spark,
        pages_without_list
        + [(row, f"{article}\nitem") for row, article in pages_with_list],
    )


def test_keeps_labelled_entries_that_form_or_are_embedded_in_the_article(spark):
    def make_steps_page(
        site: str, page_id: int, n_before: int, n_after: int
    ) -> tuple[tuple, str]:
        title, *texts = (
            generate_text((site, page_id, i), 30) for i in range(4 + n_before + n_after)
        )
        steps = texts[:3]
        before = texts[3 : 3 + n_before]
        after = texts[3 + n_before :]
        entries = [make_entry_html(f"Step {i}", text) for i, text in enumerate(steps)]
        body = [
            *(f"<p>{paragraph}</p>" for paragraph in before),
            *entries,
            *(f"<p>{paragraph}</p>" for paragraph in after),
        ]
        labelled_steps = (f"Step {i}:\n{text}" for i, text in enumerate(steps))
        row = (
            page_id,
            f"https://{site}.test/{page_id}",
            f"<div><h1>{title}</h1>{''.join(body)}</div>",
        )
        return row, "\n".join([title, *before, *labelled_steps, *after])

    paragraph_counts = {"alone": (0, 0), "led": (1, 0), "within": (4, 1)}
    assert_articles(
        spark,
        [
            make_steps_page(site, n, *counts)
            for site, counts in paragraph_counts.items()
            for n in range(4)
        ],
    )


def test_boilerplate_is_detected_per_host(spark):
    rows = [page("bare", NON_SEMANTIC_TEMPLATES["bare"], n)[0] for n in range(5)]
    other_host_row = (
        9,
        "https://other.test/",
        f"<div>{generate_text('motto', 12)}</div>" + "<div></div>" * 3,
    )
    assert (
        run_extraction(spark, [*rows, other_host_row])[
            9, other_host_row[1], generate_text("motto", 12)
        ]
        == 1
    )


def test_extraction_handles_edge_cases(spark):
    lines = [generate_text(n, 40) for n in range(8000)]
    cases = [
        ((1, "https://a.test/", None), ""),
        ((2, None, ""), ""),
        ((None, None, "plain text"), "plain text"),
        ((3, "no host", "<p>twice"), "twice"),
        ((3, "no host", "<p>twice"), "twice"),
        ((3, "https://b.test/", "<nav>only</nav><footer>furniture</footer>"), ""),
        ((4, "https://c.test/", "<p>".join(lines)), "\n".join(lines)),
        ((5, "https://d.test/", "<div>" * 5000 + "deep"), "deep"),
    ]
    expected = Counter((*row[:2], text) for row, text in cases)
    assert run_extraction(spark, [row for row, _ in cases]) == expected
    assert run_extraction(spark, []) == {}


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p> a &amp;lt;\n\t&#233;&#x1F600;&nbsp;&copy </p>", ["a &lt; é😀 ©"]),
        ("<p>un<b>bro</b>ken<br>next<P>last", ["unbroken", "next", "last"]),
        ('<script>if (a<b) x="</p>"</script ><!-- <p>no -->yes<style>p{}', ["yes"]),
        ('<a title="a > b" href=x>link</a> 1 < 2 <3', ["link 1 < 2 <3"]),
        ('<pre>a <i class="comment">b</i></pre>c <i class="ad">d</i>', ["a b", "c"]),
        ("</div></p>a<b><div>b</b>c</div>d<img src=x", ["a", "bc", "d"]),
        (
            "a<select><option>b</select><svg><text>c</text></svg><p hidden>d</p>e",
            ["a", "e"],
        ),
        ("<ul><li>a<ul><li>b</ul><li>c</ul><pre> d\n  e</pre>", ["a", "b", "c", "d e"]),
    ],
)
def test_parses_malformed_and_edge_case_markup(markup, blocks):
    assert [text for _, text in parse_page(markup).blocks] == blocks


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article_text(markup: str) -> str:
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    pages = spark.read.parquet(f"{sample_dir}/pages.parquet").collect()
    expected = Counter(
        (row.page_id, (text := extract_article_text(row.html)), len(text))
        for row in pages
    )
    assert (
        collect_multiset(main_text(spark, sample_dir), "page_id", "text", "n_chars")
        == expected
    )
