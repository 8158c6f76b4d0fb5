import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gatemeter.llm import queries
from gatemeter.llm.page_outline import parse_outline
from gatemeter.llm.style_tree import extract_main_text
from tests.llm.support import random_text, with_conflicting_columns

MENU_HTML = "".join(f'<li><a href="/{n}">{random_text(n, 2)}</a>' for n in range(6))
BOILERPLATE_TEXT = random_text("fixed", 120)

# Synthetic sites. The first four have no semantic markup, so only entropy can identify their boilerplate.
SITE_TEMPLATES = {
    "divs": f"""<div><ul>{MENU_HTML}</ul></div><div><div><p>{BOILERPLATE_TEXT}<p>Visitor {{number}}</div>
        <div><h1>{{title}}</h1>{{body}}<div>{random_text("plug", 20)}</div></div></div>
        <p>Copyright 20{{number}} {random_text("owner", 9)}""",
    "tables": f"""<table><tr><td colspan=2>{BOILERPLATE_TEXT}<tr><td>{MENU_HTML}<td><h1>{{title}}</h1>{{body}}
        <td><a href="/next">{{other}}</a></table>""",
    "opaque": f"""<div class="a">{BOILERPLATE_TEXT}</div><div class="b"><h1>{{title}}</h1>
        <p class="c">{random_text("plug", 20)}</p>{{body}}</div>
        <div class="d"><div class="e"><p>{{other}}</div><div class="e"><p>{{other}}!</div></div>""",
    "bands": f"""<div class="a"><h1>Site</h1></div><div class="b"><h1>{{title}}</h1></div>
        <div class="c">{{body}}</div><div class="d"><p>{{other}}</div><div>{BOILERPLATE_TEXT}</div>""",
    "landmarks": f"""<form><header><h1>Site</h1><nav>{MENU_HTML}</nav></header>
        <div id="cookieBar">{{other}}</div><div class="page has-sidebar"><main><article>
        <header><h1>{{title}}</h1></header><div class="ad-slot">{{other}}</div>{{body}}
        <button>Like</button><script>write("<p>no</p>")</script><p hidden>{{other}}</article>
        <section id="comments"><article><p>{{other}} {{other}}</article></section></main>
        <aside>{{other}}</aside></div><footer>{BOILERPLATE_TEXT}</footer></form>""",
}


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = set()
    for page_id, url, page in spark.read.parquet(
        f"{sample_dir}/pages.parquet"
    ).collect():
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        blocks = (
            re.sub("<.*?>", "", block) for block in re.split("</?(?:p|h1|br)>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.add((page_id, url, text, len(text)))
    assert set(queries.page_main_text(spark, sample_dir).collect()) == expected


def test_removes_site_boilerplate_and_preserves_articles(spark):
    rows, expected = [], {}
    for site, template in SITE_TEMPLATES.items():
        for number in range(10, 18):
            title = random_text(f"{site}{number}", 4)
            lines = [random_text(f"{number}.{n}", 30) for n in range(1 + number % 3)]
            body = "<h2>Summary</h2>" + "".join(f"<p>{line}\n</p>" for line in lines)
            body += '<ul><li>Fish &amp; <i>chips</i><li><a href="/x">A source</a></ul>'
            page = template.format(
                title=title, body=body, number=number, other=random_text(number, 25)
            )
            expected[len(rows)] = "\n".join(
                [title, "Summary", *lines, "Fish & chips", "A source"]
            )
            rows.append((len(rows), f"https://{site}.example/{number}", page))
    assert (
        dict(extract_main_text(make_pages_df(spark, rows))["page_id", "text"].collect())
        == expected
    )


def test_heading_anchor_id_is_not_treated_as_boilerplate_hint(spark):
    page = f"""<article><h1 id="cookie-recipes">Cookie recipes</h1><p>{BOILERPLATE_TEXT}
        <h2 id="related-work">Related work</h2><h2><span id="Social_life">Social life</span>
        <span class="share">Pass it on</span></h2><div id="related">Read on</div></article>"""
    (row,) = extract_main_text(
        make_pages_df(spark, [(1, "https://a.example", page)])
    ).collect()
    assert row.text.split("\n") == [
        "Cookie recipes",
        BOILERPLATE_TEXT,
        "Related work",
        "Social life",
    ]


def test_edge_case_rows(spark):
    long_text = random_text(1, 50_000)
    duplicate_html = "<nav>Menu</nav><div><p>Same story</div>"
    cases = [
        (1, None, None, ""),
        (2, "http://a.example", "", ""),
        (3, None, "Bare &lt;text&gt; 1 < 2", "Bare <text> 1 < 2"),
        (4, "not a url", "<div>" * 3000 + long_text, long_text),
        (5, "http://copies.example/1", duplicate_html, "Same story"),
        (5, "http://copies.example/1", duplicate_html, "Same story"),
        (None, "http://b.example", '<p title="a>b">One<br>Two<!-- cut', "One\nTwo"),
        (
            6,
            "d.example",
            "<section><h1>A</h1>B b</section><section>C</section>",
            "A\nB b\nC",
        ),
        (7, "http://c.example", '<div class="ad">Buy</div><article></article>', ""),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(make_pages_df(spark, [case[:3] for case in cases]))
    )
    expected = [(page_id, url, text) for page_id, url, _, text in cases]
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


@given(
    st.lists(
        st.sampled_from(
            '< > </ / p li td div a svg script " = & &# 9 x <!-- -->'.split()
        )
    )
)
def test_arbitrary_markup_parses_to_valid_tree(tokens):
    outline = parse_outline("", "".join(tokens))
    assert all(node[1] < index for index, node in enumerate(outline.nodes))


@pytest.mark.parametrize(
    "piece", ["<a ", '<a b="', "<!--", "<li><span>", "</p>", "&#9", "<title>"]
)
def test_pathological_markup_parses_in_linear_time(piece):
    assert parse_outline("", piece * 50_000).nodes


def test_empty_table(spark):
    assert extract_main_text(make_pages_df(spark, [])).collect() == []
