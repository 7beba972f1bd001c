"""Test that article text is extracted exactly from site templates. All sites and pages are synthetic."""

import html
import random
import re

import pyarrow.parquet as pq
import pytest

from assayline.llm.html_extraction import extract_main_text
from assayline.llm.page_tree import parse_page
from assayline.llm.queries import page_text
from tests.builders import make_dataframe
from tests.llm.corpus import collect_by_id, generate_prose, with_conflicting_columns
from tests.support import collect_sorted_values

# The first two templates have no semantic markup, so the article can only be identified by comparing pages.
TEMPLATES = {
    "boxes": """<div>Welcome to the boxes site, the home of all boxes</div><div><div>Page {number} of our series</div>
        <h2>{title}</h2>{body}<p class=k7>We take no responsibility.</p></div><div><p>Founded in 1999</p></div>""",
    "table": """<table><tr><td>Start here<br>About us<td><h2>{title}</h2>{body}<td><a href=/x>{noise}</a></table>""",
    "semantic": """<header><h1>The Site</h1></header><nav>{noise}</nav><main><article><header><h1>{title}</h1></header>
        {body}<aside>{noise}</aside><form><label>{noise}</label></form></article>
        <section id=comments><article><p>{noise}</p></article></section></main><footer>{noise}</footer>""",
    "talkative": """<div><h1>Our Site</h1></div><div><div><div><h2>{title}</h2></div><div>{body}</div></div>"""
    + "<div><b>A reader</b> <p>{noise} {noise}</p></div>" * 12,
    "wrapped": """<form><div class="page with-sidebar"><div class=cookieNotice>{noise}</div>
        <div class=c1><h1>{title}</h1><div class=c2>{body}</div><div style="display: none">{noise}</div></div>
        <div class=c3><p>{noise}</p></div></div></form>""",
}


def pages(spark, rows):
    records = [dict(zip(("page_id", "url", "html"), row)) for row in rows]
    return make_dataframe(
        spark, records, "page_id long, url string, html string"
    ).repartition(3)


def site(template_name, n_pages):
    """Return a site's page rows and the expected (URL, article text) pair for each page."""
    rng = random.Random(template_name)
    rows = []
    articles = []
    for page_id in range(n_pages):
        title, paragraphs = generate_prose(rng, 1), [
            generate_prose(rng, 3) + " <&>",
            "In short",
            generate_prose(rng, 2),
        ]
        body = "".join(
            f"<p>\n  {html.escape(text).replace(' the ', ' <b>the</b>  ')}"
            for text in paragraphs
        )
        markup = TEMPLATES[template_name].format(
            number=page_id, title=title, body=body, noise=generate_prose(rng, 1)
        )
        rows.append(
            (
                page_id,
                f"https://{template_name}.example/{page_id}",
                f"<title>T</title><script>'<p>'</script>{markup}",
            )
        )
        articles.append((rows[-1][1], "\n".join([title, *paragraphs])))
    return rows, articles


@pytest.mark.parametrize("broadcast_nodes", [0, 1000])
def test_extracts_articles_from_templates(spark, broadcast_nodes):
    rows, articles = (
        sum(lists, []) for lists in zip(*(site(name, 8) for name in TEMPLATES))
    )
    extracted_df = extract_main_text(
        with_conflicting_columns(pages(spark, rows), "text site nodes"),
        broadcast_nodes=broadcast_nodes,
    )
    assert collect_sorted_values(extracted_df, "url", "text") == sorted(articles)


@pytest.mark.parametrize("broadcast_nodes", [0, 1000])
def test_removes_boilerplate_from_small_section_of_large_host(spark, broadcast_nodes):
    (section_rows, section_articles), (main_rows, main_articles) = site(
        "boxes", 8
    ), site("semantic", 1000)
    rows = [
        (None, f"https://large.example/{url}", markup)
        for _, url, markup in section_rows + main_rows + section_rows[:1]
    ]
    articles = section_articles + main_articles + section_articles[:1]
    extracted_df = extract_main_text(
        pages(spark, rows), broadcast_nodes=broadcast_nodes
    )
    expected = sorted((f"https://large.example/{url}", text) for url, text in articles)
    assert collect_sorted_values(extracted_df, "url", "text") == expected


def test_template_detection_requires_multiple_pages_per_host(spark):
    rows = [
        (page_id, f"https://host{page_id}.example/", markup)
        for page_id, _, markup in site("boxes", 8)[0]
    ]
    assert all(
        "no responsibility" in text
        for text in collect_sorted_values(extract_main_text(pages(spark, rows)), "text")
    )


def test_handles_empty_malformed_and_duplicate_pages(spark):
    (duplicate_page,), ((_, article),) = site("semantic", 1)
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>only a menu</nav>", ""),
        ("a < b &amp;lt; c&#233;", "a < b &lt; cé"),
    ]
    cases += [
        ('<p title="a>b">x<!-- <p>y -->z<br>w</p></div><p>cut <a hre', "xz\nw\ncut"),
        ("&#" + "9" * 5000, "�"),
    ]
    rows = [
        (page_id, None if page_id % 2 else "no host", markup)
        for page_id, (markup, _) in enumerate(cases, 1)
    ]
    extracted_df = extract_main_text(
        pages(spark, [(None, *duplicate_page[1:])] * 5 + rows)
    )
    assert [
        text for _, text in collect_sorted_values(extracted_df, "page_id", "text")
    ] == [article] * 5 + [text for _, text in cases]
    assert extract_main_text(pages(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "piece", ["<div>", "<p>x", "</li>", "<a b='", "<td><b>", "<!", "< "]
)
def test_parses_long_malformed_html_without_truncation(piece):
    assert parse_page(piece * 30_000 + "'><h1>end</h1>").blocks[-1][1] == "end"


def test_query_returns_article_text_for_each_page(spark, data_root):
    extracted = collect_by_id(page_text(spark, str(data_root / "sf0.01")), "page_id")
    for page in pq.read_table(data_root / "sf0.01/pages.parquet").to_pylist():
        blocks = re.split(
            r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected = {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }
        assert extracted[page["page_id"]] == expected
