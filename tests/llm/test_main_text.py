from __future__ import annotations

import html
import re

from gapscope.llm.main_text import extract_main_text, main_text, page_blocks, page_texts


def test_blocks_of_odd_markup():
    page = (
        "<!DOCTYPE html><head><title>T</title></head><body><!-- <p>no</p> --><script>var t='</p><p>x';</script>"
        "<header>Site</header><nav><ul><li>Home</ul></nav><div class='side-bar cookie-notice'>Accept</div>"
        "<article><header><h1>A &amp; B&nbsp;&eacute;</h1></header><p>One <b>two</b><br>three<p>4 &lt; 5\n\t 6"
        "<ul><li>x<li>y</ul><div id=comments><p>Nice!</p></div></article><footer>(c)</footer>"
    )
    assert [t for _, service, t in page_blocks(page) if not service] == ["A & B é", "One two three", "4 < 5 6", "x", "y"]
    assert page_blocks("") == [] and [t for *_, t in page_blocks("a < b <i>c")] == ["a < b c"]
    assert page_blocks("<" * 50_000 + "<p " * 20_000)


def test_names_of_elements_around_the_main_text():
    def kept_text(page):
        return [text for _, service, text in page_blocks(page) if not service]

    story = "<h1>Title</h1><p>A story of some length</p>"
    comments = f"<div class=comments><p>{'Nice! ' * 50}</p></div>"
    assert kept_text(f'<body class="single no-sidebar">{story}{comments}') == ["Title", "A story of some length"]
    assert kept_text(f'<article class="post has-comments">{story}</article>{comments}') == ["Title", "A story of some length"]
    page = f'<div class="layout sidebar-left">{story}<div class=sidebar>Links</div></div><div class=share>Share</div>'
    assert kept_text(page) == ["Title", "A story of some length"]


def test_repeated_node_is_removed_and_articles_stay(spark):
    """Made-up pages of one host: a slogan without telling markup recurs on each."""
    pages = [(i, f"http://Host.example/{i}", f"<div class=x><p>Buy now</p></div><div class=y><p>Story {i}</p></div>") for i in range(40)]
    pages += [(i, f"http://copies.example/{i}", "<div><p>The same story</p></div>") for i in range(100, 140)]
    pages += [(None, None, None), (7, None, ""), (7, None, "")]
    table = spark.createDataFrame(pages, "page_id BIGINT, url STRING, html STRING").selectExpr("*", "1 AS row", "2 AS host")
    rows = extract_main_text(table).collect()
    got = {(r.page_id, r.url): r.text for r in rows}
    assert len(rows) == len(pages)
    assert all(got[i, f"http://Host.example/{i}"] == f"Story {i}" for i in range(40))
    assert all(got[i, f"http://copies.example/{i}"] == "The same story" for i in range(100, 140))
    assert got[None, None] == got[7, None] == ""
    assert extract_main_text(table.where("FALSE")).collect() == []


def test_every_article_of_the_table(spark, medium_dir):
    sources = {r.page_id: r.html for r in spark.read.parquet(f"{medium_dir}/pages.parquet").collect()}
    rows = page_texts(spark, medium_dir).collect()
    assert len(rows) == len(sources)
    for r in rows:
        article = re.search(r"<article>(.*?)(</article>|\Z)", sources[r.page_id] or "", re.S)
        blocks = re.split(r"</?(?:h1|p)>", article[1].replace("<br>", " ") if article else "")
        texts = (" ".join(html.unescape(re.sub(r"</?b>", "", b)).split()) for b in blocks)
        assert r.text == "\n".join(t for t in texts if t) and r.n_chars == len(r.text)


def test_names_of_headings_and_page_wide_forms_remove_nothing():
    """Made-up page that lies in one form, as some sites have it, with a small form inside."""
    text = "Long enough to be most of the page. " * 5
    source = f"""<body><form id="aspnetForm"><div><h1>Title</h1><h2 id="related-work">Related work</h2>
    <p class="notice-period">{text}</p></div></form><form class="search"><div>Search here</div></form></body>"""
    kept = [block for _, service, block in page_blocks(source) if not service]
    assert kept == ["Title", "Related work", text.strip()]


def test_branches_fall_by_their_importance(spark):
    """Made-up pages: a box without telling names repeats its offers and changes its counter."""
    offers = "".join(f"<li>Offer number {n} for every reader of this site</li>" for n in range(5))
    pages = [
        (i, f"http://shop.example/{i}", f"<div class=all><div class=q><p>{i} seen</p><ul>{offers}</ul></div><div><h2>Story {i}</h2>"
         f"{''.join(f'<p>Part {p} of story {i}</p>' for p in range(i % 4 + 1))}</div></div>")
        for i in range(30)
    ]
    pages += [(i, f"http://small.example/{i}", "<div><p>Shared line</p></div><div><h2>Note</h2></div>") for i in range(100, 103)]
    table = spark.createDataFrame(pages, "page_id BIGINT, url STRING, html STRING")
    got = {r.page_id: r.text for r in extract_main_text(table).collect()}
    for i in range(30):
        assert got[i].split("\n") == [f"Story {i}", *(f"Part {p} of story {i}" for p in range(i % 4 + 1))]
    assert {got[i] for i in range(100, 103)} == {"Shared line\nNote"}
    # Markup alone would have kept the box.
    assert "Offer number 0" in main_text(pages[0][2])


def test_deep_markup_takes_time_in_proportion():
    assert main_text("<div class=ad>" * 30_000 + "x" + "</span></b></div>" * 30_000) == "x"
