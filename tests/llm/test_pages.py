from __future__ import annotations

import gzip
import hashlib
import os
import time

from synopflow.llm.html_text import main_text, main_text_column, marks_of
from synopflow.llm.warc import parse_archive, read_archives, write_archives

STORY = "It was a day of rain and the wind was with us in the town, as it had been for all of the week before."


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p><p>no";</script></head><body>
    <header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
    <article><header><h1>Title &amp;  more</h1></header><p><b>First<br>line&nbsp;x<p>{STORY}</p><!-- <p>hidden</p> -->
    <div class='share'><a href=#>Share</a></div><p>Ok.</p><aside>Aside</aside><form>Name <input></form>
    <section id="comments"><p>{STORY} Nice!</p></section></article><footer>&copy; me</footer></body></html>"""
    assert main_text(page) == f"Title & more\nFirst line x\n{STORY}\nOk."


def test_marked_wrappers_keep_the_article():
    article = f"<article><h1>Title</h1><p>{STORY}</p></article>"
    story = f"Title\n{STORY}"
    ad = f'<div class="ad">{STORY} {STORY} {STORY}</div>'
    assert main_text(f'<body class="no-sidebar">{article}{ad}</body>') == story
    assert main_text(f'<div class="content-sidebar-wrap"><div class="has-header">{article}</div>{ad}</div>') == story
    assert main_text(f'<form id="page"><nav>Menu</nav>{article}<form class="search">Find</form></form>') == story
    assert main_text(f'<main><div class="has-sidebar">{article}</div><div id="comments"><p>{STORY} {STORY}</p></div></main>') == story
    assert main_text(f'<div class="has-header"><p>{STORY}</p></div>') == STORY
    long = f"<article><p>{STORY} {STORY}</p></article>"
    assert main_text(f'<div class="has-header">{long}</div><article><p>{STORY * 4}</p></article>') == f"{STORY} {STORY}\n{STORY * 4}"
    assert main_text(f'<article><p>{STORY}</p><div class="comments">{long}</div></article>') == STORY


def test_pages_with_an_article_use_density_and_neighbours_too():
    teaser = "<article><h2><a href=/t>Teaser</a></h2><a href=/t>Read all of this other story</a></article>"
    assert STORY in main_text(f"{teaser}<div>{STORY}</div><div>Imprint</div>").split("\n")
    for mark, story in (("has-sidebar", [STORY, STORY]), ("cookie-notice", [])):
        page = f'{teaser}<div class="{mark}"><p>{STORY}</p><p>{STORY}</p></div>'
        assert [line for line in main_text(page).split("\n") if line == STORY] == story
    links = "".join(f"<li><a href=/{k}>Another story of the day, number {k}</a></li>" for k in range(4))
    page = f"<article><h1><a href=/>Title</a></h1><p>{STORY}</p><ul>{links}<li>More:</li>{links}</ul><p>{STORY}</p><p>End.</p></article><div>Imprint</div>"
    assert main_text(page) == f"Title\n{STORY}\n{STORY}\nEnd."
    code = "x = 1; " * 40
    assert main_text(f"<article><p>{STORY}</p><pre>{code}</pre></article>") == f"{STORY}\n{code.strip()}"


def test_pages_without_regions_use_density_and_neighbours():
    page = (f"<div><a href=/>Home</a> <a href=/b>News</a></div><h2>A headline</h2><p>{STORY}</p><p>Short end.</p>"
            f"<p>{STORY}</p><div><a href=/c>More of these links for you</a></div><div>Imprint</div>")
    assert main_text(page) == f"A headline\n{STORY}\nShort end.\n{STORY}"


def test_names_that_mark_an_element():
    named = {"comments-open": "", "post": "", "no-sidebar": "", "download": "", "research": "", "commentlist": "comment", "siteFooter": "footer",
             "leftnav": "nav", "comment-list": "comment", "main-menu": "menu", "mainContent": "", "content-sidebar-wrap": "sidebar"}
    assert {name: "".join(marks_of(name)) for name in named} == named
    comments = f'<ol class="commentlist"><li><p>{STORY} So true.</p></li></ol>'
    footer, menu = f'<div class="siteFooter"><p>{STORY} All rights reserved.</p></div>', f'<div id="leftnav"><p>{STORY} Menu.</p></div>'
    for body in (f"<article>{{}}</article>", "<div>{}</div>"):
        page = f"{menu}{body.format(f'<h1>Title</h1><p>{STORY} {STORY}</p><p>{STORY}</p>')}{comments}{footer}"
        assert main_text(page) == f"Title\n{STORY} {STORY}\n{STORY}"


def test_marks_never_reject_the_only_article():
    for name in ("post comments-open", "comment", "sidebar"):
        assert main_text(f'<article class="{name}"><p>{STORY}</p></article><div>Imprint</div>') == STORY
    comment = f'<article class="comment"><p>{STORY} {STORY} Well said.</p></article>'
    assert main_text(f"<article><p>{STORY}</p></article>{comment}") == STORY


def test_languages_without_known_stop_words():
    paragraph = "昨日は一日中雨が降り続き、町の通りには人の姿がほとんど見られなかった。" * 5
    page = f"<div><a href=/>ホーム</a></div><h1>天気</h1><p>{paragraph}</p><p>短い文。</p><p>{paragraph}</p><div><a href=/x>{'リンク' * 30}</a></div>"
    assert main_text(page) == f"天気\n{paragraph}\n短い文。\n{paragraph}"
    # Made-up words of no language.
    other = "zorna velki trupo marenti colvas " * 8
    assert main_text(f"<div><p>{other}</p><p>{other}</p></div>") == f"{other.strip()}\n{other.strip()}"


def test_stray_quotes_hide_no_text():
    assert main_text(f"<article><p title=it's>{STORY}</p><p>It's</p><p>{STORY}</p></article>") == f"{STORY}\nIt's\n{STORY}"
    assert main_text(f'<article><p class="a"">{STORY}</p><p b=">">{STORY}</p></article>') == f"{STORY}\n{STORY}"
    assert main_text(f'<p class="never closed>{STORY}</p><p>{STORY}</p>') == f"{STORY}\n{STORY}"


def test_junk_markup_takes_linear_time():
    pieces = ["<a", "<a<", "<a b=\"", "<a b='>'", "<b =\">\"", "</script ", "<script></script ", "<!--", "<!", "</", "< ", "<div>", "<div></p>",
              "<p>", "<a href=x>", "&amp", "&#", "<div class='", "class=", "<x y= "]
    began = time.process_time()
    for piece in pieces:
        for page in (piece * (1_000_000 // len(piece)), f"<p>{STORY}</p>" + piece * 100_000 + ">"):
            main_text(page)
    assert time.process_time() - began < 120


def test_odd_pages(spark):
    assert main_text(None) == main_text("") == main_text("<p></p>") == main_text("<script>never closed") == ""
    assert main_text("no markup at all") == "no markup at all"
    assert main_text("<p>a < b &lt; c &#233; &unknown;") == "a < b < c é &unknown;"
    rows = [(1, None), (2, "<p>x</p>"), (2, "<p>x</p>")]
    found = spark.createDataFrame(rows, "id int, html string").select("id", main_text_column("html")).collect()
    assert sorted(map(tuple, found)) == [(1, ""), (2, "x"), (2, "x")]


def test_archives_round_trip(spark, scratch_dir):
    long, quoted = "é" * 60, "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 9
    rows = [(k, f"http://x/{k} y", long) for k in (9, 4, 12)] + [
        (20, None, quoted), (21, "u", quoted), (30, "u", None), (31, "u", ""), (32, "u", "short"), (33, "u", "short"),
        (40, "u", "z" * 300_000), (50, "u", "t" * 200), (50, "u", "t" * 200), (None, "u", long)]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, payload string").repartition(4)
    write_archives(pages, f"{scratch_dir}/warc", records_per_file=3)
    found = read_archives(spark, f"{scratch_dir}/warc").collect()
    refers = {9: "4", 12: "4", None: "4", 21: "20"}
    expected = sorted((str(i), len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(), refers.get(i)) for i, _, h in rows)
    assert sorted((str(r.page_id), r.payload_bytes, r.payload_digest, r.refers_to) for r in found) == expected
    for r in found:
        assert r.record_type == ("revisit" if r.refers_to else "response") and r.intact is (None if r.refers_to else True)
    payloads = {r.page_id: r.payload for r in found}
    assert len({r.record_id for r in found}) == len(found)
    assert payloads["20"] == quoted and payloads["21"] is None and payloads["30"] == ""
    index = spark.read.parquet(f"{scratch_dir}/warc/index").collect()
    assert {r.file for r in index} == set(os.listdir(f"{scratch_dir}/warc/records"))
    for entry in index:  # each record can be read alone
        with open(f"{scratch_dir}/warc/records/{entry.file}", "rb") as archive:
            archive.seek(entry.offset)
            (alone,) = parse_archive(gzip.decompress(archive.read(entry.length)))
        assert alone["page_id"] == entry.page_id
    write_archives(pages.limit(0), f"{scratch_dir}/none")
    assert read_archives(spark, f"{scratch_dir}/none").count() == 0
