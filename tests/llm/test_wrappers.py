import os
import random
import re
from html import unescape

import pytest

from salescope.llm import wrappers

SCHEMA = "page_id bigint, url string, html string, text string, wrapper int"
PAGE = """<!DOCTYPE html><html><head><title>T{n}</title><script>var a="</p>";</script></head><body class="nav-open">
<header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a><li><a>About</a></ul></nav><div class="cookie-notice"><p>We use cookies</div>
{article}<aside><p>More {n}</aside><form><p>Your mail {n}</p></form><div id="comments"><p>first! {n}</p></div><footer>&copy; {n}</footer>"""


def texts(spark, pages):
    frame = spark.createDataFrame([(i, u, h, "clash", None) for i, (u, h) in enumerate(pages)], SCHEMA)
    return {r["page_id"]: r["text"] for r in wrappers.main_texts(frame).collect()}


def test_article_without_its_surroundings(spark):
    body = "<h2>Title &amp; {n}</h2><p>One <b>bold</b> word&nbsp;{n}<br>next\n line<p>a &lt;b&gt; c{n}<ul><li>x{n}<li>y{n}</ul><p>end {n}"
    expected = "Title & {n}\nOne bold word {n} next line\na <b> c{n}\nx{n}\ny{n}\nend {n}"
    pages = [("http://a.b/%d" % n, PAGE.format(n=n, article="<article>" + body.format(n=n) + "</article>")) for n in range(5)]
    pages += [("http://c.d/%d" % n, PAGE.format(n=n, article="<div>" + body.format(n=n) + "</div><div><p>Same on all pages</p></div>"))
              for n in range(5)]
    got = texts(spark, pages)
    assert [got[n] for n in range(5)] == [expected.format(n=n) for n in range(5)]
    # without an article tag, texts that never change belong to the template
    for n in range(5):
        assert "Same on all" not in got[5 + n] and "Your mail" not in got[5 + n] and f"Title & {n}" in got[5 + n]


def test_odd_pages(spark):
    got = texts(spark, [(None, None), ("", ""), ("x", "just text"), ("http://a/", "<p>one<p>one"), ("http://a/", "<!-- open"),
                        ("http://a/", "</div></p>" * 50), ("http://a/", "<div>" * 3000 + "deep"), ("http://a/", "<article><p>cut off <b")])
    assert got[0] == got[1] == "" and got[2] == "just text" and got[3] == "one\none" and got[6] == "deep"
    assert wrappers.main_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_wrapper_expression():
    shapes = [wrappers.fold(wrappers.stream(h)[0])[0] for h in (
        "<h1>a</h1><p>b<p>c<p>d", "<h1>a</h1><div>note</div><p>b<p>c", "<h1>z</h1><p>b<p>c")]
    wrapper, places = wrappers.infer(shapes)
    assert wrappers.expression(wrapper) == "<h1> # </h1> ( <div> # </div> )? ( <p> # )+"
    assert places[0] == places[2] and len(places[1]) == 3


def test_given_pages(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r["page_id"]: r["text"] for r in wrappers.page_texts(spark, folder).collect()}
    for r in spark.read.parquet(os.path.join(folder, "pages.parquet")).collect():
        article = re.search(r"<article>(.*?)(</article>|\Z)", r["html"], re.S)[1]
        blocks = [" ".join(unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert got[r["page_id"]] == "\n".join(b for b in blocks if b)


def test_main_text_in_a_layout_named_like_an_aside(spark):
    cases = {
        '<div class="content has-sidebar"><article><p>text</p></article></div>': "text",
        '<div class="page menu-open"><p>by</p><main class="with-banner"><p>text</p></main></div>': "text",
        '<form id="page-search"><div><article class="post has-comments"><p>text</p></article></div></form>': "text",
        '<article><h2 id="related-work">Related work</h2><p>text</p></article>': "Related work\ntext",
        '<article><p>text</p></article><div class="page-sidebar"><article><p>teaser</p></article></div>': "text",
        '<div><p>text</p></div><div id="comments" class="comments-area"><article><p>first!</p></article></div>': "text",
        '<div><p>text</p></div><div class="sidebar"><article><p>teaser</p></article></div>': "text",
        '<article><p>text</p><div class="social-links"><p>share</p></div><form><p>mail</p></form></article>': "text",
    }
    got = texts(spark, [(f"http://{n}/", page) for n, page in enumerate(cases)])
    assert got == dict(enumerate(cases.values()))


def test_head_without_end_tag(spark):
    head = '<html><head><meta content="a > b"><title>T</title><script>"<div>"</script><!-- <p> -->\n'
    cases = [head + "<body><p>text</p>", head + "<p>text</p>", head + "text", head + "</head><body><p>text</p>",
             head + "stray <x-meta>stray</x-meta></head><body><p>text</p>", "<header><p>Site</p></header><p>text</p>"]
    got = texts(spark, [(f"http://{n}/", page) for n, page in enumerate(cases)])
    assert got == dict.fromkeys(range(len(cases)), "text")


def test_copies_of_a_page_are_no_template(spark):
    page = "<h1>Title</h1><div><p>Only paragraph</p></div>"
    pages = [("http://a/%d" % n, page) for n in range(4)] + [("http://a/print", page.replace("div", "section"))]
    pages += [("http://b/%d" % n, "<h1>Copied</h1><p>same</p><table><tr><td>own block</table>") for n in range(4)]
    pages += [("http://b/x%d" % n, f"<h1>Other {n}</h1><p>same</p>") for n in range(4)]
    got = texts(spark, pages)
    assert {got[n] for n in range(5)} == {"Title\nOnly paragraph"}
    assert {got[n] for n in range(5, 9)} == {"Copied\nown block"}
    assert [got[n] for n in range(9, 13)] == [f"Other {n}" for n in range(4)]


@pytest.mark.parametrize("around", ["<article>{}</article>", "<div>{}</div>"])
def test_texts_on_most_pages_of_a_host_go(spark, around):
    rng = random.Random(3)
    shared = ["Subscribe to our weekly letter today", "Read more"]
    pages = []
    for i in range(40):
        host = f"https://site{i % 4}.example/{i}"
        own = [f"Paragraph {rng.random()} of page {i}" for _ in range(rng.randrange(1, 5))]
        blocks = own + [s for s in shared if rng.random() < (0.9, 0.2)[shared.index(s)]]
        rng.shuffle(blocks)
        pages.append((host, blocks))
    # near copies of one article: their common paragraphs are no template
    pages += [(f"https://copies.example/{i}", ["The longest paragraph of an article that was copied", "its second", f"seen {i} times"]) for i in range(6)]
    rows = [(i, url, around.format("".join(f"<p>{b}</p>" for b in blocks))) for i, (url, blocks) in enumerate(pages)]
    got = {r["page_id"]: r["text"].split("\n") for r in wrappers.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    site = lambda url: url.split("/")[2]
    for i, (url, blocks) in enumerate(pages):
        others = [b for u, b in pages if site(u) == site(url)]
        common = {s for s in shared if sum(s in b for b in others) * 2 > len(others)}
        assert got[i] == [b for b in blocks if b not in common]
