"""Web archives and main text, on pages made up for the tests."""

import base64
import hashlib

import pytest

from ledgerflow.llm import html_text, warc
from ledgerflow.llm.files import new_file, new_folder, open_file
from ledgerflow.llm.html_blocks import page_blocks
from ledgerflow.llm.labelled_pages import labelled_pages


def test_archives_give_back_every_page(spark):
    pages = [(i, f"http://example.com/{i}", f"<p>page {i % 40}</p>" * 30, 0) for i in range(100)]
    pages += [(200, None, None, 0), (201, "http://x/\r\ny", "", 0), (202, "u", "\r\n\r\nWARC/1.1 é", 0), (203, "u", "x" * 300_000, 0)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, record_type int")
    listing = warc.write_archives(df, new_folder(spark, "warc"))
    found = {r.page_id: r for r in warc.read_archives(listing).collect()}
    assert len(found) == len(pages) == sum(r["records"] for r in listing.collect())
    first = {}
    for i, _, html, _ in pages:
        payload = (html or "").encode()
        original = first.setdefault(payload, i)
        record = found[i]
        assert record.record_type == ("response" if original == i else "revisit")
        assert record.refers_to == (None if original == i else original)
        assert record.payload == (payload if original == i else None)
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert found[200].url is None and found[201].url == "http://x/%0D%0Ay"


def test_small_payloads_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "u", "same"), (2, "u", "same")], "page_id long, url string, html string")
    records = warc.read_archives(warc.write_archives(df, new_folder(spark, "warc"), revisit_from=5)).collect()
    assert [r.record_type for r in records] == ["response", "response"]
    assert warc.read_archives(warc.write_archives(df.limit(0), new_folder(spark, "warc"))).count() == 0


@pytest.fixture(scope="module")
def weights():
    # Every third page is left out of training.
    return html_text.train([p for i, p in enumerate(labelled_pages()) if i % 3])


def test_main_text_of_pages_left_out_of_training(weights):
    for page in labelled_pages()[::3]:
        blocks, parents, features = html_text._page(page)
        expected = [b.text for b, wanted in zip(blocks, html_text.labels_of(blocks), strict=True) if b.text and wanted]
        assert html_text.main_text(page, weights) == "\n\n".join(expected)


def test_messages_give_exact_marginals():
    parents, scores = [-1, 0, 0, 1, 1], [0.3, -1.0, 0.8, 2.0, -0.5]
    import itertools
    import math

    total, wanted = 0.0, [0.0] * 5
    for labels in itertools.product((0, 1), repeat=5):
        if any(labels[i] and not labels[parents[i]] for i in range(1, 5)):
            continue
        weight = math.exp(sum(s for s, y in zip(scores, labels, strict=True) if y))
        total += weight
        wanted = [w + weight * y for w, y in zip(wanted, labels, strict=True)]
    assert html_text.marginals(parents, scores) == pytest.approx([w / total for w in wanted])


def test_markup_and_white_space(spark, weights):
    long = "It rained for hours and the river rose above the old bridge. " * 3
    page = f"<nav><a href=/>Home</a></nav><article><h1>A &lt;b&gt;\n  title</h1><p><b>{long}<br>x<p>{long}</article><script>var t='</p>';</script>"
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<div>" * 3_000)], "page_id long, html string")
    found = {r.page_id: r.text for r in rows.select("page_id", html_text.text_column(spark, "html", weights).alias("text")).collect()}
    assert found == {1: f"A <b> title\n\n{long}x\n\n{long.strip()}", 2: "", 3: "", 4: ""}


def test_hidden_elements_without_an_end_tag_hide_nothing_else():
    page = """<html><head><meta charset=utf-8><title>Name</title><style>p {}</style><body><p>One <svg class="icon"/> two</p>
    <p>As <math><msup><mi>x</mi><mn>2</mn></msup><annotation encoding="tex">x^2</annotation></math> grows</p><svg><svg/><text>no</text></svg><p>End"""
    assert [b.text for b in page_blocks(page) if b.text] == ["One two", "As x2 grows", "End"]


def test_malformed_markup_never_fails_a_page():
    """Pages made up for the test: odd sections, markup cut off at the end, and a text that only looks like markup."""
    pages = {
        "<p>One<![foo[bar]]><p>Two": ["One", "Two"],
        "<p>One<![CDATA[x]]> two<![if !IE]>": ["One two"],
        "<p>One<![": ["One"],
        "<p>One</p><p>Two<a href='/cut": ["One", "Two"],
        "<p>One<!-- cut": ["One"],
        "<p>One</": ["One"],
        "<p>1 < 2 &amp": ["1 < 2 &"],
    }
    for page, texts in pages.items():
        assert [b.text for b in page_blocks(page) if b.text] == texts, page


def test_stray_end_tags_cost_nothing():
    page = "<div>" * 50_000 + "<p>Deep" + "</section>" * 50_000
    assert [b.text for b in page_blocks(page) if b.text] == ["Deep"]


STORY = "The river rose by two metres overnight, and three roads in the valley stayed closed until the afternoon. "


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<div id=wrap><ul class='nav-menu'><li><a href=/>Start</a><li><a href=/b>Blog</a></ul><div class='hentry'><h2 class='entry-title'>Flood</h2>"
            f"<div class='entry-summary'><p>{STORY}</p><p>{STORY}</p></div></div><div class='widget'><h4>Popular</h4><ul><li><a href=/c>Other</a></ul></div></div>",
            ["Flood", STORY.strip(), STORY.strip()],
        ),
        (
            f"<dialog open><p>This site sets cookies.</p><button>OK</button></dialog><main><article><h1>Flood</h1><p>{STORY}</p>"
            f"<figure><img src=x><figcaption>The old bridge</figcaption></figure><p>{STORY}</p></article></main><footer>Imprint</footer>",
            ["Flood", STORY.strip(), "The old bridge", STORY.strip()],
        ),
        (
            f"<table><tr><td><a href=/>Start</a><br><a href=/b>Maps</a></td><td><h1>Flood</h1><p>{STORY}</p><p>{STORY}</p></td></tr></table>",
            ["Flood", STORY.strip(), STORY.strip()],
        ),
        (f"<h1>Flood</h1><p>{STORY}</p><p>{STORY}</p>", ["Flood", STORY.strip(), STORY.strip()]),
    ],
    ids=["blog theme", "dialog and caption", "table layout", "bare blocks"],
)
def test_main_text_of_layouts_made_up_for_the_test(weights, page, expected):
    assert html_text.main_text(page, weights).split("\n\n") == expected


def test_folders_for_files_name_their_file_system(spark):
    folder = new_folder(spark, "any")
    assert folder.startswith("file:/")
    with new_file(folder, ".txt") as (name, out):
        out.write(b"made up")
    with open_file(name) as stream:
        assert stream.read() == b"made up"
    assert spark.read.text(name).first()[0] == "made up"
