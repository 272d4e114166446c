"""Web pages, archives and packed sequences: exact round trips on small rows made up for the tests."""

import hashlib
import os
import time
from base64 import b32encode
from itertools import product

import numpy as np
from tokenizers import Tokenizer

from tidewater.llm.main_text import page_blocks, source_side, with_main_text
from tidewater.llm.packing import pack, pack_documents
from tidewater.llm.tokens import token_bytes
from tidewater.llm.warc import read_archives, write_archives

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header class="site">Site</header>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><div id="cookie-notice">We use cookies</div>
<main><article><header><h1>A &amp; B</h1></header><p>First   line<br>goes on.<p>Short.</p><aside>See also</aside>
<form><input><label>Mail</label></form><div class="ad">Buy</div><p>Last &eacute;</p></article>
<section class="comments"><p>A reader says that this long comment is not part of the article at all.</p></section></main>
<div class="sidebar"><p>Other</p></div><script>var t="</p>"</script><footer>Imprint</footer></body>"""


def test_main_text_leaves_boilerplate_out(spark):
    df = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "plain <b"), (5, "<p>" * 3000)], "page_id long, html string")
    rows = {r.page_id: r.text for r in with_main_text(df).collect()}
    assert rows[1] == "A & B\n\nFirst line goes on.\n\nShort.\n\nLast é"
    assert rows[2] == rows[3] == rows[5] == ""
    assert page_blocks("<article>x</article>") == [("x", True)]


def content(html):
    return [text for text, kept in page_blocks(html) if kept]


def test_main_text_of_pages_as_themes_write_them():
    text = "The river rose by two metres in a single night, and the old mill had to be left to the water."
    article = f'<article class="post"><div class="entry-header"><h1>Flood</h1></div><p>{text}</p></article>'
    side = '<div class="sidebar"><p>Other news of the day that nobody asked for, but that fills the side.</p></div>'
    for around in ('<div class="content has-sidebar">{}</div>', '<div id="page-sidebar-right">{}</div>', '<div class="layout header">{}</div>'):
        assert content(f"<title>T</title><body>{around.format(article + side)}") == ["Flood", text]
    assert content(f"<html><head><title>T</title><meta charset=utf-8>{article}{side}") == ["Flood", text]
    assert content(f"<html><head><style>p{{}}</style>{text}") == [text]
    formula = "<math><mi>a</mi><mo>=</mo><mi>b</mi><annotation>a=b</annotation></math>"
    assert content(f"<article><p>It holds that {formula} for all of them.</p></article>") == ["It holds that a=b for all of them."]
    comments = "".join(f'<li><article class="comment-body"><p>{text}</p></article></li>' for _ in range(9))
    assert content(f'<main>{article}<div id="comments"><ol>{comments}</ol></div></main>') == ["Flood", text]


def test_large_pages_take_seconds():
    start = time.monotonic()
    links = "".join(f'<li><a href="/{i}">Page {i}</a></li>' for i in range(40_000))
    assert content(f"<ul>{links}</ul>") == []
    page = "".join(f"<p>{'a word and more ' * 9}</p><ul><li><a href=x>Link</a></li></ul>" for _ in range(5_000))
    assert len(content(page)) >= 5_000
    assert content("<div class='menu'>" * 20_000 + "deep" + "</i></div>" * 20_000) == []
    assert time.monotonic() - start < 60


def test_minimum_cut_equals_brute_force():
    rng = np.random.default_rng(5)
    for _ in range(60):
        n = int(rng.integers(1, 9))
        scores = rng.integers(-6, 7, n).astype(float).tolist()
        ties = [(a, a + 1, float(rng.integers(0, 5))) for a in range(n - 1)] + [(0, n - 1, 2.0)] * (n > 2)

        def cost(side):
            return sum(s for s, x in zip(scores, side) if s > 0 and not x) - sum(s for s, x in zip(scores, side) if s < 0 and x) + sum(
                c for a, b, c in ties if side[a] != side[b]
            )

        assert cost(source_side(scores, ties)) == min(map(cost, product([False, True], repeat=n)))


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "x" * 3_000_000), (6, "u", "y\r\n\r\n")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifest = write_archives(df, f"{scratch}/warc", "page_id", "url", "html")
    rows = {int(r.record_id): r for r in read_archives(spark, manifest).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {
        1: ("revisit", "2"), 2: ("response", None), 3: ("revisit", "4"), 4: ("response", None), 5: ("response", None), 6: ("response", None)
    }
    for key, _, html in pages:
        payload = (html or "").encode()
        assert rows[key].digest_ok and rows[key].payload_bytes == len(payload)
        assert rows[key].payload_digest == b32encode(hashlib.sha1(payload).digest()).decode()
        assert rows[key].payload is None or bytes(rows[key].payload) == payload
    empty = write_archives(df.limit(0), f"{scratch}/none", "page_id", "url", "html")
    assert read_archives(spark, empty).count() == 0


def test_ids_are_those_of_the_vocabulary_file():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    for text in ["Don't  stop \n now", "日本 é😀", " a", "<|endoftext|> x", "1234 \t\r\n", "a\x1c b"]:
        assert np.frombuffer(token_bytes(path, text), "<u4").tolist() == known.encode(text, add_special_tokens=False).ids
    assert token_bytes(path, None) == token_bytes(path, "") == b""


def test_packing_fills_windows_and_loses_nothing():
    lengths = [int(x) for x in np.random.default_rng(1).lognormal(5.5, 1.2, 500)] + [1, 1, 2048, 5000]
    seen, short = [np.zeros(n, int) for n in lengths], 0
    for window, sequence in pack(lengths):
        used = sum(n for _, _, n in sequence)
        short += used < window
        assert used <= window
        for doc, start, n in sequence:
            seen[doc][start : start + n] += 1
    assert short <= 1 and all((x == 1).all() for x in seen)


def test_packed_ids_rebuild_each_document(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", *("word " * n for n in (3, 700, 5000))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack_documents(df, path).orderBy("doc_id", "start").collect()
    for key, text in enumerate(texts):
        ids = b"".join(bytes(r.ids) for r in rows if r.doc_id == key)
        assert ids == token_bytes(path, text) + (1).to_bytes(4, "little")
    assert pack_documents(df.limit(0), path).count() == 0
