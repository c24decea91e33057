"""All credentials and pages here are made up for the tests."""

import base64
import gzip
import time
from urllib.parse import quote

from shelfcast.llm import extraction, secrets

SECRET = 'password = "hunter2xyz"'


def test_plain_spans_follow_the_rules():
    text = f"é {SECRET} token=ab AKIA{'A1' * 8} {'0af' * 8} secret: token: abcdefgh"
    spans = secrets.plain_spans(text)
    assert [(s.kind, text[s.start : s.end]) for s in spans] == [
        ("assign", 'password = "hunter2xyz'),
        ("access", "AKIA" + "A1" * 8),
        ("hex", "0af" * 8),
    ]


def test_nested_encodings_are_unwrapped_to_their_place():
    packed = base64.b64encode(gzip.compress(SECRET.encode())).decode()
    for hidden in (quote(SECRET), base64.b64encode(SECRET.encode()).decode(), packed, base64.b64encode(quote(SECRET).encode()).decode()):
        text = f"see {hidden} there"
        plain, every = secrets.all_spans(text)
        assert not plain and [s.kind for s in every] == ["assign"]
        assert 4 <= every[0].start < every[0].end <= 4 + len(hidden)


def test_escaped_characters_of_two_halves():
    for halves, char in ((r"\ud83d\ude00", "\U0001f600"), (r"\ud83d", "\ufffd"), (r"\ude00\ud83d", "\ufffd\ufffd")):
        text = rf"https://x.org/?q={halves}%20sale&token%3Dabcdef123456"
        spots = [(k, k + 1) for k in range(len(text))]
        layer = secrets.unescape_chars(text, spots)
        assert layer.text == text.replace(halves, char) and layer.at[17 + len(char)][0] == 17 + len(halves)
        assert [text[s.start : s.end] for s in secrets.hidden_spans(text)] == ["token%3Dabcdef123456"]


def test_parts_that_are_not_clean_text_are_searched_too():
    text = "https://x.org/?name=caf%E9%00&token%3Dabcdef123456"
    assert [text[s.start : s.end] for s in secrets.hidden_spans(text)] == ["token%3Dabcdef123456"]
    late = b"filler, " * (secrets.PIECE // 8) + SECRET.encode()
    for data in (gzip.compress(gzip.compress(SECRET.encode())), gzip.compress(late), gzip.compress(gzip.compress(late)), gzip.compress(b"a") + gzip.compress(SECRET.encode())):
        hidden = base64.b64encode(data).decode()
        assert secrets.hidden_spans(f"see {hidden} there") == [(4, 4 + len(hidden), "assign")]


def test_pieces_of_compressed_data_overlap():
    data = bytes(range(256)) * 40
    pieces = list(secrets.unpacked(gzip.compress(gzip.compress(data)), 1000, 100))
    assert b"".join([pieces[0], *[p[100:] for p in pieces[1:]]]) == data and max(map(len, pieces)) <= 1000


def test_masking_keeps_columns_and_nulls(frame):
    docs = frame([f"a {SECRET}", None, ""])
    rows = secrets.mask_secrets(docs).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ['a [SECRET]"', None, ""] and rows[0].n_chars == 11 and rows[0]._found == "x"
    assert secrets.find_secrets(docs).count() == 3 and secrets.find_secrets(frame([])).count() == 0


def test_the_article_is_kept_whole_and_furniture_left_out(spark):
    page = """<html><head><title>t</title><script>var a="</p>, x, y";</script></head><body>
    <nav><ul><li><a href=/>Home</a></ul></nav><div class="ad">Buy, buy, buy, now, now</div>
    <article><h1>Cats &amp; dogs</h1><p>First,&nbsp;  with
    blanks.<p>Short<br>line <b>bold</b></article>
    <section class="comments"><p>Nice, really, very, very nice text, thank you.</section><footer>c</footer></body>"""
    rows = [(1, "u", page), (2, None, None), (3, "v", "just text")]
    found = extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts == {1: "Cats & dogs\nFirst, with blanks.\nShort line bold", 2: "", 3: "just text"}


def test_wrappers_named_like_furniture_keep_their_text():
    story = "<p>Cats sleep long, dogs bark, and birds sing in the old garden.</p>" * 3
    comments = '<div class="comments"><p>Nice, really, very nice.</p><article class="comment">Thanks, all of you.</article></div>'
    lines = "\n".join(["Cats sleep long, dogs bark, and birds sing in the old garden."] * 3)
    for wrapper in ("<form action=/>", '<div class="has-sidebar">', '<div class="content-with-comments">', '<form><div id="page-with-menu">'):
        for inner in (f"<article>{story}</article>", f"<div>{story}</div>"):
            page = f'<body>{wrapper}<div class="sidebar">Buy, buy, now</div>{inner}{comments}</div></form><p>Imprint</p></body>'
            assert extraction.main_text(page) == lines
    related = f'<section class="related"><article>{story}</article></section>'
    assert extraction.main_text(f"<article>{story}</article>{related}{comments * 9}") == lines


def test_elements_without_an_end_tag_hide_nothing_after_them():
    story = "<p>Cats sleep long, dogs bark, and birds sing in the old garden.</p>" * 2
    lines = "\n".join(["Cats sleep long, dogs bark, and birds sing in the old garden."] * 2)
    for before in ("<svg/>", "<svg class='x' />", "<iframe src=/a>", "<select><option>", "<svg><path></svg>", "<noscript>"):
        assert extraction.main_text(f"<body>{before}<article>{story}</article></body>") == lines


def test_long_odd_pages_take_seconds():
    story = "<p>Cats sleep long, dogs bark, and birds sing.</p>"
    began = time.process_time()
    assert extraction.main_text("<div>" * 5000 + story * 500 + "</div>" * 5000).count("\n") == 499
    extraction.main_text('<a b="' * 20_000)
    extraction.main_text("<svg>" * 20_000 + story)
    assert time.process_time() - began < 40


def test_broken_base64_and_blanks_in_form_data():
    body = base64.encodebytes(b"some words before it, " * 5 + SECRET.encode() + b" and some more behind it").decode().strip()
    for text in (f"key file\n{body}\nend.", "> " + body.replace("\n", "\r\n> ")):
        (span,) = secrets.hidden_spans(text)
        assert span.kind == "assign" and 0 < span.start < span.end < len(text)
    text = "POST q=1&note=password%3A+hunter2xyz%21"
    assert [text[s.start : s.end] for s in secrets.hidden_spans(text)] == ["password%3A+hunter2xyz"]
