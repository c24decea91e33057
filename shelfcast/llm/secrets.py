"""Finding credentials in texts, also behind layers of encoding.

Three kinds are searched in the plain text: assigned values, access key ids
and long hexadecimal strings. Parts of the text that look encoded (URL
escapes, Unicode or hex escapes, base64, compressed bytes inside them) go on
a worklist; each is unwrapped and searched in turn until nothing new appears.
A secret found inside a layer is reported at the characters of the original
text that encode it.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.documents import text_function, with_text_fields

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX_LONG = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

URL_ESCAPED = re.compile(r"(?<![^\s%<>\"'])[^\s%<>\"']*(?:%[0-9A-Fa-f]{2}[^\s%<>\"']*)+")
CHAR_ESCAPED = re.compile(r"(?<![!-\[\]-~])(?:[!-\[\]-~]*\\(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2}))+[!-\[\]-~]*")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/]{16,}|[A-Za-z0-9_-]{16,})={0,2}(?![A-Za-z0-9+/=_-])")
# base64 broken into lines, as mail and key files have it
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/]{32,}+[\x20\t]*\r?\n[\x20\t>]*)+[A-Za-z0-9+/]++={0,2}(?![A-Za-z0-9+/=_-])")
URL_PART = re.compile(r"%([0-9A-Fa-f]{2})")
CHAR_PART = re.compile(r"\\(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))")
LOW_HALF = re.compile(r"\\u([Dd][C-Fc-f][0-9A-Fa-f]{2})")
NOT_UTF8 = re.compile("[\udc80-\udcff]")  # how Python marks such bytes
BETWEEN = " \t\r\n>"  # what may stand between lines of base64
PIECE, OVERLAP = 1 << 24, 1 << 20  # bytes of compressed content that are searched at a time, and again with the next


class Span(NamedTuple):
    start: int
    end: int
    kind: str


class Whole:
    """Places of compressed characters: none has its own, so each lies at the whole ``span``."""

    def __init__(self, span: tuple[int, int]):
        self.span = span

    def __getitem__(self, k: int | slice) -> tuple[int, int] | Whole:
        return self if isinstance(k, slice) else self.span


class Layer(NamedTuple):
    """A decoded text; ``at`` gives each character's (start, end) in the original text."""

    text: str
    at: list[tuple[int, int]] | Whole


def plain_spans(text: str) -> list[Span]:
    """Secrets written out in ``text``: leftmost, non-overlapping within a kind, by start then kind."""
    found = [Span(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [Span(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [Span(m.start(), m.end(), "hex") for m in HEX_LONG.finditer(text)]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def is_compressed(data: bytes) -> bool:
    return data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and int.from_bytes(data[:2], "big") % 31 == 0)


def inflated(chunks: Iterator[bytes], most: int) -> Iterator[bytes]:
    """The bytes inside gzip or zlib data, at most ``most`` at a time, up to its end or first damage."""
    engine = zlib.decompressobj(wbits=47)
    try:
        for data in chunks:
            while data:
                if out := engine.decompress(data, most):
                    yield out
                data = engine.unconsumed_tail
                if engine.eof:  # more compressed data may follow
                    data = engine.unused_data
                    if not is_compressed(data):
                        return
                    engine = zlib.decompressobj(wbits=47)
        if out := engine.flush():
            yield out
    except zlib.error:
        return


def unpacked(data: bytes, piece: int = PIECE, overlap: int = OVERLAP) -> Iterator[bytes]:
    """What ``data`` holds once no compression is left, in overlapping pieces, so its size does not matter."""
    head, rest, seen = data, iter(()), set()
    while is_compressed(head) and (state := hashlib.sha256(head).digest()) not in seen:
        seen.add(state)  # data that unfolds to itself ends here
        inner = inflated(chain([head], rest), piece)
        if not (first := next(inner, b"")):
            break
        second = next(inner, None)
        head, rest = first, iter(()) if second is None else chain([second], inner)
    held = b""
    for chunk in chain([head], rest):
        held += chunk
        while len(held) > piece:
            yield held[:piece]
            held = held[piece - overlap :]
    yield held


def utf8_layer(data: bytes, spots: list[tuple[int, int]] | Whole) -> Layer:
    """Decode bytes whose origins are ``spots``, one per byte. One that is not UTF-8 becomes a replacement character."""
    text = data.decode("utf-8", "surrogateescape")
    at = spots
    if not isinstance(spots, Whole):
        at, k = [], 0
        for c in text:
            n = 1 if "\udc80" <= c <= "\udcff" else len(c.encode("utf-8"))
            at.append((spots[k][0], spots[k + n - 1][1]))
            k += n
    return Layer(NOT_UTF8.sub("\ufffd", text), at)


def unescape_url(text: str, at: list[tuple[int, int]] | Whole) -> Layer:
    data, spots, k = bytearray(), [], 0
    while k < len(text):
        if m := URL_PART.match(text, k):
            data.append(int(m[1], 16))
            spots.append((at[k][0], at[k + 2][1]))
            k += 3
        else:
            raw = text[k].encode("utf-8")
            data += raw
            spots += [at[k]] * len(raw)
            k += 1
    return utf8_layer(bytes(data), spots)


def unescape_chars(text: str, at: list[tuple[int, int]] | Whole) -> Layer:
    chars, spots, k = [], [], 0
    while k < len(text):
        if m := CHAR_PART.match(text, k):
            code, end = int(m[1] or m[2], 16), m.end()
            if 0xD800 <= code < 0xE000:  # two escapes make one character; half of one is no character
                low = LOW_HALF.match(text, end) if code < 0xDC00 else None
                code = 0x10000 + ((code - 0xD800) << 10) + int(low[1], 16) - 0xDC00 if low else 0xFFFD
                end = low.end() if low else end
            chars.append(chr(code))
            spots.append((at[k][0], at[end - 1][1]))
            k = end
        else:
            chars.append(text[k])
            spots.append(at[k])
            k += 1
    return Layer("".join(chars), spots)


def decode_base64(text: str, at: list[tuple[int, int]] | Whole) -> Iterator[Layer]:
    body = text.rstrip("=").replace("-", "+").replace("_", "/")
    if len(body) % 4 == 1:
        return
    try:
        data = base64.b64decode(body + "=" * (-len(body) % 4))
    except binascii.Error:
        return
    if is_compressed(data):
        for piece in unpacked(data):
            yield utf8_layer(piece, Whole((at[0][0], at[-1][1])))
    else:
        last = len(body) - 1
        yield utf8_layer(data, [(at[i * 4 // 3][0], at[min(last, i * 4 // 3 + 1)][1]) for i in range(len(data))])


def decoded_parts(text: str, at: list[tuple[int, int]] | Whole | None) -> Iterator[Layer]:
    """Every part of ``text`` that decodes to another text."""
    spots = lambda m: at[m.start() : m.end()] if at else [(i, i + 1) for i in range(m.start(), m.end())]
    if "%" in text:
        for m in URL_ESCAPED.finditer(text):
            yield unescape_url(m[0], spots(m))
            if "+" in m[0]:  # a blank in form data
                yield unescape_url(m[0].replace("+", " "), spots(m))
    if "\\" in text:
        for m in CHAR_ESCAPED.finditer(text):
            yield unescape_chars(m[0], spots(m))
    for m in BASE64.finditer(text):
        yield from decode_base64(m[0], spots(m))
    if "\n" in text:
        for m in WRAPPED.finditer(text):
            places = spots(m)
            if not isinstance(places, Whole):
                places = [p for p, c in zip(places, m[0]) if c not in BETWEEN]
            yield from decode_base64(m[0].translate(dict.fromkeys(map(ord, BETWEEN))), places)


def hidden_spans(text: str) -> list[Span]:
    """Secrets inside encoded parts, at the characters of ``text`` that encode them.

    Layers are unwrapped until no new one appears; one that was seen at the
    same place before is not opened again, so encodings that decode to
    themselves end. Only the layers around the current one are held.
    """
    work, seen, found = [decoded_parts(text, None)], set(), set()
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        if not layer.text:
            continue
        state = (layer.at[0][0], layer.at[-1][1], hashlib.sha256(layer.text.encode("utf-8")).digest())
        if state in seen:
            continue
        seen.add(state)
        for s in plain_spans(layer.text):
            found.add(Span(layer.at[s.start][0], layer.at[s.end - 1][1], s.kind))
        work.append(decoded_parts(layer.text, layer.at))
    return in_order(list(found))


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """(spans in the plain text, those and the hidden ones)."""
    plain = plain_spans(text)
    hidden = set(hidden_spans(text)).difference(plain)
    return plain, in_order([*plain, *hidden]) if hidden else plain


def listed(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def redact(text: str, spans: list[Span], mask: str = "[SECRET]") -> str:
    """``text`` with every stretch covered by spans replaced by one mask."""
    out, done = [], 0
    for start, end, _ in sorted(spans):
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join([*out, text[done:]])


def scan_texts(texts: list[str]) -> dict[str, list]:
    rows = []
    for text in texts:
        plain, every = all_spans(text)
        kinds = [s.kind for s in plain]
        base = listed(plain)
        rows.append((*map(kinds.count, KINDS), hashlib.sha256(base.encode()).hexdigest(), listed(every)))
    names = ("n_assign", "n_access", "n_hex", "base_sha256", "spans")
    return dict(zip(names, map(list, zip(*rows)))) if rows else {n: [] for n in names}


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: counts per kind in the plain text, their digest, and all spans as ``kind:start:end``.

    Offsets are code points, ends exclusive. A NULL or empty text has no
    spans. Repeated rows and keys are scanned each for itself.
    """
    schema = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return with_text_fields(docs, scan_texts, schema, key, text)


def redact_texts(texts: list[str]) -> dict[str, list]:
    clean = [redact(t, s) if (s := all_spans(t)[1]) else t for t in texts]
    return {"clean": clean, "size": [len(t) for t in clean]}


def mask_secrets(docs: DataFrame, text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """``docs`` with every secret masked and ``n_chars``, if there, following the text. NULL texts stay NULL."""
    clean = text_function(redact_texts, "clean string, size long")
    found = docs.select(F.struct("*").alias("_row"), clean(docs[text]).alias("_found"))
    new = {
        text: F.when(F.col(f"_row.`{text}`").isNotNull(), F.col("_found.clean")),
        n_chars: F.col("_found.size").cast(docs.schema[n_chars].dataType) if n_chars in docs.columns else None,
    }
    return found.select(*[new[c].alias(c) if c in new else F.col(f"_row.`{c}`").alias(c) for c in docs.columns])
