"""Secrets in whole texts, also inside nested encodings.

A work list starts with the text itself. Each layer is scanned, then unwrapped: URL and Unicode
escapes are decoded in place, base64 runs and compressed data inside them become layers of
their own, also when they are wrapped over lines or glued to other text. New layers are scanned
in turn until none is new; a layer whose content was seen before is dropped, so data that unpacks
to itself ends too. Only the layers on the way to the current one are held. Every layer knows where
its characters come from, and secrets are reported at their place in the original text.
"""

from __future__ import annotations

import binascii
import bz2
import hashlib
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from candlewick.llm.common import by_batches, documents
from candlewick.llm.spans import SPANS, summarised

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                     re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_ESCAPE = re.compile(r"(?:%[0-9A-Fa-f]{2})+|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|&#(?:[0-9]{1,7}|x[0-9A-Fa-f]{1,6});")
#: What follows a character that begins an escape. "%252525" is one "%" escaped again and again; so
#: many levels at least are decoded in one step, which keeps the number of layers small.
_MORE = {"%": re.compile(r"[0-9A-Fa-f]{2}"), "\\": re.compile(r"u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2}"),
         "&": re.compile(r"#(?:[0-9]{1,7}|x[0-9A-Fa-f]{1,6});")}
LEVELS = 4
_ENCODED = re.compile(r"[a-z0-9+/][A-Z]|[0-9]")
#: A run goes on over line ends, real or written as \\n.
_BREAK = r"(?:(?:\\r)?\\n|\r?\n)[ \t>]*"
_BASE64 = re.compile(rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{20,}}(?:{_BREAK}[A-Za-z0-9+/_-]+)*={{0,2}}")
_SHORT_LINE = re.compile(rf"[A-Za-z0-9+/_-]+{_BREAK}\Z")
_LINE = re.compile(rf"{_BREAK}|=+\Z")
#: No secret, written openly or encoded once more, is shorter than this.
_READABLE = re.compile(rb"[\t\n\r -~]{16}")
_WIDE = re.compile(rb"(?:[\t\n\r -~]\0){16}")
#: How compressed data begins in base64.
_PACKED_RUN = re.compile(r"H4sI|Qlpo|[/_]Td6WFo|e(?:A[E-H]|F[4-7]|J[w-z]|N[o-r])")
#: Decompressed data is scanned in pieces of this many bytes, each with the end of the last.
PIECE, OVERLAP, STEP = 1 << 20, 4096, 4096
_PACKED = {b"\x1f\x8b": lambda: zlib.decompressobj(47), b"\x78\x01": lambda: zlib.decompressobj(47),
           b"\x78\x5e": lambda: zlib.decompressobj(47), b"\x78\x9c": lambda: zlib.decompressobj(47),
           b"\x78\xda": lambda: zlib.decompressobj(47), b"BZ": bz2.BZ2Decompressor,
           b"\xfd7": lzma.LZMADecompressor}

Origin = Callable[[int, int], tuple[int, int]]


def plain_secrets(text: str) -> Iterator[tuple[str, int, int]]:
    """The secrets written openly in ``text``."""
    if ":" in text or "=" in text:
        for m in _ASSIGN.finditer(text):
            if len(m[1]) >= 12:
                yield "assign", m.start(), m.end()
    if "AKIA" in text:
        for m in _ACCESS.finditer(text):
            if m.end() - m.start() >= 18:
                yield "access", m.start(), m.end()
    for m in _HEX.finditer(text):
        yield "hex", m.start(), m.end()


def _plain(escape: str) -> str:
    """The character that one escape other than "%" stands for, or the percent-encoded text."""
    if escape[0] == "%":
        return bytes.fromhex(escape.replace("%", "")).decode("utf-8", "replace")
    if escape[0] == "\\":
        return chr(int(escape[2:], 16))
    code = int(escape[3:-1], 16) if escape[2] in "xX" else int(escape[2:-1])
    return chr(code) if code < 0x110000 else escape


def _repeated(text: str, lead: str, at: int) -> tuple[str, int]:
    """Follow an escape character ``lead`` that was itself escaped many times, from ``at`` on: the
    character left after all levels but the last, and where the text goes on."""
    levels, last, stop = 0, lead, at
    while (more := _MORE[last].match(text, stop)) and (plain := _plain(last + more[0])) in _MORE:
        levels, last, stop = levels + 1, plain, more.end()
    return (last, stop) if levels >= LEVELS else (lead, at)


def _unescaped(text: str) -> tuple[str, Origin] | None:
    """``text`` with its escapes decoded, and where each decoded span comes from."""
    if not ("%" in text or "\\" in text or "&#" in text):
        return None
    parts, new, old, size, last = [], [0], [0], 0, 0
    while m := _ESCAPE.search(text, last):
        plain, stop = _plain(m[0]), m.end()
        if plain[-1:] in _MORE:
            lead, stop = _repeated(text, plain[-1], stop)
            plain = plain[:-1] + lead
        parts += [text[last:m.start()], plain]
        size += m.start() - last
        new += [size, size + len(plain)]
        old += [m.start(), stop]
        size, last = size + len(plain), stop
    if not last:
        return None
    parts.append(text[last:])

    def origin(start: int, end: int) -> tuple[int, int]:
        i = bisect_right(new, start) - 1
        first = old[i] + (start - new[i] if i % 2 == 0 else 0)
        j = bisect_right(new, end - 1) - 1
        return first, old[j] + end - new[j] if j % 2 == 0 else old[j + 1]

    return "".join(parts), origin


def _unpacked(data: memoryview, taken: list[int]) -> Iterator[bytes]:
    """The data decompressed bit by bit; what is damaged ends it there. If none is, ``taken`` gets
    the number of bytes that the compressed data took."""
    unpack = next((make() for magic, make in _PACKED.items() if data[:2] == magic), None)
    try:
        for at in range(0, len(data) if unpack else 0, STEP):
            fed, full = data[at:at + STEP], True
            left = fed
            while full and not unpack.eof:
                yield (piece := unpack.decompress(left, PIECE))
                left = getattr(unpack, "unconsumed_tail", b"")
                full = bool(left) or len(piece) == PIECE
            if unpack.eof:
                taken.append(at + len(fed) - len(unpack.unused_data))
                return
        taken.append(len(data) if unpack else 0)
    except (zlib.error, OSError, EOFError, lzma.LZMAError, ValueError):
        return


def _pieces(data: memoryview, taken: list[int]) -> Iterator[str]:
    """Decompressed text in overlapping pieces."""
    piece, fresh = b"", False
    for more in _unpacked(data, taken):
        piece, fresh = piece + more, fresh or bool(more)
        if len(piece) >= PIECE:
            yield piece.decode("utf-8", "replace")
            piece, fresh = piece[-OVERLAP:], False
    if fresh:
        yield piece.decode("utf-8", "replace")


def _decoded(text: str) -> Iterator[tuple[str, Origin]]:
    """The layers inside the base64 runs of ``text``.

    Words, paths and lines of other text may be glued to a run, so it is decoded from each of its
    first four characters: one of them is in step with the encoded data, wherever that starts.
    """
    if not _ENCODED.search(text):
        return
    for m in _BASE64.finditer(text):
        start, end = m.span()
        if before := _SHORT_LINE.search(text, max(0, start - 100), start):
            start = before.start()
        # The run without its line ends, and where each of its lines begins in both.
        lines, new, old, size, last = [], [], [], 0, start
        for gap in [*_LINE.finditer(text, start, end), None]:
            lines.append(text[last:gap.start() if gap else end])
            new.append(size)
            old.append(last)
            size, last = size + len(lines[-1]), gap.end() if gap else end
        run = "".join(lines)
        if run[1:].islower():
            continue

        def place(k: int, new: list[int] = new, old: list[int] = old) -> int:
            line = bisect_right(new, k) - 1
            return old[line] + k - new[line]

        standard = run.replace("-", "+").replace("_", "/")
        data = []
        for skip in range(4):
            part = standard[skip:len(run) - ((len(run) - skip) % 4 == 1)]
            data.append(binascii.a2b_base64(part + "=" * (-len(part) % 4)))
            if _READABLE.search(data[skip]):
                # Bytes that are no text stay single characters, so places can be counted.
                plain = data[skip].decode("utf-8", "surrogateescape")
                yield plain, lambda a, b, k=skip, p=plain, place=place: (
                    place(k + len(p[:a].encode("utf-8", "surrogateescape")) * 4 // 3),
                    place(k - (-len(p[:b].encode("utf-8", "surrogateescape")) * 4 // 3) - 1) + 1)
            if wide := _WIDE.search(data[skip]):
                odd = wide.start() % 2
                yield data[skip][odd::2].decode("latin-1"), lambda a, b, k=skip, odd=odd, place=place: (
                    place(k + (2 * a + odd) * 4 // 3), place(k - (-(2 * b - 1 + odd) * 4 // 3) - 1) + 1)
        known = 0       # compressed data up to here was unpacked; what looks like a start inside is none
        for packed in _PACKED_RUN.finditer(run):
            if (k := packed.start()) < known:
                continue
            taken: list[int] = []
            for piece in _pieces(memoryview(data[k % 4])[k // 4 * 3:], taken):
                yield piece, lambda a, b, s=place(k), e=end: (s, e)
            known = k + sum(taken) * 4 // 3


def _inner(layer: str) -> Iterator[tuple[str, Origin]]:
    yield from _decoded(layer)
    if plain := _unescaped(layer):
        yield plain


def find_secrets(text: str) -> tuple[list[tuple], list[tuple]]:
    """(secrets written openly, all secrets) as (kind, start, end) in code points."""
    base = list(plain_secrets(text))
    found = dict.fromkeys(base)
    seen = {text} if len(text) < 64 else set()
    work = [_inner(text)]
    places: list[Origin] = []       # how to get from the layer of each list to the one around it
    while work:
        layer, place = next(work[-1], (None, None))
        if layer is None:
            work.pop()
            if places:
                places.pop()
            continue
        name = layer if len(layer) < 64 else hashlib.blake2b(layer.encode("utf-8", "surrogatepass"), digest_size=32).digest()
        if name in seen:
            continue
        seen.add(name)
        places.append(place)
        for kind, start, end in plain_secrets(layer):
            for outer in reversed(places):
                start, end = outer(start, end)
            found[kind, start, end] = None
        work.append(_inner(layer))
    return base, list(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        both = [find_secrets(text.as_py() or "") for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([b for b, _ in both], kind),
                                          pa.array([s for _, s in both], kind)], ["doc_id", "base", "spans"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id and text; other columns are ignored): doc_id, base
    (secrets written openly) and spans (those and the ones inside encoded layers).

    Spans are in code points of the original text, end exclusive; a secret in compressed data
    has the span of its whole encoded run. Null and empty texts have none.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return by_batches(docs.select("doc_id", "text"), _scan, f"doc_id {kind}, base {SPANS}, spans {SPANS}")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document."""
    return summarised(scan_secrets(documents(spark, data_dir)), KINDS, by_kind=False)
