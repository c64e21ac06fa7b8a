"""Find credentials in texts, also where they are wrapped in URL, Unicode, base64 or compressed layers.

Every text starts a worklist. Each layer is scanned for credentials and for encoded runs; whatever a run
decodes to joins the list, until nothing new appears. Escapes are also decoded in the layer as a whole, as a name and
its value may stand in different runs, and base64 also across line breaks. A layer seen before at the same place is not opened again. Every find
keeps the span of the original text that it came from.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.words import slices
from tidelake.sources.tables import read_table

KINDS = ("assign", "access", "hex")
PORTION = 1 << 26
OVERLAP = 1 << 20

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_RUN = re.compile(r"\S+")
_UNIT = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{20,}+\r?\n)+[A-Za-z0-9+/_-]*={0,2}")

Span = Callable[[int, int], tuple[int, int]]


def matches(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of the credentials that stand openly in a text."""
    for m in _ASSIGN.finditer(text):
        if len(m[2]) >= 12:
            yield "assign", m.start(), m.end()
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


def wrapped_runs(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of base64 that may go on over line breaks: neighbouring lines as a whole, and those of equal
    length with a shorter last one. Each comes also without its last line, which may be a word of the text."""
    for m in _WRAPPED.finditer(text):
        lines = [(m.start() + x.start(), m.start() + x.end()) for x in re.finditer(r"[^\r\n]+", m[0])]
        blocks, first = {(0, len(lines))}, 0
        for i in range(1, len(lines) + 1):
            length = lines[first][1] - lines[first][0]
            if i == len(lines) or lines[i][1] - lines[i][0] != length:
                shorter = i < len(lines) and lines[i][1] - lines[i][0] < length
                blocks.add((first, i + shorter))
                first = i
        blocks |= {(a, b - 1) for a, b in blocks}
        yield from sorted((lines[a][0], lines[b - 1][1]) for a, b in blocks if b - a > 1)


def _unescaped(run: str) -> tuple[str, array]:
    """Decode the escapes of a run; also give, for each character and the end, its place in the run."""
    out, places, at = [], array("q"), 0

    def keep(text: str, starts: Iterable[int]) -> None:
        out.append(text)
        places.extend(starts)

    for m in _UNIT.finditer(run):
        keep(run[at:m.start()], range(at, m.start()))
        if m[0][0] == "%":
            decoded = bytes.fromhex(m[0].replace("%", "")).decode("utf-8", "replace")
        else:
            codes = [int(x, 16) for x in re.findall(r"\\[ux]([0-9A-Fa-f]+)", m[0])]
            decoded = "".join(map(chr, codes)).encode("utf-16", "surrogatepass").decode("utf-16", "replace")
        step = len(m[0]) / max(1, len(decoded))
        keep(decoded, [m.start() + int(i * step) for i in range(len(decoded))])
        at = m.end()
    keep(run[at:], range(at, len(run)))
    places.append(len(run))
    return "".join(out), places


def _unpacked(data: bytes) -> Iterator[bytes]:
    """The content of gzip or zlib data, all its members in turn, in pieces of at most ``PORTION``; other data as it is."""
    opened_any = False
    while data[:2] in (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"):
        opened = zlib.decompressobj(wbits=47)
        try:
            piece = opened.decompress(data, PORTION)
            while piece:
                opened_any = True
                yield piece
                piece = b"" if opened.eof else opened.decompress(opened.unconsumed_tail, PORTION)
        except zlib.error:
            break
        opened_any |= opened.eof
        data = opened.unused_data
    if not opened_any:
        yield data


def _from_base64(run: str) -> Iterator[str]:
    """What a base64 run decodes to, a character for each byte: credentials are ASCII, whatever the text around them.
    A run longer than ``PORTION`` comes in portions that overlap. Text in UTF-16 or with padding also comes without
    its zero bytes."""
    body = run.rstrip("=").replace("-", "+").replace("_", "/")
    data, text, fresh = base64.b64decode(body[:len(body) - (len(body) % 4 == 1)] + "=" * (-len(body) % 4 % 3)), "", False

    def readings() -> Iterator[str]:
        yield text
        if "\0" in text:
            yield text.replace("\0", "")

    for piece in _unpacked(data):
        if len(text) + len(piece) > PORTION and fresh:
            yield from readings()
            text = text[-OVERLAP:]
        text += piece.decode("latin-1")
        fresh = True
    yield from readings()


def _scan(layer: str, span: Span, depth: int, found: dict[tuple[str, int, int], int]) -> list[tuple[Iterable[str], Span]]:
    """Add the credentials of a layer to ``found``; return the layers inside it, which are decoded when read."""
    for kind, start, end in matches(layer):
        found.setdefault((kind, *span(start, end)), depth)
    inner: list[tuple[Iterable[str], Span]] = []
    if _UNIT.search(layer):
        runs = [m.span() for m in _RUN.finditer(layer) if _UNIT.search(layer, *m.span())]
        for start, end in dict.fromkeys([(0, len(layer)), *runs]):
            decoded, places = _unescaped(layer[start:end])
            inner.append(([decoded], lambda a, b, p=places, o=start, s=span: s(o + p[a], o + max(p[b], p[a] + 1))))
    for run in [*(m.span() for m in _BASE64.finditer(layer)), *wrapped_runs(layer)]:
        inner.append((_from_base64(re.sub(r"[\r\n]+", "", layer[slice(*run)])), lambda a, b, o=run, s=span: s(*o)))
    return inner


def find_secrets(text: str | None) -> list[tuple[str, int, int, int]]:
    """Kind, start, end (code points, end exclusive) and layer of every credential, in order of start and
    kind. Layer 0 is the text itself; a find that several layers give keeps the outermost."""
    found: dict[tuple[str, int, int], int] = {}
    work: list[tuple[Iterable[str], Span, int]] = [([text or ""], lambda a, b: (a, b), 0)]
    seen = set()
    while work:
        layers, span, depth = work.pop(0)
        for layer in layers:
            layer_key = (hashlib.sha256(layer.encode("utf-8", "surrogatepass")).digest(), *span(0, len(layer)))
            if layer_key not in seen:
                seen.add(layer_key)
                work += [(inner, own, depth + 1) for inner, own in _scan(layer, span, depth, found)]
    order = sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))
    return [(*f, found[f]) for f in order]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets`` to documents: an array of (kind, start, end, layer). NULL texts have none.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. One row per input row.
    """
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("layer", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [[dict(zip(("kind", "start", "end", "layer"), f)) for f in find_secrets(t)]
                     for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "secrets": pa.array(found, pa.list_(item))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, secrets array<struct<kind: string, start: long, end: long, layer: int>>")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials of every document: counts by kind, a digest of those in plain sight, and all spans."""

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("secrets", lambda s: s["layer"] == 0)
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", *[count(k) for k in KINDS], F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
