"""Recursive decoding of nested encodings, with span mapping back to the original text."""

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple
from urllib.parse import unquote

import zstandard
from xxhash import xxh3_128_digest

_ESCAPE_START = re.compile(r"[%\\&\x00\xad\u200b-\u200d\u2060\ufeff\uff01-\uff5e]")
_ESCAPE = re.compile(
    r"""
      (?P<nested> %(?:25){8,} | &(?:amp;){8,} )
    | (?P<percent> %[0-7][0-9a-f] | (?:%[89a-f][0-9a-f])+ )
    | (?P<code> (?-i:\\U)[0-9a-f]{8} | [%\\]u[0-9a-f]{4} | \\u\{[0-9a-f]{1,6}\} | \\x[0-9a-f]{2} )
    | (?P<entity> &(?:\#[0-9]{1,7} | \#x[0-9a-f]{1,6} | amp | apos | colon | equals | quot); )
    | (?P<quoted> \\["'/\\] )
    | (?P<wide> [\uff01-\uff5e] )
    | (?P<invisible> [\x00\xad\u200b-\u200d\u2060\ufeff]+ )
    """,
    re.ASCII | re.IGNORECASE | re.VERBOSE,
)
_UNESCAPE = {
    # Decode a repeatedly escaped character in one step instead of one layer per nesting level.
    "nested": lambda escapes: escapes[0],
    "percent": unquote,
    "code": lambda escape: chr(min(int(escape[2:].strip("{}"), 16), 0x10FFFF)),
    "entity": html.unescape,
    "quoted": lambda escape: escape[1],
    "wide": lambda char: unicodedata.normalize("NFKC", char),
    "invisible": lambda _: "",
}

# Standard or URL-safe base64. A run continues on the next line if the current line is long enough
# to be line-wrapped base64.
_BASE64 = re.compile(r"[\w+/-]{16,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*={0,2}", re.ASCII)
_STANDARD_ALPHABET = str.maketrans("-_", "+/", "\r\n=")

# Magic bytes of gzip or zlib, bzip2, xz and Zstandard streams.
_COMPRESSED = re.compile(
    rb"(?P<deflate>\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9])"
    rb"|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)"
)

# Decompressed size is unbounded, so streams are processed in overlapping chunks.
_CHUNK_BYTES = 8 << 20
_OVERLAP_BYTES = 1 << 20
_STEP_BYTES = 64 << 10


class Layer(NamedTuple):
    """Decoded text with an offset mapping to its parent layer.

    The segment from `marks[i]` to `marks[i + 1]` maps to the parent's segment from `sources[i]` to
    `sources[i + 1]`: character by character if `i` is even, and only as a whole if it is odd.
    """

    text: str
    encoding: str = ""
    parent: "Layer | None" = None
    marks: Sequence[int] = ()
    sources: Sequence[int] = ()
    data: bytes = b""

    def locate(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of this layer to the span of the original text it was decoded from."""
        for layer in self._lineage():
            start = layer._source_of(start)[0]
            end = layer._source_of(end - 1)[1]
        return start, end

    def encodings(self) -> list[str]:
        """Return the encodings that were decoded to reach this layer, outermost first."""
        return [layer.encoding for layer in self._lineage()][::-1]

    def _lineage(self) -> Iterator["Layer"]:
        layer = self
        while layer.parent is not None:
            yield layer
            layer = layer.parent

    def _source_of(self, offset: int) -> tuple[int, int]:
        segment = bisect_right(self.marks, offset) - 1
        if segment % 2:
            return self.sources[segment], self.sources[segment + 1]
        parent_offset = self.sources[segment] + offset - self.marks[segment]
        return parent_offset, parent_offset + 1


def decode_layers(text: str) -> Iterator[Layer]:
    """Yield the original text and every decoded layer nested in it, with no depth limit.

    Layers are deduplicated by content and source span. This breaks cycles, such as an archive that
    contains itself, and skips results that differ only in decoding order.
    """
    root = Layer(text)
    yield root
    seen, worklist = set(), [_iter_child_layers(root)]
    while worklist:
        layer = next(worklist[-1], None)
        if layer is None:
            worklist.pop()
        elif layer.text:
            content_hash = xxh3_128_digest(layer.text.encode(errors="surrogatepass"))
            if (key := (content_hash, layer.locate(0, len(layer.text)))) not in seen:
                seen.add(key)
                yield layer
                worklist.append(_iter_child_layers(layer))


def _iter_child_layers(layer: Layer) -> Iterator[Layer]:
    return chain(
        _decompress_streams(layer), _decode_base64_runs(layer), _unescape_lines(layer)
    )


def _unescape_lines(layer: Layer) -> Iterator[Layer]:
    text, end = layer.text, 0
    while match := _ESCAPE_START.search(text, end):
        start = text.rfind("\n", end, match.start()) + 1
        end = text.find("\n", match.start()) % (len(text) + 1)
        parts = []
        source_offsets = [start]
        encodings = set()
        for escape in _ESCAPE.finditer(text, match.start(), end):
            parts += [
                text[source_offsets[-1] : escape.start()],
                _UNESCAPE[escape.lastgroup](escape[0]),
            ]
            source_offsets += escape.span()
            encodings.add("url" if escape[0].startswith("%") else "unicode")
        if parts:
            decoded_offsets = [0]
            for part in parts:
                decoded_offsets.append(decoded_offsets[-1] + len(part))
            line = "".join(parts) + text[source_offsets[-1] : end]
            yield Layer(
                line,
                "+".join(sorted(encodings)),
                layer,
                decoded_offsets,
                source_offsets,
            )


def _decode_base64_runs(layer: Layer) -> Iterator[Layer]:
    for match in _BASE64.finditer(layer.text):
        encoded = match[0].translate(_STANDARD_ALPHABET)
        # Try every alignment: a leading path or name also matches and shifts the 4-char groups.
        for shift in range(4):
            aligned = encoded[shift : len(encoded) - ((len(encoded) - shift) % 4 == 1)]
            yield _make_binary_layer(
                binascii.a2b_base64(aligned + "=="), "base64", layer, *match.span()
            )


def _decompress_streams(layer: Layer) -> Iterator[Layer]:
    for magic in _COMPRESSED.finditer(layer.data):
        chunk, has_new_data = bytearray(), False
        for block in _inflate(magic.lastgroup, memoryview(layer.data)[magic.start() :]):
            chunk += block
            has_new_data = True
            if len(chunk) >= _CHUNK_BYTES:
                yield _make_binary_layer(
                    bytes(chunk), magic.lastgroup, layer, 0, len(layer.text)
                )
                chunk = chunk[-_OVERLAP_BYTES:]
                has_new_data = False
        if has_new_data:
            yield _make_binary_layer(
                bytes(chunk), magic.lastgroup, layer, 0, len(layer.text)
            )


def _inflate(codec: str, compressed: memoryview) -> Iterator[bytes]:
    """Yield decompressed blocks until the end of the stream or the first corrupt data."""
    try:
        if codec == "zstd":
            reader = zstandard.ZstdDecompressor().stream_reader(compressed)
            yield from iter(lambda: reader.read(_STEP_BYTES), b"")
            return
        if codec == "deflate":
            decompressor = zlib.decompressobj(wbits=32 + zlib.MAX_WBITS)
        else:
            decompressor = (
                bz2.BZ2Decompressor() if codec == "bzip2" else lzma.LZMADecompressor()
            )
        while not decompressor.eof and (
            block := decompressor.decompress(compressed, _STEP_BYTES)
        ):
            yield block
            compressed = decompressor.unconsumed_tail if codec == "deflate" else b""
    except (OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
        return


def _make_binary_layer(
    data: bytes, encoding: str, parent: Layer, start: int, end: int
) -> Layer:
    text = data.decode(errors="surrogateescape")
    return Layer(text, encoding, parent, (0, 0), (start, start, end), data)
