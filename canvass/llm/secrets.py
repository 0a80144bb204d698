"""Secret scanning, including inside nested URL, Unicode, base64 and compressed encodings.

Each text is decoded recursively with a worklist: every layer is scanned, and anything decodable in
it is added as a new layer until no new layers appear. Each layer maps its spans back to its parent,
so findings are reported at their offsets in the original text. Documents are processed
independently, so no shuffle is needed.
"""

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame

from canvass.llm.arrays import map_slices
from canvass.llm.corpus import select_texts
from canvass.llm.layers import decode_layers

# Maps each kind of secret to (pattern, capture group of the secret, minimum secret length).
RULES = {
    "assign": (
        r"(?ai)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}

_SCHEMA = """
    doc_id bigint, findings array<struct<
        kind: string, start: bigint, end: bigint, encodings: array<string>, fingerprint: string
    >>
"""


def find_secrets(
    docs: DataFrame, rules: dict[str, tuple[str, int, int]] = RULES
) -> DataFrame:
    """Return each row's `doc_id` and its `findings`, sorted by start offset, then rule order.

    Each finding has a `kind`, the `start` and `end` (exclusive) code point offsets of the full
    match, the enclosing `encodings` (outermost first), and a `fingerprint` for grouping identical
    secrets. Plaintext findings have no encodings. A secret inside base64 spans the whole run.

    A null or empty text has no findings. Null IDs and duplicate rows pass through unchanged,
    other columns are ignored, and empty input returns no rows.
    """
    compiled_rules = [
        (kind, re.compile(pattern), *rest) for kind, (pattern, *rest) in rules.items()
    ]

    def scan_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            [_scan_text(text, compiled_rules) for text in batch["text"].to_pylist()],
        ]

    return map_slices(select_texts(docs), scan_batch, _SCHEMA)


def _scan_text(text: str, rules: list[tuple]) -> list[tuple]:
    findings = {}
    for layer in decode_layers(text):
        for rule_index, kind, span, secret in _iter_rule_matches(layer.text, rules):
            start, end = layer.locate(*span)
            fingerprint = sha256(secret.encode(errors="replace")).hexdigest()[:16]
            finding = kind, start, end, layer.encodings(), fingerprint
            findings.setdefault((start, rule_index, end, fingerprint), finding)
    return [findings[key] for key in sorted(findings)]


def _iter_rule_matches(
    text: str, rules: list[tuple]
) -> Iterator[tuple[int, str, tuple[int, int], str]]:
    for rule_index, (kind, pattern, group, min_length) in enumerate(rules):
        for match in pattern.finditer(text):
            if len(match[group]) >= min_length:
                yield rule_index, kind, match.span(), match[group]
