"""Secret scanning tests. All credentials are fake and grant no access."""

import bz2
import gzip
import lzma
import re
import zlib
from base64 import b64encode, encodebytes, urlsafe_b64encode
from hashlib import sha256
from urllib.parse import quote

import zstandard

from canvass.llm import jobs, layers
from canvass.llm.secrets import find_secrets
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_documents
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.folders import read_rows

SECRET = 'password = "made.up.1234'
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def base64(data):
    return b64encode(data.encode() if isinstance(data, str) else data).decode()


def collect_findings(spark, texts):
    findings_by_id = dict(
        to_sorted_tuples(find_secrets(make_documents(spark, enumerate(texts))))
    )
    return [findings_by_id[doc_id] for doc_id in range(len(texts))]


def reference_report(doc_id, text):
    matches_by_rule = [
        [
            match
            for match in re.finditer(ASSIGNMENT_PATTERN, text)
            if len(match[2]) >= 8
        ],
        [match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 16],
        [match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 32],
    ]
    sorted_spans = sorted(
        (m.start(), rank, m.end())
        for rank, matches in enumerate(matches_by_rule)
        for m in matches
    )
    spans = ",".join(
        f"{('assign', 'access', 'hex')[rank]}:{start}:{end}"
        for start, rank, end in sorted_spans
    )
    return doc_id, *map(len, matches_by_rule), sha256(spans.encode()).hexdigest(), spans


def test_plaintext_findings_match_reference_regexes(spark, sample_dir, tmp_path):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")
    ] + [
        (-1, f"📣 API_KEY':  '{'ab' * 16} AKIAMADEUP123456 AKIAMADEUP12345 {'c' * 31}"),
        (
            -2,
            "token=1234567 token=token=12 ſecret=12345678 token\t=12345678 token=token: 12345678",
        ),
        (-3, None),
    ]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [reference_report(doc_id, text or "") for doc_id, text in rows]
    assert_same_rows(jobs.secret_scan(spark, str(tmp_path)), expected)
    assert expected[-3][-1] == "assign:2:46,hex:14:46,access:47:63"


def test_nested_encodings_are_decoded_and_mapped_to_source_offsets(spark):
    secret_bytes = SECRET.encode()
    nested_base64 = SECRET
    for _ in range(12):
        nested_base64 = base64(nested_base64)
    encoded_cases = {
        quote(SECRET): ["url"],
        quote(quote(quote(SECRET))): ["url"] * 3,
        "".join(f"\\u{ord(char):04x}" for char in SECRET): ["unicode"],
        "ｐａｓｓ\N{ZERO WIDTH SPACE}word &#61; &quot;made\\x2eup.1234": ["unicode"],
        base64(SECRET): ["base64"],
        "path/x"
        + urlsafe_b64encode(b"\xfb\xff\xfe" + secret_bytes).decode(): ["base64"],
        encodebytes(b"\1" * 50 + secret_bytes).decode().strip(): ["base64"],
        base64(SECRET.encode("utf-16-le")): ["base64", "unicode"],
        nested_base64: ["base64"] * 12,
        base64(zlib.compress(secret_bytes)): ["base64", "deflate"],
        base64(bz2.compress(gzip.compress(secret_bytes))): [
            "base64",
            "bzip2",
            "deflate",
        ],
        base64(lzma.compress(b" " * 200 + secret_bytes)): ["base64", "xz"],
        base64(zstandard.compress(b"password? made.up? " * 9 + secret_bytes)): [
            "base64",
            "zstd",
        ],
        base64(gzip.compress(quote(SECRET).encode())): ["base64", "deflate", "url"],
    }
    results = collect_findings(
        spark, [f"é 100%\n📣 ({text}) end" for text in [SECRET, *encoded_cases]]
    )
    [plaintext_finding] = results[0]
    for (text, encodings), findings in zip(encoded_cases.items(), results[1:]):
        assert findings == [
            plaintext_finding
            | {"start": 10, "end": 10 + len(text), "encodings": encodings}
        ]


def test_plaintext_secret_next_to_escape_sequence_is_reported_once(spark):
    [[finding]] = collect_findings(spark, [f"a%20b {SECRET}"])
    assert (finding["start"], finding["encodings"]) == (6, [])


def test_finds_secret_in_large_compressed_stream(spark):
    # The secret spans the boundary between the first two decompressed chunks.
    stream = gzip.compress(b" " * (2**23 - 10) + SECRET.encode() + b" " * 2**23)
    [[finding]] = collect_findings(spark, [base64(stream)])
    assert finding["encodings"] == ["base64", "deflate"]


def test_decoding_terminates_when_layer_decodes_to_itself(monkeypatch):
    stream = gzip.compress(b"stands in for an archive that holds itself")
    monkeypatch.setattr(layers, "_inflate", lambda codec, compressed: [stream])
    encoding_chains = [
        layer.encodings() for layer in layers.decode_layers(base64(stream))
    ]
    assert ["base64"] in encoding_chains and [
        "base64",
        "deflate",
    ] not in encoding_chains


def test_handles_edge_case_rows_and_malformed_encodings(spark):
    malformed = [
        "%",
        "%ff%fe %u",
        "\\ud800 \\UFFFFFFFF &#0; &#9999999;",
        "A" * 99,
        base64(b"BZh9" * 9),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(malformed),
        (1, base64(gzip.compress(b"x" * 99)[:-12])),
    ]
    # The digits of a repeatedly URL-encoded percent sign also match the hex secret pattern.
    rows_with_secrets = [(None, f"{LONG_TEXT} {SECRET}"), (8, "%" + "25" * 100_000)]
    result = find_secrets(make_documents(spark, rows + rows_with_secrets))
    expected = [(doc_id, []) for doc_id, _ in rows] + [
        (None, [len(LONG_TEXT) + 1]),
        (8, [1]),
    ]
    assert_same_rows(result.select("doc_id", "findings.start"), expected)
    assert to_sorted_tuples(find_secrets(make_documents(spark, []))) == []
