"""Synthetic DMARC reports and archives, and a pure Python reference parser for them.

The reference implementation uses a DOM parser, so it shares no code with the library.
"""

import gzip
import io
import random
import re
import zipfile
from datetime import datetime, timedelta
from xml.dom import minidom
from xml.parsers.expat import ExpatError

BOM = "\N{BYTE ORDER MARK}"
WHITESPACE = " \t\r\n"
SECONDS_PER_DAY = 86_400
START_EPOCH_SECONDS = 1_601_510_400

FLAT_FIELDS = [
    "report_metadata/org_name",
    "report_metadata/email",
    "report_metadata/report_id",
    "report_metadata/date_range/begin",
    "report_metadata/date_range/end",
    *(
        f"policy_published/{name}"
        for name in ("domain", "adkim", "aspf", "p", "sp", "pct")
    ),
    "row/source_ip",
    *(f"row/policy_evaluated/{name}" for name in ("disposition", "dkim", "spf")),
]


def tag(name, *content):
    """Return an XML element as a string, or an empty string if its content is None."""
    return (
        "" if content == (None,) else f"<{name}>{''.join(map(str, content))}</{name}>"
    )


def make_record(
    ip="192.0.2.1", count=1, dkim="fail", spf="fail", disposition="none", checks=()
):
    """Build the XML for a DMARC record; `checks` holds `(method, domain, result)` tuples."""
    verdicts = tag("disposition", disposition) + tag("dkim", dkim) + tag("spf", spf)
    row = tag(
        "row",
        tag("source_ip", ip),
        tag("count", count),
        tag("policy_evaluated", verdicts),
    )
    auth_results = [
        tag(method, tag("domain", domain), tag("result", result))
        for method, domain, result in checks
    ]
    return tag("record", row, "\n", tag("auth_results", *auth_results))


def make_report(
    *records,
    org="Mail",
    number="007",
    begin=START_EPOCH_SECONDS,
    end=None,
    domain="a.example",
    p="none",
    pct=None,
):
    """Build the XML for a DMARC report with the given records."""
    date_range = tag("date_range", tag("begin", begin), tag("end", end))
    metadata = tag(
        "report_metadata", tag("org_name", org), tag("report_id", number), date_range
    )
    policy = tag(
        "policy_published", tag("domain", domain), tag("p", p), tag("pct", pct)
    )
    return tag("feedback", metadata, "\r\n", policy, *records)


def make_zip(*entries):
    """Return the bytes of an uncompressed ZIP archive of `(name, content)` entries."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in entries:
            archive.writestr(name, content)
    return buffer.getvalue()


# Synthetic edge cases, including deliberately malformed documents.
EDGE_CASE_DOCUMENTS = [
    "",
    f"{BOM} \r\n",
    "The report could not be attached.",
    "<html><body><p>Gone <b>for</b> good</p></body></html>",
    make_report(make_record())[:-20],
    make_report(make_record(), org="Bare & Sons"),
    make_report(make_record()) + "trailing text",
    make_report(make_record()) + "<feedback/>",
    make_report(org=None),
    make_report(org=" NA "),
    make_report(org="", number=""),
    make_report(
        make_record(), "<record/>", org="<![CDATA[A & B]]> &amp; <!-- note -->C&#233;"
    ),
    make_report(org="a" + "é" * 1100, domain="📣" * 300, number="x" * 2048),
    make_report(make_record(), org="First</org_name><org_name lang='en'>Last"),
    f'{BOM}\n <?xml version="1.0" encoding="ISO-8859-1"?><!-- <x> -->'
    + make_report(org="Réseau"),
    re.sub("<(/?)", r"<\1d:", make_report(make_record(), org="Named")).replace(
        ">", " xmlns:d='urn:d'>", 1
    ),
    make_report(make_record(), org="Spaced").replace(">", " xmlns='urn:d'>", 1),
    "<p>first</p><p>second</p>\n<p>unclosed<p>\n</p>\n<sp></sp>\r<pct>1\r0</pct>",
]


def make_edge_case_files(seed=3):
    """Build file rows from the edge-case documents plus randomly generated reports.

    Report keys, dates and senders come from small value sets so that they often collide.
    """
    rng = random.Random(seed)
    pick = rng.choice

    def make_random_record():
        domains = ["a.example", " B.example", "", None]
        results = ["pass", "PASS", "fail", None]
        return make_record(
            pick(
                [
                    "192.0.2.1",
                    "192.0.2.1",
                    " 2001:DB8::1 ",
                    "",
                    f"10.0.0.{pick(range(60))}",
                ]
            ),
            pick([1, 40, 60, "007", "n/a", "1,204", -3, "9" * 10, None]),
            pick(["fail", "fail", "Pass", None]),
            pick(["fail", "fail", "pass", ""]),
            pick(["none", "Quarantine", "reject", None]),
            [
                (pick(["dkim", "spf"]), pick(domains), pick(results))
                for _ in range(pick(range(4)))
            ],
        )

    def make_random_report():
        begin = (
            START_EPOCH_SECONDS
            + SECONDS_PER_DAY * pick(range(8))
            + pick([0, 0, 3599, 3600, 3601])
        )
        return make_report(
            *(make_random_record() for _ in range(pick(range(7)))),
            org=pick(["Mail", "Mail", "mail", "", None]),
            number=pick([1] * 20 + [None] * 5 + list(range(40))),
            begin=pick([begin] * 9 + ["2020-10-01"]),
            end=pick(
                [
                    begin + SECONDS_PER_DAY - 1,
                    begin + SECONDS_PER_DAY,
                    begin,
                    begin - 1,
                    None,
                ]
            ),
            domain=pick(["a.example", "A.EXAMPLE", "c.example", None]),
            p=pick(["none", "Reject", "reject", None]),
            pct=pick([100, 20, None, "100%"]),
        )

    return [
        {
            "path": f"2020/day {index % 3}/report+{index} 100%é.xml",
            "modified_at": datetime(2020, 10, pick([1, 2, 3])),
            "body": body,
        }
        for index, body in enumerate(
            EDGE_CASE_DOCUMENTS + [make_random_report() for _ in range(200)]
        )
    ]


def make_edge_case_archives():
    """Build synthetic attachments of every type, several of them deliberately corrupted."""
    valid_zip = make_zip(("report.xml", make_report(make_record())))
    contents = {
        "good.zip": valid_zip,
        "in box/LOUD.ZIP": make_zip(
            *((f"{n}.xml", body) for n, body in enumerate(EDGE_CASE_DOCUMENTS))
        ),
        "mixed.zip": make_zip(
            ("old/", ""),
            ("old/latin.xml", b"<a>\xe9</a>"),
            ("inner.zip", valid_zip),
            ("é", "<a/>"),
        ),
        "none.zip": make_zip(),
        "cut.zip": valid_zip[:-30],
        "blank.zip": b"",
        "second entry bad.zip": make_zip(("a", "<a/>"), ("b", "<bbb/>")).replace(
            b"<bbb", b"<ccc"
        ),
        "good.xml.gz": gzip.compress(f"{BOM}<a/>".encode()),
        "cut.xml.GZ": gzip.compress(b"<a/>" * 50)[:-6],
        "misnamed.gz": valid_zip,
        "notes.txt": valid_zip,
    }
    return [
        {"path": path, "modified_at": datetime(2020, 10, day), "content": content}
        for day, (path, content) in enumerate(contents.items(), start=1)
    ]


def parse(body):
    """Return the root element, or None if `body` is not well-formed XML."""
    try:
        return minidom.parseString(
            (body or "").lstrip(BOM + WHITESPACE)
        ).documentElement
    except ExpatError:
        return None


def find_elements(element, path):
    """Return the elements at a path such as 'row/count', ignoring namespaces."""
    matches = [] if element is None else [element]
    for name in path.split("/"):
        matches = [
            node
            for parent in matches
            for node in parent.childNodes
            if node.localName == name
        ]
    return matches


def text(element, path):
    """Return the trimmed text of the last element at `path`, or None if there is no match."""
    for match in reversed(find_elements(element, path)):
        parts = (
            node.data for node in match.childNodes if isinstance(node, minidom.Text)
        )
        return "".join(parts).strip(WHITESPACE)
    return None


def get_lowercase_text(element, path):
    """Return the trimmed, lowercased text at `path`, or None if it is missing or empty."""
    return (text(element, path) or "").lower() or None


def _parse_int(element, path, max_digits):
    value = text(element, path) or ""
    return int(value) if re.fullmatch(f"[0-9]{{1,{max_digits}}}", value) else None


def _parse_timestamp(root, boundary):
    seconds = _parse_int(root, f"report_metadata/date_range/{boundary}", 10)
    return (
        None if seconds is None else datetime(1970, 1, 1) + timedelta(seconds=seconds)
    )


def parse_reports(files):
    """Parse each well-formed file into a dict, with its record dicts under 'records'."""
    return [
        {
            **file,
            "org_name": text(root, "report_metadata/org_name") or None,
            "email": text(root, "report_metadata/email") or None,
            "report_id": text(root, "report_metadata/report_id") or None,
            "period_begin": (begin := _parse_timestamp(root, "begin")),
            "period_end": _parse_timestamp(root, "end"),
            "day": begin and begin.date(),
            **{
                name: get_lowercase_text(root, f"policy_published/{name}")
                for name in ("domain", "adkim", "aspf", "p", "sp")
            },
            "pct": _parse_int(root, "policy_published/pct", 9),
            "records": [
                _parse_record(*pair)
                for pair in enumerate(find_elements(root, "record"), 1)
            ],
        }
        for file in files
        if (root := parse(file["body"])) is not None
    ]


def _parse_record(record_no, element):
    verdicts = {
        name: get_lowercase_text(element, f"row/policy_evaluated/{name}")
        for name in ("disposition", "dkim", "spf")
    }
    count = _parse_int(element, "row/count", 9)
    return {
        "record_no": record_no,
        "source_ip": get_lowercase_text(element, "row/source_ip"),
        "message_count": count,
        "messages": count or 0,
        "failed": "pass" not in (verdicts["dkim"], verdicts["spf"]),
        **verdicts,
        "checks": [
            (
                method,
                check_no,
                get_lowercase_text(check, "domain"),
                get_lowercase_text(check, "result"),
            )
            for method in ("dkim", "spf")
            for check_no, check in enumerate(
                find_elements(element, f"auth_results/{method}"), 1
            )
        ],
    }


def deduplicate_reports(reports):
    """Keep the latest report per organisation and report ID, plus any report missing either."""
    latest_by_key = {}
    for report in sorted(
        reports, key=lambda report: (report["modified_at"], report["path"])
    ):
        dedup_key = report["org_name"], report["report_id"]
        latest_by_key[dedup_key if all(dedup_key) else report["path"]] = report
    return list(latest_by_key.values())


def flatten_records(reports):
    """Return one dict per record, merged with its parent report's fields."""
    return [{**report, **record} for report in reports for record in report["records"]]


def group_rows(rows, *keys):
    """Group rows into `(key values, rows)` pairs, dropping groups where any key is None."""
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[key] for key in keys), []).append(row)
    return [(key, members) for key, members in groups.items() if None not in key]


def count_messages(rows, **filters):
    """Sum the message counts of the records that match all the given field values."""
    return sum(row["messages"] for row in rows if filters.items() <= row.items())


def flat_row(body):
    """Return the flat table's fifteen values for a document, or None if it is rejected."""
    root = parse(body)
    last_record = next(reversed(find_elements(root, "record")), None)
    values = []
    for field in FLAT_FIELDS:
        value = text(last_record if field.startswith("row") else root, field)
        max_bytes = (
            2048
            if field.startswith("report_metadata") or field.endswith("/sp")
            else 1024
        )
        values.append(
            "NA"
            if value is None
            else value.encode()[:max_bytes].decode(errors="ignore")
        )
    return None if values[0] == "NA" else values


def extract_archive_entries(archive):
    """Return `(name, bytes, text or None)` for each entry, or None if the archive is corrupt."""
    try:
        if archive["path"].lower().endswith(".gz"):
            entries = [(None, gzip.decompress(archive["content"]))]
        else:
            zip_file = zipfile.ZipFile(io.BytesIO(archive["content"]))
            entries = [
                (name, zip_file.read(name))
                for name in zip_file.namelist()
                if name[-1] != "/"
            ]
    except (zipfile.BadZipFile, OSError, EOFError):
        return None
    return [(name, content, _decode_or_none(content)) for name, content in entries]


def _decode_or_none(content):
    try:
        return content.decode()
    except UnicodeDecodeError:
        return None
