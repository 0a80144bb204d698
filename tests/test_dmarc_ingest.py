"""Tests for ingesting and converting DMARC report files and attachments."""

import json
from collections import Counter
from hashlib import sha256

import pytest

from canvass.operators.archives import extract_archives
from canvass.plans.dmarc import jobs
from canvass.sources.crm import Crm
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.folders import read_rows, write_files, write_tables
from tests.support.reports import (
    BOM,
    WHITESPACE,
    find_elements,
    extract_archive_entries,
    flat_row,
    parse,
    make_record,
    make_report,
    text,
    make_zip,
)


@pytest.fixture
def bodies(data_dir):
    return {row["path"]: row["body"] for row in read_rows(data_dir, "dmarc_files")}


def read_archives(data_dir, *suffixes):
    rows = read_rows(data_dir, "dmarc_archives")
    return {
        row["path"]: extract_archive_entries(row)
        for row in rows
        if row["path"].lower().endswith(suffixes)
    }


def rejects(bodies):
    def get_reject_reason(body):
        if not body.lstrip(BOM + WHITESPACE):
            return "empty"
        return "malformed" if parse(body) is None else "no_organisation"

    rejected = {path: body for path, body in bodies.items() if not flat_row(body)}
    return [
        (path, get_reject_reason(body), len(body.encode()), body)
        for path, body in rejected.items()
    ]


def test_ingest_loads_or_rejects_every_file(spark, bodies, tmp_path, warehouse):
    loaded_df = jobs.dmarc_ingest(
        spark, write_files(tmp_path, bodies), schema=warehouse.schema
    )
    assert_same_rows(loaded_df, filter(None, map(flat_row, bodies.values())))
    assert_same_rows(warehouse.read("dmarc_reports_rejects"), rejects(bodies))


def test_ingest_appends_and_leaves_table_unchanged_on_failure(
    spark, tmp_path, warehouse
):
    folder = write_files(
        tmp_path, {"a.xml": make_report(make_record()), "latin.xml": b"<a>\xe9</a>"}
    )
    jobs.dmarc_ingest(spark, folder, schema=warehouse.schema)
    assert jobs.dmarc_ingest(spark, folder, schema=warehouse.schema).count() == 2
    assert warehouse.definition("dmarc_reports").widths["sp"] == 2048
    assert warehouse.read("dmarc_reports_rejects").first().reason == "bad_encoding"

    warehouse.replace("narrow", warehouse.read("dmarc_reports"), widths={"orgname": 4})
    write_files(tmp_path, {"b.xml": make_report(org="Longer than four")})
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        jobs.dmarc_ingest(spark, folder, schema=warehouse.schema, table="narrow")
    assert warehouse.read("narrow").count() == 2


def test_quarantines_rejected_files_with_full_content(
    spark, data_dir, bodies, warehouse
):
    rejected_df = jobs.dmarc_rejected_files(spark, data_dir, schema=warehouse.schema)
    assert_same_rows(rejected_df, [row[:3] for row in rejects(bodies)])
    assert_same_rows(warehouse.read("dmarc_quarantine"), rejects(bodies))


def test_folder_scan(spark, bodies, tmp_path):
    expected = [
        (path, len(body.encode()), body.count("\n"), sha256(body.encode()).hexdigest())
        for path, body in bodies.items()
    ]
    folder = write_files(tmp_path / "in box+é", bodies)
    assert_same_rows(jobs.report_folder_scan(spark, folder), expected)


def test_element_profile(spark, data_dir, bodies):
    def iter_paths(element, prefix=""):
        yield prefix + element.localName
        for child in element.childNodes:
            if child.nodeType == child.ELEMENT_NODE:
                yield from iter_paths(child, f"{prefix}{element.localName}/")

    counts = [
        Counter(iter_paths(root))
        for root in map(parse, bodies.values())
        if root is not None
    ]
    expected = []
    for path in set().union(*counts):
        per_file = [count[path] for count in counts if path in count]
        expected.append((path, len(per_file), sum(per_file), max(per_file)))
    assert_same_rows(jobs.xml_element_profile(spark, data_dir), expected)


def test_json_roundtrip_preserves_values(spark, data_dir, bodies):
    expected = []
    for path, body in bodies.items():
        if (root := parse(body)) is not None:
            records = find_elements(root, "record")
            metadata = (
                text(root, f"report_metadata/{f}") or None
                for f in ("org_name", "report_id")
            )
            last_ip = text(records[-1], "row/source_ip") or None if records else None
            expected.append((path, root.localName, *metadata, len(records), last_ip))
    assert_same_rows(jobs.xml_json_roundtrip(spark, data_dir), expected)


def test_unpack_attachments(spark, data_dir):
    expected = []
    for path, entries in read_archives(data_dir, ".zip", ".gz").items():
        if entries is None:
            expected.append((path, 0, None, "bad_archive", None))
        for entry_no, (name, _, body) in enumerate(entries or [], start=1):
            expected.append(
                (path, entry_no, name, "bad_encoding" if body is None else "ok", body)
            )
    assert_same_rows(jobs.unpack_attachments(spark, data_dir), expected)


def test_attachments_to_flat_table(spark, data_dir, warehouse):
    zips = read_archives(data_dir, ".zip")
    rows = [
        (path, name, flat_row(body))
        for path in zips
        for name, _, body in zips[path] or []
    ]
    loaded_df = jobs.attachments_to_dmarc_table(
        spark, data_dir, schema=warehouse.schema
    )
    assert_same_rows(loaded_df, [(path, name, *row) for path, name, row in rows if row])

    corrupt_archives = [
        (path, None) for path, entries in zips.items() if entries is None
    ]
    rejected_entries = [(path, name) for path, name, row in rows if not row]
    rejected_df = warehouse.read("dmarc_attachment_reports_rejects")
    assert_same_rows(
        rejected_df.select("path", "entry"), corrupt_archives + rejected_entries
    )


def test_exports_archives_as_bytes_text_and_json(spark, data_dir, tmp_path):
    contents = {
        row["path"]: row["content"] for row in read_rows(data_dir, "dmarc_archives")
    }
    input_dir = write_files(tmp_path / "inbox", contents)
    output_dir = tmp_path / "unpacked"
    result_df = jobs.archive_to_json(spark, input_dir, export_dir=str(tmp_path))

    expected, expected_entries = [], []
    for path, entries in read_archives(data_dir, ".zip").items():
        if entries is None:
            expected.append((path, 0, None, "bad_archive", None, None, None))
        for entry_no, (name, content, body) in enumerate(entries or [], start=1):
            root = parse(body)
            status = (
                "converted" if root else "bad_encoding" if body is None else "bad_xml"
            )
            metadata = (
                len(content),
                sha256(content).hexdigest(),
                root and root.localName,
            )
            expected.append((path, entry_no, name, status, *metadata))
            expected_entries.append(((path, entry_no, name), content, body))
    assert_same_rows(result_df.drop("json_text"), expected)
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/entries"),
        [(*key, raw) for key, raw, _ in expected_entries],
    )
    expected_texts = [
        (*key, body) for key, _, body in expected_entries if body is not None
    ]
    assert_same_rows(spark.read.parquet(f"{output_dir}/text"), expected_texts)

    lines = [
        json.loads(line)
        for (line,) in to_sorted_tuples(spark.read.text(f"{output_dir}/json"))
    ]
    converted_rows = result_df.filter("status = 'converted'").collect()
    assert {(line["path"], line["entry_no"]): line["document"] for line in lines} == {
        (row.path, row.entry_no): json.loads(row.json_text) for row in converted_rows
    }
    assert all(
        list(json.loads(row.json_text)) == [row.root_name] for row in converted_rows
    )


def test_rejects_oversized_entry_but_keeps_rest_of_archive(spark, tmp_path):
    content = make_zip(("a", "x" * 60), ("b", "x" * 61), ("c", "x" * 60))
    archive = {"path": "a.zip", "content": content}
    attachments_df = Crm.at(
        spark, write_tables(tmp_path, dmarc_archives=[archive])
    ).attachments
    entries_df = extract_archives(attachments_df, max_entry_bytes=60).selectExpr(
        "entry", "status", "length(body)"
    )
    assert to_sorted_tuples(entries_df) == [
        ("a", "ok", 60),
        ("b", "too_large", None),
        ("c", "ok", 60),
    ]


def test_json_roundtrip_handles_deep_nesting_and_undeclared_prefixes(spark, tmp_path):
    metadata = "<report_metadata><org_name>Example</org_name></report_metadata>"
    bodies = {
        "deep": f"<feedback>{'<a>' * 5_000}{'</a>' * 5_000}{metadata}</feedback>",
        "attribute": f'<feedback xsi:schemaLocation="a b">{metadata}</feedback>',
        "element": f"<d:feedback>{metadata.replace('org_name', 'd:org_name')}</d:feedback>",
        "malformed": f"<d:feedback>{metadata}</e:feedback>",
    }
    files = [{"path": path, "body": body} for path, body in bodies.items()]
    result_df = jobs.xml_json_roundtrip(
        spark, write_tables(tmp_path, dmarc_files=files)
    )
    expected = [(path, "feedback", "Example") for path in bodies if path != "malformed"]
    assert_same_rows(result_df.select("path", "root_name", "org_name"), expected)


def test_corrupt_archives_do_not_fail_job(spark, tmp_path):
    # Corrupt each byte of a valid archive in turn.
    valid_zip = make_zip(("é.xml", "<a>text</a>"), ("b.xml", "<b/>"))
    corrupt_archives = [
        {
            "path": f"{offset}-{value}.zip",
            "content": valid_zip[:offset] + bytes([value]) + valid_zip[offset + 1 :],
        }
        for offset in range(len(valid_zip))
        for value in (0, 1, 8, 12, 14, 0x80, 0xFF)
    ]
    result_df = jobs.unpack_attachments(
        spark, write_tables(tmp_path, dmarc_archives=corrupt_archives)
    )
    assert to_sorted_tuples(result_df.select("status").distinct()) == [
        ("bad_archive",),
        ("ok",),
    ]
