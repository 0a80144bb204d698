"""Tests that XML parsing keeps Python memory usage low for any number of documents per task."""

import json
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from canvass.functions import markup
from canvass.plans.dmarc import jobs
from canvass.streaming.dmarc import FailureAlerts, ReportIngest
from canvass.streaming.jobs import stream_dmarc_failure_alerts, stream_dmarc_ingest
from tests.support.folders import build_arrow_table, settings

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Synthetic DMARC reports.
RECORD_TEMPLATE = (
    "<record><row><source_ip>192.0.2.1</source_ip><count>{}</count></row></record>"
)
REPORTS = [
    f"<feedback>{RECORD_TEMPLATE.format(i) * 20}</feedback>" for i in range(4_000)
]
SPF_RESULTS = "<spf><domain>a.example</domain><result>pass</result></spf>" * 10
LONG_RECORD_TEMPLATE = RECORD_TEMPLATE.replace(
    "</record>", f"<auth_results>{SPF_RESULTS}</auth_results></record>"
)
MANY_RECORDS = "".join(map(LONG_RECORD_TEMPLATE.format, range(3_000)))


@pytest.fixture
def unset_batch_size(spark):
    with settings(spark, {MAX_BATCH_BYTES_KEY: "1"}):
        spark.conf.unset(MAX_BATCH_BYTES_KEY)
        yield


@pytest.fixture
def read_by(spark, empty_dir, monkeypatch):
    """Run a job's Arrow UDF on one large batch, asserting peak memory is below the batch size."""
    captured_funcs = []
    original_arrow_udf = arrow_udf

    def spy_arrow_udf(func, return_type):
        captured_funcs.append(func)
        return original_arrow_udf(func, return_type)

    def run_udf(job):
        monkeypatch.setattr(F, "arrow_udf", spy_arrow_udf)
        job(spark, empty_dir)
        [parse_batch], batch = captured_funcs, pa.array([None, *REPORTS, "<unclosed>"])
        tracemalloc.start()
        try:
            results = parse_batch(batch)
            _, peak_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        assert peak_bytes < batch.nbytes
        assert results.is_valid().to_pylist() == [False, *[True] * len(REPORTS), False]
        return results[1:-1]

    return run_udf


@pytest.fixture
def other_session(spark):
    """Return a new, non-active SparkSession with no explicit Arrow batch size."""
    return spark.newSession()


@pytest.fixture
def read_alone(spark, empty_dir, monkeypatch):
    """Run a job's Arrow UDF on one document, returning the result and peak bytes per character."""
    captured_funcs = []
    original_arrow_udf = arrow_udf

    def spy_arrow_udf(func, return_type):
        captured_funcs.append(func)
        return original_arrow_udf(func, return_type)

    def run_udf(job, document):
        monkeypatch.setattr(F, "arrow_udf", spy_arrow_udf)
        job(spark, empty_dir)
        batch = pa.array([document])
        tracemalloc.start()
        try:
            [result] = captured_funcs[-1](batch)
            _, peak_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        return result.as_py(), peak_bytes / len(document)

    return run_udf


def test_converts_batch_to_json_in_chunks(read_by):
    converted = read_by(jobs.xml_json_roundtrip)
    assert converted.to_pylist() == [markup.json_of(report) for report in REPORTS]


@pytest.mark.usefixtures("unset_batch_size")
def test_arrow_batches_stay_under_10_mb_by_default(spark):
    def get_batch_bytes(batch: pa.Array) -> pa.Array:
        return pa.repeat(batch.nbytes, len(batch))

    markup.xml_to_json("body")
    text_df = spark.range(3_000, numPartitions=1).selectExpr(
        "lpad(string(id), 10000) AS body"
    )
    batch_sizes_df = text_df.select(
        arrow_udf(get_batch_bytes, "bigint")("body").alias("size")
    )
    assert batch_sizes_df.agg(F.max("size")).first()[0] < 10_000_000


def test_preserves_explicit_arrow_batch_size(spark):
    with settings(spark, {MAX_BATCH_BYTES_KEY: "50000000"}):
        markup.xml_to_json("body")
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "50000000"


def test_parses_batch_records_in_chunks(read_by):
    records = read_by(jobs.dmarc_daily_compliance).field("record").flatten()
    counts = records.field("row").field("count").to_pylist()
    assert counts == [str(i) for i in range(len(REPORTS)) for _ in range(20)]


@pytest.mark.usefixtures("unset_batch_size")
def test_alert_stream_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    """A streaming query copies the session config at startup and ignores later changes."""
    file_row = {"path": "a.xml", "modified_at": "2021-01-01", "body": REPORTS[0]}
    (tmp_path / "dmarc_files").mkdir()
    pq.write_table(
        build_arrow_table("dmarc_files", [file_row]),
        tmp_path / "dmarc_files" / "0.parquet",
    )
    captured_batches = []

    def capture_batch(self, batch_df, batch_id):
        captured_batches.append(
            (
                batch_df.count(),
                batch_df.sparkSession.conf.get(MAX_BATCH_BYTES_KEY, None),
            )
        )

    monkeypatch.setattr(FailureAlerts, "store", capture_batch)
    stream_dmarc_failure_alerts(spark, str(tmp_path), state_dir=str(tmp_path / "state"))
    assert captured_batches == [(1, str(8 << 20))]


def test_counts_batch_elements_in_chunks(read_by):
    nested_paths = ["record", "record/row", "record/row/source_ip", "record/row/count"]
    expected = {"feedback": 1} | {f"feedback/{path}": 20 for path in nested_paths}
    counts = read_by(jobs.xml_element_profile).to_pylist()
    assert list(map(dict, counts)) == [expected] * len(REPORTS)


def test_compliance_job_limits_arrow_batch_size_in_non_active_session(
    other_session, empty_dir
):
    jobs.dmarc_daily_compliance(other_session, empty_dir)
    assert other_session.conf.get(MAX_BATCH_BYTES_KEY, None) == str(8 << 20)


@pytest.mark.parametrize("root", ["feedback", "undeclared:feedback"])
def test_parses_large_report_without_loading_full_tree(read_alone, root):
    report, peak_bytes_per_char = read_alone(
        jobs.dmarc_daily_compliance, f"<{root}>{MANY_RECORDS}</{root}>"
    )
    assert [record["row"]["count"] for record in report["record"]] == list(
        map(str, range(3_000))
    )
    assert peak_bytes_per_char < 2


@pytest.mark.parametrize("end", ["", "&nothing;</feedback>", "</feedback><feedback/>"])
def test_large_report_with_malformed_ending_returns_null(read_alone, end):
    # The malformed endings are synthetic.
    report, peak_bytes_per_char = read_alone(
        jobs.dmarc_daily_compliance, f"<feedback>{MANY_RECORDS}{end}"
    )
    assert report is None
    assert peak_bytes_per_char < 2


@pytest.mark.parametrize("root", ["r", "undeclared:r"])
def test_parsed_document_is_independent_of_chunk_boundaries(monkeypatch, root):
    content = "x<a>é\r\n&amp;</a>y<b><c/><c/></b><!-- note --><a><![CDATA[<𝄞>]]></a>z"
    document = (
        f'<?xml version="1.0" encoding="ISO-8859-1"?><{root} v="1">{content}</{root}>'
    )
    expected_children = {
        "a": [{"#text": "é\n&"}, {"#text": "<𝄞>"}],
        "b": [{"c": [{"#text": ""}] * 2}],
    }
    for chunk_size in range(1, len(document) + 1):
        monkeypatch.setattr(markup, "_PART_CHARACTERS", chunk_size)
        converted = json.loads(markup.json_of(document)["json_text"])
        assert converted == {"r": {"@v": "1", "#text": "xyz", **expected_children}}


@pytest.mark.parametrize(
    ("job", "stream"),
    [(stream_dmarc_failure_alerts, FailureAlerts), (stream_dmarc_ingest, ReportIngest)],
)
def test_streams_limit_arrow_batch_size_in_non_active_session(
    other_session, tmp_path, monkeypatch, job, stream
):
    file_row = {"path": "a.xml", "modified_at": "2021-01-01", "body": REPORTS[0]}
    (tmp_path / "dmarc_files").mkdir()
    pq.write_table(
        build_arrow_table("dmarc_files", [file_row]),
        tmp_path / "dmarc_files" / "0.parquet",
    )
    captured_batches = []

    def capture_batch(self, batch_df, batch_id):
        captured_batches.append(
            (
                batch_df.count(),
                batch_df.sparkSession.conf.get(MAX_BATCH_BYTES_KEY, None),
            )
        )

    monkeypatch.setattr(stream, "store", capture_batch)
    job(other_session, str(tmp_path), state_dir=str(tmp_path / "state"))
    assert captured_batches == [(1, str(8 << 20))]


@pytest.mark.parametrize("job", [jobs.xml_element_profile, jobs.xml_json_roundtrip])
def test_xml_jobs_limit_arrow_batch_size_in_non_active_session(
    other_session, empty_dir, job
):
    job(other_session, empty_dir)
    assert other_session.conf.get(MAX_BATCH_BYTES_KEY, None) == str(8 << 20)


def test_counts_large_document_elements_without_loading_full_tree(read_alone):
    counts, peak_bytes_per_char = read_alone(
        jobs.xml_element_profile, f"<feedback>{MANY_RECORDS}</feedback>"
    )
    record_paths = ["", "/row", "/row/source_ip", "/row/count", "/auth_results"]
    spf_paths = [f"/auth_results/spf{path}" for path in ("", "/domain", "/result")]
    assert dict(counts) == {
        "feedback": 1,
        **{f"feedback/record{path}": 3_000 for path in record_paths},
        **{f"feedback/record{path}": 30_000 for path in spf_paths},
    }
    assert peak_bytes_per_char < 2
