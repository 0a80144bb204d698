import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit

from canvass.functions import markup, times
from canvass.functions.text import extract_tag_text, truncate_bytes, parse_unsigned_int
from canvass.sources.stores import create_small_dataframe


def apply_column_function(spark, column_fn, texts):
    df = create_small_dataframe(spark, zip(texts), "text string")
    return [value for (value,) in df.select(column_fn(col("text"))).collect()]


@pytest.mark.parametrize("width", range(1, 9))
def test_truncate_bytes_respects_character_boundaries(spark, width):
    texts = ["", "abcde", "aéé", "マキマキ", "a📣📣", "\N{REPLACEMENT CHARACTER}" * 3]
    expected = [text.encode()[:width].decode(errors="ignore") for text in texts]
    assert (
        apply_column_function(spark, lambda text: truncate_bytes(text, width), texts)
        == expected
    )


def test_parse_unsigned_int_accepts_only_ascii_digits(spark):
    texts = ["007", "1234", "", "-1", "1.0", "1\n", "١", None]
    assert (
        apply_column_function(spark, lambda text: parse_unsigned_int(text, 3), texts)
        == [7] + [None] * 7
    )


def test_extract_tag_text_scans_unclosed_tags_in_one_pass(spark):
    texts = ["<p>kept</p>\n" + "<p>" * 300_000]
    assert apply_column_function(
        spark, lambda text: extract_tag_text(text, "p"), texts
    ) == ["kept"]


@pytest.mark.usefixtures("strained")
def test_timestamp_in_session_timezone_dst_gap_is_not_shifted(spark):
    dst_gap_time = datetime(2020, 3, 8, 0, 30, 0, 1)
    timestamp_col = times.timestamp_ntz_lit(dst_gap_time)
    micros = 1_583_627_400_000_001
    df = spark.range(1).select(
        times.hour_start(timestamp_col),
        times.week_start(timestamp_col),
        times.plus_months(timestamp_col, -1),
        times.epoch_micros(timestamp_col),
        times.from_epoch_seconds(lit(micros // 1_000_000)),
        times.from_epoch_seconds(lit(9_999_999_999)),
    )
    assert tuple(df.first()) == (
        datetime(2020, 3, 8),
        date(2020, 3, 2),
        dst_gap_time.replace(month=2),
        micros,
        dst_gap_time.replace(microsecond=0),
        datetime(2286, 11, 20, 17, 46, 39),
    )


def test_shift_months_clamps_to_month_end():
    assert times.shift_months(datetime(2020, 11, 30, 8), -9) == datetime(2020, 2, 29, 8)
    assert times.shift_months(datetime(2020, 12, 31), 2) == datetime(2021, 2, 28)


def test_timestamp_ntz_lit_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without zone"):
        times.timestamp_ntz_lit(datetime(2020, 1, 1, tzinfo=UTC))


def test_xml_to_json_preserves_attributes_text_and_repeated_children(spark):
    document = '<r xmlns="urn:x" v="1">note<a>007</a><b/><a k="&quot;"> é\n</a></r>'
    [converted] = apply_column_function(spark, markup.xml_to_json, [document])
    assert json.loads(converted.json_text) == {
        "r": {
            "@v": "1",
            "#text": "note",
            "a": [{"#text": "007"}, {"@k": '"', "#text": " é\n"}],
            "b": [{"#text": ""}],
        }
    }


def test_malicious_xml_does_not_fail_job_or_read_local_files(spark, tmp_path):
    # Synthetic payloads: XML external entity (XXE), billion laughs and deep nesting.
    (tmp_path / "private.txt").write_text("private")
    xxe_xml = (
        f'<!DOCTYPE r [<!ENTITY e SYSTEM "file://{tmp_path}/private.txt">]><r>&e;</r>'
    )
    entities = "".join(f'<!ENTITY e{n + 1} "{f"&e{n};" * 10}">' for n in range(10))
    billion_laughs_xml = f'<!DOCTYPE r [<!ENTITY e0 "x">{entities}]><r>&e10;</r>'
    nested_xml = "<a>" * 5_000 + "</a>" * 5_000
    results = apply_column_function(
        spark, markup.xml_to_json, [xxe_xml, billion_laughs_xml, nested_xml, None]
    )
    assert [result and result.root_name for result in results] == [
        None,
        None,
        "a",
        None,
    ]
