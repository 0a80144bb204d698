import pytest

from canvass.plans.audiences.jobs import recent_mailing_actors
from canvass.plans.audiences.sql import INACTIVE_SUBSCRIBERS, RECENT_MAILING_ACTORS
from canvass.plans.replication import sql
from canvass.plans.replication.audit import detect_width_changes
from canvass.sources.stores import create_small_dataframe
from tests.support.compare import to_sorted_tuples


def test_column_widths_are_measured_in_bytes_and_never_shrink(spark):
    incoming_df = create_small_dataframe(
        spark, [("éé", None), ("abc", "a"), ("abcde", "")], "a string, b string"
    )
    assert to_sorted_tuples(detect_width_changes({"a": 3, "b": 9}, incoming_df)) == [
        ("a", 3, 5, 2),
        ("b", 9, 9, 0),
    ]
    assert to_sorted_tuples(
        detect_width_changes({"a": 3}, incoming_df.filter("false"))
    ) == [("a", 3, 3, 0)]
