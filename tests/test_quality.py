import pytest

from canvass.plans.quality import jobs, sql
from canvass.plans.quality.constraints import Constraints
from canvass.plans.quality.loading import append_with_identity, validate_and_load
from canvass.sources.stores import create_small_dataframe
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    job_name,
    to_sorted_tuples,
)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.duplicate_keys, sql.DUPLICATE_KEYS),
        (jobs.constraint_violations, sql.CONSTRAINT_VIOLATIONS),
        (jobs.orphan_references, sql.ORPHAN_REFERENCES),
    ],
    ids=job_name,
)
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), data_dir, statement)


def test_roster_contains_valid_rows_with_sequential_ids(spark, data_dir):
    roster_df = jobs.create_table_and_load(spark, data_dir)
    assert_matches_sql(roster_df.drop("id"), data_dir, sql.LIST_ROSTER_MEMBERS)
    ids = sorted(row.id for row in roster_df.collect())
    assert ids == list(range(1, len(ids) + 1))


def test_invalid_rows_are_quarantined_untruncated_with_all_violations(spark, warehouse):
    values = [(1, "éé"), (2, None), (3, "ééa"), (None, "ééa")]
    df = create_small_dataframe(spark, values, "quantity int, label string")
    constraints = Constraints("id", not_null=["quantity"], max_width={"label": 4})
    loaded_df = validate_and_load(warehouse, "t", df, constraints)
    assert to_sorted_tuples(loaded_df.drop("id")) == [(1, "éé"), (2, None)]
    assert warehouse.definition("t").widths == {"label": 4}
    assert to_sorted_tuples(warehouse.read("t_quarantine")) == [
        (3, "ééa", "label max_width"),
        (None, "ééa", "quantity not_null, label max_width"),
    ]


def test_identity_values_are_contiguous_across_loads(spark, warehouse):
    for values in ([], [30, 10, 30], [], [20, 5]):
        df = create_small_dataframe(spark, [(value,) for value in values], "value int")
        append_with_identity(warehouse, "t", df, "row_id", order=["value"])
    assert_same_rows(warehouse.read("t"), enumerate([10, 30, 30, 5, 20], start=1))
