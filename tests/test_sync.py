"""Tests for all sync modes against the warehouse and an embedded database."""

import json
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from canvass.plans.replication import erasure
from canvass.plans.replication.sync import Replicator
from canvass.sources.database import Database
from canvass.sources.dialects import DIALECTS
from canvass.sources.stores import (
    DataFrameSource,
    TableLayout,
    compute_bucket_count,
    create_small_dataframe,
)
from canvass.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, to_sorted_tuples

LAYOUT = {"distkey": "id", "sortkey": "updated_at"}


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def make_person_row(person_id, tag, day):
    return person_id, tag, day and datetime(2020, 3, day, 0, 30, 0, 123_456)


def make_people_df(spark, rows):
    schema = "id bigint, tag string, updated_at timestamp_ntz"
    return create_small_dataframe(
        spark, [make_person_row(*row) for row in rows], schema
    )


def sync(store, rows, spec):
    return Replicator(
        store.spark,
        DataFrameSource({"people": make_people_df(store.spark, rows)}),
        store,
    ).sync(spec)


def assert_stored_rows(store, expected_rows):
    stored_df = store.read("people").select("id", "tag_col", "updated_at")
    assert_same_rows(stored_df, [make_person_row(*row) for row in expected_rows])


@pytest.fixture(scope="module")
def url(tmp_path_factory):
    return f"jdbc:derby:memory:{tmp_path_factory.mktemp('database')};create=true"


@pytest.fixture
def database(spark, url):
    database = Database(spark, url, connections=3)
    if database.exists("people"):
        database.execute('DROP TABLE "people"')
    return database


@pytest.fixture(params=["warehouse", "database"])
def store(request, strained):
    return request.getfixturevalue(request.param)


def get_data_files(warehouse):
    return set(warehouse.read("people").inputFiles())


def test_purge_deletes_rows_nulls_references_and_reports_old_versions(spark, warehouse):
    actions = [(1, 2), (1, None), (2, 1), (2, 2), (2, 2), (None, 1)]
    actions_df = create_small_dataframe(
        spark, actions, "user_id bigint, referrer bigint"
    )
    Warehouse(spark, warehouse.schema).replace("actions", actions_df)
    warehouse.replace("actions", actions_df)
    previous_run_folders = warehouse.unused_folders("actions")
    accounts_df = create_small_dataframe(spark, [(1,)], "user_id bigint")
    personal_data_tables = [
        erasure.PersonalDataTable("actions", references=["referrer"])
    ]
    for expected_counts in [(2, 2), (0, 0)]:
        report_df = erasure.purge_accounts(warehouse, accounts_df, personal_data_tables)
        assert to_sorted_tuples(report_df) == [
            ("actions", *expected_counts, previous_run_folders)
        ]
        assert_same_rows(
            warehouse.read("actions"), [(2, None), (2, 2), (2, 2), (None, None)]
        )


def test_upsert_widens_numeric_types_and_applies_table_layout(spark, warehouse):
    existing_df = create_small_dataframe(
        spark, [(Decimal("1.5"), 1)], "amount decimal(2,1), id int"
    )
    incoming_df = create_small_dataframe(
        spark, [(2**40, Decimal("1234.56"))], "id bigint, amount decimal(12,2)"
    )
    warehouse.replace("gifts", existing_df)
    warehouse.upsert("gifts", incoming_df, "id", TableLayout("id", "amount"))
    assert_same_rows(
        warehouse.read("gifts"), [(Decimal("1.50"), 1), (Decimal("1234.56"), 2**40)]
    )
    assert warehouse.definition("gifts").layout == TableLayout("id", "amount")


def test_bucket_count_scales_with_row_count():
    assert [
        compute_bucket_count(row_count) for row_count in (0, 10**7, 10**9, 10**13)
    ] == [8, 8, 256, 65_536]


def test_upsert_rejects_unsupported_value_instead_of_coercing_it(spark, database):
    database.replace(
        "people", create_small_dataframe(spark, [(1, 0.5)], "id int, share double")
    )
    nan_df = create_small_dataframe(spark, [(1, float("nan"))], "id int, share double")
    with pytest.raises(Exception, match="outside the range"):
        database.upsert("people", nan_df, "id")
    assert to_sorted_tuples(database.read("people")) == [(1, 0.5)]


@pytest.mark.parametrize(
    "columns", [["id", "updated_at"], ["updated_at", "tag"], ["tag"]]
)
def test_jdbc_read_is_partitioned_without_varying_numeric_column(
    spark, database, columns
):
    people_df = make_people_df(
        spark, [(7, "x" * day, day) for day in range(1, 10)] + [(7, None, None)]
    )
    database.replace("people", people_df.select(columns))
    assert_same_rows(database.read("people"), people_df.select(columns))
    assert (
        database.read("people").selectExpr("spark_partition_id()").distinct().count()
        == 3
    )


def test_rejects_unsupported_database_without_leaking_url(spark):
    # This is a dummy password.
    with pytest.raises(
        ValueError, match="Unsupported kind of database 'sqlserver'"
    ) as exc_info:
        Database(spark, "jdbc:sqlserver://db.example;password=made-up")
    assert "made-up" not in str(exc_info.value)


def test_rejects_jvm_timezone_that_would_shift_timestamps(spark, url):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("Europe/London"))
    try:
        with pytest.raises(RuntimeError, match="user.timezone=UTC"):
            Database(spark, url)
    finally:
        timezone_class.setDefault(original_timezone)


def test_dialects_quote_identifiers_and_choose_text_types():
    assert DIALECTS["mysql"].table_name("crm.odd`name") == "`crm`.`odd``name`"
    assert DIALECTS["postgresql"].table_name('crm.odd"name') == '"crm"."odd""name"'
    assert DIALECTS["mysql"].text_type(2_000) == "LONGTEXT"
    assert DIALECTS["redshift"].text_type(2_000) == "VARCHAR(2000)"
