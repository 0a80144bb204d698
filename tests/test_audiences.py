from datetime import datetime

import pytest

from canvass.plans.audiences import jobs, sql
from tests.support.compare import assert_matches_sql, job_name, to_sorted_tuples
from tests.support.folders import write_files, write_tables

OLD_ACTION = {"status": "complete", "source": "website", "updated_at": "2019-01-01"}


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.inactive_subscribers, sql.INACTIVE_SUBSCRIBERS),
        (jobs.inactive_subscribers_instant, sql.INACTIVE_SUBSCRIBERS_INSTANT),
        (jobs.recent_mailing_actors, sql.RECENT_MAILING_ACTORS),
        (jobs.mailable_audience_export, sql.MAILABLE_AUDIENCE_EXPORT),
        (jobs.subscriber_last_activity, sql.SUBSCRIBER_LAST_ACTIVITY),
        (jobs.inactive_subscribers_by_month, sql.INACTIVE_SUBSCRIBERS_BY_MONTH),
        (jobs.reactivated_users, sql.REACTIVATED_USERS),
        (jobs.list_growth_monthly, sql.LIST_GROWTH_MONTHLY),
    ],
    ids=job_name,
)
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), data_dir, statement)


def write_subscribers(folder, actions, **tables):
    """Write five subscribers, assigning the given actions one per user in ID order."""
    return write_tables(
        folder,
        core_user=[{"id": user_id} for user_id in range(1, 6)],
        core_subscription=[
            {"id": user_id, "user_id": user_id} for user_id in range(1, 6)
        ],
        core_action=[
            {**OLD_ACTION, "id": user_id, "user_id": user_id, **action}
            for user_id, action in enumerate(actions, start=1)
        ],
        **tables,
    )


def test_inactive_subscribers_ignores_imports_and_excludes_users_without_actions(
    spark, tmp_path
):
    recent = {"updated_at": "2021-01-01"}
    actions = [{**recent, "source": "import"}, {**recent, "source": None}, recent, {}]
    assert to_sorted_tuples(
        jobs.inactive_subscribers(spark, write_subscribers(tmp_path, actions))
    ) == [
        (1,),
        (2,),
        (4,),
    ]


def test_action_at_cutoff_counts_as_neither_inactive_nor_recent(spark, tmp_path):
    folder = write_subscribers(
        tmp_path, [{"updated_at": "2020-02-29 06:00", "mailing_id": 1}]
    )
    job_options = {"as_of": datetime(2020, 3, 31, 6), "months": 1}
    assert jobs.inactive_subscribers_instant(spark, folder, **job_options).isEmpty()
    assert jobs.recent_mailing_actors(spark, folder, **job_options).isEmpty()


@pytest.mark.parametrize("table", ["core_open", "core_order"])
@pytest.mark.parametrize(
    ("time", "inactive"), [("2020-04-15", []), ("2020-04-14", [(1,)])]
)
def test_recent_event_with_null_user_id_empties_segment(
    spark, tmp_path, table, time, inactive
):
    folder = write_subscribers(
        tmp_path, [{}], **{table: [{"id": 1, "created_at": time}]}
    )
    assert to_sorted_tuples(jobs.inactive_subscribers(spark, folder)) == inactive


def test_export_writes_header_and_overwrites_only_previous_export(
    spark, sample_dir, tmp_path
):
    export_dir = tmp_path / "shared exports"
    write_files(export_dir, {"notes.txt": "keep"})
    initial_count = jobs.mailable_audience_export(
        spark, sample_dir, export_dir=str(export_dir)
    ).count()
    recent_df = jobs.mailable_audience_export(
        spark, sample_dir, months=1, export_dir=str(export_dir)
    )
    assert 0 < recent_df.count() < initial_count
    assert (export_dir / "notes.txt").exists()
    headers = {
        file.read_text().splitlines()[0] for file in export_dir.glob("send_list/*.csv")
    }
    assert headers == {'"email","user_id","first_name","last_name"'}
