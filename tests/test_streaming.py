"""Each stream must match its batch equivalent regardless of batching, input order or restarts."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from canvass.operators import skew
from canvass.plans.fundraising.jobs import payment_ledger
from canvass.sources.stores import create_small_dataframe
from canvass.sources.tables import SCHEMAS
from canvass.streaming import jobs, mailings, storage
from canvass.streaming.dmarc import ArchiveConversion, FailureAlerts, ReportIngest
from canvass.streaming.mailings import HourlyOpens, MailingRevenue, OpenToAction
from canvass.streaming.storage import EventHistory, KeyedTable
from canvass.streaming.supporters import LastActivity, Replica
from tests.support import reports
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.folders import build_arrow_table, read_rows, write_files


@pytest.fixture
def stream(spark, awkward_dir, tmp_path, monkeypatch):
    """Run a job on out-of-order micro-batches, failing once after a write to force a replay."""

    def run(job, job_class, *tables, **options):
        for table in tables:
            rows = read_rows(awkward_dir, table)
            random.Random(5).shuffle(rows)
            (tmp_path / table).mkdir()
            for part in range(3):
                arrow_table = build_arrow_table(table, rows[part::3])
                pq.write_table(arrow_table, tmp_path / table / f"{part}.parquet")
        options.update(state_dir=str(tmp_path / "state"), files_per_batch=1)
        original_store = job_class.store
        stored_batch_ids = []

        def store_and_fail_once(self, batch_df, batch_id):
            original_store(self, batch_df, batch_id)
            stored_batch_ids.append(batch_id)
            if stored_batch_ids == [0, 1]:
                raise RuntimeError("stopped for the test")

        monkeypatch.setattr(job_class, "store", store_and_fail_once)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            job(spark, str(tmp_path), **options)
        job(spark, str(tmp_path), **options)
        noop_run_result = job(spark, str(tmp_path), **options)
        assert stored_batch_ids == [0, 1, 1, 2]
        return noop_run_result

    return run


def test_user_replica(stream, awkward_dir):
    feed = read_rows(awkward_dir, "user_feed")
    oldest_first = sorted(
        feed, key=lambda row: (row["updated_at"] or datetime.min, row["seq"])
    )
    latest_by_id = {row["id"]: list(row.values())[3:] for row in oldest_first}
    result = stream(jobs.stream_user_upsert, Replica, "user_feed")
    assert "tag_col" in result.columns
    assert_same_rows(result, latest_by_id.values())


def test_last_activity(stream, awkward_dir):
    events_by_user = defaultdict(list)
    for kind, time in [
        ("action", "updated_at"),
        ("open", "created_at"),
        ("order", "created_at"),
    ]:
        for row in read_rows(awkward_dir, f"core_{kind}"):
            is_valid_action = row.get("status") == "complete" and row["source"] not in (
                None,
                "import",
            )
            if row["user_id"] and row[time] and (is_valid_action or kind != "action"):
                events_by_user[row["user_id"]].append((row[time], kind))
    expected = []
    for user, events in events_by_user.items():
        first_seen, last_seen = min(events)[0], max(events)[0]
        kind = min(kind for time, kind in events if time == last_seen)
        expected.append(
            (user, first_seen, last_seen, kind, last_seen < datetime(2020, 4, 15))
        )
    tables = "core_action", "core_open", "core_order"
    assert_same_rows(stream(jobs.stream_last_activity, LastActivity, *tables), expected)


def test_hourly_opens(stream, awkward_dir):
    hourly_opens = defaultdict(dict)
    for row in read_rows(awkward_dir, "core_open"):
        if row["created_at"]:
            hour = row["created_at"].replace(minute=0, second=0, microsecond=0)
            hourly_opens[row["mailing_id"], hour][row["id"]] = row["user_id"]
    expected = [
        (*key, len(opens), len({*opens.values()} - {None}))
        for key, opens in hourly_opens.items()
    ]
    assert_same_rows(
        stream(jobs.stream_hourly_opens, HourlyOpens, "core_open"), expected
    )


def test_open_to_action(stream, awkward_dir):
    def extract_events(rows):
        fields = ("id", "user_id", "mailing_id", "created_at")
        return list(filter(all, ([row[field] for field in fields] for row in rows)))

    completed_actions = extract_events(
        a for a in read_rows(awkward_dir, "core_action") if a["status"] == "complete"
    )
    expected = {
        (open_id, action_id, *open_key, (acted_at - opened_at).seconds)
        for open_id, *open_key, opened_at in extract_events(
            read_rows(awkward_dir, "core_open")
        )
        for action_id, *action_key, acted_at in completed_actions
        if open_key == action_key
        and opened_at <= acted_at <= opened_at + timedelta(hours=1)
    }
    assert expected
    result = stream(
        jobs.stream_open_to_action, OpenToAction, "core_open", "core_action"
    )
    assert_same_rows(result, expected)


def make_events_df(spark, table, *rows, **constants):
    """Build an events DataFrame from `(id, user_id, mailing_id, created_at)` tuples."""
    fields = ("id", "user_id", "mailing_id", "created_at")
    events = [dict(zip(fields, row), **constants) for row in rows]
    return spark.createDataFrame(build_arrow_table(table, events), SCHEMAS[table])


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator that counts each row read."""
    read_count = df.sparkSession.sparkContext.accumulator(0)
    counted_rdd = df.rdd.map(lambda row: read_count.add(1) or row)
    return df.sparkSession.createDataFrame(counted_rdd, df.schema), read_count


def test_hourly_opens_read_batch_once_and_look_up_only_overlapping_keys(
    spark, tmp_path, monkeypatch
):
    original_lookup = mailings.with_keys_of
    requested_keys = []

    def spy_on_lookup(df, keys_df, keys):
        requested_keys.append(to_sorted_tuples(keys_df))
        return original_lookup(df, keys_df, keys)

    monkeypatch.setattr(mailings, "with_keys_of", spy_on_lookup)
    january = datetime(2020, 1, 15, 10)
    february = datetime(2020, 2, 15, 10)
    job = HourlyOpens(spark, str(tmp_path))
    for batch_id, times in enumerate([[january, january], [january, february]]):
        opens = [
            (10 * batch_id + user, user, 7, time) for user, time in enumerate(times)
        ]
        batch_df, read_count = with_read_counter(
            make_events_df(spark, "core_open", *opens)
        )
        job.store(batch_df, batch_id)
        assert read_count.value == 2
    assert requested_keys == [[], [(7, january)]]
    assert_same_rows(job.result(), [(7, january, 3, 2), (7, february, 1, 1)])


@pytest.mark.parametrize("broadcast_limit", [0, skew.MAX_BROADCAST_ROWS])
def test_hourly_opens_handle_late_duplicates_nulls_and_empty_batches(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_limit)
    last_hour = datetime(2020, 1, 31, 23)
    next_hour = datetime(2020, 2, 1)
    duplicate = (1, 1, 7, last_hour)
    no_mailing = (2, 1, None, last_hour)
    batches = [
        [
            duplicate,
            duplicate,
            no_mailing,
            (3, None, 7, last_hour),
            (4, 1, 8, last_hour),
        ],
        [(5, 1, 7, None)],
        [duplicate, no_mailing, (6, 2, None, last_hour), (7, None, 7, next_hour)],
    ]
    job = HourlyOpens(spark, str(tmp_path))
    for batch_id, opens in enumerate(batches):
        job.store(job.prepare(make_events_df(spark, "core_open", *opens)), batch_id)
    expected = [
        (7, last_hour, 2, 1),
        (8, last_hour, 1, 1),
        (None, last_hour, 2, 2),
        (7, next_hour, 1, 0),
    ]
    assert_same_rows(job.result(), expected)


def prepare_opens_and_actions(job, opens=(), actions=()):
    return job.prepare(
        make_events_df(job.spark, "core_open", *opens),
        make_events_df(job.spark, "core_action", *actions, status="complete"),
    )


def test_open_to_action_reads_batch_once_and_filters_unmatched_opens_before_join(
    spark, tmp_path, monkeypatch
):
    original_join = mailings.pair_join
    joined_open_ids = []

    def spy_on_join(opens_df, actions_df, keys):
        joined_open_ids.append(to_sorted_tuples(opens_df.select("open.id")))
        return original_join(opens_df, actions_df, keys)

    monkeypatch.setattr(mailings, "pair_join", spy_on_join)
    job = OpenToAction(spark, str(tmp_path))
    for batch_id, month in enumerate(["2020-01", "2020-02"]):
        opens = [
            (10 * batch_id + user, user, 7, f"{month}-15 10:00") for user in range(5)
        ]
        actions = [(batch_id, 3, 7, f"{month}-15 10:01")]
        batch_df, read_count = with_read_counter(
            prepare_opens_and_actions(job, opens, actions)
        )
        job.store(batch_df, batch_id)
        assert read_count.value == 6
    assert joined_open_ids == [[(3,)], [(13,)]]
    assert_same_rows(job.result(), [(3, 0, 3, 7, 60), (13, 1, 3, 7, 60)])


@pytest.mark.parametrize("broadcast_limit", [0, skew.MAX_BROADCAST_ROWS])
def test_open_to_action_joins_across_months_and_batches_ignoring_duplicates_and_nulls(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_limit)
    late_open = (1, 1, 7, "2020-01-31 23:30")
    early_action = (11, 1, 7, "2020-02-01 00:30")
    early_open = (2, 2, 7, "2020-02-29 23:59")
    late_action = (12, 2, 7, "2020-03-01 00:00")
    noon = "2020-02-10 12:00"
    rows_with_nulls = [(3, None, 7, noon), (4, 1, None, noon), (5, 1, 7, None)]
    batches = [
        ([early_open, *rows_with_nulls], [early_action, *rows_with_nulls]),
        ([], []),
        ([late_open, late_open], [late_action]),
        ([late_open, early_open], [early_action]),
    ]
    job = OpenToAction(spark, str(tmp_path))
    for batch_id, (opens, actions) in enumerate(batches):
        job.store(prepare_opens_and_actions(job, opens, actions), batch_id)
    assert_same_rows(job.result(), [(1, 11, 1, 7, 3600), (2, 12, 2, 7, 60)])


def test_mailing_revenue(spark, stream, awkward_dir):
    daily_amounts = defaultdict(list)
    for payment in (
        payment_ledger(spark, awkward_dir).filter("paid_at IS NOT NULL").collect()
    ):
        daily_amounts[payment.mailing_id, payment.paid_at.date()].append(payment.amount)
    expected = [
        (*key, len(amounts), sum(amounts), max(amounts))
        for key, amounts in daily_amounts.items()
    ]
    job = jobs.stream_mailing_revenue
    result = stream(job, MailingRevenue, "core_transaction", source=awkward_dir)
    assert_same_rows(result, expected)


def test_report_ingest(spark, stream, awkward_dir, tmp_path):
    result = stream(jobs.stream_dmarc_ingest, ReportIngest, "dmarc_files")
    rows_by_path = {
        f["path"]: reports.flat_row(f["body"])
        for f in read_rows(awkward_dir, "dmarc_files")
    }
    assert_same_rows(
        result, [(path, *row) for path, row in rows_by_path.items() if row]
    )
    rejects_df = ReportIngest(spark, str(tmp_path / "state")).rejects()
    assert_same_rows(
        rejects_df.select("path"),
        [(path,) for path, row in rows_by_path.items() if not row],
    )


def test_archive_conversion(spark, stream, awkward_dir, tmp_path):
    result = stream(jobs.stream_archive_to_json, ArchiveConversion, "dmarc_archives")
    expected = []
    for archive in read_rows(awkward_dir, "dmarc_archives"):
        if archive["path"].lower().endswith(".zip"):
            entries = reports.extract_archive_entries(archive)
            sizes = [len(content) for _, content, _ in entries or []]
            converted_count = sum(
                reports.parse(body) is not None for *_, body in entries or []
            )
            is_readable = entries is not None
            expected.append(
                (archive["path"], is_readable, len(sizes), converted_count, sum(sizes))
            )
    assert_same_rows(result, expected)
    assert spark.read.parquet(f"{tmp_path}/state/entries").count() == sum(
        r[2] for r in expected
    )
    assert spark.read.text(f"{tmp_path}/state/json").count() == sum(
        r[3] for r in expected
    )


def test_failure_alerts(stream, awkward_dir):
    result = stream(jobs.stream_dmarc_failure_alerts, FailureAlerts, "dmarc_files")
    unique_reports = reports.deduplicate_reports(
        reports.parse_reports(read_rows(awkward_dir, "dmarc_files"))
    )
    failed_records = [
        row for row in reports.flatten_records(unique_reports) if row["failed"]
    ]
    expected = [
        (*key, reports.count_messages(rows), len({row["path"] for row in rows}))
        for key, rows in reports.group_rows(
            failed_records, "domain", "source_ip", "day"
        )
        if reports.count_messages(rows) >= 100
    ]
    assert expected
    assert_same_rows(result, expected)


def test_revised_report_retracts_original_alert(spark, tmp_path):
    def ingest_and_get_alerts(files):
        input_dir = write_files(tmp_path / "inbox", files)
        state_dir = str(tmp_path / "state")
        alerts_df = jobs.stream_dmarc_failure_alerts(
            spark, input_dir, state_dir=state_dir, raw_files=True
        )
        return to_sorted_tuples(alerts_df.select("report_day", "failed_messages"))

    original = reports.make_report(reports.make_record(count=100))
    revised = reports.make_report(
        reports.make_record(count=150),
        begin=reports.START_EPOCH_SECONDS + reports.SECONDS_PER_DAY,
    )
    assert ingest_and_get_alerts({}) == []
    assert ingest_and_get_alerts({"day 1/a.xml": original}) == [
        (date(2020, 10, 1), 100)
    ]
    assert ingest_and_get_alerts({"day 2/b.xml": revised}) == [(date(2020, 10, 2), 150)]
    assert ingest_and_get_alerts({"day 3/c.xml": "no report"}) == [
        (date(2020, 10, 2), 150)
    ]


def test_raw_stream_loads_or_rejects_each_file_exactly_once(spark, tmp_path):
    report = reports.make_report(reports.make_record())
    state_dir = str(tmp_path / "state")
    batches = [
        {"_x.xml": report, ".y.xml": report, "empty": ""},
        {"_late/z.xml": report, "a:b": report},
    ]
    for files in [*batches, {}]:
        input_dir = write_files(tmp_path / "inbox", files)
        options = {"state_dir": state_dir, "raw_files": True, "files_per_batch": 2}
        loaded_df = jobs.stream_dmarc_ingest(spark, input_dir, **options)
    assert to_sorted_tuples(loaded_df.select("path")) == [
        (".y.xml",),
        ("_late/z.xml",),
        ("_x.xml",),
        ("a:b",),
    ]
    assert to_sorted_tuples(ReportIngest(spark, state_dir).rejects()) == [
        ("empty", "empty", 0, "")
    ]


def test_running_raw_stream_discovers_new_files(spark, tmp_path, monkeypatch):
    input_dir = write_files(tmp_path / "inbox", {"first": ""})
    state_dir = str(tmp_path / "state")
    original_store = ReportIngest.store

    def add_file_then_fail_on_next_batch(self, batch_df, batch_id):
        original_store(self, batch_df, batch_id)
        write_files(input_dir, {"_second": ""})
        assert batch_id == 0, "stopped"

    monkeypatch.setattr(ReportIngest, "store", add_file_then_fail_on_next_batch)
    with pytest.raises(StreamingQueryException, match="stopped"):
        jobs.stream_dmarc_ingest(
            spark, input_dir, state_dir=state_dir, raw_files=True, every="1 second"
        )
    assert to_sorted_tuples(
        ReportIngest(spark, state_dir).rejects().select("path")
    ) == [("_second",), ("first",)]


@pytest.fixture
def large_tables(monkeypatch):
    """Treat every keyed table as large and compact its changes every second batch."""
    monkeypatch.setattr(storage, "SMALL_TABLE_BYTES", -1)
    monkeypatch.setattr(storage, "MAX_PENDING_CHANGES", 1)


@pytest.mark.usefixtures("large_tables")
def test_totals_are_idempotent_on_batch_replay(spark, tmp_path):
    schema = "id int, clicks bigint"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["id"], totals=[expr("sum(clicks) clicks")]
    )
    for batch_id in (0, 0, 1, 1, 2, 2):
        table.merge(
            create_small_dataframe(spark, [(None, 1), (None, 9)], schema), batch_id
        )
        assert to_sorted_tuples(table.read()) == [(None, 10 * (batch_id + 1))]


@pytest.mark.usefixtures("large_tables")
def test_keyed_table_upserts_correctly_across_compactions_and_replays(spark, tmp_path):
    schema = "id int, version int, value string"
    table = KeyedTable(spark, str(tmp_path), schema, ["id"], ["version"])
    rng, expected = random.Random(1), {}
    for batch_id in range(7):
        rows = [
            (key, rng.randrange(4), str(batch_id))
            for key in rng.sample([1, 2, None], 2)
        ]
        expected |= {
            row[0]: row for row in rows if row[1] >= expected.get(row[0], row)[1]
        }
        for _ in range(2):
            table.merge(create_small_dataframe(spark, rows, schema), batch_id)
        assert_same_rows(table.read(), expected.values())
    retained_dirs = sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/*")
    )
    assert retained_dirs == [
        "changes/batch=4",
        "changes/batch=6",
        "full/batch=3",
        "full/batch=5",
    ]


def test_keyed_table_retains_snapshots_from_previous_runs(spark, tmp_path):
    for batch_id in range(4):
        table = KeyedTable(spark, str(tmp_path), "id int, value int", ["id"])
        table.merge(
            create_small_dataframe(spark, [(1, batch_id)], "id int, value int"),
            batch_id,
        )
    assert len(list(tmp_path.glob("full/*"))) == 4
    assert to_sorted_tuples(table.read()) == [(1, 3)]


def test_event_history_lists_only_requested_month_partitions(spark, tmp_path):
    history = EventHistory(spark, str(tmp_path), "id bigint, created_at timestamp_ntz")
    timestamp_expr = "TIMESTAMP_NTZ '2020-01-30' + id * INTERVAL 1 DAY AS created_at"
    days = history.add(spark.range(4).selectExpr("id", timestamp_expr), batch_id=0)
    assert sorted(days)[::3] == [date(2020, 1, 30), date(2020, 2, 2)]
    february_first_df = history.on_days([date(2020, 2, 1), date(2021, 1, 1)])
    assert to_sorted_tuples(february_first_df.select("id")) == [(2,)]
    assert all("month=2020-02-01" in file for file in february_first_df.inputFiles())
    assert history.on_days([date(2020, 1, 31)], margin=1).count() == 3
    assert history.on_days([date.min, date.max], margin=1).isEmpty()


def test_overlap_covers_days_within_margin_of_existing_month_partitions(
    spark, tmp_path
):
    history = EventHistory(spark, str(tmp_path), SCHEMAS["core_open"])

    def ingest_and_get_overlap(batch_id, *days):
        opens_df = make_events_df(
            spark, "core_open", *[(batch_id, 1, 7, day) for day in days]
        )
        nearby_df, in_overlap = history.take_in(opens_df, batch_id, margin=1)
        return [
            str(day)
            for (day,) in to_sorted_tuples(nearby_df.filter(in_overlap).select("day"))
        ]

    assert ingest_and_get_overlap(0, "2020-02-15", "1582-10-10", "9999-12-31") == []
    assert ingest_and_get_overlap(1) == []
    within_margin = ["2020-01-31", "2020-02-20", "2020-03-01"]
    outside_margin = ["2020-01-30", "2020-03-02"]
    assert ingest_and_get_overlap(2, *within_margin, *outside_margin) == within_margin


def test_event_history_accepts_batch_with_no_partitions(spark, tmp_path):
    history = EventHistory(spark, str(tmp_path), SCHEMAS["core_open"])
    assert (
        history.add(spark.createDataFrame([], SCHEMAS["core_open"]).limit(0), 0) == []
    )
