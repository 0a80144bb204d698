"""Tests comparing the DMARC analysis jobs with a DOM-based Python reference implementation."""

from collections import Counter
from datetime import datetime

import pytest

from canvass.plans.dmarc import jobs
from tests.support.compare import assert_same_rows
from tests.support.folders import read_rows
from tests.support.reports import (
    group_rows,
    deduplicate_reports,
    count_messages,
    flatten_records,
    parse_reports,
)


@pytest.fixture
def reports(data_dir):
    return parse_reports(read_rows(data_dir, "dmarc_files"))


@pytest.fixture
def counted(reports):
    return flatten_records(deduplicate_reports(reports))


def distinct_non_null_values(rows, field):
    return {row[field] for row in rows} - {None}


def test_records(spark, data_dir, reports):
    columns = """
        path record_no org_name email report_id period_begin period_end domain adkim aspf p sp pct
        source_ip message_count disposition dkim spf
    """.split()
    result_df = jobs.dmarc_records(spark, data_dir)
    assert result_df.columns == columns
    assert_same_rows(
        result_df, [[row[name] for name in columns] for row in flatten_records(reports)]
    )


def test_auth_results(spark, data_dir, reports):
    expected = [
        (row["path"], row["record_no"], *check)
        for row in flatten_records(reports)
        for check in row["checks"]
    ]
    assert_same_rows(jobs.dmarc_auth_results(spark, data_dir), expected)


def test_resent_reports(spark, data_dir, reports):
    expected = []
    for report_key, copies in group_rows(reports, "org_name", "report_id"):
        if len(copies) > 1:
            bodies = distinct_non_null_values(copies, "body")
            first_seen = min(distinct_non_null_values(copies, "modified_at"))
            [latest] = deduplicate_reports(copies)
            expected.append(
                (*report_key, len(copies), len(bodies), first_seen, latest["path"])
            )
    assert_same_rows(jobs.dmarc_resent_reports(spark, data_dir), expected)


def test_daily_compliance(spark, data_dir, counted):
    expected = [
        (
            *key,
            count_messages(rows),
            count_messages(rows, dkim="pass"),
            count_messages(rows, spf="pass"),
            count_messages(rows, failed=False),
            count_messages(rows, disposition="quarantine"),
            count_messages(rows, disposition="reject"),
            (
                count_messages(rows, failed=False) / count_messages(rows)
                if count_messages(rows)
                else None
            ),
        )
        for key, rows in group_rows(counted, "domain", "day")
    ]
    assert_same_rows(jobs.dmarc_daily_compliance(spark, data_dir), expected)


def test_top_failing_sources(spark, data_dir, counted):
    expected = []
    for (domain,), failed_rows in group_rows(
        [row for row in counted if row["failed"]], "domain"
    ):
        sources = sorted(
            group_rows(failed_rows, "source_ip"),
            key=lambda s: (-count_messages(s[1]), s[0]),
        )
        for rank, ((ip,), rows) in enumerate(sources[:20], start=1):
            timestamps = distinct_non_null_values(rows, "period_begin")
            reporter_count = len(distinct_non_null_values(rows, "org_name"))
            time_range = min(timestamps, default=None), max(timestamps, default=None)
            expected.append(
                (domain, rank, ip, count_messages(rows), reporter_count, *time_range)
            )
    assert_same_rows(jobs.dmarc_top_failing_sources(spark, data_dir), expected)


def test_unaligned_senders(spark, data_dir, counted):
    unaligned_rows = [
        {**row, "other": auth_domain}
        for row in counted
        if row["failed"]
        for auth_domain in {
            name for *_, name, result in row["checks"] if result == "pass"
        }
        if auth_domain != row["domain"]
    ]
    expected = [
        (
            *key,
            len(rows),
            count_messages(rows),
            len(distinct_non_null_values(rows, "source_ip")),
        )
        for key, rows in group_rows(unaligned_rows, "domain", "other")
    ]
    assert_same_rows(jobs.dmarc_unaligned_senders(spark, data_dir), expected)


def test_enforcement_readiness(spark, data_dir, counted):
    since = datetime(2020, 10, 3)
    until = datetime(2020, 12, 2)
    recent_rows = [
        row for row in counted if since <= (row["period_begin"] or until) < until
    ]
    for row in recent_rows:
        passing_domains = {
            name for *_, name, result in row["checks"] if result == "pass"
        }
        row["vouched"] = bool(passing_domains - {row["domain"], None})
    expected = []
    for (domain,), rows in group_rows(recent_rows, "domain"):
        passed = count_messages(rows, failed=False)
        at_risk = count_messages(rows, failed=True, vouched=True)
        loss_rate = at_risk / (passed + at_risk) if passed + at_risk else None
        expected.append(
            (
                domain,
                passed,
                at_risk,
                count_messages(rows) - passed - at_risk,
                loss_rate,
            )
        )
    result_df = jobs.dmarc_enforcement_readiness(spark, data_dir, as_of=until, days=60)
    assert_same_rows(result_df, expected)


def test_volume_vs_mailings(spark, data_dir, counted):
    mailings = [row for row in read_rows(data_dir, "core_mailing") if row["created_at"]]
    expected = []
    for (day,), rows in group_rows(counted, "day"):
        send_counts = [
            m["expected_send_count"] or 0
            for m in mailings
            if m["created_at"].date() == day
        ]
        share = count_messages(rows) / sum(send_counts) if sum(send_counts) else None
        failed = count_messages(rows, failed=True)
        expected.append(
            (
                day,
                count_messages(rows),
                failed,
                len(send_counts),
                sum(send_counts),
                share,
            )
        )
    assert_same_rows(jobs.dmarc_volume_vs_mailings(spark, data_dir), expected)


def test_policy_changes(spark, data_dir, reports):
    reports_with_policy = [
        report for report in deduplicate_reports(reports) if report["p"]
    ]
    expected, current_policies = [], {}
    for (domain, day), rows in sorted(group_rows(reports_with_policy, "domain", "day")):
        policy_counts = Counter(
            (row["p"], 100 if row["pct"] is None else row["pct"]) for row in rows
        )
        policy = max(sorted(policy_counts), key=policy_counts.get)
        if policy != current_policies.get(domain):
            expected.append(
                (domain, day, *policy, *current_policies.get(domain, (None, None)))
            )
        current_policies[domain] = policy
    assert_same_rows(jobs.dmarc_policy_changes(spark, data_dir), expected)


def test_coverage_gaps(spark, data_dir, reports):
    expected = []
    for key, rows in group_rows(reports, "org_name", "domain"):
        periods = [
            (a, b)
            for (a, b), _ in group_rows(rows, "period_begin", "period_end")
            if a <= b
        ]
        for gap_end in {begin for begin, _ in periods}:
            gap_start = max(
                (end for begin, end in periods if begin < gap_end), default=gap_end
            )
            if (gap_seconds := int((gap_end - gap_start).total_seconds())) > 3600:
                expected.append((*key, gap_end, gap_start, gap_seconds))
    assert_same_rows(jobs.dmarc_coverage_gaps(spark, data_dir), expected)
