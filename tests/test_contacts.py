from collections import defaultdict
from itertools import combinations

import pytest

from canvass.plans.contacts import jobs, sql
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    job_name,
    to_sorted_tuples,
)
from tests.support.edits import edit_distance
from tests.support.folders import read_rows, write_tables


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.valid_user_count, sql.VALID_USER_COUNT),
        (jobs.valid_user_count_partial, sql.VALID_USER_COUNT_PARTIAL),
        (jobs.contact_rule_failures, sql.CONTACT_RULE_FAILURES),
        (jobs.duplicate_contacts, sql.DUPLICATE_CONTACTS),
        (jobs.supporter_identity_clusters, sql.SUPPORTER_IDENTITY_CLUSTERS),
        (jobs.user_history_table, sql.USER_HISTORY_TABLE),
        (jobs.subscription_changes_daily, sql.SUBSCRIPTION_CHANGES_DAILY),
        (jobs.signup_source_value, sql.SIGNUP_SOURCE_VALUE),
        (jobs.referral_chains, sql.REFERRAL_CHAINS),
    ],
    ids=job_name,
)
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), data_dir, statement)


def test_similar_contacts_matches_pairwise_comparison(spark, data_dir):
    blocks = defaultdict(list)
    for user in read_rows(data_dir, "core_user"):
        fields = ("first_name", "last_name", "city", "email")
        *blocking_key, email = (
            (user[field] or "").strip(" ").lower() for field in fields
        )
        if all(blocking_key) and email:
            blocks[tuple(blocking_key)].append((user["id"], email))
    expected = [
        (left_id, right_id, distance)
        for contacts in blocks.values()
        for (left_id, left_email), (right_id, right_email) in combinations(
            sorted(contacts), 2
        )
        if (distance := edit_distance(left_email, right_email)) in (1, 2)
    ]
    assert_same_rows(jobs.similar_contacts(spark, data_dir), expected)


def test_domain_repairs_map_only_inactive_domains_to_valid_domains(
    spark, strained, tmp_path
):
    # All email addresses are synthetic.
    user_counts = {
        "gmail.com": 200,
        "gmail.con": 10,
        "gmaill.com": 10,
        "msn.com": 20,
        "": 3,
    }
    user_counts |= dict.fromkeys(
        ["gmal.con", "gmailll.com", "me.com", "ymail.com", "MSM.com "], 1
    )
    domains = [domain for domain, count in user_counts.items() for _ in range(count)]
    users = [
        {"id": user_id, "email": f"u{user_id}@{domain}"}
        for user_id, domain in enumerate(domains)
    ]
    opens = [
        {"user_id": domains.index(domain)} for domain in ("ymail.com", "gmail.con")
    ]
    folder = write_tables(tmp_path, core_user=[*users, {"id": -1}], core_open=opens)
    repairs_df = jobs.email_domain_repairs(spark, folder)
    assert to_sorted_tuples(
        repairs_df.selectExpr("split(email, '@')[1]", "suggested_domain", "edits")
    ) == [
        ("MSM.com ", "msn.com", 1),
        *[("gmail.con", "gmail.com", 1)] * 10,
        *[("gmaill.com", "gmail.com", 1)] * 10,
        ("gmailll.com", "gmail.com", 2),
        ("gmal.con", "gmail.com", 2),
    ]


def test_suggested_domains_do_not_need_repair(spark, data_dir):
    repairs = to_sorted_tuples(jobs.email_domain_repairs(spark, data_dir))
    repairs_by_domain = {
        email.rpartition("@")[2].strip(" ").lower(): rest for _, email, *rest in repairs
    }
    for domain, (suggestion, distance) in repairs_by_domain.items():
        assert (
            suggestion not in repairs_by_domain
            and edit_distance(domain, suggestion) == distance
        )


def test_each_validation_rule_in_isolation(spark, tmp_path):
    # All names and email addresses are synthetic.
    valid_user = {
        "email": "ana@example.org",
        "first_name": "Ana",
        "last_name": "Lee",
        "subscription_status": "unsubscribed",
        "created_at": "2005-01-01",
    }
    cases = [
        ({}, None),
        ({"email": "abc"}, None),
        ({"email": "ana@example.con\n"}, None),
        ({"first_name": ""}, None),
        ({"first_name": "Maximiliana"}, None),
        ({"subscription_status": "Bounced"}, "bad_status"),
        ({"created_at": "2021-01-15 12:00:01"}, "bad_created"),
        ({"email": "1ana@example.org"}, "bad_email_start"),
        ({"email": "\N{KELVIN SIGN}ai@example.org"}, "bad_email_start"),
        ({"email": None}, "bad_email_start"),
        ({"email": "ana@example.CON"}, "bad_email_ending"),
        ({"email": "ana@my-host.example"}, "bad_email_character"),
        ({"last_name": None}, "missing_name"),
        ({"first_name": "ÉVA", "last_name": "éva"}, "same_names"),
        ({"first_name": "Éléonore", "last_name": "Featherstone"}, "bad_name_length"),
    ]
    users = [
        {**valid_user, **overrides, "id": user_id}
        for user_id, (overrides, _) in enumerate(cases)
    ]
    folder = write_tables(tmp_path, core_user=users)

    failures_df = jobs.contact_rule_failures(spark, folder)
    failed_rules = {
        row.user_id: [rule for rule in failures_df.columns[1:] if row[rule]]
        for row in failures_df.collect()
    }
    assert failed_rules == {
        user_id: [rule] for user_id, (_, rule) in enumerate(cases) if rule
    }
    assert to_sorted_tuples(jobs.valid_user_count(spark, folder)) == [(5,)]
    assert to_sorted_tuples(jobs.valid_user_count_partial(spark, folder)) == [(0,)]
    assert to_sorted_tuples(
        jobs.valid_user_count_partial(spark, folder, last_run=None)
    ) == [(5,)]


@pytest.mark.parametrize(("holders", "cluster_size"), [(20, 20), (21, 1), (60, 1)])
def test_clustering_ignores_emails_shared_by_too_many_users(
    spark, tmp_path, holders, cluster_size
):
    users = [{"id": user_id, "email": "none@example.org"} for user_id in range(holders)]
    clusters_df = jobs.supporter_identity_clusters(
        spark, write_tables(tmp_path, core_user=users)
    )
    assert [row.accounts for row in clusters_df.collect()] == [cluster_size] * holders
